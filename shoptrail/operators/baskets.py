"""Market basket analysis: level-wise frequent itemset mining over ordered products or categories.

MLlib's FP-growth has no maximum itemset size, so two identical orders of 200 products would make it enumerate
2^200 subsets. This implementation limits the itemset size and gives exact counts for baskets of any size.
"""

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_size,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    zeroifnull,
)

from shoptrail.functions.text import join_with_commas
from shoptrail.workspace import materialize

BLOCK_SIZE = 128
LARGE_BASKET_THRESHOLD = 32


def find_frequent_product_pairs(actions: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` orders (minimum 2), with confidence and lift.

    A few large baskets would generate most of the pairs, nearly all of which occur only once. Pair generation in
    large baskets is therefore skipped when both products appear in only a few of them. Such a pair becomes a
    candidate if it occurs in a small basket or in the intersection of two large ones, and the large baskets
    it shares are then added to its count.
    """
    if min_baskets < 2:
        raise ValueError("min_baskets must be at least 2")
    baskets, n_baskets = _deduplicate_baskets(
        actions.select(array_distinct("order_product_ids").alias("items"))
    )
    # Every pair in a duplicated basket occurs at least twice, so treat the basket as a small one.
    basket_items = _explode_singleton_itemsets(
        baskets.withColumn(
            "long", (F.size("items") > LARGE_BASKET_THRESHOLD) & (col("weight") == 1)
        )
    )
    counts = basket_items.groupBy("item").agg(
        F.sum("weight").alias("baskets"), count_if("long").alias("long_baskets")
    )
    counts = materialize(
        counts.filter(col("baskets") >= min_baskets), "ordered-products"
    )
    basket_items = basket_items.drop("items").join(counts, "item")
    basket_items = basket_items.withColumn(
        "passive", col("long") & (col("long_baskets") <= LARGE_BASKET_THRESHOLD)
    )
    deferred_baskets = (
        basket_items.filter("passive")
        .groupBy("item")
        .agg(collect_list("basket").alias("unpaired"))
    )
    products = materialize(
        counts.join(deferred_baskets, "item", "left").drop("long_baskets"),
        "ordered-products",
    )
    pairs = _generate_candidate_pairs(basket_items, products)
    for suffix in "ab":
        pairs = pairs.join(
            products.toDF(*(f"{name}_{suffix}" for name in products.columns)),
            f"item_{suffix}",
        )
    pair_count = col("weight") + zeroifnull(
        array_size(array_intersect("unpaired_a", "unpaired_b"))
    )
    return pairs.filter(pair_count >= min_baskets).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        pair_count.alias("basket_count"),
        (pair_count / col("baskets_a")).alias("confidence_ab"),
        (pair_count / col("baskets_b")).alias("confidence_ba"),
        (
            pair_count
            * float(n_baskets)
            / (col("baskets_a").cast("double") * col("baskets_b"))
        ).alias("lift"),
    )


def find_frequent_category_sets(
    actions: DataFrame,
    min_baskets: int = 3,
    inverse_min_support: int = 1000,
    max_size: int = 4,
) -> DataFrame:
    """Return category sets ordered in at least ``min_baskets`` sessions.

    Each set must also have a support of at least ``1 / inverse_min_support`` among sessions with an order.
    """
    ordered = actions.select("session_id", explode("order_category_ids").alias("item"))
    baskets, n_baskets = _deduplicate_baskets(
        ordered.groupBy("session_id").agg(collect_set("item").alias("items"))
    )
    _, *levels = _mine_frequent_itemsets(
        baskets, max(min_baskets, math.ceil(n_baskets / inverse_min_support)), max_size
    )
    return reduce(DataFrame.union, levels).select(
        join_with_commas(array_append("stem", col("item"))).alias("category_ids"),
        (F.size("stem") + 1).alias("set_size"),
        "basket_count",
        try_divide("basket_count", lit(n_baskets)).alias("support"),
    )


def _deduplicate_baskets(baskets: DataFrame) -> tuple[DataFrame, int]:
    """Return distinct non-empty baskets with their frequency as ``weight``, and their count before deduplication."""
    deduplicated = (
        baskets.filter(F.size("items") > 0)
        .groupBy(sort_array("items").alias("items"))
        .agg(count("*").alias("weight"))
    )
    materialized = materialize(
        deduplicated.withColumn("basket", monotonically_increasing_id()), "baskets"
    )
    return materialized, materialized.agg(F.sum("weight")).first()[0] or 0


def _explode_singleton_itemsets(baskets: DataFrame) -> DataFrame:
    return baskets.select(
        "*", array().cast("array<bigint>").alias("stem"), explode("items").alias("item")
    )


def _generate_candidate_pairs(
    basket_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Generate candidate pairs with their summed basket ``weight``.

    The intersection of two large baskets is treated as an extra basket of weight 0.
    """
    basket_a, basket_b = col("one"), col("other")
    basket_pairs = products.select("*", explode("unpaired").alias("one")).withColumn(
        "other", explode("unpaired")
    )
    overlaps = basket_pairs.filter(basket_a < basket_b).select(
        array(basket_a, basket_b), lit(0), array(), "item", lit(False)
    )
    order_items = basket_items.select(
        array("basket").alias("basket"), "weight", "stem", "item", "passive"
    )
    pair_items = col("stem")[0], col("item")
    pairs = _grow(order_items.union(overlaps), col("passive"))
    return pairs.groupBy(
        least(*pair_items).alias("item_a"), greatest(*pair_items).alias("item_b")
    ).agg(F.sum("weight").alias("weight"))


def _mine_frequent_itemsets(
    baskets: DataFrame, min_baskets: int, max_size: int
) -> Iterator[DataFrame]:
    """Yield frequent itemsets of sizes 1 to ``max_size``, each as a prefix (``stem``) and its largest ``item``.

    Uses Apriori-style pruning: an itemset is counted in a basket only if both its parent itemsets are frequent.
    """
    candidates = _explode_singleton_itemsets(baskets)
    for size in range(1, max_size + 1):
        counts = candidates.groupBy("stem", "item").agg(
            F.sum("weight").alias("basket_count")
        )
        frequent = materialize(
            counts.filter(col("basket_count") >= min_baskets), "frequent-sets"
        )
        yield frequent
        if size < max_size:
            candidates = _grow(
                candidates.join(frequent, ["stem", "item"], "left_semi"), lit(False)
            )


def _grow(found: DataFrame, passive: Column) -> DataFrame:
    """Extend each itemset in ``found`` with each later item that shares its basket and prefix (``stem``).

    Items are sorted with ``passive`` items last; these can extend an itemset but are not extended themselves.
    Long item lists are split into blocks and repartitioned to avoid straggler tasks.
    """
    item_lists = found.groupBy("basket", "weight", "stem").agg(
        sort_array(collect_list(struct(passive, "item")))["item"].alias("items"),
        count_if(~passive).cast("int").alias("heads"),
    )
    block_starts = explode(sequence(lit(1), "heads", lit(BLOCK_SIZE)))
    blocks = item_lists.filter((F.size("items") > 1) & (col("heads") > 0)).withColumn(
        "first", block_starts
    )
    tail_exprs = {
        "items": F.slice("items", "first", F.size("items")),
        "heads": col("heads") - col("first") + 1,
    }
    tails = materialize(
        blocks.withColumns(tail_exprs).repartition("basket", "stem", "first"),
        "basket-tails",
    )
    heads = tails.select(
        "*",
        posexplode(F.slice("items", 1, least("heads", lit(BLOCK_SIZE)))).alias(
            "place", "head"
        ),
    )
    return heads.withColumn("stem", array_append("stem", col("head"))).select(
        "basket",
        "weight",
        "stem",
        explode(F.slice("items", col("place") + 2, F.size("items"))).alias("item"),
    )

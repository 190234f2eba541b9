"""Recommendations for products that a user has not clicked yet."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shoptrail.operators.mentions import explode_products
from shoptrail.operators.ranking import rank_by_count, top_n
from shoptrail.operators.skew import salted_join
from shoptrail.operators.users import filter_signed_in
from shoptrail.workspace import materialize

# Implicit feedback weight per action type. Each user-product pair takes its maximum weight.
INTERACTION_WEIGHTS = {"click": 1, "order": 2, "pay": 3}
# Weight of the global popularity prior, in the same units as a user's interaction weights.
PRIOR_WEIGHT = 10
NO_CATEGORY = -1
RANKS_PER_BLOCK = 256
TOP_RANK_REPLICAS = 256


def recommend(actions: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` unseen products most likely to be clicked next by each user with clicks in ``actions``.

    The model assumes a user picks a category by their own affinity, smoothed with a global prior, and then a
    product by its popularity in that category. The best unseen products therefore rank highly either in the
    user's categories or globally, so scoring only those candidates is equivalent to scoring the full catalogue.
    """
    interactions = materialize(_aggregate_interactions(actions, products), "interests")
    catalogue = materialize(_build_ranked_catalogue(interactions), "catalogue")
    total_clickers = catalogue.agg(F.sum("clickers")).first()[0] or 1
    user_window = Window.partitionBy("user_id")
    affinities = (
        interactions.drop("category")
        .join(catalogue.select("product_id", "category"), "product_id")
        .groupBy("user_id", "category")
        .agg(F.sum("interest").alias("interest"), count_if("clicked").alias("seen"))
        .withColumns(
            {
                "all_interest": F.sum("interest").over(user_window),
                "all_seen": F.sum("seen").over(user_window),
            }
        )
        .filter(col("all_seen") > 0)
    )
    category_candidates = join_top_products(
        affinities, col("seen") + n, catalogue, ["category", "category_rank"]
    )
    users = affinities.select(
        "user_id", "all_interest", "all_seen", lit(0).alias("interest")
    ).distinct()
    global_candidates = join_top_products(
        users, col("all_seen") + n, catalogue, ["shop_rank"]
    )
    smoothed_weight = (
        col("interest") / col("category_clickers") + PRIOR_WEIGHT / total_clickers
    )
    score = col("clickers") * smoothed_weight / (col("all_interest") + PRIOR_WEIGHT)
    candidates = (
        category_candidates.unionByName(global_candidates, allowMissingColumns=True)
        .groupBy("user_id", "product_id")
        .agg(F.max(score).alias("score"))
    )
    unseen = candidates.join(
        interactions.filter("clicked"), ["user_id", "product_id"], "left_anti"
    )
    return top_n(unseen, ["user_id"], [desc("score"), "product_id"], n).select(
        "user_id", "ranking", "product_id", "score"
    )


def join_top_products(
    users: DataFrame, limit: Column, catalogue: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join each row of ``users`` to its top ``limit`` products. The last of ``join_keys`` is the rank column.

    A crawler can match most of the catalogue, so ranks are generated in blocks and repartitioned. The top ranks
    are hot keys, so the join is salted: higher-ranked products get more replicas and each user hashes to one.
    """
    rank_col, start = join_keys[-1], col("first")
    blocks = users.select(
        "*", limit.alias("last"), explode(sequence(lit(1), limit, lit(RANKS_PER_BLOCK)))
    )
    blocks = blocks.withColumnRenamed("col", "first").repartition("user_id", "first")
    user_ranks = blocks.withColumn(
        rank_col, explode(sequence(start, least(start + RANKS_PER_BLOCK - 1, "last")))
    )
    n_replicas = ceil(TOP_RANK_REPLICAS / col(rank_col))
    replicas = catalogue.withColumn("copy", explode(sequence(lit(0), n_replicas - 1)))
    return user_ranks.withColumn("copy", pmod(xxhash64("user_id"), n_replicas)).join(
        replicas, [*join_keys, "copy"]
    )


def _aggregate_interactions(actions: DataFrame, products: DataFrame) -> DataFrame:
    is_click = col("kind") == "click"
    weight_expr = coalesce(
        *(
            when(col("kind") == kind, weight)
            for kind, weight in INTERACTION_WEIGHTS.items()
        )
    )
    return (
        explode_products(filter_signed_in(actions))
        .groupBy("user_id", "product_id")
        .agg(
            F.max(weight_expr).alias("interest"),
            bool_or(is_click).alias("clicked"),
            F.min(when(is_click, col("click_category_id"))).alias("category"),
        )
        .join(products.select("product_id"), "product_id", "left_semi")
    )


def _build_ranked_catalogue(interactions: DataFrame) -> DataFrame:
    """Rank clicked products by distinct clicking users, both within their category and globally."""
    product_counts = (
        interactions.filter("clicked")
        .groupBy("product_id")
        .agg(
            coalesce(F.min("category"), lit(NO_CATEGORY)).alias("category"),
            count("*").alias("clickers"),
        )
    )
    category_counts = product_counts.groupBy("category").agg(
        F.sum("clickers").alias("category_clickers"), count("*").alias("products")
    )
    category_ranks = rank_by_count(
        product_counts, ["category"], "clickers", "product_id", "category_rank"
    )
    global_ranks = rank_by_count(
        product_counts, [], "clickers", "product_id", "shop_rank"
    ).select("product_id", "shop_rank")
    return salted_join(category_ranks, category_counts, ["category"], "products").join(
        global_ranks, "product_id"
    )

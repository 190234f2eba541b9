"""Approximate aggregations with mergeable sketches: HyperLogLog for audiences, frequent items for top keywords."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    sequence,
    spark_partition_id,
    unix_date,
)

from shoptrail.functions.times import utc_date
from shoptrail.operators.ranking import rank_by_count
from shoptrail.operators.regions import with_area
from shoptrail.operators.users import filter_signed_in
from shoptrail.workspace import materialize

# 8,192 registers: at most 8 KB per sketch and a standard error of 1.2%.
PRECISION = 13
NUM_MERGE_GROUPS = 64


def audience() -> Column:
    """Return an aggregate expression that builds an HLL sketch of the group's distinct users."""
    return hll_sketch_agg("user_id", PRECISION).alias("audience")


def estimate_audience_size(sketch: Column) -> Column:
    """Estimate the number of distinct users in an HLL sketch.

    A sketch that was never merged uses an estimator that depends on row order. A union with itself
    switches to the estimator that depends only on the set of users.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def build_daily_ad_sketches(clicks: DataFrame) -> DataFrame:
    """Return the exact click count and an HLL sketch of users for each ad and day."""
    return clicks.groupBy("ad_id", "click_date").agg(
        count("*").alias("click_count"), audience()
    )


def estimate_ad_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each ad's daily and cumulative reach using only the daily sketches."""
    cumulative_window = Window.partitionBy("ad_id").orderBy("click_date")
    return daily_sketches.withColumn(
        "so_far", hll_union_agg("audience").over(cumulative_window)
    ).select(
        "ad_id",
        "click_date",
        "click_count",
        estimate_audience_size(col("audience")).alias("day_reach"),
        estimate_audience_size(col("so_far")).alias("total_reach"),
    )


def estimate_rolling_active_users(
    actions: DataFrame, cities: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate active users per area and day over each trailing window in ``window_days``, including that day."""
    by_city_day = filter_signed_in(actions).groupBy(
        "city_id", utc_date("action_time").alias("action_date")
    )
    daily = (
        with_area(by_city_day.agg(count("*").alias("actions"), audience()), cities)
        .groupBy("area", "action_date")
        .agg(
            F.sum("actions").alias("action_count"),
            hll_union_agg("audience").alias("audience"),
        )
    )
    window = Window.partitionBy("area").orderBy(unix_date("action_date"))
    merged = {
        f"users_{days}d": hll_union_agg("audience").over(
            window.rangeBetween(1 - days, 0)
        )
        for days in window_days
    }
    return (
        daily.withColumns(merged)
        .withColumns({name: estimate_audience_size(col(name)) for name in merged})
        .drop("audience")
    )


def estimate_category_audience_overlap(actions: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for every pair of categories.

    There is no user-level join: the log is reduced to one sketch per category, and each result row merges
    two sketches. The cost after the scan depends only on the number of categories.
    """
    clicks = filter_signed_in(actions).filter(col("click_category_id").isNotNull())
    sketches = clicks.groupBy(col("click_category_id").alias("category")).agg(
        audience()
    )
    sketches = materialize(
        sketches.withColumn("users", estimate_audience_size(col("audience"))),
        "audiences",
    )
    ranks = materialize(
        rank_by_count(sketches.drop("audience"), [], "users", "category", "number"),
        "category-numbers",
    )
    sketches = sketches.join(ranks.drop("users"), "category")
    left_ranks = ranks.filter("number > 1").repartition(
        actions.sparkSession.sparkContext.defaultParallelism, "number"
    )
    right_rank = explode(sequence(lit(1), col("number") - 1))
    pairs = left_ranks.select(
        col("number").alias("number_a"), right_rank.alias("number_b")
    )
    for side in "ab":
        pairs = pairs.join(
            sketches.toDF(*(f"{name}_{side}" for name in sketches.columns)),
            f"number_{side}",
        )
    pair_cols = "category_a", "category_b"
    union_size = estimate_audience_size(hll_union("audience_a", "audience_b"))
    raw_overlap = col("users_a") + col("users_b") - col("either_users")
    overlap = greatest(least(raw_overlap, "users_a", "users_b", "either_users"), lit(0))
    return pairs.withColumn("either_users", union_size).select(
        least(*pair_cols).alias(pair_cols[0]),
        greatest(*pair_cols).alias(pair_cols[1]),
        "either_users",
        overlap.alias("both_users"),
    )


def find_frequent_keywords(
    actions: DataFrame, min_share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find every keyword with at least ``min_share`` of all searches, with counts accurate to ``error`` of the total.

    Keywords up to twice the error below that share may also be returned. The long tail is never shuffled:
    each task emits one bounded-size sketch, and the sketches are merged in two stages.
    """
    max_items_tracked = math.ceil(3.5 / error)
    top_k = math.ceil(1 / (min_share - 2 * error))
    searches = actions.filter(col("search_keyword").isNotNull())
    partial = (
        searches.withColumn("group", spark_partition_id() % NUM_MERGE_GROUPS)
        .groupBy("group")
        .agg(
            count("*").alias("searches"),
            call_function(
                "approx_top_k_accumulate", col("search_keyword"), lit(max_items_tracked)
            ).alias("summary"),
        )
    )
    merged = call_function(
        "approx_top_k_combine", col("summary"), lit(max_items_tracked)
    )
    # Grouping by a constant returns no rows when there are no searches, whereas a global merge would fail.
    overall = partial.groupBy(lit("all")).agg(
        F.sum("searches").alias("total_searches"), merged.alias("summary")
    )
    top_keywords = inline(
        call_function("approx_top_k_estimate", col("summary"), lit(top_k))
    )
    estimates = overall.select(
        top_keywords.alias("keyword", "estimated_searches"), "total_searches"
    )
    return estimates.filter(
        col("estimated_searches") >= (min_share - error) * col("total_searches")
    )

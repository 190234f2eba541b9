"""Test operators that split skewed keys against plain Python references that process each key without splitting."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from shoptrail.models.recommendations import join_top_products
from shoptrail.operators import quality, ranking, sequences, skew
from tests.builders import at, create_df
from tests.comparison import assert_rows_equal, collect_rows, count_shuffled_rows


def make_skewed_rows(seed, count=400):
    """Return (key, position, value) rows, with at least a third of them sharing one hot key."""
    rng = random.Random(seed)
    key_positions = {
        (rng.choice([0, rng.randrange(20)]), rng.randrange(-300, 300))
        for _ in range(count)
    }
    return [
        (key, position, rng.choice([None] * 9 + [rng.randrange(-9, 9)]))
        for key, position in sorted(key_positions)
    ]


@pytest.mark.parametrize("reach", [1, 3])
def test_session_steps_match_in_memory_sort(spark, reach):
    rng = random.Random(reach)
    times = [
        at(hours=rng.randrange(40), seconds=rng.randrange(-2, 2)) for _ in range(300)
    ]
    base_actions = [
        (rng.choice(["hot", "hot", str(rng.randrange(30))]), time, rng.randrange(3))
        for time in times
    ]
    actions = [
        row for row in base_actions for _ in range(rng.choice([1, 1, 1, 2, 3, 4, 9]))
    ]
    pages_by_session = defaultdict(list)
    for session, _, page in sorted(actions):
        pages_by_session[session].append(page)
    expected = Counter(
        (
            session,
            position == 0,
            *(pages + [None] * reach)[position : position + reach + 1],
        )
        for session, pages in pages_by_session.items()
        for position in range(len(pages))
    )

    steps_df = sequences.build_session_steps(
        create_df(
            spark, "session_id string, action_time timestamp, page bigint", actions
        ),
        "page",
        reach,
    )
    paths_df = steps_df.groupBy(
        "session_id", "is_first", "page", *(f"next_{step + 1}" for step in range(reach))
    ).sum("weight")
    assert_rows_equal(paths_df, [(*path, count) for path, count in expected.items()])


def test_million_duplicate_actions_collapse_to_three_weighted_rows(spark):
    duplicates_df = spark.range(1_000_000).select(
        lit("s").alias("session_id"),
        lit(at()).alias("action_time"),
        lit(4).alias("page"),
    )
    assert_rows_equal(
        sequences.build_session_steps(duplicates_df, "page").select("weight", "next_1"),
        [(1, 4), (999_998, 4), (1, None)],
    )


def test_running_total_and_forward_fill_cross_bucket_boundaries(spark):
    rows = make_skewed_rows(seed=1)
    df = create_df(spark, "key bigint, position bigint, value bigint", rows)
    prefixes = [
        [v for k, p, v in rows if k == key and p <= position and v is not None]
        for key, position, _ in rows
    ]
    args = df, ["key"], col("position"), col("value"), 7
    assert_rows_equal(
        sequences.running_total(*args),
        [(*row, sum(prefix)) for row, prefix in zip(rows, prefixes)],
    )
    assert_rows_equal(
        sequences.forward_fill(*args),
        [(*row, prefix[-1] if prefix else None) for row, prefix in zip(rows, prefixes)],
    )


def test_runs_continue_at_exact_gap_threshold_and_across_nested_intervals(spark):
    intervals = [
        (1, at(start), at(end))
        for start, end in ((0, 100), (10, 20), (130, 130), (160.001, 170))
    ]
    result_df = sequences.assign_run_numbers(
        create_df(spark, "key int, start timestamp, end timestamp", intervals),
        ["key"],
        "start",
        "end",
        30_000,
    )
    assert_rows_equal(
        result_df, [(*interval, run) for interval, run in zip(intervals, (1, 1, 1, 2))]
    )


def test_salted_join_distributes_duplicates_and_preserves_row_count(spark):
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    no_broadcast_spark.conf.set("spark.sql.adaptive.enabled", "false")
    no_broadcast_spark.conf.set("spark.sql.shuffle.partitions", "16")
    df = no_broadcast_spark.range(0, 1_600_000, 1, 16).select(
        when(col("id") % 100 == 0, col("id") + 1).otherwise(0).alias("key")
    )
    joined_df = skew.salted_join(
        df, df.groupBy("key").agg(F.count("*").alias("size")), ["key"], "size"
    )
    partition_counts = collect_rows(
        joined_df.groupBy("size", spark_partition_id()).count()
    )
    assert sum(count for size, _, count in partition_counts if size == 1) == 16_000
    assert (
        sum(count for size, _, count in partition_counts if size == 1_584_000)
        == 1_584_000
    )
    assert max(count for *_, count in partition_counts) < 1_584_000 / 3


def test_count_duplicates_bounds_partition_size_with_one_shuffle_partition(spark):
    single_partition_spark = spark.newSession()
    single_partition_spark.conf.set("spark.sql.shuffle.partitions", "1")
    df = single_partition_spark.range(0, 1_200_000, 1, 1).select(
        (col("id") % 1_000_000).alias("key")
    )
    partition_counts = collect_rows(
        quality.count_duplicates(df)
        .groupBy(spark_partition_id())
        .agg(F.count("*"), F.sum("copies"))
    )
    _, distinct_counts, total_counts = zip(*partition_counts)
    assert (sum(distinct_counts), sum(total_counts)) == (1_000_000, 1_200_000)
    assert max(distinct_counts) <= 500_000


def test_count_duplicates_pre_aggregates_hot_key_before_shuffle(spark):
    df = spark.range(0, 1_000_000, 1, 8).select(
        when(col("id") < 100, col("id") % 50).alias("key")
    )
    counts_df = quality.count_duplicates(df)
    assert dict(counts_df.collect()) == {None: 999_900, **dict.fromkeys(range(50), 2)}
    assert count_shuffled_rows(counts_df) < 200


def test_join_top_products_avoids_skew_from_hot_user_or_product(spark):
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    no_broadcast_spark.conf.set("spark.sql.adaptive.enabled", "false")
    no_broadcast_spark.conf.set("spark.sql.shuffle.partitions", "16")
    users_df = no_broadcast_spark.range(30_001).toDF("user_id")
    products_df = no_broadcast_spark.range(1, 40_000).toDF("rank")
    candidates_df = join_top_products(
        users_df, when(col("user_id") == 0, 30_000).otherwise(1), products_df, ["rank"]
    )
    partition_counts = [
        count
        for _, count in collect_rows(
            candidates_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_counts) == 60_000 and max(partition_counts) < 2 * 60_000 / 16


@pytest.mark.parametrize("n", [3, 1200])
def test_top_n_per_group(spark, n):
    df = spark.range(3000).withColumn("group", col("id") % 2)
    expected = [
        (2998 + group - 2 * position, group, position + 1)
        for group in (0, 1)
        for position in range(n)
    ]
    assert_rows_equal(ranking.top_n(df, ["group"], [desc("id")], n), expected)


def test_rank_by_count_assigns_consecutive_ranks_per_group_by_descending_count(spark):
    df = spark.range(2000).withColumns(
        {"group": col("id") % 2, "clicks": col("id") % 7}
    )
    ranked = sorted(
        collect_rows(
            ranking.rank_by_count(df, ["group"], "clicks", "id", "rank").select(
                "group", "rank", "clicks"
            )
        )
    )
    assert [row[:2] for row in ranked] == [
        (group, rank) for group in (0, 1) for rank in range(1, 1001)
    ]
    assert ranked == sorted(ranked, key=lambda row: (row[0], -row[2]))

"""Partition sizing and key salting to keep task sizes bounded under data skew."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from shoptrail.workspace import cached

ROWS_PER_SHARD = 100_000
MAX_SHARDS = 4096
MAX_HOT_KEYS = 10_000
ROWS_PER_TASK = 500_000
MIN_ROWS_PER_TASK = 20_000
MAX_TASKS = 100_000
ROWS_PER_PROBE = 1000


def compute_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count for at most `ROWS_PER_TASK` rows each, a multiple of the cores unless the input is small."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(
            ceil(n_rows / ROWS_PER_TASK / cores) * cores,
            n_rows // MIN_ROWS_PER_TASK,
            MAX_TASKS,
        ),
    )


def count_duplicate_rows(
    df: DataFrame, partition_cols: Sequence[str], name: str
) -> DataFrame:
    """Return each distinct row with its exact count in column ``name``, partitioned by ``partition_cols``.

    A plain aggregation first holds the distinct rows of a whole input split in memory, which gains nothing
    when duplicates are rare. Instead, rows are shuffled directly into small partitions, and only hot keys are
    pre-aggregated. A sample determines the partition count and the hot keys; it does not affect the counts.
    """
    key_hash = xxhash64(*partition_cols)
    sample_counts = (
        df.sample(1 / ROWS_PER_PROBE, seed=0).groupBy(key_hash.alias("key")).count()
    )
    size = col("count") * ROWS_PER_PROBE
    with cached(sample_counts):
        [n_rows] = sample_counts.agg(zeroifnull(F.sum(size))).first()
        hot_keys = (
            sample_counts.filter(size > ROWS_PER_SHARD)
            .orderBy(size.desc())
            .limit(MAX_HOT_KEYS)
            .collect()
        )
    is_hot = key_hash.isin([row.key for row in hot_keys])
    hot_counts = df.filter(is_hot).groupBy(df.columns).agg(count("*").alias(name))
    partial_counts = hot_counts.union(df.filter(~is_hot).withColumn(name, lit(1)))
    partial_counts = partial_counts.repartition(
        compute_num_partitions(df.sparkSession, n_rows), *partition_cols
    )
    return partial_counts.groupBy(df.columns).agg(F.sum(name).alias(name))


def salted_join(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    size: str,
    max_size: int | None = None,
) -> DataFrame:
    """Inner join ``df`` with a ``summary`` that has one row per key and the key's row count in column ``size``.

    Adaptive query execution cannot split such a join, because the summary is already partitioned by the key.
    Instead, each hot key is salted across shards and its summary row is replicated to each shard. Only the
    `MAX_HOT_KEYS` largest keys are broadcast; the rest hold too small a share to matter and join unsalted.

    The salt is derived from the partition id, so even identical rows are spread out and a retried task
    assigns the same salt. Pass a known upper bound on ``size`` as ``max_size`` to skip salting when there
    are no hot keys.
    """
    if max_size is not None and max_size <= ROWS_PER_SHARD:
        return df.join(summary, list(keys))
    hot_keys = _find_hot_keys(summary, keys, size)
    n_shards = coalesce("_shards", lit(1))
    salted = df.join(hot_keys, list(keys), "left").withColumn(
        "_shard", pmod(spark_partition_id(), n_shards)
    )
    replicated = summary.join(hot_keys, list(keys), "left").withColumn(
        "_shard", explode(sequence(lit(0), n_shards - 1))
    )
    return (
        salted.drop("_shards")
        .join(replicated.drop("_shards"), [*keys, "_shard"])
        .drop("_shard")
    )


def with_shards(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], size: str, max_size: int
) -> DataFrame:
    """Add ``shards``, the shard count `salted_join` would use for each row's key, for callers that do their own salting."""
    if max_size <= ROWS_PER_SHARD:
        return df.withColumn("shards", lit(1))
    joined = df.join(_find_hot_keys(summary, keys, size), list(keys), "left")
    return joined.withColumn("shards", coalesce("_shards", lit(1))).drop("_shards")


def _find_hot_keys(summary: DataFrame, keys: Sequence[str], size: str) -> DataFrame:
    n_shards = least(F.ceil(col(size) / ROWS_PER_SHARD), lit(MAX_SHARDS)).cast("int")
    hot_keys = (
        summary.filter(col(size) > ROWS_PER_SHARD)
        .orderBy(desc(size), *keys)
        .limit(MAX_HOT_KEYS)
    )
    return broadcast(hot_keys.select(*keys, n_shards.alias("_shards")))

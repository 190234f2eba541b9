"""Top-N selection and ranking, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, row_number, xxhash64

NUM_SHARDS = 256


def top_n(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per group sorted by ``order_by``, with a 1-based ``ranking``.

    No single task processes a whole group. Spark keeps only each task's top ``n`` rows before the shuffle.
    If ``n`` exceeds the threshold for that optimization, groups are first sharded and filtered per shard.
    """

    def rank_and_limit(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        ranking = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("ranking", ranking).filter(col("ranking") <= n)

    if not group_cols:
        df = df.orderBy(*order_by).limit(n)
    elif n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df, *group_cols, pmod(xxhash64(*df.columns), lit(NUM_SHARDS))
        )
    return rank_and_limit(df, *group_cols)


def rank_by_count(
    df: DataFrame,
    group_cols: Sequence[str],
    count_col: str,
    id_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, each row's 1-based rank within its group by descending ``count_col``.

    Rows are numbered within buckets of equal count, so the per-group window only sums bucket sizes. Ties
    are broken deterministically using a hash of ``id_col``.
    """
    bucket_keys = [*group_cols, count_col, "_shard"]
    sharded = df.withColumn("_shard", pmod(xxhash64(id_col), lit(NUM_SHARDS)))
    cumulative_size = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy(desc(count_col), "_shard")
    )
    offsets = (
        sharded.groupBy(bucket_keys)
        .agg(count("*").alias("_size"))
        .withColumn("_offset", cumulative_size - col("_size"))
    )
    ranked = sharded.withColumn(
        "_place", row_number().over(Window.partitionBy(bucket_keys).orderBy(id_col))
    )
    return ranked.join(offsets, bucket_keys).select(
        *df.columns, (col("_offset") + col("_place")).alias(output_col)
    )

"""Data erasure for closed accounts, meaning those no longer present in the user table."""

import uuid
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
)

from shoptrail.files import StorageDirectory
from shoptrail.functions.times import parse_compact_date, parse_date, utc_date
from shoptrail.sources.ad_log import extract_user_id
from shoptrail.sources.schemas import ACTIONS, AD_LOG, USER_CLICKS
from shoptrail.sources.shop import Shop
from shoptrail.workspace import Scratch, run_concurrently

ERASABLE_TABLES = (ACTIONS, AD_LOG, USER_CLICKS)
ERASURE_REPORT = "erasure_report"


def erase_closed_accounts(source: Shop, output_dir: str) -> DataFrame:
    """Copy `ERASABLE_TABLES` to ``output_dir``, erase closed accounts, and return a report by table and day.

    Anonymous actions are also erased if they share a session with a closed account. The unfiltered staging copies
    are deleted even if the job fails, so no output file contains an erased row. The output has the same layout as
    the source, which is not modified. ``output_dir`` must not already contain these tables.
    """
    spark = source.spark
    storage = StorageDirectory(source.spark, output_dir)
    staging_name = f"_unerased-{uuid.uuid4().hex}"
    before = Shop(spark, storage / staging_name)
    after = Shop(spark, storage.path)
    try:
        run_concurrently(
            spark,
            *(
                partial(source.raw(table).write.parquet, before.path(table))
                for table in ERASABLE_TABLES
            ),
        )
        with Scratch(spark, "erasure") as scratch:
            owner_ids = reduce(
                DataFrame.union,
                (
                    before.raw(table).select(_owner_id(table))
                    for table in ERASABLE_TABLES
                ),
            )
            closed = scratch.table(
                owner_ids.dropna()
                .distinct()
                .join(source.users(), expr("owner = user_id"), "anti")
            )
            erasure_tasks = (
                partial(_erase_from_table, table, before, after, closed, scratch)
                for table in ERASABLE_TABLES
            )
            reduce(
                DataFrame.union, run_concurrently(spark, *erasure_tasks)
            ).write.parquet(storage / ERASURE_REPORT)
    finally:
        storage.discard(staging_name)
    return spark.read.parquet(storage / ERASURE_REPORT)


def _erase_from_table(
    table: str, before: Shop, after: Shop, closed: DataFrame, scratch: Scratch
) -> DataFrame:
    """Write the retained rows and return daily erased and retained counts, the latter read back from the output."""
    df = before.raw(table)
    flagged_df = df.join(
        closed.toDF("closed_account"), _owner_id(table) == col("closed_account"), "left"
    )
    should_erase = col("closed_account").isNotNull()
    if table == ACTIONS:
        sessions = flagged_df.filter(should_erase & (col("session_id") != "")).select(
            col("session_id").alias("closed_session")
        )
        flagged_df = flagged_df.join(
            scratch.table(sessions.distinct()),
            expr("session_id = closed_session"),
            "left",
        )
        should_erase |= isnull("user_id") & isnotnull("closed_session")
    flagged_df.filter(~should_erase).select(df.columns).write.parquet(after.path(table))
    erased_df = flagged_df.filter(should_erase).select(
        _partition_date(table), lit(True).alias("erased"), "closed_account"
    )
    retained_df = after.raw(table).select(_partition_date(table), lit(False), lit(None))
    grouped_by_day = erased_df.union(retained_df).groupBy(
        lit(table).alias("table_name"), "filed_day"
    )
    return grouped_by_day.agg(
        count_if("erased").alias("rows_erased"),
        count_if(~col("erased")).alias("rows_kept"),
        count_distinct("closed_account").alias("closed_accounts"),
    )


def _owner_id(table: str) -> Column:
    return (extract_user_id() if table == AD_LOG else col("user_id")).alias("owner")


def _partition_date(table: str) -> Column:
    raw_date = col("date")
    partition_date = {
        ACTIONS: parse_date(raw_date),
        AD_LOG: utc_date("arrival_time"),
        USER_CLICKS: parse_compact_date(raw_date),
    }[table]
    return coalesce(partition_date.cast("string"), lit("unknown")).alias("filed_day")

"""Filter crawler traffic out of the action log so that it does not distort the reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    unix_seconds,
    when,
)

from shoptrail.functions.times import DAY, HOUR, MINUTE
from shoptrail.jobs.reports import REJECTED_ACTIONS
from shoptrail.sources import schemas
from shoptrail.sources.actions import (
    normalize_actions,
    get_rejected_actions,
    filter_valid_rows,
)
from shoptrail.workspace import Scratch, run_concurrently

MAX_ACTIONS_PER_MINUTE = 60
MAX_VISIT_SECONDS = DAY
CLEAN_LOG = f"{schemas.ACTIONS}.parquet"
QUARANTINE_TABLE = "action_quarantine"
VERDICTS_TABLE = "session_verdicts"


def filter_crawlers(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Split raw actions into clean, quarantined and rejected tables, and return each session's classification.

    ``output_dir`` must not already contain these tables. The clean log preserves the raw columns and values.
    """
    spark = raw_df.sparkSession
    with Scratch(spark, "crawlers") as scratch:
        classify_sessions(
            scratch.table(compute_session_rates(normalize_actions(raw_df)))
        ).write.parquet(f"{output_dir}/{VERDICTS_TABLE}")
        verdicts = spark.read.parquet(f"{output_dir}/{VERDICTS_TABLE}")
        crawler_sessions = scratch.table(
            verdicts.filter("verdict != 'kept'").select("session_id", "verdict")
        )
        valid_df = filter_valid_rows(raw_df)
        clean_df = valid_df.join(crawler_sessions, "session_id", "left_anti")
        quarantined_df = valid_df.join(crawler_sessions, "session_id")
        run_concurrently(
            spark,
            lambda: clean_df.select(raw_df.columns).write.parquet(
                f"{output_dir}/{CLEAN_LOG}"
            ),
            lambda: quarantined_df.select(*raw_df.columns, "verdict").write.parquet(
                f"{output_dir}/{QUARANTINE_TABLE}"
            ),
            lambda: get_rejected_actions(raw_df).write.parquet(
                f"{output_dir}/{REJECTED_ACTIONS}"
            ),
        )
    return verdicts


def compute_session_rates(actions: DataFrame) -> DataFrame:
    """Compute each session's user, duration, depth and ``peak_actions`` (maximum count in any 60-second window).

    Actions are pre-aggregated per second, and the sliding window is partitioned by session and hour, with the end
    of each hour replicated into the next. This limits each window partition's sort to about 3,660 rows.
    """
    second = col("second")
    counts_per_second = actions.groupBy(
        "session_id", unix_seconds("action_time").alias("second")
    ).agg(F.min("user_id").alias("user_id"), count("*").alias("actions"))
    event_hour = floor(second / HOUR)
    replicated_df = counts_per_second.withColumn(
        "hour", explode(sequence(event_hour, floor((second + MINUTE - 1) / HOUR)))
    )
    minute_window = (
        Window.partitionBy("session_id", "hour")
        .orderBy(second)
        .rangeBetween(1 - MINUTE, 0)
    )
    return (
        replicated_df.withColumn("recent", F.sum("actions").over(minute_window))
        .filter(col("hour") == event_hour)
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            (F.max(second) - F.min(second)).alias("visit_length"),
            F.sum("actions").alias("step_length"),
            F.max("recent").alias("peak_actions"),
        )
    )


def classify_sessions(session_rates: DataFrame) -> DataFrame:
    """Add a ``verdict`` column: too_fast, too_long, same_account (shares a user with such a session) or kept."""
    too_fast = col("peak_actions") > MAX_ACTIONS_PER_MINUTE
    too_long = col("visit_length") > MAX_VISIT_SECONDS
    crawler_accounts = (
        session_rates.filter(too_fast | too_long)
        .select("user_id", lit(True).alias("crawls"))
        .distinct()
    )
    verdict = (
        when(too_fast, "too_fast")
        .when(too_long, "too_long")
        .when(col("crawls"), "same_account")
    )
    return session_rates.join(crawler_accounts, "user_id", "left").select(
        *session_rates.columns, verdict.otherwise("kept").alias("verdict")
    )

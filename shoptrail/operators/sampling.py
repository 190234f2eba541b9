"""Stratified session sampling, allocated equally across days and in proportion to traffic across hours."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, least, lit, size, xxhash64

from shoptrail.functions.numbers import integer_divide
from shoptrail.functions.times import utc_date, utc_hour
from shoptrail.operators.ranking import top_n
from shoptrail.operators.sessions import describe_sessions
from shoptrail.sources.actions import serialize_id_lists
from shoptrail.workspace import materialize

SAMPLE_SIZE = 1000
SEED = 0
START_HOUR_KEY = ["start_date", "start_hour"]


def count_sessions_per_hour(sessions: DataFrame) -> DataFrame:
    """Count sessions by start hour and add each day's total."""
    hourly_counts = (
        _with_start_hour(sessions)
        .groupBy(START_HOUR_KEY)
        .agg(count("*").alias("hour_sessions"))
    )
    return hourly_counts.withColumn(
        "day_sessions", F.sum("hour_sessions").over(Window.partitionBy("start_date"))
    )


def allocate_hourly_quotas(sessions: DataFrame, budget: int = SAMPLE_SIZE) -> DataFrame:
    """Split ``budget`` equally across days, then across each day's hours in proportion to session count.

    Both steps round down, so the quotas may sum to less than the budget. The unpartitioned window
    processes at most 24 rows per day.
    """
    day_count = size(collect_set("start_date").over(Window.partitionBy()))
    hour_budget = integer_divide(
        col("day_budget") * col("hour_sessions"), col("day_sessions")
    )
    return (
        count_sessions_per_hour(sessions)
        .withColumn("day_budget", integer_divide(lit(budget), day_count))
        .withColumn("quota", least(hour_budget, "hour_sessions"))
    )


def sample_sessions_by_hour(
    sessions: DataFrame, budget: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample each hour's exact quota uniformly without replacement, numbering the sessions in ``draw_no``.

    Sessions are ordered by a seeded hash of their id, so the sample is independent of input partitioning and
    deterministic across task retries. Each task emits no more sessions per hour than the largest quota.
    """
    quotas = materialize(
        allocate_hourly_quotas(sessions, budget).select(*START_HOUR_KEY, "quota"),
        "quotas",
    )
    max_quota = quotas.agg(F.max("quota")).first()[0] or 1
    hash_order = [xxhash64(lit(seed), "session_id"), "session_id"]
    candidates = top_n(
        _with_start_hour(sessions), START_HOUR_KEY, hash_order, max_quota
    )
    sampled_sessions = candidates.join(quotas, START_HOUR_KEY).filter(
        col("ranking") <= col("quota")
    )
    return materialize(
        sampled_sessions.select(
            *START_HOUR_KEY, col("ranking").alias("draw_no"), "session_id"
        ),
        "sample",
    )


def drawn_actions(actions: DataFrame, sampled_sessions: DataFrame) -> DataFrame:
    """Return the sampled sessions' actions. The sample is materialized, so Spark knows it is small enough to broadcast."""
    return actions.join(
        sampled_sessions.select("session_id"), "session_id", "left_semi"
    ).select(actions.columns)


def describe_sample(
    sampled_sessions: DataFrame, sampled_actions: DataFrame
) -> DataFrame:
    """Add the start time, search keywords and clicked categories to each sampled session."""
    enriched = sampled_sessions.join(describe_sessions(sampled_actions), "session_id")
    return enriched.select(
        *sampled_sessions.columns, "start_time", "search_keywords", "click_category_ids"
    )


def to_session_details(actions: DataFrame) -> DataFrame:
    """Convert actions to the schema of the session detail table."""
    return serialize_id_lists(actions).drop("filed_date", "city_id")


def _with_start_hour(sessions: DataFrame) -> DataFrame:
    start_date = utc_date("start_time").alias("start_date")
    start_hour = utc_hour("start_time").alias("start_hour")
    return sessions.select("session_id", start_date, start_hour)

"""Session-level aggregation and reports on session duration and depth."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    inline,
    lit,
    percentile_approx,
    struct,
    unix_seconds,
    when,
)

from shoptrail.functions.buckets import SESSION_BUCKETS, Bucket
from shoptrail.functions.numbers import rounded_ratio
from shoptrail.functions.text import group_concat_distinct
from shoptrail.functions.times import DAY, MINUTE, time_bucket_start, utc_date
from shoptrail.operators.sequences import running_total

USER_ATTRIBUTES = ("age", "professional", "city", "sex")
MEASURES = ("visit_length", "step_length")


def summarize_sessions(actions: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return each session's user, start, end, depth in actions and duration in seconds, plus ``extra_aggs``.

    Actions are grouped by session id, with no inactivity timeout. A session with several users gets the lowest id.
    """
    return (
        actions.groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("action_time").alias("start_time"),
            F.max("action_time").alias("end_time"),
            count("*").alias("step_length"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
        .withColumn("visit_length", visit_length())
    )


def visit_length() -> Column:
    return unix_seconds("end_time") - unix_seconds("start_time")


def describe_sessions(actions: DataFrame) -> DataFrame:
    """Return session summaries with each session's distinct keywords and clicked categories.

    These lists are the only part of a summary that grows with the session, so reports that do not output
    them use `summarize_sessions`.
    """
    return summarize_sessions(
        actions,
        search_keywords=group_concat_distinct("search_keyword"),
        click_category_ids=group_concat_distinct("click_category_id"),
    ).select(
        "session_id",
        "user_id",
        "start_time",
        *MEASURES,
        "search_keywords",
        "click_category_ids",
    )


def with_users(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Add the user's age, profession, home city and sex. The inner join drops guests and unknown users."""
    return sessions.join(users.select("user_id", *USER_ATTRIBUTES), "user_id")


def count_buckets(
    sessions: DataFrame,
    group_cols: Sequence[str] = (),
    buckets: Sequence[Bucket] = SESSION_BUCKETS,
) -> DataFrame:
    """Return ``session_count`` and one count column per bucket for each group."""
    counts = (count_if(bucket.holds()).alias(bucket.name) for bucket in buckets)
    return sessions.groupBy(*group_cols).agg(count("*").alias("session_count"), *counts)


def compute_distribution(
    sessions: DataFrame,
    group_cols: Sequence[str] = (),
    buckets: Sequence[Bucket] = SESSION_BUCKETS,
) -> DataFrame:
    """Return each group's session count and the fraction of its sessions in each bucket."""
    total = col("session_count")
    ratios = (
        rounded_ratio(col(bucket.name), total).alias(f"{bucket.name}_ratio")
        for bucket in buckets
    )
    return count_buckets(sessions, group_cols, buckets).select(
        *group_cols, total, *ratios
    )


def compute_histogram(
    sessions: DataFrame,
    group_cols: Sequence[str] = (),
    buckets: Sequence[Bucket] = SESSION_BUCKETS,
) -> DataFrame:
    """Return one row per group and bucket, including empty buckets, with the group total in ``all_sessions``."""
    bucket_structs = [
        struct(
            lit(bucket.measure).alias("measure"),
            lit(bucket.label).alias("bucket"),
            col(bucket.name).alias("session_count"),
        )
        for bucket in buckets
    ]
    bucket_counts = count_buckets(sessions, group_cols, buckets).withColumnRenamed(
        "session_count", "all_sessions"
    )
    return bucket_counts.select(
        *group_cols, inline(array(bucket_structs)), "all_sessions"
    )


def compute_daily_histograms(sessions: DataFrame) -> DataFrame:
    """Compute session duration and depth histograms by start date."""
    dated_sessions = sessions.withColumn("start_date", utc_date("start_time"))
    return compute_histogram(dated_sessions, ["start_date"]).withColumnRenamed(
        "all_sessions", "day_sessions"
    )


def compute_daily_quantiles(
    sessions: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Compute daily duration and depth quantiles with a relative rank error of at most ``1 / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    daily_quantiles = sessions.groupBy(utc_date("start_time").alias("start_date")).agg(
        count("*").alias("session_count"),
        *(
            percentile_approx(measure, fractions, accuracy).alias(measure)
            for measure in MEASURES
        ),
    )
    return daily_quantiles.unpivot(
        ["start_date", "session_count"], list(MEASURES), "measure", "quantiles"
    ).select(
        "start_date",
        "measure",
        "session_count",
        *(
            col("quantiles")[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
    )


def count_open_sessions_by_minute(sessions: DataFrame) -> DataFrame:
    """Count started, ended and open sessions for each minute in which a session starts or ends."""
    boundary_events = sessions.unpivot([], ["start_time", "end_time"], "edge", "time")
    per_minute = boundary_events.groupBy(
        time_bucket_start("time", MINUTE).alias("minute_start")
    ).agg(
        count_if(col("edge") == "start_time").alias("started_sessions"),
        count_if(col("edge") == "end_time").alias("ended_sessions"),
    )
    ended = col("ended_sessions")
    open_counts = running_total(
        per_minute,
        [],
        unix_seconds("minute_start"),
        col("started_sessions") - ended,
        DAY,
    )
    return open_counts.select(
        *per_minute.columns, (col("running_total") + ended).alias("open_sessions")
    )


def build_demographic_cube(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate session metrics by age band, sex and profession with all subtotals. ``sessions`` needs a ``paid`` flag.

    Each user belongs to one cell at the finest grain, so distinct user counts are additive and the cube
    expands only the pre-aggregated cells, not the session rows.
    """
    additive_cols = ("session_count", "user_count", "paying_sessions", *MEASURES)
    sum_exprs = [F.sum(name).alias(name) for name in additive_cols]
    per_user = sessions.groupBy("user_id").agg(
        count("*").alias("session_count"),
        lit(1).alias("user_count"),
        count_if("paid").alias("paying_sessions"),
        *(F.sum(measure).alias(measure) for measure in MEASURES),
    )
    age = col("age")
    dimensions = {
        "age_band": when(age < 20, "under_20")
        .when(age <= 50, "20_50")
        .when(age > 50, "over_50"),
        "sex": col("sex"),
        "professional": col("professional"),
    }
    cells = (
        with_users(per_user, users)
        .groupBy(
            *(
                coalesce(dimension, lit("unknown")).alias(name)
                for name, dimension in dimensions.items()
            )
        )
        .agg(*sum_exprs)
    )
    cube = cells.cube(*dimensions).agg(
        grouping_id().cast("int").alias("totalled"), *sum_exprs
    )
    return cube.select(
        "totalled",
        *(coalesce(name, lit("all")).alias(name) for name in dimensions),
        "session_count",
        "user_count",
        "paying_sessions",
        *(
            (col(measure) / col("session_count")).alias(f"mean_{measure}")
            for measure in MEASURES
        ),
    )

"""Category click, order and payment counts, with rankings and daily trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    row_number,
    unix_date,
)

from shoptrail.functions.times import utc_date
from shoptrail.operators.mentions import (
    COUNT_COLUMNS,
    category_mentions,
    count_interactions,
    interaction_sum_aggs,
)
from shoptrail.operators.ranking import top_n

TOP_CATEGORIES = 10
TOP_SESSIONS = 10


def session_category_counts(actions: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Count clicks, orders and payments per session and category.

    Cohorts are joined to these aggregates rather than to raw actions, so even a very long session contributes
    only one row per category to the join.
    """
    return count_interactions(
        category_mentions(actions), "session_id", "category_id", *extra_group_cols
    )


def cohort_category_counts(actions: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return `session_category_counts` for the sessions in ``cohort``."""
    return session_category_counts(actions).join(cohort, "session_id", "left_semi")


def category_totals(session_counts: DataFrame) -> DataFrame:
    """Return click, order, payment and session totals for each active category."""
    return session_counts.groupBy("category_id").agg(
        *interaction_sum_aggs(), count("*").alias("session_count")
    )


def top_categories(session_counts: DataFrame, n: int = TOP_CATEGORIES) -> DataFrame:
    """Return the top ``n`` categories by clicks, then orders, then payments, breaking ties by lowest category ID."""
    return top_n(category_totals(session_counts), [], _category_sort_order(), n).select(
        "ranking", "category_id", *COUNT_COLUMNS
    )


def clicks_on_top_categories(
    session_counts: DataFrame, top_categories_df: DataFrame
) -> DataFrame:
    """Return per-session click counts for the categories in ``top_categories_df``, a small `top_categories` result."""
    clicks = session_counts.filter(col("click_count") > 0).select(
        "category_id", "session_id", "click_count"
    )
    return clicks.join(
        broadcast(top_categories_df.select("category_id")), "category_id", "left_semi"
    )


def top_sessions(category_clicks: DataFrame, n: int = TOP_SESSIONS) -> DataFrame:
    """Return the top ``n`` sessions by clicks for each category, breaking ties by lowest session ID."""
    ranked = top_n(
        category_clicks, ["category_id"], [desc("click_count"), "session_id"], n
    )
    return ranked.select("category_id", "ranking", "session_id", "click_count")


def task_category_counts(actions: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Count interactions per task, cohort session, category and ``filed_date`` within the task's date range."""
    cohort_sessions = cohorts.select(
        "task_id", "session_id", "task.start_date", "task.end_date"
    )
    counts = session_category_counts(actions, "filed_date").join(
        cohort_sessions, "session_id"
    )
    period_counts = counts.filter(
        col("filed_date").between(col("start_date"), col("end_date"))
    )
    return period_counts.select("task_id", "session_id", "category_id", *COUNT_COLUMNS)


def top_categories_per_task(
    task_counts: DataFrame, n: int = TOP_CATEGORIES
) -> DataFrame:
    """Return the top ``n`` categories for each task's cohort."""
    totals = task_counts.groupBy("task_id", "category_id").agg(*interaction_sum_aggs())
    return top_n(totals, ["task_id"], _category_sort_order(), n).select(
        "task_id", "ranking", "category_id", *COUNT_COLUMNS
    )


def top_sessions_per_task(
    task_counts: DataFrame, top_categories_df: DataFrame, n: int = TOP_SESSIONS
) -> DataFrame:
    """Return the top ``n`` cohort sessions by clicks for each task and category in ``top_categories_df``."""
    keys = ["task_id", "category_id"]
    matched = task_counts.filter(col("click_count") > 0).join(
        top_categories_df.select(keys), keys, "left_semi"
    )
    clicks = matched.groupBy(*keys, "session_id").agg(
        F.sum("click_count").alias("click_count")
    )
    ranked = top_n(clicks, keys, [desc("click_count"), "session_id"], n)
    return ranked.select(*keys, "ranking", "session_id", "click_count")


def daily_category_counts(actions: DataFrame) -> DataFrame:
    """Count clicks, orders and payments per category and UTC event date."""
    return count_interactions(
        category_mentions(actions),
        utc_date("action_time").alias("action_date"),
        "category_id",
    )


def compute_rank_changes(daily_counts: DataFrame, n: int = TOP_CATEGORIES) -> DataFrame:
    """Return each day's top ``n`` categories with their previous-day rank and rolling seven-day click count."""
    category_window = Window.partitionBy("category_id").orderBy(
        unix_date("action_date")
    )
    ranking = row_number().over(
        Window.partitionBy("action_date").orderBy(_category_sort_order())
    )
    return (
        daily_counts.select(
            "action_date", ranking.alias("ranking"), "category_id", *COUNT_COLUMNS
        )
        .withColumn(
            "previous_ranking",
            F.min("ranking").over(category_window.rangeBetween(-1, -1)),
        )
        .withColumn(
            "week_clicks",
            F.sum("click_count").over(category_window.rangeBetween(-6, 0)),
        )
        .filter(col("ranking") <= n)
    )


def _category_sort_order() -> list[Column]:
    return [*(desc(name) for name in COUNT_COLUMNS), asc("category_id")]

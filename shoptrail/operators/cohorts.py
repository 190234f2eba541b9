"""Cohort selection: sessions that match a task's user and action filters."""

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    explode,
    month,
    sequence,
    year,
)

from shoptrail.functions.conditions import equals, in_list, in_range, overlaps
from shoptrail.operators.mentions import (
    explode_categories_outer,
    interaction_count_aggs,
)
from shoptrail.operators.sessions import summarize_sessions, visit_length, with_users
from shoptrail.operators.skew import salted_join
from shoptrail.sources.actions import DateRange
from shoptrail.sources.tasks import Task
from shoptrail.workspace import materialize


def matches_user_filters(task: Column) -> Column:
    """Build a predicate from the task's age, profession, home city and sex filters."""
    return (
        in_range(col("age"), task["start_age"], task["end_age"])
        & in_list(col("professional"), task["professionals"])
        & in_list(col("city"), task["cities"])
        & equals(col("sex"), task["sex"])
    )


def select_cohort(actions: DataFrame, users: DataFrame, task: Task) -> DataFrame:
    """Return session summaries for the task's cohort. ``actions`` must already be filtered to the task's date range."""
    return (
        _add_cohort_flag(
            summarize_sessions(actions, **_action_filter_aggregates(task)), users, task
        )
        .filter("in_cohort")
        .drop("in_cohort")
    )


def preaggregate_sessions(actions: DataFrame, task: Task) -> DataFrame:
    """Aggregate actions by session and nullable category, in one pass shared by `mark_cohort` and category reports."""
    return (
        explode_categories_outer(actions)
        .groupBy("session_id", "category_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("action_time").alias("start_time"),
            F.max("action_time").alias("end_time"),
            *interaction_count_aggs(),
            *(
                expr.alias(name)
                for name, expr in _action_filter_aggregates(task).items()
            ),
        )
    )


def mark_cohort(preaggregated: DataFrame, users: DataFrame, task: Task) -> DataFrame:
    """Summarize known users' sessions from `preaggregate_sessions`, setting ``in_cohort`` if all filters match."""
    sessions = preaggregated.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("click_count").alias("step_length"),
        *(bool_or(name).alias(name) for name in _action_filter_aggregates(task)),
    )
    return _add_cohort_flag(
        sessions.withColumn("visit_length", visit_length()), users, task
    )


def get_session_actions(actions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return all actions of the summarized ``sessions``, with the session's user as ``session_user_id``."""
    session_users = sessions.select(
        "session_id", col("user_id").alias("session_user_id"), "step_length"
    )
    return salted_join(actions, session_users, ["session_id"], "step_length").drop(
        "step_length"
    )


def get_runnable_tasks(requested_tasks: DataFrame) -> tuple[DataFrame, DateRange]:
    """Return the valid tasks, materialized to avoid reparsing, and the smallest date range covering them all."""
    tasks = materialize(
        requested_tasks.filter(col("problem").isNull()).drop("problem"), "tasks"
    )
    start, end = tasks.agg(F.min("task.start_date"), F.max("task.end_date")).first()
    return tasks, DateRange(start or date.max, end or date.min)


def join_tasks_by_period(df: DataFrame, tasks: DataFrame) -> DataFrame:
    """Join each row to every task whose date range contains its ``filed_date``, using an equi-join on month."""

    def month_index(day: Column) -> Column:
        return year(day) * 12 + month(day)

    filed_date = col("filed_date")
    start = col("task.start_date")
    end = col("task.end_date")
    task_months = tasks.filter(start <= end).withColumn(
        "_month", explode(sequence(month_index(start), month_index(end)))
    )
    return (
        df.withColumn("_month", month_index(filed_date))
        .join(task_months, "_month")
        .filter(filed_date.between(start, end))
        .drop("_month")
    )


def build_task_cohorts(
    actions: DataFrame, users: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Return one row per runnable task and cohort session, using only actions within the task's date range.

    Actions are pre-aggregated once by session and day, so only the aggregates fan out in the join with tasks.
    They retain only the keywords and categories that at least one task filters on.
    """
    masked_actions = _nullify_unrequested_values(
        actions, "search_keyword", tasks, "task.keywords"
    )
    masked_actions = _nullify_unrequested_values(
        masked_actions, "click_category_id", tasks, "task.category_ids"
    )
    session_days = masked_actions.groupBy("session_id", "filed_date").agg(
        F.min("user_id").alias("user_id"),
        F.min("action_time").alias("start_time"),
        F.max("action_time").alias("end_time"),
        count("*").alias("step_length"),
        collect_set("search_keyword").alias("keywords"),
        collect_set("click_category_id").alias("category_ids"),
    )
    sessions = (
        join_tasks_by_period(session_days, tasks)
        .groupBy("task_id", "session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("step_length").alias("step_length"),
            bool_or(overlaps(col("keywords"), col("task.keywords"))).alias("searched"),
            bool_or(overlaps(col("category_ids"), col("task.category_ids"))).alias(
                "clicked"
            ),
        )
        .filter(col("searched") & col("clicked"))
        .drop("searched", "clicked")
        .withColumn("visit_length", visit_length())
    )
    return (
        with_users(sessions, users)
        .join(tasks, "task_id")
        .filter(matches_user_filters(col("task")))
    )


def _action_filter_aggregates(task: Task) -> dict[str, Column]:
    """Express the task's keyword and category filters as boolean aggregates to avoid collecting per-session lists."""
    task_struct, aggregates = task.as_column(), {}
    if task.keywords:
        aggregates["searched"] = bool_or(
            in_list(col("search_keyword"), task_struct["keywords"])
        )
    if task.category_ids:
        aggregates["clicked"] = bool_or(
            in_list(col("click_category_id"), task_struct["category_ids"])
        )
    return aggregates


def _add_cohort_flag(sessions: DataFrame, users: DataFrame, task: Task) -> DataFrame:
    in_cohort = reduce(
        and_,
        map(col, _action_filter_aggregates(task)),
        matches_user_filters(task.as_column()),
    )
    return (
        with_users(sessions, users)
        .withColumn("in_cohort", in_cohort)
        .drop(*_action_filter_aggregates(task))
    )


def _nullify_unrequested_values(
    actions: DataFrame, action_col: str, tasks: DataFrame, filter_col: str
) -> DataFrame:
    requested_values = tasks.select(explode(filter_col).alias("_asked")).distinct()
    return (
        actions.join(requested_values, col(action_col) == col("_asked"), "left")
        .drop(action_col)
        .withColumnRenamed("_asked", action_col)
    )

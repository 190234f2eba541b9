"""Page navigation metrics: transitions, flow conversion, funnels, paths and engagement.

A session's actions are ordered by time, then page id. Each consecutive pair is a transition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    desc,
    get,
    greatest,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from shoptrail.functions.times import HOUR, time_bucket_index, utc_date
from shoptrail.operators.cohorts import join_tasks_by_period
from shoptrail.operators.ranking import top_n
from shoptrail.operators.sequences import with_lead_columns, build_session_steps
from shoptrail.workspace import materialize

TRANSITION_KEY = ["from_page", "to_page"]


def page_moves(actions: DataFrame) -> DataFrame:
    """Return weighted transitions from each action's page to the next. ``to_page`` is null at session end."""
    return to_transitions(build_session_steps(actions, "page_id"))


def to_transitions(page_steps: DataFrame) -> DataFrame:
    return page_steps.withColumnsRenamed({"page_id": "from_page", "next_1": "to_page"})


def count_transitions(transitions: DataFrame, *group_cols: str) -> DataFrame:
    return transitions.groupBy(*group_cols, *TRANSITION_KEY).agg(
        F.sum("weight").alias("weight")
    )


def build_transition_matrix(actions: DataFrame) -> DataFrame:
    """Count the direct transitions between each pair of pages, and the sessions that contain them."""
    per_session = count_transitions(
        page_moves(actions).filter(col("to_page").isNotNull()), "session_id"
    )
    pair_counts = per_session.groupBy(TRANSITION_KEY).agg(
        F.sum("weight").alias("transition_count"), count("*").alias("session_count")
    )
    outgoing_total = F.sum("transition_count").over(Window.partitionBy("from_page"))
    return pair_counts.withColumn(
        "from_share", col("transition_count") / outgoing_total
    )


def format_flow_name(flow: Sequence[int]) -> str:
    return "-".join(str(page) for page in flow)


def create_flow_df(spark: SparkSession, flow: Sequence[int]) -> DataFrame:
    """Create a single-row flow DataFrame for `count_flow_steps`, with the flow's name in the ``flow`` column."""
    pages = lit(list(flow)).cast("array<bigint>")
    return spark.range(0, 1, 1, 1).select(
        lit(format_flow_name(flow)).alias("flow"), pages.alias("page_flow")
    )


def count_flow_steps(transitions: DataFrame, flows: DataFrame, key: str) -> DataFrame:
    """Return each flow step's ``transition_count``, or 0 if it never occurs. Step 0 counts all first-page visits.

    ``flows`` has one ``page_flow`` per ``key``, and ``transitions`` holds the transitions for each ``key``.
    """
    step = col("step")
    steps = flows.select(
        key, "page_flow", posexplode("page_flow").alias("step", "goal")
    ).withColumn("from_page", get("page_flow", greatest(step - 1, lit(0))))
    matched_weight = when((step == 0) | (col("to_page") == col("goal")), col("weight"))
    return (
        steps.join(count_transitions(transitions, key), [key, "from_page"], "left")
        .groupBy(key, "step", "from_page", "goal")
        .agg(zeroifnull(F.sum(matched_weight)).alias("transition_count"))
        .withColumnRenamed("goal", "to_page")
    )


def compute_conversion_rates(step_counts: DataFrame, key: str) -> DataFrame:
    """Divide each step's count by the previous step's count.

    Steps are counted independently, so a rate can exceed 1. See `compute_ordered_funnel` for a session-level funnel.
    """
    return (
        step_counts.withColumn(
            "base_count",
            lag("transition_count").over(Window.partitionBy(key).orderBy("step")),
        )
        .withColumn("convert_rate", try_divide("transition_count", "base_count"))
        .filter(col("step") > 0)
    )


def count_single_flow_steps(transitions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Run `count_flow_steps` for a single flow."""
    flow_transitions = transitions.withColumn("flow", lit(format_flow_name(flow)))
    return count_flow_steps(
        flow_transitions, create_flow_df(transitions.sparkSession, flow), "flow"
    )


def compute_flow_conversion(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Compute the conversion rate of each step in a page flow."""
    return compute_conversion_rates(
        count_single_flow_steps(page_moves(actions), flow), "flow"
    ).drop("flow")


def compute_daily_flow_conversion(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Compute the flow's daily conversion rates. A transition takes the date of its source action."""
    dated_transitions = page_moves(actions).withColumn(
        "action_date", utc_date("action_time")
    )
    daily_counts = materialize(
        count_transitions(dated_transitions, "action_date"), "daily-moves"
    )
    daily_flows = (
        daily_counts.select("action_date")
        .distinct()
        .withColumn("page_flow", lit(list(flow)).cast("array<bigint>"))
    )
    return compute_conversion_rates(
        count_flow_steps(daily_counts, daily_flows, "action_date"), "action_date"
    )


def compute_flow_drop_offs(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Count drop-offs at each flow step by destination page. ``went_to`` is null for session exits."""
    pages = lit(list(flow)).cast("array<bigint>")
    step = col("step")
    expected_steps = posexplode(F.slice(pages, 2, len(flow))).alias(
        "step", "expected_page"
    )
    drop_offs = (
        count_transitions(page_moves(actions))
        .select("*", expected_steps)
        .filter(
            (get(pages, step) == col("from_page"))
            & ~col("to_page").eqNullSafe(col("expected_page"))
        )
    )
    return drop_offs.withColumn(
        "lost_share", col("weight") / F.sum("weight").over(Window.partitionBy(step))
    ).select(
        (step + 1).alias("step"),
        "from_page",
        "expected_page",
        col("to_page").alias("went_to"),
        col("weight").alias("lost_count"),
        "lost_share",
    )


def compute_flow_conversion_per_task(actions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Compute each task's flow conversion from the actions whose ``filed_date`` falls in its period.

    Excluding late-arriving actions changes which rows are adjacent, but adjacent rows with the same
    ``filed_date`` stay adjacent for every task. The log is therefore sorted once, and only the first and
    last row of each such run are re-sorted per task.
    """
    tasks = tasks.filter(size("task.page_flow") >= 2)
    order_by = ["action_time", "from_page", "filed_date"]
    filed_date = col("filed_date")
    is_run_end = col("closes")
    hour_window = Window.partitionBy(
        "session_id", time_bucket_index("action_time", HOUR)
    ).orderBy(order_by)
    visits = (
        actions.withColumnRenamed("page_id", "from_page")
        .groupBy("session_id", *order_by)
        .count()
    )
    flagged = visits.withColumns(
        {
            "opens": ~lag(filed_date).over(hour_window).eqNullSafe(filed_date),
            "closes": ~lead(filed_date).over(hour_window).eqNullSafe(filed_date),
            "neighbour": lead("from_page").over(hour_window),
        }
    )
    row_transitions = array(
        struct(col("from_page").alias("to_page"), (col("count") - 1).alias("weight")),
        struct(
            col("neighbour").alias("to_page"),
            (~is_run_end).cast("long").alias("weight"),
        ),
    )
    within_runs = count_transitions(
        flagged.select("filed_date", "from_page", inline(row_transitions)), "filed_date"
    )
    # Referencing count here makes both branches require the same columns, so Spark can reuse their shuffles.
    boundary_rows = join_tasks_by_period(
        flagged.filter((col("opens") | is_run_end) & (col("count") > 0)), tasks
    ).drop("task")
    between_runs = with_lead_columns(
        boundary_rows,
        ["task_id", "session_id"],
        order_by,
        {"to_page": ("from_page", 1)},
    ).filter(is_run_end)
    transitions = (
        join_tasks_by_period(within_runs, tasks)
        .select("task_id", *TRANSITION_KEY, "weight")
        .union(between_runs.select("task_id", *TRANSITION_KEY, lit(1)))
    )
    return compute_conversion_rates(
        count_flow_steps(
            transitions, tasks.select("task_id", "task.page_flow"), "task_id"
        ),
        "task_id",
    )


def compute_ordered_funnel(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Count the sessions that visit the first k pages of ``flow`` in order, allowing other pages in between.

    Each hour of a session is reduced to a small lookup array from starting stage to ending stage. Composing
    these arrays gives the session's final stage without shuffling all its actions to one partition.
    Visits to the same page in the same second are deduplicated.
    """
    pages = lit(list(flow)).cast("array<bigint>")

    def advance_stage(stage: Column, visit: Column) -> Column:
        return when(get(pages, stage) == visit["page_id"], stage + 1).otherwise(stage)

    stage_lookup = transform(
        lit(list(range(len(flow) + 1))),
        lambda stage: aggregate("visits", stage, advance_stage),
    )
    hourly_lookups = (
        actions.filter(col("page_id").isin(list(flow)))
        .groupBy("session_id", time_bucket_index("action_time", HOUR).alias("hour"))
        .agg(sort_array(collect_set(struct("action_time", "page_id"))).alias("visits"))
        .select(
            "session_id", struct("hour", stage_lookup.alias("outcomes")).alias("piece")
        )
    )
    final_stage = aggregate(
        sort_array(collect_list("piece")),
        lit(0),
        lambda stage, bucket: bucket["outcomes"][stage],
    )
    sessions = hourly_lookups.groupBy("session_id").agg(final_stage.alias("reached"))
    totals = sessions.agg(
        array(
            [count_if(col("reached") > stage_index) for stage_index in range(len(flow))]
        ).alias("counts")
    )
    stage_index = col("place")
    return totals.select(
        "counts", posexplode("counts").alias("place", "session_count")
    ).select(
        (stage_index + 1).alias("stage"),
        get(pages, stage_index).alias("page_id"),
        "session_count",
        try_divide("session_count", get("counts", stage_index - 1)).alias("stage_rate"),
        try_divide("session_count", get("counts", 0)).alias("overall_rate"),
    )


def get_top_paths(
    actions: DataFrame, payments: DataFrame, path_length: int = 4, n: int = 100
) -> DataFrame:
    """Return the top ``n`` paths of ``path_length`` consecutive pages by session count, with paying session counts."""
    page_cols = ["page_id", *(f"next_{step}" for step in range(1, path_length))]
    complete_paths = build_session_steps(actions, "page_id", path_length - 1).filter(
        col(page_cols[-1]).isNotNull()
    )
    per_session = complete_paths.groupBy("session_id", *page_cols).agg(
        F.sum("weight").alias("weight")
    )
    paying_sessions = (
        payments.select("session_id").distinct().withColumn("paid", lit(True))
    )
    paths = (
        per_session.join(paying_sessions, "session_id", "left")
        .groupBy(page_cols)
        .agg(
            count("*").alias("session_count"),
            F.sum("weight").alias("occurrence_count"),
            count("paid").alias("paying_sessions"),
        )
        .select(
            concat_ws(",", *page_cols).alias("page_path"),
            "session_count",
            "occurrence_count",
            "paying_sessions",
        )
    )
    order_by = [desc("session_count"), desc("occurrence_count"), "page_path"]
    return top_n(paths, [], order_by, n).select("ranking", *paths.columns)


def compute_page_engagement(actions: DataFrame) -> DataFrame:
    """Compute views, sessions, entries, exits, bounces and mean dwell time (seconds to the next action) per page."""
    is_first = col("is_first")
    is_last = col("next_time").isNull()
    metrics = {
        "view_count": F.sum("weight"),
        "session_count": lit(1),
        "entry_count": count_if(is_first),
        "exit_count": count_if(is_last),
        "bounce_count": count_if(is_first & is_last),
        "dwell": F.sum(unix_seconds("next_time") - unix_seconds("action_time")),
    }
    return (
        build_session_steps(actions, "page_id")
        .groupBy("page_id", "session_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .groupBy("page_id")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .withColumn(
            "mean_dwell_seconds",
            try_divide("dwell", col("view_count") - col("exit_count")),
        )
        .drop("dwell")
    )

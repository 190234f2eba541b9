"""Session analytics for all users or for a task's cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or

from shoptrail.functions.buckets import SESSION_BUCKETS
from shoptrail.jobs import figures, reports
from shoptrail.jobs.incremental import SessionTable
from shoptrail.operators import cohorts, sampling, sessions
from shoptrail.plans.defaults import MONTHLY_PARAMETERS, MONTHLY_TASK
from shoptrail.sinks.parquet import ParquetStore
from shoptrail.sinks.tables import ReportRun
from shoptrail.sources.actions import is_payment
from shoptrail.sources.shop import Shop
from shoptrail.sources.tasks import Task
from shoptrail.workspace import materialize, resolve_output_path


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its user, start time, duration, depth, keywords and clicked categories."""
    return sessions.describe_sessions(Shop(spark, data_dir).actions())


def sessions_with_users(
    spark: SparkSession, data_dir: str, task: Task = MONTHLY_TASK
) -> DataFrame:
    """Join the period's sessions to known users' attributes, forming the population for cohorts and samples."""
    shop = Shop(spark, data_dir)
    return sessions.with_users(
        sessions.summarize_sessions(shop.actions(task.period)), shop.users()
    )


def session_distribution(
    spark: SparkSession, data_dir: str, task: Task = MONTHLY_TASK
) -> DataFrame:
    """Return the cohort size and the share of its sessions in each duration and depth bucket."""
    return sessions.compute_distribution(_load_cohort(Shop(spark, data_dir), task))


def visit_length_histogram(
    spark: SparkSession, data_dir: str, task: Task = MONTHLY_TASK
) -> DataFrame:
    """Count the cohort's sessions per duration bucket."""
    return _compute_cohort_histogram(Shop(spark, data_dir), task, "visit_length")


def step_length_histogram(
    spark: SparkSession, data_dir: str, task: Task = MONTHLY_TASK
) -> DataFrame:
    """Count the cohort's sessions per depth bucket."""
    return _compute_cohort_histogram(Shop(spark, data_dir), task, "step_length")


def daily_session_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily duration and depth histograms over all sessions."""
    return sessions.compute_daily_histograms(
        sessions.summarize_sessions(Shop(spark, data_dir).actions())
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median, 90th and 99th percentiles of session duration and depth."""
    return sessions.compute_daily_quantiles(
        sessions.summarize_sessions(Shop(spark, data_dir).actions())
    )


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent sessions per minute."""
    return sessions.count_open_sessions_by_minute(
        sessions.summarize_sessions(Shop(spark, data_dir).actions())
    )


def demographic_session_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of session metrics by age band, sex and profession, including all subtotals."""
    shop = Shop(spark, data_dir)
    summaries_df = sessions.summarize_sessions(
        shop.actions(), paid=bool_or(is_payment())
    )
    return sessions.build_demographic_cube(summaries_df, shop.users())


def cohort_actions(
    spark: SparkSession,
    data_dir: str,
    task: Task = MONTHLY_TASK,
    output: str | None = None,
) -> DataFrame:
    """Export the full action records of the cohort's sessions to a new directory and return the main columns."""
    shop = Shop(spark, data_dir)
    export_path = resolve_output_path(spark, output, "cohort-actions")
    cohort_df = materialize(
        _load_cohort(shop, task).select("session_id", "user_id", "step_length"),
        "cohort",
    )
    cohorts.get_session_actions(shop.actions(task.period), cohort_df).write.parquet(
        export_path
    )
    return spark.read.parquet(export_path).select(
        "session_id",
        "session_user_id",
        "user_id",
        "action_time",
        "page_id",
        "click_category_id",
        "click_product_id",
    )


def sessions_per_hour(
    spark: SparkSession, data_dir: str, task: Task = MONTHLY_TASK
) -> DataFrame:
    """Count known users' sessions by start hour and by start day."""
    return sampling.count_sessions_per_hour(sessions_with_users(spark, data_dir, task))


def sample_quotas(
    spark: SparkSession, data_dir: str, task: Task = MONTHLY_TASK
) -> DataFrame:
    """Allocate the total sample size across days and hours."""
    return sampling.allocate_hourly_quotas(sessions_with_users(spark, data_dir, task))


def sample_sessions(
    spark: SparkSession, data_dir: str, task: Task = MONTHLY_TASK
) -> DataFrame:
    """Return a reproducible random sample of sessions for manual review, stratified by day and hour."""
    sample_df = sampling.sample_sessions_by_hour(
        _materialize_population(spark, data_dir, task)
    )
    return sampling.describe_sample(
        sample_df,
        sampling.drawn_actions(Shop(spark, data_dir).actions(task.period), sample_df),
    )


def sampled_session_details(
    spark: SparkSession,
    data_dir: str,
    task: Task = MONTHLY_TASK,
    output: str | None = None,
) -> DataFrame:
    """Append every action of the sampled sessions to the session detail table, and return this run's rows."""
    sample_df = sampling.sample_sessions_by_hour(
        _materialize_population(spark, data_dir, task)
    )
    sampled_actions_df = sampling.drawn_actions(
        Shop(spark, data_dir).actions(task.period), sample_df
    )
    run = ReportRun(ParquetStore.for_reports(spark, output))
    run.append(reports.SESSION_DETAIL, sampling.to_session_details(sampled_actions_df))
    return run.read(reports.SESSION_DETAIL).drop("run_id")


def session_report_job(
    spark: SparkSession,
    data_dir: str,
    parameters: str = MONTHLY_PARAMETERS,
    output: str | None = None,
) -> DataFrame:
    """Run the session job and return its output as one row per report, item and metric."""
    store = ParquetStore.for_reports(spark, output)
    return figures.extract_session_metrics(
        reports.run_session_report(Shop(spark, data_dir), store, parameters)
    )


def incremental_session_merge(
    spark: SparkSession, data_dir: str, loads: int = 3, output: str | None = None
) -> DataFrame:
    """Build and return the session table from incremental loads of whole date partitions."""
    shop = Shop(spark, data_dir)
    days = shop.filing_days()
    table = SessionTable(ParquetStore.at(spark, output, "session-table"))
    table.catch_up(
        shop,
        (
            [days[(len(days) * load - 1) // loads] for load in range(1, loads + 1)]
            if days
            else []
        ),
    )
    return table.sessions()


def _load_cohort(shop: Shop, task: Task) -> DataFrame:
    return cohorts.select_cohort(shop.actions(task.period), shop.users(), task)


def _compute_cohort_histogram(shop: Shop, task: Task, measure: str) -> DataFrame:
    buckets = [bucket for bucket in SESSION_BUCKETS if bucket.measure == measure]
    return sessions.compute_histogram(_load_cohort(shop, task), buckets=buckets).drop(
        "measure"
    )


def _materialize_population(
    spark: SparkSession, data_dir: str, task: Task
) -> DataFrame:
    return materialize(
        sessions_with_users(spark, data_dir, task).select("session_id", "start_time"),
        "sessions",
    )

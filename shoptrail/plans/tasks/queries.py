"""Cohorts and reports for all rows of the task table, computed from shared scans of the action log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoptrail.jobs import reports
from shoptrail.operators import categories, cohorts, pages, regions
from shoptrail.operators.mentions import CATEGORY_COLUMNS
from shoptrail.operators.sessions import USER_ATTRIBUTES
from shoptrail.sinks.parquet import ParquetStore
from shoptrail.sources.shop import Shop


def filter_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions in each runnable task's cohort, with user attributes."""
    shop = Shop(spark, data_dir)
    tasks, period = cohorts.get_runnable_tasks(shop.tasks())
    cohorts_df = cohorts.build_task_cohorts(shop.actions(period), shop.users(), tasks)
    return cohorts_df.select("task_id", "session_id", "user_id", *USER_ATTRIBUTES)


def task_session_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append every runnable task's session distribution, record the rejected tasks, and return both."""
    run = reports.run_requested_session_reports(
        Shop(spark, data_dir), ParquetStore.for_reports(spark, output)
    )
    completed_df = (
        run.read(reports.SESSION_STAT).drop("run_id").withColumn("status", lit("done"))
    )
    rejected_df = run.read(reports.REJECTED_TASKS).select(
        "task_id", lit("rejected").alias("status")
    )
    return rejected_df.unionByName(completed_df, allowMissingColumns=True)


def task_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories for each runnable task's cohort."""
    shop = Shop(spark, data_dir)
    tasks, period = cohorts.get_runnable_tasks(shop.tasks())
    cohorts_df = cohorts.build_task_cohorts(shop.actions(period), shop.users(), tasks)
    counts_df = categories.task_category_counts(
        shop.actions(period, having=CATEGORY_COLUMNS), cohorts_df
    )
    return categories.top_categories_per_task(counts_df)


def task_top_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append, for every runnable task, the ten sessions that clicked each of its ten best categories most."""
    run = reports.run_requested_rankings(
        Shop(spark, data_dir), ParquetStore.for_reports(spark, output)
    )
    top_categories_df = run.read(reports.TOP_CATEGORIES).select(
        "task_id", "category_id", col("ranking").alias("category_ranking")
    )
    return top_categories_df.join(
        run.read(reports.TOP_SESSIONS).drop("run_id"), ["task_id", "category_id"]
    )


def task_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page flow conversion rates for each runnable task over its own date range."""
    shop = Shop(spark, data_dir)
    tasks, period = cohorts.get_runnable_tasks(shop.tasks())
    return pages.compute_flow_conversion_per_task(shop.actions(period), tasks).drop(
        "base_count"
    )


def task_area_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by clicks per area within each runnable task's date range."""
    shop = Shop(spark, data_dir)
    tasks, period = cohorts.get_runnable_tasks(shop.tasks())
    return regions.get_top_products_per_task(
        shop.product_clicks(period), shop.cities(), shop.products(), tasks
    )

"""Queries on clicks, orders and payments by category."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.times import is_in_dates, utc_date
from shoptrail.jobs.incremental import DailyCategoryTable
from shoptrail.operators import baskets, categories, cohorts, purchases, sketches
from shoptrail.operators.mentions import CATEGORY_COLUMNS, category_mentions
from shoptrail.plans.defaults import MONTHLY_TASK
from shoptrail.sinks.parquet import ParquetStore
from shoptrail.sinks.tables import collect_distinct_values
from shoptrail.sources.actions import DateRange
from shoptrail.sources.shop import Shop
from shoptrail.sources.tasks import Task
from shoptrail.workspace import materialize


def explode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode actions into one row per category click, order or payment."""
    mentions = category_mentions(_read_category_actions(spark, data_dir))
    return mentions.select("session_id", "action_time", "category_id", "kind")


def category_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, orders, payments and sessions for each active category."""
    return categories.category_totals(
        categories.session_category_counts(_read_category_actions(spark, data_dir))
    )


def top_categories(
    spark: SparkSession, data_dir: str, task: Task = MONTHLY_TASK
) -> DataFrame:
    """The cohort's ten best categories by clicks, then orders, then payments."""
    return categories.top_categories(
        _count_cohort_categories(Shop(spark, data_dir), task)
    )


def top_category_clicks(
    spark: SparkSession, data_dir: str, task: Task = MONTHLY_TASK
) -> DataFrame:
    """How often each session of the cohort clicked each of its ten best categories."""
    counts = materialize(
        _count_cohort_categories(Shop(spark, data_dir), task), "category-counts"
    )
    return categories.clicks_on_top_categories(
        counts, categories.top_categories(counts)
    )


def top_sessions_per_category(
    spark: SparkSession, data_dir: str, task: Task = MONTHLY_TASK
) -> DataFrame:
    """For each of the cohort's ten best categories, the ten sessions that clicked it most."""
    return categories.top_sessions(top_category_clicks(spark, data_dir, task))


def category_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's ten best categories, with the previous day's rank and the past week's clicks."""
    return categories.compute_rank_changes(
        categories.daily_category_counts(_read_category_actions(spark, data_dir))
    )


def category_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions at each stage of the click, order and payment funnel for each category."""
    return purchases.compute_category_funnel(_read_category_actions(spark, data_dir))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four categories ordered in the same session."""
    return baskets.find_frequent_category_sets(
        Shop(spark, data_dir).actions(having=["order_category_ids"])
    )


def approx_category_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience union and intersection sizes for every pair of categories."""
    return sketches.estimate_category_audience_overlap(
        Shop(spark, data_dir).actions(having=["click_category_id"])
    )


def late_action_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build daily category counts through the day before the latest load, apply that load, and flag affected dates."""
    shop = Shop(spark, data_dir)
    counts = DailyCategoryTable(ParquetStore.at(spark, output, "daily-categories"))
    latest_date = next(
        (
            day
            for day in reversed(shop.filing_days())
            if not shop.actions(DateRange(day, day)).isEmpty()
        ),
        None,
    )
    affected_dates = []
    if latest_date:
        counts.catch_up(shop, [latest_date - timedelta(days=1), latest_date])
        latest_load = shop.actions(DateRange(latest_date, latest_date))
        affected_dates = collect_distinct_values(
            latest_load.select(utc_date("action_time").alias("day")), "day"
        )
    return counts.table.read().withColumn(
        "rewritten", is_in_dates("action_date", affected_dates)
    )


def _read_category_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Shop(spark, data_dir).actions(having=CATEGORY_COLUMNS)


def _count_cohort_categories(shop: Shop, task: Task) -> DataFrame:
    cohort = cohorts.select_cohort(shop.actions(task.period), shop.users(), task)
    return categories.cohort_category_counts(
        shop.actions(task.period, having=CATEGORY_COLUMNS), cohort
    )

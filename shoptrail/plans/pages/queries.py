"""Page transitions, conversion, funnels, paths and engagement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import reports
from shoptrail.operators import pages, walks
from shoptrail.plans.defaults import MONTHLY_PARAMETERS, MONTHLY_TASK, PURCHASE_FLOW
from shoptrail.sinks.parquet import ParquetStore
from shoptrail.sources.actions import is_payment
from shoptrail.sources.shop import Shop
from shoptrail.sources.tasks import Task


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each direct page-to-page transition."""
    return pages.build_transition_matrix(Shop(spark, data_dir).actions())


def page_conversion(
    spark: SparkSession, data_dir: str, task: Task = MONTHLY_TASK
) -> DataFrame:
    """Return the transition count, base count and conversion rate for each step of the task's page flow."""
    return pages.compute_flow_conversion(
        Shop(spark, data_dir).actions(task.period), task.page_flow
    )


def page_conversion_job(
    spark: SparkSession,
    data_dir: str,
    parameters: str = MONTHLY_PARAMETERS,
    output: str | None = None,
) -> DataFrame:
    """Run the page conversion job and return the appended rows."""
    run = reports.run_page_conversion(
        Shop(spark, data_dir), ParquetStore.for_reports(spark, output), parameters
    )
    return run.read(reports.PAGE_CONVERSION)


def daily_page_conversion(
    spark: SparkSession, data_dir: str, flow: Sequence[int] = PURCHASE_FLOW
) -> DataFrame:
    """Compute the flow's daily conversion rates, to help identify when a step regressed."""
    return pages.compute_daily_flow_conversion(Shop(spark, data_dir).actions(), flow)


def page_flow_detours(
    spark: SparkSession, data_dir: str, flow: Sequence[int] = PURCHASE_FLOW
) -> DataFrame:
    """Return the destinations of visitors who drop off at each step of the flow."""
    return pages.compute_flow_drop_offs(Shop(spark, data_dir).actions(), flow)


def ordered_page_funnel(
    spark: SparkSession, data_dir: str, flow: Sequence[int] = PURCHASE_FLOW
) -> DataFrame:
    """Count the sessions that visit the flow's pages in order, allowing other pages in between."""
    return pages.compute_ordered_funnel(Shop(spark, data_dir).actions(), flow)


def top_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 four-page paths by session count."""
    shop = Shop(spark, data_dir)
    return pages.get_top_paths(
        shop.actions(), shop.actions(having=["pay_product_ids"]).filter(is_payment())
    )


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, entries, exits, bounces and mean dwell time per page."""
    return pages.compute_page_engagement(Shop(spark, data_dir).actions())


def page_payment_probability(
    spark: SparkSession, data_dir: str, goal: int = PURCHASE_FLOW[-1]
) -> DataFrame:
    """Compute the probability of reaching the payment page from each page, by any path, before exiting."""
    return walks.compute_goal_probabilities(
        pages.count_transitions(pages.page_moves(Shop(spark, data_dir).actions())), goal
    )

"""Ingestion, type casting, cleaning and data quality queries for the input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shoptrail.jobs import crawlers, erasure, figures, ingest, reports
from shoptrail.jobs.warehouse import Warehouse
from shoptrail.operators import quality
from shoptrail.plans.defaults import MONTHLY_PARAMETERS, MONTHLY_TASK
from shoptrail.sinks import ad_tables
from shoptrail.sinks.parquet import ParquetStore
from shoptrail.sources import schemas
from shoptrail.sources.actions import DateRange, serialize_id_lists
from shoptrail.sources.ad_log import rejected_messages
from shoptrail.sources.shop import CATALOG_TABLES, Shop
from shoptrail.workspace import resolve_output_path


def warehouse_load_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw files into a warehouse twice and profile its tables to show that loading is idempotent."""
    source = Shop(spark, data_dir)
    warehouse = Warehouse(spark, resolve_output_path(spark, output, "warehouse"))
    warehouse.load(source)
    loaded = warehouse.load(source)
    return reduce(
        DataFrame.union,
        (quality.profile_columns(name, loaded.raw(name)) for name in CATALOG_TABLES),
    )


def warehouse_reports_job(
    spark: SparkSession,
    data_dir: str,
    parameters: str = MONTHLY_PARAMETERS,
    output: str | None = None,
) -> DataFrame:
    """Load the warehouse, run the three report jobs on it, and return their metrics and the table row counts."""
    store = ParquetStore.for_reports(spark, output)
    location = (
        store.folder / "warehouse"
        if output
        else resolve_output_path(spark, None, "warehouse")
    )
    Warehouse(spark, location).load(Shop(spark, data_dir))
    shop = Warehouse(spark, location).open(data_dir)
    session_run, page_run, area_run = reports.run_all_reports(shop, store, parameters)
    metric_dfs = (
        figures.extract_session_metrics(session_run),
        figures.extract_conversion_metrics(page_run),
        figures.extract_area_metrics(area_run),
    )
    row_count_dfs = [
        shop.raw(name).select(
            lit("warehouse"), lit(name), lit("rows"), count("*").cast("double")
        )
        for name in CATALOG_TABLES
    ]
    return reduce(
        DataFrame.union, [*(df.drop("run_id") for df in metric_dfs), *row_count_dfs]
    )


def crawler_filter_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine crawler sessions, write the cleaned action log, and return each session's classification."""
    raw_df = Shop(spark, data_dir).raw(schemas.ACTIONS)
    return crawlers.filter_crawlers(
        raw_df, resolve_output_path(spark, output, "clean-log")
    )


def account_erasure_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Erase closed accounts from working copies of both logs and the click totals, and return an erasure report."""
    return erasure.erase_closed_accounts(
        Shop(spark, data_dir), resolve_output_path(spark, output, "erasure")
    )


def scan_actions(
    spark: SparkSession, data_dir: str, period: DateRange = MONTHLY_TASK.period
) -> DataFrame:
    """Return the valid, typed actions with a partition date in ``period``, scanning only that period's data."""
    return serialize_id_lists(Shop(spark, data_dir).actions(period))


def normalize_actions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the typed action log partitioned by date, quarantine invalid rows, and return the written actions."""
    raw_df = Shop(spark, data_dir).raw(schemas.ACTIONS)
    return serialize_id_lists(
        ingest.write_typed_actions(
            raw_df, ParquetStore.at(spark, output, "typed-actions")
        ).read()
    )


def dedupe_actions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated action log and return the duplicate counts per day."""
    raw_df = Shop(spark, data_dir).raw(schemas.ACTIONS)
    return ingest.write_distinct_actions(
        raw_df, ParquetStore.at(spark, output, "distinct-actions")
    )


def decode_ad_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the ad log into typed clicks. Malformed messages are written to a rejects table with a reason."""
    shop = Shop(spark, data_dir)
    rejects_table = ParquetStore.at(spark, output, "ad-log").table(
        ad_tables.REJECTED_MESSAGES
    )
    rejects_table.replace_partitions(rejected_messages(shop.ad_log()))
    return shop.ad_clicks().drop("arrival_time")


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each data quality check, per input table."""
    shop = Shop(spark, data_dir)
    checks = quality.build_quality_checks()
    return reduce(
        DataFrame.union,
        (quality.count_failures(name, shop.raw(name), checks[name]) for name in checks),
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan user, city and product keys, whose rows are dropped by the report joins."""
    shop = Shop(spark, data_dir)
    return quality.find_orphan_keys(
        shop.actions(), shop.users(), shop.cities(), shop.products()
    )

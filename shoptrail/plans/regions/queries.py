"""Product clicks and sales by area."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import reports
from shoptrail.operators import regions
from shoptrail.operators.mentions import PRODUCT_COLUMNS
from shoptrail.plans.defaults import MONTHLY_PARAMETERS, MONTHLY_TASK
from shoptrail.sinks.parquet import ParquetStore
from shoptrail.sources.shop import Shop
from shoptrail.sources.tasks import Task


def clicks_with_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per product and known city, enriched with the city's name and area."""
    shop = Shop(spark, data_dir)
    return regions.count_city_product_clicks(shop.product_clicks(), shop.cities())


def area_product_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per area and product, and list the cities they came from."""
    shop = Shop(spark, data_dir)
    return regions.area_product_clicks(shop.product_clicks(), shop.cities())


def area_products_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per area and catalog product, enriched with the product name and seller type."""
    products_df = regions.label_products(Shop(spark, data_dir).products())
    return area_product_clicks(spark, data_dir).join(products_df, "product_id")


def area_top_products(
    spark: SparkSession, data_dir: str, task: Task = MONTHLY_TASK
) -> DataFrame:
    """Return each area's top three products by clicks in the task's period, with level, cities, name and seller."""
    shop = Shop(spark, data_dir)
    clicks_df = regions.area_product_clicks(
        shop.product_clicks(task.period), shop.cities()
    )
    return regions.top_products(clicks_df, shop.products())


def area_top_products_job(
    spark: SparkSession,
    data_dir: str,
    parameters: str = MONTHLY_PARAMETERS,
    output: str | None = None,
) -> DataFrame:
    """Run the area top products job and return the appended rows."""
    run = reports.run_area_top_products(
        Shop(spark, data_dir), ParquetStore.for_reports(spark, output), parameters
    )
    return run.read(reports.AREA_TOP_PRODUCTS)


def area_seller_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first-party and third-party products in each area."""
    shop = Shop(spark, data_dir)
    return regions.compute_seller_mix(
        shop.actions(having=PRODUCT_COLUMNS), shop.cities(), shop.products()
    )

"""Product metrics by area. An action's area comes from the city where it occurred, not the user's home city."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, desc, try_divide

from shoptrail.functions.labels import AREA_LEVELS, area_level, product_status
from shoptrail.functions.text import group_concat_distinct
from shoptrail.operators.ads import sum_clicks
from shoptrail.operators.cohorts import join_tasks_by_period
from shoptrail.operators.mentions import (
    count_interactions,
    explode_products,
    interaction_sum_aggs,
)
from shoptrail.operators.ranking import top_n

TOP_N_PRODUCTS = 3


def with_area(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``city_name`` and ``area``, dropping rows with a null or unknown city."""
    return df.join(cities, "city_id")


def with_product(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_name`` and ``product_status``, dropping rows with no match in ``products``."""
    joined = df.join(products, "product_id")
    return joined.withColumn("product_status", product_status(col("extend_info"))).drop(
        "extend_info"
    )


def label_products(products: DataFrame) -> DataFrame:
    """Return each catalog product with its name and seller type (``product_status``)."""
    return products.select(
        "product_id",
        "product_name",
        product_status(col("extend_info")).alias("product_status"),
    )


def count_city_product_clicks(
    actions: DataFrame, cities: DataFrame, *extra_group_cols: Column
) -> DataFrame:
    """Count clicks per known city and product. Aggregating first keeps high-traffic cities from skewing the join."""
    clicks = actions.filter(col("click_product_id").isNotNull())
    grouped = clicks.groupBy(
        "city_id", col("click_product_id").alias("product_id"), *extra_group_cols
    )
    return with_area(grouped.agg(count("*").alias("click_count")), cities)


def area_product_clicks(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Count clicks per area and product, with the ``id:name`` labels of the cities they came from."""
    return (
        count_city_product_clicks(actions, cities)
        .groupBy("area", "product_id")
        .agg(
            F.sum("click_count").alias("click_count"),
            count("*").alias("city_count"),
            group_concat_distinct(concat_ws(":", "city_id", "city_name")).alias(
                "city_infos"
            ),
        )
    )


def top_products(
    area_clicks: DataFrame,
    products: DataFrame,
    n: int = TOP_N_PRODUCTS,
    area_levels: Mapping[str, str] = AREA_LEVELS,
) -> DataFrame:
    """Return the ``n`` most clicked catalog products per area, breaking ties by lowest id.

    Ranking uses ids only. Names and attributes are joined, and the JSON parsed, only for the top products.
    """
    catalog_clicks = area_clicks.join(
        products.select("product_id"), "product_id", "left_semi"
    )
    top_ranked = top_n(catalog_clicks, ["area"], [desc("click_count"), "product_id"], n)
    return with_product(top_ranked, products).select(
        "area",
        area_level(col("area"), area_levels).alias("area_level"),
        "product_id",
        "city_infos",
        "click_count",
        "product_name",
        "product_status",
    )


def get_top_products_per_task(
    actions: DataFrame,
    cities: DataFrame,
    products: DataFrame,
    tasks: DataFrame,
    n: int = TOP_N_PRODUCTS,
) -> DataFrame:
    """Return the ``n`` most clicked catalog products per area in each task's period, using shared daily counts."""
    daily_clicks = count_city_product_clicks(actions, cities, col("filed_date"))
    catalog_clicks = daily_clicks.join(
        products.select("product_id"), "product_id", "left_semi"
    )
    totals = sum_clicks(
        join_tasks_by_period(catalog_clicks, tasks), ["task_id", "area", "product_id"]
    )
    top_ranked = with_product(
        top_n(totals, ["task_id", "area"], [desc("click_count"), "product_id"], n),
        products,
    )
    return top_ranked.select(
        "task_id",
        "area",
        "ranking",
        "product_id",
        "click_count",
        "product_name",
        "product_status",
    )


def compute_seller_mix(
    actions: DataFrame, cities: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare first-party and third-party products in each area by clicks, ordered units and paid units."""
    counts = with_area(
        count_interactions(explode_products(actions), "city_id", "product_id"), cities
    )
    seller_mix = (
        counts.join(label_products(products), "product_id")
        .groupBy("area", "product_status")
        .agg(*interaction_sum_aggs())
    )
    area_clicks = F.sum("click_count").over(Window.partitionBy("area"))
    return seller_mix.withColumnsRenamed(
        {"order_count": "ordered_units", "pay_count": "paid_units"}
    ).withColumn("click_share", try_divide("click_count", area_clicks))

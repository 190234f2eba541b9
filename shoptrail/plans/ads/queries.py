"""Counting, ranking, attributing and republishing ad clicks."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from shoptrail.operators import ads, sketches
from shoptrail.sinks import ad_tables
from shoptrail.sinks.journal import JournalStore
from shoptrail.sinks.parquet import ParquetStore
from shoptrail.sinks.tables import KeyedTable, TableSpec, Load
from shoptrail.sources.shop import Shop
from shoptrail.workspace import materialize

TOP_ADS_WITH_ORIGIN = replace(
    ad_tables.PROVINCE_TOP_ADS,
    schema=f"{ad_tables.PROVINCE_TOP_ADS.schema}, origin string",
)
AD_AUDIENCES = TableSpec(
    "ad_audiences",
    "ad_id bigint, click_date date, click_count bigint, audience binary",
    keys=("click_date", "ad_id"),
    partition="click_date",
)


def unbanned_clicks(shop: Shop) -> DataFrame:
    return ads.drop_blacklisted(shop.ad_clicks(), shop.blacklist())


def drop_blacklisted(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write clicks from non-blacklisted users, and report retained and dropped clicks per ad and day."""
    shop = Shop(spark, data_dir)
    ParquetStore.at(spark, output, "accepted-clicks").table(
        ad_tables.CLICKS
    ).replace_partitions(unbanned_clicks(shop))
    return ads.summarize_blacklist_impact(shop.ad_clicks(), shop.blacklist())


def user_ad_daily_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per day, user and ad, excluding blacklisted users."""
    return ads.count_clicks(unbanned_clicks(Shop(spark, data_dir)), ads.USER_KEY)


def lookup_click_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the log's click counts per day, user and ad with the previously stored totals."""
    return ads.with_previous_totals(
        user_ad_daily_clicks(spark, data_dir),
        Shop(spark, data_dir).stored_user_clicks(),
    )


def province_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ad's clicks per day and province, excluding blacklisted users."""
    return ads.sum_clicks_by_province(_count_city_clicks(Shop(spark, data_dir)))


def province_top_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most clicked ads per province and day, excluding blacklisted users."""
    return ads.province_top_ads(_count_city_clicks(Shop(spark, data_dir)))


def upsert_add_user_clicks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add the log's counts to a copy of the stored per-user totals, replay the load as a retry, and return the result."""
    stored = Shop(spark, data_dir).stored_user_clicks()
    totals = _create_working_copy(ad_tables.USER_CLICKS, stored, output)
    batch = user_ad_daily_clicks(spark, data_dir)
    totals.add(batch, Load("whole-log"))
    totals.add(batch, Load("whole-log"))
    return ads.with_previous_totals(totals.read(), stored).select(
        *ads.USER_KEY, "previous_count", "click_count"
    )


def upsert_overwrite_ad_stat(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert recomputed city totals into a copy of the stored report, and label each key inserted, updated or kept."""
    shop = Shop(spark, data_dir)
    key_cols = list(ads.CITY_KEY)
    stored = shop.stored_city_clicks()
    recomputed = materialize(_count_city_clicks(shop), "city-counts")
    report = _create_working_copy(ad_tables.CITY_CLICKS, stored, output)
    report.upsert(recomputed)
    outcome = (
        when(col("before").isNull(), "inserted")
        .when(col("recounted").isNull(), "kept")
        .otherwise("updated")
    )
    return (
        report.read()
        .join(stored.withColumnRenamed("click_count", "before"), key_cols, "left")
        .join(
            recomputed.withColumnRenamed("click_count", "recounted"), key_cols, "left"
        )
        .select(*key_cols, "click_count", outcome.alias("outcome"))
    )


def replace_province_top_ads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish top ads from the stored counts, then overwrite each day and province that has clicks in the log."""
    shop = Shop(spark, data_dir)
    published = ads.province_top_ads(shop.stored_city_clicks()).withColumn(
        "origin", lit("stored")
    )
    refreshed = ads.province_top_ads(_count_city_clicks(shop)).withColumn(
        "origin", lit("log")
    )
    top_ads = _create_working_copy(TOP_ADS_WITH_ORIGIN, published, output)
    top_ads.replace_groups(refreshed, ads.PROVINCE_DAY_KEY)
    return top_ads.read()


def reconcile_ad_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the published city counts and counts recomputed from the log."""
    shop = Shop(spark, data_dir)
    return ads.find_count_mismatches(
        shop.stored_city_clicks(), _count_city_clicks(shop)
    )


def ad_log_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize click arrival delay by hour."""
    return ads.summarize_delay_by_hour(Shop(spark, data_dir).ad_clicks())


def ad_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each ad's daily clicks and distinct users by city, by province and overall."""
    return ads.rollup_clicks_by_geo(unbanned_clicks(Shop(spark, data_dir)))


def ad_payment_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ad's clicks and payments using last-click attribution with a 24-hour lookback window."""
    shop = Shop(spark, data_dir)
    return ads.attribute_payments(
        unbanned_clicks(shop), shop.actions(having=["pay_product_ids"])
    )


def approx_ad_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store an HLL sketch of users per ad and day, and estimate daily and cumulative reach from the sketches."""
    audiences = ParquetStore.at(spark, output, "ad-audiences").table(AD_AUDIENCES)
    audiences.replace_partitions(
        sketches.build_daily_ad_sketches(unbanned_clicks(Shop(spark, data_dir)))
    )
    return sketches.estimate_ad_reach(audiences.read())


def _count_city_clicks(shop: Shop) -> DataFrame:
    return ads.count_clicks(unbanned_clicks(shop), ads.CITY_KEY)


def _create_working_copy(
    layout: TableSpec, df: DataFrame, output: str | None
) -> KeyedTable:
    table = JournalStore.at(df.sparkSession, output, "ad-tables").table(layout)
    table.append(df, Load("copy"))
    return table

"""Hourly ad click forecasts by province for a given day."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    median,
    sequence,
    timestamp_seconds,
    unix_date,
    when,
    zeroifnull,
)

from shoptrail.functions.times import DAY, HOUR, utc_hour
from shoptrail.operators.ads import count_clicks, sum_clicks
from shoptrail.workspace import materialize


def forecast_clicks(clicks: DataFrame, day: date) -> DataFrame:
    """Return forecast, actual and previous-day click counts for each province and hour of ``day``.

    Hourly counts per province are too noisy to model directly, so the forecast is the province's share of median
    daily clicks times the national median for that hour. Medians are taken over earlier days with data, which makes
    the forecast robust to single-day bot spikes without excluding any clicks.
    """
    click_count = col("click_count")
    clicks_to_date = clicks.filter(col("click_date") <= day).withColumn(
        "hour", utc_hour("click_time")
    )
    hourly_counts = materialize(
        count_clicks(clicks_to_date, ["province", "click_date", "hour"]),
        "hourly-clicks",
    )
    history = hourly_counts.filter(col("click_date") < day)
    hourly_medians = (
        sum_clicks(history, ["click_date", "hour"])
        .groupBy("hour")
        .agg(median(click_count).alias("typical"))
    )
    # Multiply by the number of days with data to down-weight provinces that rarely appear.
    province_weight = (median(click_count) * count("*")).alias("own")
    provinces = (
        sum_clicks(history, ["click_date", "province"])
        .groupBy("province")
        .agg(province_weight)
    )
    share = col("own") / provinces.agg(F.sum("own")).scalar()
    grid = provinces.select(
        "province",
        share.alias("share"),
        explode(sequence(lit(0), lit(23))).alias("hour"),
    )

    def sum_clicks_on(click_date: date) -> Column:
        return F.sum(when(col("click_date") == click_date, click_count))

    observed = hourly_counts.groupBy("province", "hour").agg(
        sum_clicks_on(day).alias("actual"),
        sum_clicks_on(day - timedelta(days=1)).alias("naive"),
    )
    return (
        grid.join(hourly_medians, "hour", "left")
        .join(observed, ["province", "hour"], "left")
        .select(
            "province",
            timestamp_seconds(
                unix_date(lit(day)).cast("long") * DAY + col("hour") * HOUR
            ).alias("hour_start"),
            zeroifnull("actual").alias("actual_clicks"),
            zeroifnull("naive").alias("naive_clicks"),
            (col("share") * zeroifnull("typical")).alias("forecast_clicks"),
        )
    )

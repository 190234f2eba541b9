"""Ad click counts and rankings shared by the batch reports and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lead,
    least,
    lit,
    sequence,
    size,
    struct,
    timestamp_seconds,
    unix_millis,
    unix_seconds,
    when,
)

from shoptrail.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    time_bucket_index,
    time_bucket_start,
)
from shoptrail.operators.ranking import top_n
from shoptrail.operators.sequences import forward_fill, running_total
from shoptrail.sources.actions import is_payment
from shoptrail.workspace import materialize

TOP_ADS = 3
USER_KEY = ("click_date", "user_id", "ad_id")
CITY_KEY = ("click_date", "province", "city", "ad_id")
MINUTE_KEY = ("click_date", "minute_start", "ad_id")
PROVINCE_DAY_KEY = ("click_date", "province")


def drop_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Filter out clicks from blacklisted users.

    The blacklist grows over time, so there is no broadcast hint. Spark broadcasts it while it is small and
    otherwise shuffles both sides, letting AQE split partitions skewed by bots. AQE skips that optimisation if a
    downstream step reuses the join's partitioning; joining on the bitwise complement of the IDs prevents this.
    """
    blacklist_keys = blacklist.select(bitwise_not("user_id").alias("complement"))
    return clicks.join(
        blacklist_keys, bitwise_not("user_id") == col("complement"), "left_anti"
    )


def mark_banned(user_counts: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add a ``banned`` flag to rows that are already aggregated by user."""
    banned_users = (
        blacklist.select("user_id").distinct().withColumn("banned", lit(True))
    )
    return user_counts.join(banned_users, "user_id", "left").select(
        *user_counts.columns, col("banned").isNotNull().alias("banned")
    )


def count_clicks(clicks: DataFrame, group_cols: Sequence[Column | str]) -> DataFrame:
    return clicks.groupBy(*group_cols).agg(F.count("*").alias("click_count"))


def sum_clicks(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return counts.groupBy(*group_cols).agg(F.sum("click_count").alias("click_count"))


def with_previous_totals(counts: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Add ``previous_count``, the stored total for each row's day, user and ad, defaulting to 0."""
    previous_counts = stored_counts.select(
        *USER_KEY, col("click_count").alias("previous_count")
    )
    return counts.join(previous_counts, list(USER_KEY), "left").fillna(
        0, "previous_count"
    )


def sum_clicks_by_province(city_counts: DataFrame) -> DataFrame:
    return sum_clicks(city_counts, [*PROVINCE_DAY_KEY, "ad_id"])


def province_top_ads(city_counts: DataFrame, n: int = TOP_ADS) -> DataFrame:
    """Return the ``n`` most clicked ads per province and day, breaking ties by lowest ad ID."""
    ranked = top_n(
        sum_clicks_by_province(city_counts),
        PROVINCE_DAY_KEY,
        [desc("click_count"), "ad_id"],
        n,
    )
    return ranked.select(*PROVINCE_DAY_KEY, "ranking", "ad_id", "click_count")


def summarize_blacklist_impact(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Count accepted clicks, dropped clicks and blacklisted users per ad and day."""
    is_banned = col("banned")
    count = col("click_count")
    return (
        mark_banned(count_clicks(clicks, USER_KEY), blacklist)
        .groupBy("click_date", "ad_id")
        .agg(
            F.sum(when(is_banned, 0).otherwise(count)).alias("accepted_clicks"),
            F.sum(when(is_banned, count).otherwise(0)).alias("dropped_clicks"),
            count_if(is_banned).alias("dropped_users"),
        )
    )


def rollup_clicks_by_geo(clicks: DataFrame) -> DataFrame:
    """Roll up each ad's daily clicks and distinct users at city, province and total level."""
    ad_day_key = ["click_date", "ad_id"]
    grouping_sets = [
        [*ad_day_key, "user_id", *geo_cols]
        for geo_cols in (["province", "city"], ["province"], [])
    ]
    user_counts = clicks.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.count("*").alias("click_count")
    )
    level = (
        when(col("city").isNotNull(), "city")
        .when(col("province").isNotNull(), "province")
        .otherwise("total")
    )
    return (
        user_counts.groupBy(*ad_day_key, level.alias("geo_level"), "province", "city")
        .agg(
            F.sum("click_count").alias("click_count"), F.count("*").alias("user_count")
        )
        .fillna("all", ["province", "city"])
    )


def find_count_mismatches(stored_counts: DataFrame, log_counts: DataFrame) -> DataFrame:
    """Return the keys whose stored and recomputed city counts differ, for dates present in both inputs."""
    combined = stored_counts.withColumnRenamed(
        "click_count", "stored_count"
    ).unionByName(
        log_counts.withColumnRenamed("click_count", "log_count"),
        allowMissingColumns=True,
    )
    paired = combined.groupBy(*CITY_KEY).agg(
        *(F.sum(name).alias(name) for name in ("stored_count", "log_count"))
    )
    stored_count = col("stored_count")
    log_count = col("log_count")
    date_coverage = paired.groupBy("click_date").agg(
        least(F.count(stored_count), F.count(log_count)).alias("fewer")
    )
    mismatch_type = (
        when(stored_count.isNull(), "missing")
        .when(log_count.isNull(), "stray")
        .when(stored_count < log_count, "too_low")
        .when(stored_count > log_count, "too_high")
    )
    comparable = paired.join(
        date_coverage.filter(col("fewer") > 0), "click_date", "left_semi"
    )
    return comparable.withColumn("verdict", mismatch_type).dropna(subset="verdict")


def delay_ms() -> Column:
    """Return the delay from click to message arrival in whole milliseconds. Clock skew can make it negative."""
    return unix_millis("arrival_time") - unix_millis("click_time")


def summarize_delay_by_hour(clicks: DataFrame) -> DataFrame:
    """Summarize click arrival delays per hour, including the exact median and 99th percentile.

    Percentiles are computed from cumulative counts of distinct delays to avoid sorting a whole hour in one task.
    """
    delay, count = col("delay"), col("count")
    delays = clicks.groupBy(
        time_bucket_start("click_time", HOUR).alias("hour_start"),
        delay_ms().alias("delay"),
    ).count()
    delays = materialize(delays, "delays")
    delay_conditions = {
        "early_clicks": delay < 0,
        "over_5s": delay > 5000,
        "over_1h": delay > HOUR * 1000,
    }
    hourly_totals = delays.groupBy("hour_start").agg(F.sum(count).alias("click_count"))
    cumulative = running_total(
        delays, ["hour_start"], delay, count, MINUTE * 1000
    ).join(hourly_totals, "hour_start")

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("running_total") * 100 >= col("click_count") * percent, delay)
        )

    return cumulative.groupBy("hour_start", "click_count").agg(
        *(
            F.sum(when(condition, count).otherwise(0)).alias(name)
            for name, condition in delay_conditions.items()
        ),
        percentile(50).alias("median_ms"),
        percentile(99).alias("p99_ms"),
        F.max(delay).alias("max_ms"),
    )


def mark_last_hour(minute_counts: DataFrame) -> DataFrame:
    """Add an ``in_last_hour`` flag for rows in the 60-minute window ending with the table's latest minute."""
    latest_minute = minute_counts.agg(F.max(unix_seconds("minute_start"))).scalar()
    return minute_counts.withColumn(
        "in_last_hour", unix_seconds("minute_start") > latest_minute - HOUR
    )


def compute_sliding_counts(
    minute_counts: DataFrame, group_cols: Sequence[str], window_minutes: int
) -> DataFrame:
    """Count clicks in the ``window_minutes`` before each minute boundary (``window_end``), omitting empty windows.

    Exploding each minute into all its windows would multiply the shuffle size by the window length. Instead,
    time is split into window-sized blocks, each with a running sum. Every minute emits three deltas regardless of
    window length: add its clicks in its own block, add them at the start of the next, and subtract them on expiry.
    """
    minute = time_bucket_index("minute_start", MINUTE)
    count = col("click_count")
    next_block_start = (floor(minute / window_minutes) + 1) * window_minutes
    deltas = [
        (minute, count),
        (next_block_start, count),
        (minute + window_minutes, -count),
    ]
    events = array(
        [
            struct(event_minute.alias("minute"), delta.alias("change"))
            for event_minute, delta in deltas
        ]
    )
    block_window = Window.partitionBy(*group_cols, "block").orderBy("minute")
    intervals = (
        minute_counts.select(*group_cols, inline(events))
        .withColumn("block", floor(col("minute") / window_minutes))
        .withColumn("click_count", F.sum("change").over(block_window))
        .withColumn(
            "until",
            coalesce(
                lead("minute").over(block_window), (col("block") + 1) * window_minutes
            ),
        )
        .filter((col("click_count") > 0) & (col("until") > col("minute")))
    )
    windows = intervals.withColumn("end", explode(sequence(col("minute") + 1, "until")))
    return windows.select(
        timestamp_seconds(col("end") * MINUTE).alias("window_end"),
        *group_cols,
        "click_count",
    )


def rank_sliding_top_ads(
    minute_counts: DataFrame, window_minutes: int = 60, n: int = TOP_ADS
) -> DataFrame:
    """Return the ``n`` most clicked ads and the total clicks for the sliding window ending at each minute."""
    ad_counts = compute_sliding_counts(minute_counts, ["ad_id"], window_minutes)
    top_ads = top_n(ad_counts, ["window_end"], [desc("click_count"), "ad_id"], n)
    window_totals = compute_sliding_counts(
        sum_clicks(minute_counts, ["minute_start"]), [], window_minutes
    )
    joined = top_ads.join(
        window_totals.withColumnRenamed("click_count", "window_clicks"), "window_end"
    )
    return joined.select(
        "window_end", "ranking", "ad_id", "click_count", "window_clicks"
    )


def attribute_payments(
    clicks: DataFrame, actions: DataFrame, lookback_seconds: int = DAY
) -> DataFrame:
    """Attribute each payment to the user's last ad click in the lookback window, breaking ties by lowest ad ID."""
    payments = actions.filter(is_payment() & col("user_id").isNotNull()).select(
        "user_id",
        unix_millis("action_time").alias("at"),
        size("pay_product_ids").alias("units"),
    )
    touchpoints = clicks.select(
        "user_id", unix_millis("click_time").alias("at"), "ad_id"
    )
    timeline = (
        touchpoints.unionByName(payments, allowMissingColumns=True)
        .groupBy("user_id", "at")
        .agg(
            F.min("ad_id").alias("ad_id"),
            F.count("units").alias("payments"),
            F.sum("units").alias("units"),
        )
    )
    last_click = when(col("ad_id").isNotNull(), struct("at", "ad_id"))
    attributed = (
        forward_fill(timeline, ["user_id"], col("at"), last_click, HOUR * 1000)
        .filter(
            (col("payments") > 0)
            & (col("at") - col("carried.at") <= lookback_seconds * 1000)
        )
        .groupBy(col("carried.ad_id").alias("ad_id"))
        .agg(
            F.sum("payments").alias("payment_count"),
            count_distinct("user_id").alias("payer_count"),
            F.sum("units").alias("paid_units"),
        )
    )
    return count_clicks(clicks, ["ad_id"]).join(attributed, "ad_id", "left").fillna(0)

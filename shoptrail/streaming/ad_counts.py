"""Standalone streaming jobs that count and rank ad clicks after applying a supplied blacklist."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, unix_micros

from shoptrail.functions.times import HOUR, MINUTE, time_bucket_index, utc_date
from shoptrail.operators import ads
from shoptrail.sinks import ad_tables
from shoptrail.sinks.tables import KeyedStore, TableSpec, Load
from shoptrail.sources.ad_log import decode_clicks
from shoptrail.streaming.base import StreamJob
from shoptrail.streaming.leaders import refresh_leaders
from shoptrail.workspace import cached, run_concurrently

PROVINCE_CLICKS = TableSpec(
    "ad_province_stat",
    "click_date date, province string, ad_id bigint, click_count bigint",
    keys=ad_tables.PROVINCE_TOP_ADS.keys,
    partition="click_date",
    cluster="ad_id",
)
LATE_CLICKS = replace(ad_tables.CLICKS, name="ad_late_clicks")
ON_TIME_MINUTE_CLICKS = TableSpec(
    "ad_timely_trend",
    "epoch_hour bigint, minute_start timestamp, ad_id bigint, click_count bigint",
    keys=("epoch_hour", "minute_start", "ad_id"),
    cluster="epoch_hour",
)
HOURLY_TOP_ADS = TableSpec(
    "ad_hourly_top3",
    "window_end timestamp, ranking int, ad_id bigint, click_count bigint, window_clicks bigint, end_date date",
    keys=("end_date", "window_end", "ad_id"),
    partition="end_date",
)


class _CountingJob(StreamJob):
    """Adds each batch's clicks to the running ``counts`` by event time, no matter how late they arrive."""

    layout: TableSpec

    def __init__(self, store: KeyedStore, blacklist: DataFrame):
        self._blacklist = blacklist
        self.counts = store.table(self.layout)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return ads.drop_blacklisted(
            decode_clicks(messages), self._blacklist
        ).withColumn("click_count", lit(1))

    def handle(self, batch: DataFrame, load: Load) -> None:
        self.counts.add(batch, load)


class CityClicksJob(_CountingJob):
    """Maintains running click counts per day, province, city and ad."""

    layout = ad_tables.CITY_CLICKS


class MinuteTrendJob(_CountingJob):
    """Maintains running click counts per minute and ad. Minutes older than an hour retain their full counts."""

    layout = ad_tables.MINUTE_CLICKS


class ProvinceTopAdsJob(_CountingJob):
    """Maintains the most clicked ads per day and province, re-ranking after each batch."""

    layout = PROVINCE_CLICKS

    def __init__(self, store: KeyedStore, blacklist: DataFrame):
        super().__init__(store, blacklist)
        self.top_ads = store.table(ad_tables.PROVINCE_TOP_ADS)

    def handle(self, batch: DataFrame, load: Load) -> None:
        with cached(ads.count_clicks(batch, self.counts.keys)) as counts:
            self.counts.add(counts, load)
            with self.counts.look_up(counts, self.counts.keys) as totals:
                refresh_leaders(self.top_ads, counts, totals, ads.TOP_ADS)


class SlidingHourJob(_CountingJob):
    """Ranks the most clicked ads over a 60-minute window that slides every minute.

    Clicks that arrive more than an hour late go to a side table. Lateness is measured from each click's event time
    to its arrival time rather than against a watermark, so the result does not depend on the rest of the batch.
    """

    layout = ON_TIME_MINUTE_CLICKS

    def __init__(self, store: KeyedStore, blacklist: DataFrame):
        super().__init__(store, blacklist)
        self.top_ads = store.table(HOURLY_TOP_ADS)
        self.late_clicks = store.table(LATE_CLICKS)

    def handle(self, batch: DataFrame, load: Load) -> None:
        is_late = (
            unix_micros("arrival_time") - unix_micros("click_time") > HOUR * 1_000_000
        )
        with cached(batch):
            run_concurrently(
                batch.sparkSession,
                lambda: self._rank_touched_windows(batch.filter(~is_late), load),
                lambda: self.late_clicks.append(batch.filter(is_late), load),
            )

    def _rank_touched_windows(self, clicks: DataFrame, load: Load) -> None:
        """Update the counts and re-rank the affected windows, which extend at most into the adjacent hours."""
        hour = col("epoch_hour")
        minute = time_bucket_index("minute_start", MINUTE)
        clicks_with_hour = clicks.withColumn(
            "epoch_hour", time_bucket_index("minute_start", HOUR)
        )
        with cached(ads.count_clicks(clicks_with_hour, self.counts.keys)) as counts:
            self.counts.add(counts, load)
            minutes = counts.select(hour, "minute_start").distinct()
            window_ends = minutes.select(
                explode(sequence(minute + 1, minute + HOUR // MINUTE)).alias("end")
            )
            hours = minutes.select(
                explode(sequence(hour - 1, hour + 1)).alias("epoch_hour")
            )
            with self.counts.look_up(hours, ["epoch_hour"]) as totals:
                ranked = ads.rank_sliding_top_ads(totals).withColumn(
                    "end_date", utc_date("window_end")
                )
                updates = ranked.join(
                    window_ends,
                    time_bucket_index("window_end", MINUTE) == col("end"),
                    "left_semi",
                )
                self.top_ads.replace_groups(updates, ["end_date", "window_end"])

"""Queries that run the streaming jobs over a stored log until all available data is processed.

Each job writes its tables and checkpoint to the ``output`` directory. Rerunning with the same directory resumes from
the checkpoint and reads only new files. If ``output`` is omitted, the job starts from scratch in the default location.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import ads
from shoptrail.plans.defaults import PURCHASE_FLOW, SHOP_TIMEZONE
from shoptrail.sinks.jdbc import URL_CONFIG_KEY, JdbcStore
from shoptrail.sinks.journal import JournalStore
from shoptrail.sources.schemas import ACTIONS, AD_LOG
from shoptrail.sources.shop import Shop
from shoptrail.sources.streams import deliveries, read_table_stream
from shoptrail.streaming.actions import (
    AreaTopProductsJob,
    PageConversionJob,
    SessionSummaryJob,
)
from shoptrail.streaming.ad_clicks import (
    AdLogArchive,
    ClickBurstsJob,
    ClickPaymentsJob,
    DistinctClicksJob,
)
from shoptrail.streaming.ad_counts import (
    CityClicksJob,
    MinuteTrendJob,
    ProvinceTopAdsJob,
    SlidingHourJob,
)
from shoptrail.streaming.base import StreamJob


class _StreamContext:
    """The input dataset, output store and checkpoint location of a streaming query."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output: str | None, job_name: str
    ):
        self.shop = Shop(spark, data_dir)
        self.store = JournalStore.at(spark, output, job_name)
        self.checkpoint = self.store.folder / "checkpoint"

    def catch_up(
        self, job: StreamJob, *table_names: str, interval: str | None = None
    ) -> None:
        job.catch_up(
            *(read_table_stream(self.shop, name) for name in table_names),
            checkpoint=self.checkpoint,
            interval=interval
        )

    def ad_log_deliveries(self, num_batches: int) -> list[DataFrame]:
        return list(
            deliveries(
                self.shop.ad_log(), self.store.folder / "deliveries", num_batches
            )
        )


def stream_city_ad_clicks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running ad click counts per day, province, city and ad."""
    context = _StreamContext(spark, data_dir, output, "city-clicks")
    job = CityClicksJob(context.store, context.shop.blacklist())
    context.catch_up(job, AD_LOG)
    return job.counts.read()


def stream_province_top_ads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the top three ads by clicks per province and day as clicks arrive."""
    context = _StreamContext(spark, data_dir, output, "top-ads")
    job = ProvinceTopAdsJob(context.store, context.shop.blacklist())
    context.catch_up(job, AD_LOG)
    return job.top_ads.read()


def stream_ad_minute_trend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count clicks per ad and minute, flagging the last hour for a live chart."""
    context = _StreamContext(spark, data_dir, output, "minute-trend")
    job = MinuteTrendJob(context.store, context.shop.blacklist())
    context.catch_up(job, AD_LOG)
    return ads.mark_last_hour(job.counts.read().drop("click_date"))


def stream_ad_sliding_hour(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top three ads by clicks per one-hour window, sliding every minute and dropping late clicks."""
    context = _StreamContext(spark, data_dir, output, "sliding-hour")
    job = SlidingHourJob(context.store, context.shop.blacklist())
    context.catch_up(job, AD_LOG)
    return job.top_ads.read().drop("end_date")


def stream_ad_log_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the ad stream in daily partitions, stopping after each input batch, and summarize the partitions."""
    context = _StreamContext(spark, data_dir, output, "ad-archive")
    archive = AdLogArchive(spark, context.store.folder.path)
    for messages_df in context.ad_log_deliveries(2):
        for query in archive.start(messages_df, checkpoint=context.checkpoint):
            query.awaitTermination()
    return archive.inventory()


def stream_dedupe_ad_clicks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate ad clicks, since producers may resend messages."""
    context = _StreamContext(spark, data_dir, output, "distinct-clicks")
    job = DistinctClicksJob(context.store)
    context.catch_up(job, AD_LOG)
    return job.clicks.read().drop("click_date", "minute_start")


def stream_click_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect bursts of five or more clicks per user and ad, with gaps of at most 30 seconds."""
    context = _StreamContext(spark, data_dir, output, "click-bursts")
    job = ClickBurstsJob(context.store)
    context.catch_up(job, AD_LOG)
    return job.bursts()


def stream_ad_click_payments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match payments to the same user's ad clicks in the preceding hour, across the two streams."""
    context = _StreamContext(spark, data_dir, output, "click-payments")
    job = ClickPaymentsJob(context.store, context.shop.blacklist())
    context.catch_up(job, AD_LOG, ACTIONS)
    return job.pairs.read().drop("epoch_hour")


def stream_session_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a live summary of each session, including its entry page, exit page and payment flag."""
    context = _StreamContext(spark, data_dir, output, "live-sessions")
    job = SessionSummaryJob(context.store)
    context.catch_up(job, ACTIONS)
    return job.sessions()


def stream_page_conversion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the purchase flow's conversion rates, correcting for late-arriving actions."""
    context = _StreamContext(spark, data_dir, output, "live-conversion")
    job = PageConversionJob(context.store, PURCHASE_FLOW)
    context.catch_up(job, ACTIONS)
    return job.rates.read().drop("flow")


def stream_area_top_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the top three products by clicks per area and day as actions arrive."""
    context = _StreamContext(spark, data_dir, output, "live-top-products")
    job = AreaTopProductsJob(
        context.store, context.shop.cities(), context.shop.products()
    )
    context.catch_up(job, ACTIONS)
    return job.top_products.read()

"""Event-level streaming jobs for ad clicks: archiving, deduplication, burst detection and payment matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    least,
    lit,
    sequence,
    unix_date,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.times import DAY, HOUR, MINUTE, time_bucket_index
from shoptrail.operators.ads import USER_KEY, drop_blacklisted
from shoptrail.operators.fraud import CLICK_IDENTITY, USER_AD, click_spans, unite_spans
from shoptrail.operators.users import filter_signed_in
from shoptrail.sinks import ad_tables
from shoptrail.sinks.tables import KeyedStore, TableSpec, Load
from shoptrail.sources.actions import (
    is_payment,
    normalize_actions,
    filter_any_populated,
)
from shoptrail.sources.ad_log import decode_clicks, rejected_messages
from shoptrail.streaming.base import StreamJob, start_query
from shoptrail.workspace import cached, run_concurrently

JOIN_BUCKET_DURATION = 5 * MINUTE
USER_HOUR_KEY = ["epoch_hour", "user_id"]

DISTINCT_CLICKS = TableSpec(
    "ad_distinct_clicks",
    "click_date date, minute_start timestamp, click_time timestamp, "
    "province string, city string, user_id bigint, ad_id bigint",
    keys=(*CLICK_IDENTITY, "minute_start"),
    partition="click_date",
    cluster="minute_start",
)
CLICK_RUNS = TableSpec(
    "ad_click_runs",
    "click_date date, user_id bigint, ad_id bigint, burst_start timestamp, burst_end timestamp, click_count bigint",
    keys=(*USER_KEY, "burst_start"),
    partition="click_date",
    cluster="user_id",
)
USER_CLICK_TIMES = TableSpec(
    "ad_click_times",
    "epoch_hour bigint, user_id bigint, message_id bigint, ad_id bigint, click_time timestamp",
    keys=(*USER_HOUR_KEY, "message_id"),
    partition="epoch_hour",
    cluster="user_id",
)
PAYMENTS = TableSpec(
    "payments",
    "epoch_hour bigint, user_id bigint, session_id string, pay_time timestamp",
    keys=(*USER_HOUR_KEY, "session_id", "pay_time"),
    partition="epoch_hour",
    cluster="user_id",
)
CLICK_PAYMENTS = TableSpec(
    "ad_click_payments",
    "message_id bigint, user_id bigint, ad_id bigint, click_time timestamp, session_id string, "
    "pay_time timestamp, lag_ms bigint, epoch_hour bigint",
    keys=(*USER_HOUR_KEY, "message_id", "session_id", "pay_time"),
    partition="epoch_hour",
    cluster="user_id",
)


class AdLogArchive:
    """Archives each message exactly once, partitioning parsed clicks by click date and rejects by arrival date.

    Both outputs use Spark's file sink, whose commit log hides files from failed attempts.
    """

    DESTINATIONS = {
        "archive": (decode_clicks, ad_tables.CLICKS),
        "rejects": (rejected_messages, ad_tables.REJECTED_MESSAGES),
    }

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._folder = output_dir

    def start(
        self, messages: DataFrame, *, checkpoint: str, interval: str | None = None
    ) -> list[StreamingQuery]:
        queries = []
        for destination, (transform, spec) in self.DESTINATIONS.items():
            writer = (
                transform(messages)
                .writeStream.format("parquet")
                .partitionBy(spec.partition)
            )
            writer = writer.option("path", f"{self._folder}/{destination}")
            queries.append(start_query(writer, f"{checkpoint}/{destination}", interval))
        return queries

    def read(self, destination: str) -> DataFrame:
        _, spec = self.DESTINATIONS[destination]
        return self._spark.read.schema(spec.schema).parquet(
            f"{self._folder}/{destination}"
        )

    def inventory(self) -> DataFrame:
        """Summarize each daily partition. Row and distinct message counts differ only if there are duplicates."""
        archive, rejects = (
            self.read(name).select(
                lit(name).alias("destination"),
                col(spec.partition).alias("folder_date"),
                "message_id",
            )
            for name, (_, spec) in self.DESTINATIONS.items()
        )
        return (
            archive.union(rejects)
            .groupBy("destination", "folder_date")
            .agg(
                count("*").alias("row_count"),
                count_distinct("message_id").alias("message_count"),
                F.min("message_id").alias("lowest_message_id"),
                F.max("message_id").alias("highest_message_id"),
            )
        )


class DistinctClicksJob(StreamJob):
    """Appends deduplicated clicks, no matter how late a duplicate arrives.

    The output table is the only state: each batch is checked against the stored clicks for the same minutes.
    A streaming ``dropDuplicates`` would have to keep every click ever seen in the state store.
    """

    def __init__(self, store: KeyedStore):
        self.clicks = store.table(DISTINCT_CLICKS)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return decode_clicks(messages).select(self.clicks.keys)

    def handle(self, batch: DataFrame, load: Load) -> None:
        self.clicks.insert_new(batch)


class ClickBurstsJob(StreamJob):
    """Tracks runs of rapid clicks per user and ad. A late click can extend a run or merge two runs.

    Stored runs are split at midnight, so a batch replaces only the runs for the users and dates it contains.
    `bursts` merges the split runs on read.
    """

    def __init__(
        self, store: KeyedStore, max_gap_ms: int = 30_000, min_clicks: int = 5
    ):
        self.runs = store.table(CLICK_RUNS)
        self._max_gap_ms = max_gap_ms
        self._min_clicks = min_clicks

    def prepare(self, messages: DataFrame) -> DataFrame:
        return decode_clicks(messages).select(*USER_KEY, "click_time")

    def handle(self, batch: DataFrame, load: Load) -> None:
        with (
            cached(click_spans(batch, self._max_gap_ms)) as new_spans,
            self.runs.look_up(new_spans, USER_KEY) as stored_runs,
        ):
            self.runs.replace_groups(
                unite_spans(
                    new_spans.unionByName(stored_runs), USER_KEY, self._max_gap_ms
                ),
                USER_KEY,
                load,
            )

    def bursts(self) -> DataFrame:
        """Return the runs with at least ``min_clicks`` clicks, including those that may still be extended."""
        day_start_ms = unix_date("click_date").cast("long") * DAY * 1000
        midnight_gap_ms = least(
            unix_millis("burst_start") - day_start_ms,
            day_start_ms + DAY * 1000 - unix_millis("burst_end"),
        )
        runs = self.runs.read()
        merged_runs = unite_spans(
            runs.filter(midnight_gap_ms <= self._max_gap_ms), USER_AD, self._max_gap_ms
        )
        intraday_runs = runs.filter(midnight_gap_ms > self._max_gap_ms).drop(
            "click_date"
        )
        return intraday_runs.unionByName(merged_runs).filter(
            col("click_count") >= self._min_clicks
        )


class ClickPaymentsJob(StreamJob):
    """Joins each ad click to the payments made by the same user within the following hour.

    Either side can arrive first or arbitrarily late, so a stream-stream join could never evict state. Both sides
    are stored in tables instead, and each batch looks up only its own users in the same and adjacent hours.
    """

    def __init__(self, store: KeyedStore, blacklist: DataFrame):
        self.clicks = store.table(USER_CLICK_TIMES)
        self.payments = store.table(PAYMENTS)
        self.pairs = store.table(CLICK_PAYMENTS)
        self._blacklist = blacklist

    def prepare(self, messages: DataFrame, raw_actions: DataFrame) -> DataFrame:
        payment_actions = filter_signed_in(
            normalize_actions(filter_any_populated(raw_actions, "pay_product_ids"))
        ).filter(is_payment())
        payments = payment_actions.select(
            "user_id", "session_id", col("action_time").alias("pay_time")
        )
        clicks = drop_blacklisted(decode_clicks(messages), self._blacklist)
        events = clicks.select(
            "user_id", "message_id", "ad_id", "click_time"
        ).unionByName(payments, True)
        return events.withColumn(
            "epoch_hour", time_bucket_index(coalesce("click_time", "pay_time"), HOUR)
        )

    def handle(self, batch: DataFrame, load: Load) -> None:
        with cached(batch):
            clicks = batch.dropna(subset="click_time").select(self.clicks.schema.names)
            payments = (
                batch.dropna(subset="pay_time")
                .select(self.payments.schema.names)
                .distinct()
            )
            run_concurrently(
                batch.sparkSession,
                lambda: self.clicks.append(clicks, load),
                lambda: self.payments.insert_new(payments),
            )
            with (
                self.payments.look_up(
                    _expand_to_adjacent_hour(clicks, 1), USER_HOUR_KEY
                ) as later_payments,
                self.clicks.look_up(
                    _expand_to_adjacent_hour(payments, -1), USER_HOUR_KEY
                ) as earlier_clicks,
            ):
                new_click_pairs = _join_clicks_to_payments(clicks, later_payments)
                self.pairs.insert_new(
                    new_click_pairs.unionByName(
                        _join_clicks_to_payments(earlier_clicks, payments)
                    )
                )


def _join_clicks_to_payments(clicks: DataFrame, payments: DataFrame) -> DataFrame:
    """Equi-join on user and time bucket, which reduces skew from bot clicks and skips out-of-range payments."""
    payment_bucket = time_bucket_index("pay_time", JOIN_BUCKET_DURATION)
    buckets = explode(
        sequence(payment_bucket - HOUR // JOIN_BUCKET_DURATION, payment_bucket)
    )
    candidates = payments.drop("epoch_hour").withColumn("slot", buckets)
    joined = clicks.withColumn(
        "slot", time_bucket_index("click_time", JOIN_BUCKET_DURATION)
    ).join(candidates, ["user_id", "slot"])
    with_lag = joined.withColumn(
        "lag_ms", unix_millis("pay_time") - unix_millis("click_time")
    )
    return with_lag.filter(col("lag_ms").between(0, HOUR * 1000))


def _expand_to_adjacent_hour(df: DataFrame, hour_offset: int) -> DataFrame:
    hours = explode(array("epoch_hour", col("epoch_hour") + hour_offset))
    return df.select("user_id", hours.alias("epoch_hour")).distinct()

"""Tables that are updated incrementally, without rereading previously loaded actions."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    collect_list,
    collect_set,
    flatten,
    size,
)

from shoptrail.operators.categories import daily_category_counts
from shoptrail.operators.sessions import summarize_sessions
from shoptrail.sinks.parquet import ParquetStore
from shoptrail.sinks.tables import TableSpec
from shoptrail.sources.actions import DateRange
from shoptrail.sources.shop import Shop

# A session stays in its original date partition, even if later loads change its start or end time.
SESSIONS = TableSpec(
    "sessions",
    "session_id string, user_id bigint, start_time timestamp, end_time timestamp, step_length bigint, "
    "category_ids array<bigint>, last_filed_date date, first_filed_date date",
    keys=("session_id",),
    partition="first_filed_date",
)

DAILY_CATEGORIES = TableSpec(
    "daily_category_counts",
    "action_date date, category_id bigint, click_count bigint, order_count bigint, pay_count bigint",
    keys=("action_date", "category_id"),
    partition="action_date",
)


class IncrementalTable(ABC):
    """A table loaded in batches of complete date partitions. Each load uses its end date as the load id."""

    layout: TableSpec

    def __init__(self, store: ParquetStore):
        self.table = store.table(self.layout)

    def loaded_through(self) -> date | None:
        load_ids = self.table.loads()
        return date.fromisoformat(load_ids[-1]) if load_ids else None

    def catch_up(self, shop: Shop, end_dates: Sequence[date]) -> None:
        """Run one incremental load through each of ``end_dates``, resuming after the last loaded date."""
        for end_date in sorted(end_dates):
            watermark = self.loaded_through()
            if watermark is None or watermark < end_date:
                start_date = watermark + timedelta(days=1) if watermark else date.min
                self.apply(
                    shop.actions(DateRange(start_date, end_date)), end_date.isoformat()
                )

    @abstractmethod
    def apply(self, actions: DataFrame, load_id: str) -> None:
        """Merge one load idempotently, skipping it if ``load_id`` has already been applied."""


class SessionTable(IncrementalTable):
    """One row per session, merged when a session continues past midnight or has late-arriving actions."""

    layout = SESSIONS

    def apply(self, actions: DataFrame, load_id: str) -> None:
        """Upsert sessions, scanning only stored ids to find matches and rewriting only the affected partitions."""
        summaries = summarize_sessions(
            actions,
            category_ids=collect_set("click_category_id"),
            last_filed_date=F.max("filed_date"),
            earliest=F.min("filed_date"),
        )
        session_partitions = self.table.read().select("session_id", "first_filed_date")
        updates = summaries.join(session_partitions, "session_id", "left")
        updates = updates.withColumn(
            "first_filed_date", coalesce("first_filed_date", "earliest")
        )
        self.table.merge(updates, _merge_sessions, load_id)

    def sessions(self) -> DataFrame:
        df = self.table.read().withColumn(
            "category_ids", size("category_ids").cast("long")
        )
        return df.withColumnRenamed("category_ids", "category_count").drop(
            "first_filed_date"
        )


class DailyCategoryTable(IncrementalTable):
    """Category counts by action date. A load rewrites only the affected partitions, including those of late rows."""

    layout = DAILY_CATEGORIES

    def apply(self, actions: DataFrame, load_id: str) -> None:
        self.table.add(daily_category_counts(actions), load_id)


def _merge_sessions(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    return (
        stored.unionByName(loaded)
        .groupBy("session_id", "first_filed_date")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("step_length").alias("step_length"),
            array_distinct(flatten(collect_list("category_ids"))).alias("category_ids"),
            F.max("last_filed_date").alias("last_filed_date"),
        )
    )

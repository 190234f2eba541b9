"""Streaming versions of the session, page-flow and regional reports. Raw actions may arrive out of order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, struct, unix_seconds

from shoptrail.functions.times import HOUR, time_bucket_index, utc_date
from shoptrail.operators import pages, regions
from shoptrail.operators.ads import sum_clicks
from shoptrail.operators.sequences import build_weighted_steps
from shoptrail.operators.skew import count_duplicate_rows, compute_num_partitions
from shoptrail.sinks.journal import JournalStore
from shoptrail.sinks.tables import KeyedStore, TableSpec, Load
from shoptrail.sources.actions import (
    is_payment,
    normalize_actions,
    filter_any_populated,
)
from shoptrail.streaming.base import StreamJob
from shoptrail.streaming.leaders import refresh_leaders
from shoptrail.workspace import cached, run_concurrently

_VISIT_TYPE = "struct<action_time: timestamp, page_id: bigint>"
_BOUNDARY_FIELDS = f"opening {_VISIT_TYPE}, closing {_VISIT_TYPE}"
SESSION_HOUR_KEY = ["epoch_hour", "session_id"]

LIVE_SESSIONS = TableSpec(
    "live_sessions",
    f"session_id string, user_id bigint, step_length bigint, paid boolean, {_BOUNDARY_FIELDS}",
    keys=("session_id",),
    cluster="session_id",
    lowest=("user_id", "opening"),
    highest=("paid", "closing"),
)
PAGE_VISITS = TableSpec(
    "page_visits",
    "epoch_hour bigint, session_id string, action_time timestamp, page_id bigint, weight bigint",
    keys=(*SESSION_HOUR_KEY, "action_time", "page_id"),
    partition="epoch_hour",
    cluster="session_id",
)
SESSION_HOUR_BOUNDARIES = TableSpec(
    "session_hour_ends",
    f"epoch_hour bigint, session_id string, {_BOUNDARY_FIELDS}",
    keys=tuple(SESSION_HOUR_KEY),
    cluster="session_id",
    lowest=("opening",),
    highest=("closing",),
)
PAGE_TRANSITIONS = TableSpec(
    "page_moves",
    "from_page bigint, to_page bigint, weight bigint",
    keys=tuple(pages.TRANSITION_KEY),
)
LIVE_CONVERSION = TableSpec(
    "live_page_conversion",
    "flow string, step int, from_page bigint, to_page bigint, transition_count bigint, convert_rate double",
    keys=("flow", "step"),
)
AREA_PRODUCT_CLICKS = TableSpec(
    "daily_area_product_clicks",
    "action_date date, area string, product_id bigint, click_count bigint",
    keys=("action_date", "area", "product_id"),
    partition="action_date",
    cluster="product_id",
)
AREA_TOP_PRODUCTS = TableSpec(
    "daily_area_top3_product",
    "action_date date, area string, ranking int, product_id bigint, product_name string, click_count bigint",
    keys=("action_date", "area", "product_id"),
    partition="action_date",
)


class SessionSummaryJob(StreamJob):
    """Maintains a running summary per session. Each batch writes one row per session, which the table merges."""

    def __init__(self, store: JournalStore):
        self.table = store.table(LIVE_SESSIONS)

    def prepare(self, raw_actions: DataFrame) -> DataFrame:
        actions = normalize_actions(raw_actions).withColumns(
            {"step_length": lit(1), "paid": is_payment()}
        )
        return _to_boundary_visits(actions).select(self.table.schema.names)

    def handle(self, batch: DataFrame, load: Load) -> None:
        self.table.add(batch, load)

    def sessions(self) -> DataFrame:
        start_time = col("opening.action_time")
        end_time = col("closing.action_time")
        return self.table.read().select(
            "session_id",
            "user_id",
            start_time.alias("start_time"),
            (unix_seconds(end_time) - unix_seconds(start_time)).alias("visit_length"),
            "step_length",
            col("opening.page_id").alias("entry_page"),
            col("closing.page_id").alias("exit_page"),
            "paid",
        )


class PageConversionJob(StreamJob):
    """Publishes a page flow's conversion rates after each batch, correcting for out-of-order actions.

    The delta is the affected sessions' transition counts after the batch minus their counts before it. Only the
    session hours present in the batch are read in full; the other hours need just their first and last visit.
    Visits stay co-located by session and hour throughout, which reduces shuffles and improves compression.
    """

    def __init__(self, store: JournalStore, flow: Sequence[int]):
        self.visits = store.table(PAGE_VISITS)
        self.hour_ends = store.table(SESSION_HOUR_BOUNDARIES)
        self.moves = store.table(PAGE_TRANSITIONS)
        self.rates = store.table(LIVE_CONVERSION)
        self._flow = flow

    def prepare(self, raw_actions: DataFrame) -> DataFrame:
        actions = normalize_actions(raw_actions).withColumn(
            "epoch_hour", time_bucket_index("action_time", HOUR)
        )
        return actions.select(self.visits.keys)

    def handle(self, batch: DataFrame, load: Load) -> None:
        with cached(
            count_duplicate_rows(
                batch, SESSION_HOUR_KEY, "weight"
            ).sortWithinPartitions(self.visits.keys)
        ) as new_visits:
            # The deltas depend on the pre-batch visits, so apply them before updating the visits table.
            self._correct_moves(new_visits, load)
            rates = pages.compute_conversion_rates(
                pages.count_single_flow_steps(self.moves.read(), self._flow), "flow"
            )
            run_concurrently(
                batch.sparkSession,
                lambda: self.visits.add(new_visits, load),
                lambda: self.hour_ends.add(_to_boundary_visits(new_visits), load),
                lambda: self.rates.upsert(rates),
            )

    def _correct_moves(self, new_visits: DataFrame, load: Load) -> None:
        batch_keys = new_visits.select(SESSION_HOUR_KEY).distinct()
        # Only existing session hours have stored visits. There are usually few, so the rest avoid a shuffle.
        with (
            self.hour_ends.look_up(batch_keys, ["session_id"]) as boundaries,
            cached(boundaries),
            cached(
                boundaries.join(batch_keys, SESSION_HOUR_KEY, "left_semi").select(
                    SESSION_HOUR_KEY
                )
            ) as matched_keys,
            self.visits.look_up(matched_keys, SESSION_HOUR_KEY) as visits,
        ):
            other_hours = boundaries.join(matched_keys, SESSION_HOUR_KEY, "left_anti")
            existing_visits = visits.union(
                other_hours.select(
                    *SESSION_HOUR_KEY, inline(array("opening", "closing")), lit(1)
                )
            )
            with cached(existing_visits):
                self.moves.add(
                    _compute_transition_deltas(existing_visits, new_visits), load
                )


class AreaTopProductsJob(StreamJob):
    """Maintains the most clicked catalog products per day and area, re-ranking after each batch."""

    def __init__(
        self,
        store: KeyedStore,
        cities: DataFrame,
        products: DataFrame,
        n: int = regions.TOP_N_PRODUCTS,
    ):
        self.counts = store.table(AREA_PRODUCT_CLICKS)
        self.top_products = store.table(AREA_TOP_PRODUCTS)
        self._cities = cities
        self._products = products.select("product_id", "product_name")
        self._n = n

    def prepare(self, raw_actions: DataFrame) -> DataFrame:
        clicks = normalize_actions(
            filter_any_populated(raw_actions, "click_product_id")
        )
        return clicks.select(
            utc_date("action_time").alias("action_date"), "city_id", "click_product_id"
        )

    def handle(self, batch: DataFrame, load: Load) -> None:
        city_counts = regions.count_city_product_clicks(
            batch, self._cities, col("action_date")
        )
        area_counts = sum_clicks(city_counts, self.counts.keys).join(
            self._products, "product_id", "left_semi"
        )
        with cached(area_counts):
            self.counts.add(area_counts, load)
            with self.counts.look_up(area_counts, self.counts.keys) as totals:
                refresh_leaders(
                    self.top_products, area_counts, totals, self._n, self._with_names
                )

    def _with_names(self, top_products: DataFrame) -> DataFrame:
        return top_products.join(self._products, "product_id")


def _compute_transition_deltas(
    existing_visits: DataFrame, new_visits: DataFrame
) -> DataFrame:
    """Return the transitions over all visits, plus negative-weight retractions of those over ``existing_visits``."""
    keys = ["session_id", "sign"]
    num_partitions = compute_num_partitions(
        new_visits.sparkSession, new_visits.count() + 2 * existing_visits.count()
    )
    signed_visits = new_visits.withColumn("sign", lit(1)).unionByName(
        existing_visits.withColumn("sign", explode(lit([-1, 1])))
    )
    visit_counts = (
        signed_visits.repartition(num_partitions, "epoch_hour", *keys)
        .groupBy("epoch_hour", *keys, "action_time", "page_id")
        .agg(F.sum("weight").alias("weight"))
    )
    transitions = pages.to_transitions(
        build_weighted_steps(visit_counts, keys, "page_id", piece="epoch_hour")
    )
    return transitions.withColumn("weight", col("weight") * col("sign"))


def _to_boundary_visits(actions: DataFrame) -> DataFrame:
    """Initialize each row's first (``opening``) and last (``closing``) visit to the action itself."""
    visit = struct("action_time", "page_id")
    return actions.withColumns({"opening": visit, "closing": visit})

"""Parse the raw action log into typed actions. All transformations support batch and streaming DataFrames."""

from datetime import date
from functools import cache, reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, size, when

from shoptrail.functions.text import join_with_commas, parse_ids
from shoptrail.functions.times import (
    is_valid_date,
    is_valid_timestamp,
    parse_utc_timestamp,
)

NO_CLICK = -1
CLICK_COLUMNS = ("click_category_id", "click_product_id")
ID_LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)


class DateRange(NamedTuple):
    """An inclusive date range over the action log's ``date`` column."""

    start: date
    end: date

    def covers_raw_date(self) -> Column:
        """Build a range filter on the raw date string to allow predicate pushdown and file pruning."""
        return col("date").between(self.start.isoformat(), self.end.isoformat())


@cache
def validity_rules() -> dict[str, Column]:
    """Return the predicates a raw row must satisfy, keyed by rejection reason."""
    return {
        "no_session": col("session_id").isNotNull() & (col("session_id") != ""),
        "bad_date": is_valid_date(col("date")),
        "bad_time": is_valid_timestamp(col("action_time")),
    }


def filter_valid_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that pass all validation rules, unchanged."""
    return raw_df.filter(reduce(and_, validity_rules().values()))


def get_rejected_actions(raw_df: DataFrame) -> DataFrame:
    """Return the invalid raw rows with an added ``reason`` column naming the first failed rule."""
    rules = validity_rules()
    reason = coalesce(*(when(~rule, name) for name, rule in rules.items()))
    return raw_df.filter(~reduce(and_, rules.values())).withColumn("reason", reason)


def filter_any_populated(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Keep raw rows where any of ``columns`` is populated, to select searches, clicks, orders or payments.

    The predicate can be pushed down to the scan, so other action types are skipped before parsing.
    """
    return raw_df.filter(reduce(or_, (_is_populated(column) for column in columns)))


def normalize_actions(raw_df: DataFrame) -> DataFrame:
    """Return valid actions with parsed dates and timestamps, null for no click or search, and ID lists as arrays."""
    return filter_valid_rows(raw_df).select(*_typed_columns())


def serialize_id_lists(actions_df: DataFrame) -> DataFrame:
    """Convert ID arrays to comma-separated strings (null if empty) for sinks without array support."""
    return actions_df.withColumns(
        {
            name: when(size(name) > 0, join_with_commas(col(name)))
            for name in ID_LIST_COLUMNS
        }
    )


def is_order() -> Column:
    return size("order_product_ids") > 0


def is_payment() -> Column:
    return size("pay_product_ids") > 0


@cache
def _typed_columns() -> tuple[Column | str, ...]:
    return (
        col("date").try_cast("date").alias("filed_date"),
        "user_id",
        "session_id",
        "page_id",
        parse_utc_timestamp(col("action_time")).alias("action_time"),
        *(
            when(_is_populated(column), col(column)).alias(column)
            for column in ("search_keyword", *CLICK_COLUMNS)
        ),
        *(parse_ids(column).alias(column) for column in ID_LIST_COLUMNS),
        "city_id",
    )


def _is_populated(column: str) -> Column:
    return col(column) != (NO_CLICK if column in CLICK_COLUMNS else "")

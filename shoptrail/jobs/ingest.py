"""Ingestion jobs for raw actions: type conversion and deduplication."""

from pyspark.sql import DataFrame

from shoptrail.jobs.reports import REJECTED_ACTIONS
from shoptrail.operators.quality import count_duplicates, daily_excess
from shoptrail.sinks.parquet import ParquetStore, ParquetTable
from shoptrail.sinks.tables import TableSpec, ReportRun
from shoptrail.sources import schemas
from shoptrail.sources.actions import (
    normalize_actions,
    get_rejected_actions,
    filter_valid_rows,
)
from shoptrail.workspace import cached, materialize, run_concurrently

TYPED_ACTIONS = "typed_actions"
DISTINCT_ACTIONS = TableSpec(
    "distinct_actions", schemas.SCHEMAS[schemas.ACTIONS], partition="date"
)


def write_typed_actions(raw_df: DataFrame, store: ParquetStore) -> ParquetTable:
    """Write typed valid actions, overwriting their date partitions, and append invalid rows to the reject table."""
    actions = normalize_actions(raw_df)
    table = store.table(
        TableSpec(TYPED_ACTIONS, actions.schema, partition="filed_date")
    )
    run_concurrently(
        store.spark,
        lambda: table.replace_partitions(actions),
        lambda: ReportRun(store).append(REJECTED_ACTIONS, get_rejected_actions(raw_df)),
    )
    return table


def write_distinct_actions(raw_df: DataFrame, store: ParquetStore) -> DataFrame:
    """Write valid rows unchanged, dropping exact duplicates, and return the number removed per day."""
    with cached(count_duplicates(filter_valid_rows(raw_df))) as duplicate_counts:
        store.table(DISTINCT_ACTIONS).replace_partitions(duplicate_counts)
        return materialize(daily_excess(duplicate_counts), "daily-excess")

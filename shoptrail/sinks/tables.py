"""Storage-agnostic interfaces for output tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shoptrail.workspace import new_run_id, create_empty_df

RUN_ID_COLUMN = "run_id"
CLEARED = "cleared"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, primary key columns (``keys``), storage layout and merge rules.

    ``partition`` is a column with few distinct values per write, such as a date or run ID. Rows are clustered by
    it and by the ``cluster`` key to enable data skipping in lookups. Additive writes sum each value column, but
    take the minimum of columns in ``lowest`` and the maximum of columns in ``highest``.
    """

    name: str
    schema: StructType | str
    keys: tuple[str, ...] = ()
    partition: str | None = None
    cluster: str | None = None
    lowest: tuple[str, ...] = ()
    highest: tuple[str, ...] = ()


class Load(NamedTuple):
    """An idempotency key for a write, such as a streaming micro-batch. Loads in a series are applied in order."""

    series: str
    number: int = 0

    def part(self, name: str) -> "Load":
        """Derive the idempotency key for an additional write to the same table within this load."""
        return Load(f"{self.series}/{name}", self.number)


class Table(ABC):
    """A table written in whole partitions, such as one per report run."""

    def __init__(self, spark: SparkSession, layout: TableSpec):
        self.spark = spark
        self.layout = layout
        schema = (
            StructType.fromDDL(layout.schema)
            if isinstance(layout.schema, str)
            else layout.schema
        )
        self.schema = schema.toNullable()
        self.keys = list(layout.keys)
        self.values = [name for name in self.schema.names if name not in layout.keys]

    @abstractmethod
    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read the table, optionally restricted to ``partitions``."""

    @abstractmethod
    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``."""

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(self.schema)

    def _no_rows(self) -> DataFrame:
        return create_empty_df(self.spark, self.schema)


class KeyedTable(Table):
    """A single-writer table with atomic writes whose cost is proportional to the incoming data.

    A write is a no-op if its ``load`` has already been applied.
    """

    @abstractmethod
    def look_up(
        self, df: DataFrame, join_keys: Sequence[str]
    ) -> AbstractContextManager[DataFrame]:
        """Yield the stored rows that match ``df`` on ``join_keys``, valid only inside the ``with`` block."""

    @abstractmethod
    def append(self, df: DataFrame, load: Load | None = None) -> None:
        """Append ``df`` without modifying existing rows."""

    @abstractmethod
    def insert_new(self, df: DataFrame) -> None:
        """Deduplicate ``df`` by key and insert the rows whose keys are not yet in the table."""

    @abstractmethod
    def replace_groups(
        self, df: DataFrame, group: Sequence[str], load: Load | None = None
    ) -> None:
        """Delete existing rows that match ``df`` on the ``group`` columns, then insert ``df``.

        A row with the optional `CLEARED` column set to true is a tombstone: it deletes its group and is not inserted.
        """

    @abstractmethod
    def add(self, df: DataFrame, load: Load) -> None:
        """Insert new keys and increment the values of existing ones. Delete keys whose counts all net to zero."""

    @abstractmethod
    def has_load(self, load: Load) -> bool:
        """Return whether the load has been applied."""

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys, overwrite existing ones and leave other rows unchanged."""
        self.replace_groups(df, self.keys)

    def replace_partitions(self, df: DataFrame) -> None:
        self.replace_groups(df, [self.layout.partition])

    def _flagged(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema plus the `CLEARED` tombstone flag, which defaults to false."""
        flagged_df = df if CLEARED in df.columns else df.withColumn(CLEARED, lit(False))
        return flagged_df.to(StructType([*self.schema]).add(CLEARED, "boolean"))


class Store(ABC):
    """A storage backend for tables."""

    spark: SparkSession

    @abstractmethod
    def table(self, layout: TableSpec) -> Table:
        """Return the table for ``layout``, which is empty until first written."""


class KeyedStore(Store):
    """A storage backend for the keyed tables used by streaming jobs."""

    @abstractmethod
    def table(self, layout: TableSpec) -> KeyedTable:
        """Return the table for ``layout``, which is empty until first written."""


class ReportRun:
    """A single batch job run. Reports are appended under a new run ID, leaving earlier runs unchanged."""

    def __init__(self, store: Store):
        self.run_id = new_run_id()
        self._store = store
        self._tables: dict[str, Table] = {}

    def append(self, name: str, report_df: DataFrame) -> None:
        run_df = report_df.select(lit(self.run_id).alias(RUN_ID_COLUMN), "*")
        self._tables[name] = self._store.table(
            TableSpec(name, run_df.schema, partition=RUN_ID_COLUMN)
        )
        # Unlike a plain append, overwriting this run's partition is idempotent and safe with concurrent runs.
        self._tables[name].replace_partitions(run_df)

    def read(self, name: str) -> DataFrame:
        """Read the rows that this run wrote to a report table."""
        return self._tables[name].read([self.run_id])


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect a column's sorted distinct values to the driver.

    Use only for columns whose cardinality does not grow with data volume, such as the dates in a nightly load.
    """
    return sorted(value for (value,) in df.select(column).distinct().collect())

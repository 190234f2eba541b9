"""Catalog tables read by the batch jobs, persisted so that any later process can discover them."""

import hashlib
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail.files import StorageDirectory
from shoptrail.sources.schemas import SCHEMAS
from shoptrail.sources.shop import CATALOG_TABLES, Shop
from shoptrail.workspace import run_concurrently


class NotLoaded(LookupError):
    """Raised when the warehouse location has no committed load."""


class Warehouse:
    """Action, user and product tables stored at ``location`` and registered in the session catalog under ``database``.

    Each load writes to its own directory and is committed once all three tables are written, so readers never see
    a partial load and a failed load loses no data. The latest load supersedes earlier ones, whose directories may
    then be expired. It is resolved from the files alone, so no metastore is needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        database: str | None = None,
    ):
        if not (location or database):
            raise ValueError("A warehouse needs a location or a database name")
        self.spark = spark
        self.folder = StorageDirectory(
            spark,
            location or f"{spark.conf.get('spark.sql.warehouse.dir')}/{database}.db",
        )
        self.database = (
            database
            or f"shoptrail_{hashlib.sha256(self.folder.path.encode()).hexdigest()[:16]}"
        )

    def load(self, source: Shop) -> Shop:
        """Validate all schemas, copy the three tables unchanged, and return a dataset backed by the copies."""
        for table in CATALOG_TABLES:
            source.check_schema(table)
        version = (
            max((int(name.partition("-")[0]) for name in self._loads()), default=0) + 1
        )
        load_dir = f"loads/{version:08}-{uuid.uuid4().hex}"
        writes = (
            partial(
                _write_table, source.raw(table), self.folder / f"{load_dir}/{table}"
            )
            for table in CATALOG_TABLES
        )
        run_concurrently(self.spark, *writes)
        self.folder.touch(f"{load_dir}/_LOADED")
        return self.open(source.folder)

    def open(self, data_dir: str) -> Shop:
        """Point the catalog tables at the latest load. The returned dataset reads other tables from ``data_dir``."""
        if not (loads := self._loads()):
            raise NotLoaded(f"No warehouse has been loaded at {self.folder.path}")
        database_args = {"name": self.database, "path": self.folder.path}
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
            database_args,
        )
        for table in CATALOG_TABLES:
            table_args = {
                "name": f"{self.database}.{table}",
                "path": self.folder.uri(f"loads/{loads[-1]}/{table}"),
            }
            definition = f"({SCHEMAS[table]}) USING parquet LOCATION :path"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) {definition}", table_args
            )
            self.spark.sql(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path", table_args
            )
        return Shop(self.spark, data_dir, self.database)

    def _loads(self) -> list[str]:
        return [
            name
            for name in self.folder.children("loads")
            if self.folder.has(f"loads/{name}/_LOADED")
        ]


def _write_table(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as Parquet, clustered by the raw ``date`` column if present.

    Partitioning by date would turn empty strings into nulls. Date filters can still skip data using file statistics.
    """
    if "date" in rows.columns:
        rows = rows.hint("rebalance", "date").sortWithinPartitions("date")
    rows.write.parquet(path)

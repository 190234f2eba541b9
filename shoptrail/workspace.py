"""Helpers for multi-step jobs: output paths, intermediate tables, scoped caching and concurrent actions."""

import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shoptrail.files import StorageDirectory

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
OUTPUT_DIR_CONFIG_KEY = "spark.shoptrail.output.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
    return sc.getCheckpointDir()


def get_output_dir(spark: SparkSession) -> str:
    """Return the default output directory. Unlike the shared directory, it must be durable.

    Unless configured, it is under Spark's warehouse directory. On a cluster whose warehouse is still on the
    submitting machine's local disk, it falls back to the shared directory.
    """
    if configured_dir := spark.conf.get(OUTPUT_DIR_CONFIG_KEY, None):
        return configured_dir.rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    is_accessible = (
        is_local_mode(spark) or warehouse_dir != f"file:{Path.cwd()}/spark-warehouse"
    )
    return f"{warehouse_dir if is_accessible else get_shared_dir(spark)}/shoptrail"


def resolve_output_path(spark: SparkSession, output: str | None, label: str) -> str:
    """Return ``output`` if provided; otherwise generate and log a new path under the output directory."""
    if output:
        return output.rstrip("/")
    path = f"{get_output_dir(spark)}/{label}/{new_run_id()}"
    logging.getLogger("shoptrail").info("Writing %s to %s", label, path)
    return path


def new_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back.

    This truncates the lineage, lets multiple consumers reuse one computation, and gives the planner accurate
    size statistics, so it broadcasts the result only if it is actually small.
    """
    return _written(rows, new_scratch_path(rows.sparkSession, label))


class Scratch:
    """Context manager that stores intermediate tables in a temporary directory and deletes it on exit.

    Results that outlive the block must not depend on these tables, so pass them through `materialize`.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._folder = StorageDirectory(spark, new_scratch_path(spark, label))
        self._names: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.discard("")

    def table(self, rows: DataFrame) -> DataFrame:
        """Like `materialize`, but the files are deleted when the ``with`` block exits."""
        name = uuid.uuid4().hex
        materialized = _written(rows, self._folder / name)
        self._names[materialized] = name
        return materialized

    def release(self, *tables: DataFrame) -> None:
        """Delete intermediate tables that are no longer needed. DataFrames not created by `table` are ignored."""
        for table in tables:
            if table in self._names:
                self._folder.discard(self._names.pop(table))

    def replace(self, previous: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration's state, then release the ``previous`` state it was computed from."""
        materialized = self.table(rows)
        self.release(previous)
        return materialized


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and can prune from joins and unions."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema.toNullable()).alias("row"))
        .select("row.*")
        .limit(0)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from their lineage."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, wait for all to finish, and re-raise the first failure, if any."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

"""Tables stored as plain partitioned Parquet directories, readable by any Spark job."""

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.files import StorageDirectory
from shoptrail.sinks.tables import (
    RUN_ID_COLUMN,
    TableSpec,
    Store,
    Table,
    collect_distinct_values,
)
from shoptrail.workspace import cached, get_output_dir, resolve_output_path

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class ParquetTable(Table):
    """A Parquet table suited to nightly loads. Merges read and rewrite only the affected partitions.

    Parquet has no transactions, so a merge writes its result to a staging directory before overwriting the
    target partitions. If the overwrite is interrupted, the next merge completes it from the staged copy.
    Until then, readers may see a mix of old and new partitions.
    """

    def __init__(self, spark: SparkSession, root: StorageDirectory, layout: TableSpec):
        super().__init__(spark, layout)
        self.path = root / layout.name
        self._root = root
        self._staging = f"_staging/{layout.name}"
        self._loads = f"_loads/{layout.name}"

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        name = self.layout.name
        subdirs = (
            [name]
            if partitions is None
            else [
                f"{name}/{self.layout.partition}={_to_path_segment(p)}"
                for p in partitions
            ]
        )
        paths = [self._root / subdir for subdir in subdirs if self._root.has(subdir)]
        if not paths:
            return self._no_rows()
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(self.schema.names)

    def replace_partitions(self, df: DataFrame) -> None:
        self._finish_interrupted_merge()
        self._overwrite_partitions(self._clustered(df))

    def add(self, df: DataFrame, load_id: str) -> None:
        """Insert new keys and increment the values of existing ones. Idempotent per ``load_id``."""
        sum_exprs = [F.sum(name).alias(name) for name in self.values]
        self.merge(
            df,
            lambda existing_df, incoming_df: existing_df.unionByName(incoming_df)
            .groupBy(self.keys)
            .agg(*sum_exprs),
            load_id,
        )

    def merge(self, df: DataFrame, merge_fn: MergeFunction, load_id: str) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, incoming_df)``. Idempotent per ``load_id``."""
        if self.has_load(load_id):
            return
        staging_dir = f"{self._staging}/{uuid.uuid4().hex}-{load_id}"
        with cached(self._conform(df)) as incoming_df:
            existing_df = self.read(
                collect_distinct_values(incoming_df, self.layout.partition)
            )
            self._clustered(merge_fn(existing_df, incoming_df)).write.parquet(
                self._root / staging_dir
            )
        self._root.touch(f"{staging_dir}/_READY")
        self._publish(staging_dir)
        self._root.discard(f"{staging_dir}/_READY")
        self._root.discard(staging_dir)

    def has_load(self, load_id: str) -> bool:
        self._finish_interrupted_merge()
        return self._root.has(f"{self._loads}/{_to_path_segment(load_id)}")

    def loads(self) -> list[str]:
        """Return the sorted IDs of all applied loads."""
        self._finish_interrupted_merge()
        return self._root.children(self._loads)

    def _finish_interrupted_merge(self) -> None:
        for name in self._root.children(self._staging):
            staging_dir = f"{self._staging}/{name}"
            if self._root.has(f"{staging_dir}/_READY") and not self._root.has(
                f"{staging_dir}/_PUBLISHED"
            ):
                self._publish(staging_dir)
                self._root.touch(f"{staging_dir}/_PUBLISHED")

    def _publish(self, staging_dir: str) -> None:
        self._overwrite_partitions(
            self.spark.read.schema(self.schema).parquet(self._root / staging_dir)
        )
        load_id = staging_dir.rpartition("/")[2].partition("-")[2]
        self._root.touch(f"{self._loads}/{load_id}")

    def _overwrite_partitions(self, df: DataFrame) -> None:
        writer = df.write.partitionBy(self.layout.partition).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path)

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition to avoid small files. Spark splits oversized partitions."""
        is_multi_partition = self.layout.partition != RUN_ID_COLUMN
        return self._conform(df).hint(
            "rebalance", *([self.layout.partition] if is_multi_partition else [])
        )


class ParquetStore(Store):
    """A store of Parquet tables, with one subdirectory per table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = StorageDirectory(spark, path)

    @classmethod
    def at(
        cls, spark: SparkSession, output: str | None, purpose: str
    ) -> "ParquetStore":
        """Open the store at ``output``, defaulting to an empty store in the output directory."""
        return cls(spark, resolve_output_path(spark, output, purpose))

    @classmethod
    def for_reports(
        cls, spark: SparkSession, output: str | None = None
    ) -> "ParquetStore":
        """Open the store at ``output``, defaulting to the reports directory shared by all runs."""
        return cls(spark, output or f"{get_output_dir(spark)}/reports")

    def table(self, layout: TableSpec) -> ParquetTable:
        return ParquetTable(self.spark, self.folder, layout)


def _to_path_segment(value: object) -> str:
    """Convert ``value`` to a path segment, rejecting anything that would need escaping."""
    if not re.fullmatch(r"\w[\w.-]*", str(value), re.ASCII):
        raise ValueError(f"{value!r} may hold only letters, digits, '_', '.' and '-'")
    return str(value)

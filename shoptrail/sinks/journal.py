"""Merge-on-read keyed tables, stored as a journal of changes in Parquet.

Each write stores only its incoming rows in a new directory under ``changes/`` and is committed once a manifest in
``versions/`` lists that directory. Reads merge the listed directories using a window and an aggregation. Whenever
`FOLD_AT` directories accumulate at the same compaction level, they are compacted into one, so both the directory
count and write amplification grow logarithmically with the number of writes.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, greatest, lit, pmod, when
from pyspark.sql.types import StructType

from shoptrail.files import StorageDirectory
from shoptrail.sinks.tables import CLEARED, KeyedStore, KeyedTable, TableSpec, Load
from shoptrail.workspace import cached, resolve_output_path

FOLD_AT = 8
# Files are sorted by hash bucket. The bucket count bounds the size of the IN list in a lookup filter.
NUM_BUCKETS = 1024


@dataclass(frozen=True)
class Change:
    """A directory of rows to append, aggregate (``added``), or overwrite groups keyed by the ``replaced`` columns."""

    added: bool = False
    replaced: list[str] = field(default_factory=list)
    folds: int = 0
    name: str = ""


@dataclass(frozen=True)
class Version:
    """A table manifest listing its changes, oldest first, and the last applied load of each series."""

    number: int = 0
    changes: list[Change] = field(default_factory=list)
    loads: dict[str, int] = field(default_factory=dict)

    def is_due_for_folding(self) -> bool:
        compaction_levels = [change.folds for change in self.changes[-FOLD_AT:]]
        return (
            len(compaction_levels) == FOLD_AT
            and max(compaction_levels) == compaction_levels[-1]
        )


class JournalTable(KeyedTable):
    """A keyed table whose DataFrames are snapshots of the version that was current when they were created.

    A snapshot stays readable through the next compaction. The one after that deletes superseded files written by
    this instance. Superseded files from earlier processes are no longer read, but are not deleted.
    """

    def __init__(self, spark: SparkSession, root: StorageDirectory, layout: TableSpec):
        super().__init__(spark, layout)
        self._folder = StorageDirectory(spark, root / layout.name)
        self._sorted_by = [name for name in (layout.partition, layout.cluster) if name]
        self._written: set[str] = set()
        self._superseded: set[str] = set()

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        df = self._current(self.version().changes)
        if partitions is None:
            return df
        return df.filter(
            col(self.layout.partition)
            .cast("string")
            .isin([str(value) for value in partitions])
        )

    @contextmanager
    def look_up(self, df: DataFrame, join_keys: Sequence[str]) -> Iterator[DataFrame]:
        changes = self.version().changes
        bucketed_keys = [name for name in self._sorted_by if name in join_keys]
        predicates = []
        if changes and bucketed_keys:
            buckets = df.agg(
                *(collect_set(self._bucket(name)) for name in bucketed_keys)
            ).first()
            predicates = [
                f"{name}_bucket IN ({str(bucket_ids)[1:-1]})"
                for name, bucket_ids in zip(bucketed_keys, buckets)
            ]
            changes = changes if all(buckets) else []
        yield self._current(changes, predicates, df.select(*join_keys))

    def append(self, df: DataFrame, load: Load | None = None) -> None:
        self._commit(df, Change(), load)

    def insert_new(self, df: DataFrame) -> None:
        incoming_df = self._conform(df).dropDuplicates(self.keys)
        if not self.version().changes:
            self.append(incoming_df)
            return
        with cached(incoming_df), self.look_up(incoming_df, self.keys) as existing_df:
            self.append(incoming_df.join(existing_df, self.keys, "left_anti"))

    def replace_groups(
        self, df: DataFrame, group: Sequence[str], load: Load | None = None
    ) -> None:
        self._commit(df, Change(replaced=list(group)), load)

    def add(self, df: DataFrame, load: Load) -> None:
        self._commit(self._added_up(df), Change(added=True), load)

    def has_load(self, load: Load) -> bool:
        return self.version().loads.get(load.series, -1) >= load.number

    def version(self) -> Version:
        manifest = _read_latest_version(self._folder)
        if not manifest:
            return Version()
        return Version(
            manifest["number"],
            [Change(**change) for change in manifest["changes"]],
            manifest["loads"],
        )

    def _commit(self, df: DataFrame, change: Change, load: Load | None) -> None:
        version = self.version()
        if load and version.loads.get(load.series, -1) >= load.number:
            return
        version = self._publish(
            replace(version, loads=version.loads | dict([load] if load else [])),
            df,
            change,
        )
        while version.is_due_for_folding():
            version = self._fold(version)
        if version.changes[-1].folds:
            self._release_superseded(version)

    def _fold(self, version: Version) -> Version:
        """Compact the last `FOLD_AT` changes into one of the same type. Mixed types require a full compaction."""
        retained, to_compact = version.changes[:-FOLD_AT], version.changes[-FOLD_AT:]
        compacted = replace(to_compact[-1], folds=to_compact[-1].folds + 1)
        if any(
            (change.added, change.replaced) != (compacted.added, compacted.replaced)
            for change in to_compact
        ):
            retained, to_compact, compacted = (
                [],
                version.changes,
                Change(folds=version.changes[0].folds + 1),
            )
        df = self._merged(self._stored(to_compact), to_compact)
        df = df if retained else df.filter(~col(CLEARED))
        return self._publish(
            replace(version, changes=retained), df.hint("rebalance"), compacted
        )

    def _publish(self, version: Version, df: DataFrame, change: Change) -> Version:
        """Write ``df`` to a new change directory, then publish the next version with that change appended."""
        change = replace(change, name=f"v{version.number + 1:012}-{uuid.uuid4().hex}")
        version = replace(
            version, number=version.number + 1, changes=[*version.changes, change]
        )
        bucket_columns = {
            f"{name}_bucket": self._bucket(name) for name in self._sorted_by
        }
        df = self._flagged(df)
        df = (
            df.withColumns(bucket_columns).sortWithinPartitions(*bucket_columns)
            if bucket_columns
            else df
        )
        df.write.parquet(self._folder / _change_folder(change))
        layout = asdict(replace(self.layout, schema=self.schema.toDDL()))
        self._folder.publish_text(
            _version_file(version), json.dumps(asdict(version) | {"layout": layout})
        )
        self._written |= {_change_folder(change), _version_file(version)}
        return version

    def _release_superseded(self, version: Version) -> None:
        for name in self._superseded:
            self._folder.discard(name)
        self._written -= self._superseded
        self._superseded = self._written - {
            _version_file(version),
            *map(_change_folder, version.changes),
        }

    def _current(
        self,
        changes: list[Change],
        predicates: Sequence[str] = (),
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Merge ``changes`` into a snapshot, filtering first where possible to avoid shuffling unneeded rows."""
        if not changes:
            return self._no_rows()

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return reduce(DataFrame.where, predicates, df).join(
                keys, keys.columns, "left_semi"
            )

        if keys is None:
            df = self._merged(self._stored(changes), changes)
        elif all(
            set(keys.columns) <= set(change.replaced or self.keys) for change in changes
        ):
            df = self._merged(filter_by_keys(self._stored(changes)), changes)
        else:
            # Merge before filtering: a row may be superseded by one in the same group with a different lookup key.
            df = self._merged(self._stored(changes), changes).join(
                keys, keys.columns, "left_semi"
            )
        return df.filter(~col(CLEARED)).select(self.schema.names)

    def _stored(self, changes: list[Change]) -> DataFrame:
        schema = (
            StructType([*self.schema]).add(CLEARED, "boolean").add("change", "string")
        )
        for name in self._sorted_by:
            schema.add(f"{name}_bucket", "integer")
        reader = self.spark.read.schema(schema).option(
            "basePath", self._folder / "changes"
        )
        return reader.parquet(
            *(self._folder / _change_folder(change) for change in changes)
        )

    def _merged(self, df: DataFrame, changes: list[Change]) -> DataFrame:
        later_changes = changes[1:]
        change_col = col("change")
        latest_replacements = {
            f"replaced_in_{index}": F.max(
                when(
                    change_col.isin(
                        [
                            change.name
                            for change in later_changes
                            if tuple(change.replaced) == group
                        ]
                    ),
                    change_col,
                )
            ).over(Window.partitionBy(*group))
            for index, group in enumerate(
                {tuple(change.replaced) for change in later_changes} - {()}
            )
        }
        if latest_replacements:
            df = df.withColumns(latest_replacements).filter(
                change_col == greatest(change_col, *latest_replacements)
            )
        if any(change.added for change in later_changes):
            df = self._added_up(df.filter(~col(CLEARED))).withColumn(
                CLEARED, lit(False)
            )
        return df

    def _added_up(self, df: DataFrame) -> DataFrame:
        """Aggregate by key, dropping keys whose counts net to zero unless an input row had all-zero counts."""
        agg_functions = dict.fromkeys(self.layout.lowest, F.min) | dict.fromkeys(
            self.layout.highest, F.max
        )
        nonzero_checks = [
            col(name) != 0 for name in self.values if name not in agg_functions
        ]
        any_nonzero = reduce(or_, nonzero_checks, lit(False))
        agg_exprs = (
            agg_functions.get(name, F.sum)(name).alias(name) for name in self.values
        )
        totals_df = df.groupBy(self.keys).agg(
            bool_or(~any_nonzero).alias("was_zero"), *agg_exprs
        )
        return totals_df.filter(any_nonzero | col("was_zero"))

    def _bucket(self, name: str) -> Column:
        return pmod(
            F.hash(col(name).cast(self.schema[name].dataType)), lit(NUM_BUCKETS)
        )


class JournalStore(KeyedStore):
    """A store of journal tables, with one subdirectory per table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = StorageDirectory(spark, path)

    @classmethod
    def at(
        cls, spark: SparkSession, output: str | None, purpose: str
    ) -> "JournalStore":
        """Open the store at ``output``, defaulting to an empty store in the output directory."""
        return cls(spark, resolve_output_path(spark, output, purpose))

    def table(self, layout: TableSpec) -> JournalTable:
        return JournalTable(self.spark, self.folder, layout)

    def read(self, name: str) -> DataFrame:
        """Read a table's current snapshot by name, using the spec stored in its manifest."""
        manifest = _read_latest_version(
            StorageDirectory(self.spark, self.folder / name)
        )
        if not manifest:
            raise FileNotFoundError(f"There is no table {name} in {self.folder.path}")
        return self.table(TableSpec(**manifest["layout"])).read()


def _read_latest_version(table: StorageDirectory) -> dict | None:
    files = [name for name in table.children("versions") if name.endswith(".json")]
    return json.loads(table.read_text(f"versions/{files[-1]}")) if files else None


def _change_folder(change: Change) -> str:
    return f"changes/change={change.name}"


def _version_file(version: Version) -> str:
    return f"versions/{version.number:012}.json"

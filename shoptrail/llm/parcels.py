"""Shuffle and group large numbers of small records, such as one per word of a corpus.

One Spark row per record would take several times the size of the text. Instead, each task packs its records
into one compressed row per bucket, and Spark groups the packed rows.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from shoptrail.llm.arrays import mark_run_starts

PACKED_RECORDS_SCHEMA = "bucket int, lane long, n_records long, payload binary"
FAN_OUT = 8192


@dataclass(frozen=True)
class HashPartitioner:
    """Partition records of a NumPy structured ``dtype`` into ``n_buckets`` using the hash function ``route``.

    ``combine`` performs map-side pre-aggregation. Each task writes to at most ``fan_out`` destinations to keep
    packed rows large. If there are more buckets, records are shuffled in multiple stages, from coarse to fine.
    """

    dtype: np.dtype
    n_buckets: int
    route: Callable[[np.ndarray], np.ndarray]
    combine: Callable[[np.ndarray], np.ndarray] = np.asarray
    fan_out: int = FAN_OUT

    def send(self, records: np.ndarray) -> pa.Table:
        """Pack records into `PACKED_RECORDS_SCHEMA` rows for the first shuffle stage."""
        return self._parcels(records, self._widths()[0])

    def receive(
        self,
        packed_df: DataFrame,
        process_bucket: Callable[[np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Shuffle the packed rows and call ``process_bucket`` once per bucket with all of its records."""
        for width, next_width in pairwise(self._widths()):
            packed_df = self._forward(packed_df, width, next_width)
        # Assign buckets to partitions round-robin. They are few and large, so hash partitioning would cause skew.
        n_partitions = min(
            self.n_buckets,
            int(packed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        groups = packed_df.repartitionById(n_partitions, "bucket").groupBy("bucket")
        return groups.applyInArrow(
            lambda group: process_bucket(unpack_records(group, self.dtype)), schema
        )

    def _widths(self) -> list[int]:
        """Return the number of buckets covered by one packed row at each shuffle stage."""
        n_stages = next(
            stages for stages in count(1) if self.fan_out**stages >= self.n_buckets
        )
        stage_fan_out = math.ceil(self.n_buckets ** (1 / n_stages))
        return [
            stage_fan_out**remaining_stages
            for remaining_stages in reversed(range(n_stages))
        ]

    def _forward(self, packed_df: DataFrame, width: int, next_width: int) -> DataFrame:
        """Repartition each range of ``width`` buckets into ranges of ``next_width``, using ``width`` salted groups."""
        groups = packed_df.withColumn("lane", pmod("lane", lit(width))).groupBy(
            "bucket", "lane"
        )
        return groups.applyInArrow(
            lambda group: self._parcels(unpack_records(group, self.dtype), next_width),
            PACKED_RECORDS_SCHEMA,
        )

    def _parcels(self, records: np.ndarray, width: int) -> pa.Table:
        records = self.combine(records)
        hashes = self.route(records)
        buckets = ((hashes >> 32) * self.n_buckets >> 32) // width
        order = np.argsort(
            buckets.astype(np.min_scalar_type(self.n_buckets)), kind="stable"
        )
        buckets = buckets[order].astype(np.int32)
        starts = np.flatnonzero(mark_run_starts(buckets))
        ends = np.r_[starts, len(order)][1:]
        record_bytes = (
            records.take(order).view(np.uint8).reshape(-1, self.dtype.itemsize)
        )
        # Transpose into byte planes so the high bytes of ids and positions form long, compressible runs.
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = [
            compress(record_bytes[start:end].T.copy())
            for start, end in zip(starts, ends)
        ]
        # The salt (the lane column) depends on the records but not their order, so task retries are deterministic.
        salts = np.add.reduceat(hashes[order], starts).view(np.int64)
        columns = [
            buckets[starts],
            salts,
            ends - starts,
            pa.array(payloads, pa.binary()),
        ]
        return pa.table(columns, names=["bucket", "lane", "n_records", "payload"])


def unpack_records(
    packed_rows: pa.Table | pa.RecordBatch, dtype: np.dtype
) -> np.ndarray:
    """Decompress one or more packed rows into a single array of records."""
    record_counts = packed_rows["n_records"].to_pylist()
    record_bytes = np.empty((sum(record_counts), dtype.itemsize), np.uint8)
    decompress = zstandard.ZstdDecompressor().decompress
    start = 0
    for n_records, payload in zip(record_counts, packed_rows["payload"].to_pylist()):
        record_bytes[start : start + n_records] = (
            np.frombuffer(decompress(payload), np.uint8).reshape(-1, n_records).T
        )
        start += n_records
    return record_bytes.view(dtype).ravel()

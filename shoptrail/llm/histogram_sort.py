"""Range partitioning into shards of near-equal byte size using histogram sort (Kalé and Krishnan, ICPP 1993).

Each pass probes candidate boundaries in the key space, counts the exact bytes between them across all
partitions, and refines the probes around splitters that are still out of tolerance. These passes read only keys
and sizes; the documents themselves are shuffled once, at the end.
"""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    from_json,
    lit,
    lpad,
    octet_length,
    row_number,
    xxhash64,
)

from shoptrail.llm.corpus import (
    NULL_ID_SENTINEL,
    wrap_input_row,
    unwrap_input_row,
    text_or_empty,
)
from shoptrail.workspace import Scratch

ROW_OVERHEAD_BYTES = 16
RANGE_BYTES = 256 << 20
# These two limit the histogram collected per pass. Beyond MAX_RANGES, ranges grow in size instead of in number.
MAX_RANGES = 50_000
PROBES_PER_SPLITTER = 16

_MAX_KEY_SENTINEL = "G"


@dataclass(frozen=True, order=True)
class Splitter:
    """The inclusive lower bound of a key range and the number of rows that sort before it."""

    key: str
    rows_below: int


def shard_documents(
    documents: DataFrame,
    n_shards: int,
    tolerance: float = 0.005,
    order_by: Sequence[Column] = (),
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard`` and ``slot`` (its zero-based position within the shard).

    The size is the text's UTF-8 byte length plus `ROW_OVERHEAD_BYTES`. Rows are ordered by the integer columns
    ``order_by``, nulls last. The default order, text hash then ``doc_id``, mixes sources and keeps identical
    texts adjacent; they are split only when a boundary must fall among them. Each boundary is within
    ``tolerance`` (a fraction of the shard size) of its ideal position, or else between the two nearest keys.

    Null text counts as zero bytes. Rows with equal sort keys, such as duplicates, get consecutive slots in the
    same shard. With too few rows, some shards are empty. Output columns overwrite input columns of the same name.
    Each shard is split into ranges of about ``range_bytes``, so no task has to hold an entire shard.
    """
    if n_shards < 1:
        raise ValueError("At least one shard is needed")
    order_by = order_by or [xxhash64(text_or_empty()), col("doc_id")]
    row_bytes = octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES
    rows = wrap_input_row(
        documents,
        concat(*map(_to_sortable_hex, order_by)).alias("key"),
        row_bytes.alias("size"),
    )
    with Scratch(documents.sparkSession, "keys") as scratch:
        keys = scratch.table(rows.select("key", "size"))
        total_bytes = keys.agg(F.sum("size")).first()[0] or 0
        ranges_per_shard = max(
            1, min(-(-total_bytes // (n_shards * range_bytes)), MAX_RANGES // n_shards)
        )
        n_ranges = n_shards * ranges_per_shard
        splitters = find_splitters(keys, n_ranges, tolerance * total_bytes / n_ranges)
    with_ranges = rows.withColumn(
        "range", _search_sorted_keys([splitter.key for splitter in splitters[1:]])
    )
    repartitioned = with_ranges.repartitionById(n_ranges, "range")
    index_in_range = row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    row_offsets = np.array([splitter.rows_below for splitter in splitters]).reshape(
        n_shards, ranges_per_shard
    )
    slot_offsets = from_json(
        lit(str((row_offsets - row_offsets[:, :1]).ravel().tolist())), "array<long>"
    )
    shard_columns = {
        "shard": (col("range") / ranges_per_shard).cast("int"),
        "slot": slot_offsets[col("range")] + index_in_range,
    }
    return unwrap_input_row(
        repartitioned.withColumns(shard_columns), "size", "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `shard_documents` as Parquet partitioned by shard, without another shuffle."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    keys: DataFrame, n_ranges: int, tolerance_bytes: float
) -> list[Splitter]:
    """Find the hex ``key`` lower bounds of ``n_ranges`` ranges of equal total ``size``, within ``tolerance_bytes``."""
    splitters = [Splitter("", 0)]
    unresolved = range(1, n_ranges)
    probes = set()
    while unresolved:
        by_interval = keys.groupBy(
            _search_sorted_keys(sorted(probes)).alias("interval")
        )
        histogram = by_interval.agg(
            F.min("key"), F.max("key"), F.sum("size"), count("*")
        ).collect()
        if not histogram:
            return splitters * n_ranges
        _, min_keys, max_keys, sizes, counts = zip(*sorted(histogram))
        bytes_below = [0, *accumulate(sizes)]
        rows_below = [0, *accumulate(counts)]
        bounds = [*min_keys, _MAX_KEY_SENTINEL]
        pending = []
        probes = set()
        for splitter_index in unresolved:
            target = bytes_below[-1] * splitter_index // n_ranges
            interval = bisect_right(bytes_below, target) - 1
            nearest = interval + (
                bytes_below[interval + 1] - target < target - bytes_below[interval]
            )
            if (
                abs(bytes_below[nearest] - target) <= tolerance_bytes
                or min_keys[interval] == max_keys[interval]
            ):
                splitters.append(Splitter(bounds[nearest], rows_below[nearest]))
            else:
                pending.append(splitter_index)
                probes.update(
                    _generate_probe_keys(min_keys[interval], max_keys[interval])
                )
        unresolved = pending
    return sorted(splitters)


def _to_sortable_hex(column: Column) -> Column:
    """Encode an integer column as 16 hex digits that preserve its sort order."""
    unsigned = coalesce(column.cast("long"), lit(NULL_ID_SENTINEL)).bitwiseXOR(
        lit(-NULL_ID_SENTINEL - 1)
    )
    return lpad(F.hex(unsigned), 16, "0")


def _generate_probe_keys(min_key: str, max_key: str) -> list[str]:
    """Return evenly spaced probes between the observed min and max keys, so no pass is spent on empty key space."""
    low = int(min_key, 16)
    high = int(max_key, 16)
    n_steps = PROBES_PER_SPLITTER
    probes = [
        f"{low + (high - low) * step // n_steps:0{len(min_key)}X}"
        for step in range(n_steps + 1)
    ]
    return [*probes, max_key + _MAX_KEY_SENTINEL]


def _search_sorted_keys(sorted_keys: list[str]) -> Column:
    """Count the ``sorted_keys`` that are less than or equal to each row's ``key``."""
    bounds = np.array(sorted_keys, "S")

    def search(keys: pa.Array) -> pa.Array:
        return pa.array(
            bounds.searchsorted(
                keys.to_numpy(zero_copy_only=False).astype("S"), "right"
            ),
            pa.int32(),
        )

    return arrow_udf(search, "int")("key")

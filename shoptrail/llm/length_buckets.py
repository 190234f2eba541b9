"""Pack documents into token-budget batches, using length buckets that minimise padding."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    collect_list,
    concat,
    least,
    lit,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)

from shoptrail.llm.arrays import to_list_array, lengths_to_offsets, iter_text_chunks
from shoptrail.llm.corpus import valid_utf8_text
from shoptrail.llm.tokens import CHUNK_BYTES, broadcast_encoder
from shoptrail.workspace import materialize

SEQUENCES_PER_STRIPE = 1_000_000

_SEQUENCE_SCHEMA = "doc_id long, segment int, token_start long, n_tokens long"


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    max_length: int = 8192,
    n_buckets: int = 32,
    token_budget: int = 65_536,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize documents using ``tokenizer_path`` and assign every sequence to a batch; see `assign_batches`.

    Returns one row per sequence: ``doc_id``, ``segment``, ``token_start``, ``n_tokens`` and optionally ``ids``.
    Documents longer than ``max_length`` tokens are split into segments rather than truncated. Null or empty text
    produces one empty sequence. Rows with a null or duplicate id are packed normally. Other input columns are
    ignored, and empty input produces empty output.
    """
    if not 1 <= max_length <= token_budget:
        raise ValueError("max_length must be from 1 to token_budget")
    sequences = materialize(
        _tokenize_into_sequences(documents, tokenizer_path, max_length, with_ids),
        "sequences",
    )
    return assign_batches(sequences, n_buckets, token_budget)


def assign_batches(
    sequences: DataFrame, n_buckets: int, token_budget: int
) -> DataFrame:
    """Add ``bucket``, ``padded_length``, ``padding``, ``batch_id`` and ``slot`` based on ``n_tokens``.

    Each sequence is padded to its bucket's upper boundary, and each batch holds as many sequences from one bucket
    as fit in ``token_budget``. Only a bucket's last batch can be partial. Batch ids and slots within a batch are
    zero-based and contiguous. Within a bucket, sequences are shuffled by a hash of ``doc_id`` and ``segment``.
    """
    # The token budget limits the number of distinct lengths, and therefore the size of the histogram.
    histogram = dict(
        sequences.groupBy(least("n_tokens", lit(token_budget + 1))).count().collect()
    )
    if token_budget + 1 in histogram:
        raise ValueError("A sequence is longer than token_budget")
    boundaries = np.array(find_optimal_boundaries(histogram, n_buckets) or [0])
    bucket_sizes = np.zeros(len(boundaries), np.int64)
    np.add.at(
        bucket_sizes,
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
    )
    batch_sizes = token_budget // np.maximum(boundaries, 1)
    batch_offsets = lengths_to_offsets(-(-bucket_sizes // batch_sizes))

    bucket = size(
        F.filter(lit(boundaries), lambda boundary: boundary < col("n_tokens"))
    )
    numbered = _add_bucket_row_numbers(
        sequences.withColumn("bucket", bucket), int(bucket_sizes.sum())
    )
    padded_length, batch_size, batch_offset = (
        lit(values)[col("bucket")]
        for values in (boundaries, batch_sizes, batch_offsets)
    )
    batch_columns = {
        "padded_length": padded_length,
        "padding": padded_length - col("n_tokens"),
        "batch_id": batch_offset + call_function("div", col("number"), batch_size),
        "slot": (col("number") % batch_size).cast("int"),
    }
    return numbered.withColumns(batch_columns).select(
        *sequences.columns, "bucket", *batch_columns
    )


def build_padded_batches(packed: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per batch with ``lengths`` and padded ``input_ids``. The input must be packed ``with_ids``."""
    padded_ids = concat(
        "ids", array_repeat(lit(pad_id), col("padding").cast("int"))
    ).alias("ids")
    rows = sort_array(collect_list(struct("slot", "n_tokens", padded_ids))).alias(
        "rows"
    )
    batches = packed.groupBy("batch_id").agg(rows)
    return batches.select(
        "batch_id",
        col("rows.n_tokens").alias("lengths"),
        col("rows.ids").alias("input_ids"),
    )


def find_optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Find at most ``n_buckets`` bucket boundaries that minimise total padding, using dynamic programming.

    ``cost[j]`` is the minimum padded size of the sequences with the j shortest lengths; each pass adds a bucket.
    The optimal start of the last bucket is non-decreasing in j, so each pass can use divide and conquer.
    """
    if n_buckets < 1:
        raise ValueError("At least one bucket is needed")
    lengths = sorted(histogram)
    prefix_counts = lengths_to_offsets([histogram[length] for length in lengths])
    cost = prefix_counts * np.array([0, *lengths])
    best_starts = [np.zeros(len(lengths) + 1, np.int64)]
    for _ in range(1, min(n_buckets, len(lengths))):
        prev_cost = cost
        cost = cost.copy()
        starts = np.zeros_like(best_starts[0])
        stack = [(1, len(lengths), 0, len(lengths))]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = slice(min_start, min(max_start, end - 1) + 1)
                totals = (
                    prev_cost[candidates]
                    + (prefix_counts[end] - prefix_counts[candidates])
                    * lengths[end - 1]
                )
                start = min_start + int(totals.argmin())
                starts[end], cost[end] = start, totals[start - min_start]
                stack += [
                    (low, end - 1, min_start, start),
                    (end + 1, high, start, max_start),
                ]
        best_starts.append(starts)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = best_starts.pop()[end]
    return boundaries[::-1]


def _tokenize_into_sequences(
    documents: DataFrame, tokenizer_path: str, max_length: int, with_ids: bool
) -> DataFrame:
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            token_ids = get_encoder().encode(chunk["text"])
            segment_counts = np.maximum(
                1, -(-token_ids.value_lengths().to_numpy() // max_length)
            )
            row_indices = np.repeat(np.arange(len(chunk)), segment_counts)
            segments = (
                np.arange(len(row_indices))
                - lengths_to_offsets(segment_counts)[row_indices]
            )
            offsets = np.r_[
                token_ids.offsets.to_numpy()[row_indices] + segments * max_length,
                len(token_ids.values),
            ]
            columns = {
                "doc_id": chunk["doc_id"].take(row_indices),
                "segment": segments.astype(np.int32),
                "token_start": segments * max_length,
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch(
                columns
                | (
                    {"ids": to_list_array(token_ids.values, offsets)}
                    if with_ids
                    else {}
                )
            )

    texts = documents.select(
        col("doc_id").cast("long"), valid_utf8_text().alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_split,
        f"{_SEQUENCE_SCHEMA}, ids array<int>" if with_ids else _SEQUENCE_SCHEMA,
    )


def _add_bucket_row_numbers(sequences: DataFrame, n_sequences: int) -> DataFrame:
    """Add a zero-based row ``number`` per bucket by numbering stripes independently and adding their offsets."""
    n_partitions = int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stripe_bits = max(n_partitions, n_sequences // SEQUENCES_PER_STRIPE).bit_length()
    # Each stripe is a contiguous hash range, so row numbers do not depend on the number of stripes.
    sort_hash = xxhash64("doc_id", "segment", "n_tokens")
    striped = sequences.withColumn("stripe", shiftright(sort_hash, 64 - stripe_bits))
    stripe_keys = ["bucket", "stripe"]
    stripe_offset = F.sum("count").over(
        Window.partitionBy("bucket").orderBy("stripe")
    ) - col("count")
    offsets = (
        striped.groupBy(stripe_keys)
        .count()
        .select(*stripe_keys, stripe_offset.alias("before"))
    )
    numbered = striped.withColumn(
        "number",
        row_number().over(Window.partitionBy(stripe_keys).orderBy(sort_hash)) - 1,
    )
    return numbered.join(offsets, stripe_keys).withColumn(
        "number", col("before") + col("number")
    )

"""Substring deduplication by iteratively doubling the window length.

A window of words can repeat only if both of its halves do. All short windows are therefore grouped once, and only
the repeated ones are paired into windows of twice the length, until no repeats remain. As in Karp, Miller and
Rosenberg (STOC 1972), a window's fingerprint is derived from its halves, so only the first level reads the text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or

from shoptrail.llm.arrays import (
    HashedWords,
    hash_columns,
    mark_run_starts,
    iter_text_chunks,
)
from shoptrail.llm.corpus import (
    DOCUMENT_KEY,
    NULL_ID_SENTINEL,
    Corpus,
    unwrap_input_row,
    short_lived_shuffles,
)
from shoptrail.llm.parcels import (
    FAN_OUT,
    PACKED_RECORDS_SCHEMA,
    HashPartitioner,
    unpack_records,
)
from shoptrail.llm.spans import (
    SPAN_REMOVAL_COLUMNS,
    SPAN_SCHEMA,
    windows_to_spans,
    remove_spans,
    collect_spans,
)
from shoptrail.workspace import Scratch, materialize

MIN_WINDOW_WORDS = 5
TYPICAL_WORD_BYTES = 6

# Windows are compared by a 96-bit fingerprint (name, check). The next three fields locate the window's start.
WINDOW_DTYPE = np.dtype(
    [
        ("name", "u8"),
        ("check", "u4"),
        ("doc", "i8"),
        ("variant", "i8"),
        ("start", "u4"),
        ("role", "u1"),
    ]
)
ALONE, FIRST, LATER, SETTLED = range(4)
# A SETTLED record reuses the window fields for a finalized duplicate span, carried through all remaining levels.
_SPAN_FIELDS = {
    "doc": "doc",
    "variant": "variant",
    "start": "start",
    "end": "name",
    "length": "check",
}


@dataclass(frozen=True)
class PartitionConfig:
    """Settings for partitioning windows across tasks. They do not affect results."""

    windows_per_bucket: int = 500_000
    fan_out: int = FAN_OUT

    def by_name(self, n_windows: int) -> HashPartitioner:
        return HashPartitioner(
            WINDOW_DTYPE,
            n_windows // self.windows_per_bucket + 1,
            _salted_window_hash,
            _mark_duplicate_windows,
            self.fan_out,
        )

    def by_document(self, n_windows: int) -> HashPartitioner:
        return HashPartitioner(
            WINDOW_DTYPE,
            n_windows // self.windows_per_bucket + 1,
            _document_key_hash,
            fan_out=self.fan_out,
        )


def remove_repeated_windows(
    documents: DataFrame,
    window: int = 20,
    max_words: int | None = None,
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    An earlier occurrence has a smaller ``doc_id`` or starts earlier in the same text. Duplicates are detected on the
    original input, before any removal. Each input row is returned with its deduplicated ``text``, original
    ``n_words``, ``n_removed``, ``removed_spans`` and ``longest_repeat``: the largest length (``window``, twice that,
    and so on) at which the text repeats earlier content, or 0 if none. If set, ``max_words`` caps the doubling, which
    affects only ``longest_repeat``.

    Null texts have no words and stay null. Null ids sort last. Different texts with the same id are ordered by
    hash. Rows with the same id and text are treated as one document and get the same result. Output columns
    overwrite input columns of the same name. Empty input produces empty output.
    """
    if window < 1 or (max_words is not None and max_words < window):
        raise ValueError(
            "A window needs at least one word, and max_words at least a window"
        )
    spark = documents.sparkSession
    corpus = Corpus.measure(documents)
    with short_lived_shuffles(spark), Scratch(spark, "windows") as scratch:
        spans_by_doc = _find_duplicate_spans(
            corpus, window, _iter_window_lengths(window, max_words), layout, scratch
        ).groupBy(DOCUMENT_KEY)
        repeats = materialize(
            spans_by_doc.agg(collect_spans(), F.max("length").alias("longest_repeat")),
            "repeats",
        )
    deduplicated = remove_spans(corpus, repeats).fillna({"longest_repeat": 0})
    return unwrap_input_row(deduplicated, *SPAN_REMOVAL_COLUMNS, "longest_repeat")


def _iter_window_lengths(window: int, max_words: int | None) -> Iterator[int]:
    """Yield doubling window lengths that include ``window``. The halves of an odd length overlap by one word."""
    lengths = [window]
    while (lengths[-1] + 1) // 2 >= MIN_WINDOW_WORDS:
        lengths.append((lengths[-1] + 1) // 2)
    yield from reversed(lengths[1:])
    while max_words is None or window <= max_words:
        yield window
        window *= 2


def _find_duplicate_spans(
    corpus: Corpus,
    window: int,
    lengths: Iterator[int],
    layout: PartitionConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return the duplicate spans for each ``length`` of at least ``window``, doubling until no window repeats."""
    length = next(lengths)
    n_records = corpus.n_bytes // TYPICAL_WORD_BYTES
    repeats = None
    candidates = _generate_windows(corpus, length, layout.by_name(n_records), layout)
    while True:
        doc_partitioner = layout.by_document(n_records)
        repeats = scratch.replace(
            repeats,
            _find_repeated_windows(
                candidates, layout.by_name(n_records), doc_partitioner
            ),
        )
        n_records, has_open_windows = repeats.agg(
            F.sum("n_records"), bool_or("open")
        ).first()
        if not has_open_windows:
            return repeats.mapInArrow(
                _unpack_finalized_spans, f"{SPAN_SCHEMA}, length long"
            )
        next_length = next(lengths, None)
        doubling_step = _make_doubling_step(
            length, next_length, length >= window, layout.by_name(n_records)
        )
        candidates = doc_partitioner.receive(
            repeats, doubling_step, PACKED_RECORDS_SCHEMA
        )
        length = next_length


def _generate_windows(
    corpus: Corpus,
    length: int,
    window_partitioner: HashPartitioner,
    layout: PartitionConfig,
) -> DataFrame:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(
            batches, layout.windows_per_bucket * TYPICAL_WORD_BYTES
        ):
            chunk = chunk.filter(
                mark_run_starts(*(chunk[field].to_numpy() for field in DOCUMENT_KEY))
            )
            words = HashedWords.of(chunk["text"])
            rows, positions = words.windows(length)
            windows = np.zeros(len(positions), WINDOW_DTYPE)
            windows["name"] = words.window_hashes(length)[positions]
            windows["start"] = positions - words.offsets[rows]
            for field in DOCUMENT_KEY:
                windows[field] = chunk[field].to_numpy()[rows]
            yield from window_partitioner.send(windows).to_batches()

    # A window's partition depends on its chunk, so row order must be deterministic across task retries. Sorting also
    # makes duplicate rows adjacent.
    return (
        corpus.texts()
        .sortWithinPartitions(DOCUMENT_KEY)
        .mapInArrow(extract_windows, PACKED_RECORDS_SCHEMA)
    )


def _find_repeated_windows(
    candidates: DataFrame,
    window_partitioner: HashPartitioner,
    doc_partitioner: HashPartitioner,
) -> DataFrame:
    """Return packed records for the repeated windows (flagged as ``open``) and the finalized spans."""

    def filter_repeats(windows: np.ndarray) -> pa.Table:
        roles = _mark_duplicate_windows(windows)["role"]
        repeated = windows.compress((roles == FIRST) | (roles == LATER))
        repeated["check"] = 0
        tables = doc_partitioner.send(repeated), doc_partitioner.send(
            windows.compress(roles == SETTLED)
        )
        return pa.concat_tables(tables).append_column(
            "open", [np.repeat([True, False], list(map(len, tables)))]
        )

    return window_partitioner.receive(
        candidates, filter_repeats, f"{PACKED_RECORDS_SCHEMA}, open boolean"
    )


def _make_doubling_step(
    length: int,
    next_length: int | None,
    finalize_spans: bool,
    window_partitioner: HashPartitioner,
) -> Callable[[np.ndarray], pa.Table]:
    """Return a function mapping all repeated windows of a set of documents to candidates of ``next_length``, if set."""

    def double_windows(records: np.ndarray) -> pa.Table:
        roles = records["role"]
        outputs = [records.compress(roles == SETTLED)]
        if finalize_spans:
            outputs.append(
                _build_finalized_records(records.compress(roles == LATER), length)
            )
        if next_length:
            outputs.append(
                _combine_window_pairs(
                    records.compress(roles != SETTLED), next_length - length
                )
            )
        return window_partitioner.send(
            np.concatenate([output.view(np.uint8) for output in outputs]).view(
                WINDOW_DTYPE
            )
        )

    return double_windows


def _combine_window_pairs(halves: np.ndarray, offset: int) -> np.ndarray:
    """Combine each pair of ``halves`` that start ``offset`` words apart into one longer window."""
    # Adding the document hash keeps positions consecutive within a document and far apart between documents.
    positions = _document_key_hash(halves) + halves["start"]
    order = np.argsort(positions)
    positions = positions[order]
    right_indices = np.minimum(
        np.searchsorted(positions, positions + offset), len(positions) - 1
    )
    left_indices = np.flatnonzero(positions[right_indices] == positions + offset)
    windows = halves.take(order[left_indices])
    windows["check"] = windows["name"].astype(np.uint32)
    windows["name"] = hash_columns(
        windows["name"], halves["name"][order[right_indices[left_indices]]]
    )
    windows["role"] = ALONE
    return windows


def _build_finalized_records(duplicates: np.ndarray, length: int) -> np.ndarray:
    spans = windows_to_spans(
        duplicates["doc"], duplicates["variant"], duplicates["start"], length
    )
    records = np.zeros(len(spans), WINDOW_DTYPE)
    records["check"], records["role"] = length, SETTLED
    for name in spans.column_names:
        records[_SPAN_FIELDS[name]] = spans[name].to_numpy()
    return records


def _unpack_finalized_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for records in (unpack_records(batch, WINDOW_DTYPE) for batch in batches):
        yield pa.record_batch(
            {
                name: records[field].astype(np.int64)
                for name, field in _SPAN_FIELDS.items()
            }
        )


def _mark_duplicate_windows(windows: np.ndarray) -> np.ndarray:
    """Mark equal windows as FIRST or LATER in place. Duplicates found in any subset remain valid for the full set."""
    hashes = windows["name"].copy()
    order = np.argsort(hashes)
    is_new_hash = mark_run_starts(hashes[order])
    candidate_indices = order[~(is_new_hash & np.roll(is_new_hash, -1))]
    candidates = windows.take(candidate_indices)
    if (
        mark_run_starts(candidates["check"]) > mark_run_starts(candidates["name"])
    ).any():
        candidate_indices = candidate_indices[
            np.lexsort((candidates["check"], candidates["name"]))
        ]
        candidates = windows.take(candidate_indices)
    is_group_start = mark_run_starts(candidates["name"], candidates["check"])
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    is_first = np.ones(len(candidates), bool)
    for field in ("doc", "variant", "start"):
        values = np.where(
            is_first, candidates[field].astype(np.int64), NULL_ID_SENTINEL
        )
        is_first &= values == np.minimum.reduceat(values, group_starts)[group_ids]
    has_duplicates = ~np.logical_and.reduceat(is_first, group_starts)
    windows["role"][candidate_indices] = np.maximum(
        candidates["role"], np.where(is_first, FIRST * has_duplicates[group_ids], LATER)
    )
    return windows


def _salted_window_hash(windows: np.ndarray) -> np.ndarray:
    """Return partition keys that co-locate equal windows, salting known duplicates to avoid hot keys."""
    keys = windows["name"].copy()
    duplicate_indices = np.flatnonzero(windows["role"] >= LATER)
    keys[duplicate_indices] = hash_columns(
        *(windows[field][duplicate_indices] for field in ("doc", "variant", "start"))
    )
    return keys


def _document_key_hash(windows: np.ndarray) -> np.ndarray:
    return hash_columns(windows["doc"], windows["variant"])

"""Passage deduplication with a sparse suffix array.

Each window of words samples one suffix: the one starting at its minimizer, the word n-gram with the lowest hash.
Identical windows select the same offset, and adjacent windows usually share a minimizer, so about one suffix in
twenty is enough to represent all windows (Grabowski and Raniszewski, "Sampling the suffix array with minimizers",
SPIRE 2015). Spark buckets the sampled suffixes by their leading n-gram, the anchor. Suffixes are sorted within
each bucket, and matches between adjacent suffixes are extended in both directions.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    inline,
    length,
    struct,
    when,
)

from shoptrail.llm.arrays import (
    HashedWords,
    to_bytes_and_offsets,
    hash_columns,
    mark_run_starts,
    iter_text_chunks,
    to_binary_array,
)
from shoptrail.llm.corpus import (
    DOCUMENT_KEY,
    Corpus,
    unwrap_input_row,
    short_lived_shuffles,
    join_document_lists,
)
from shoptrail.llm.spans import (
    SPAN_REMOVAL_COLUMNS,
    SPAN_SCHEMA,
    windows_to_spans,
    remove_spans,
    collect_spans,
)
from shoptrail.operators.skew import salted_join
from shoptrail.workspace import Scratch, materialize

CHUNK_BYTES = 4 << 20
SUFFIXES_PER_BUCKET = 20_000

_SUFFIX_COLUMNS = ["bucket", *DOCUMENT_KEY, "position", "words", "undecided"]
# Each row is either a confirmed duplicate span or a suffix that must still be compared with the rest of its bucket.
_MATCH_SCHEMA = (
    f"{SPAN_SCHEMA}, bucket long, position long, words binary, undecided binary"
)


@dataclass(frozen=True)
class MinimizerSampler:
    """Sample the lowest-hash n-gram of ``anchor_words`` words from each window of ``min_words`` words."""

    min_words: int
    anchor_words: int

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor from the start of its window, in words."""
        return self.min_words - self.anchor_words

    def select(self, words: HashedWords) -> dict[str, np.ndarray]:
        """Return each sampled suffix's row index, position, anchor hash, and first and last window starts."""
        anchors = words.window_hashes(self.anchor_words)
        # Pack the position into the low bits so the sliding minimum also gives the argmin, leftmost on ties.
        minima = (anchors >> 32 << 32) | np.arange(len(anchors), dtype=np.uint64)
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        rows, starts = words.windows(self.min_words)
        positions = (minima[starts] & 0xFFFFFFFF).astype(np.int64)
        is_run_start = mark_run_starts(positions)
        return {
            "row": rows[is_run_start],
            "place": positions[is_run_start],
            "anchor": anchors[positions[is_run_start]].view(np.int64),
            "first": starts[is_run_start],
            "last": starts[np.roll(is_run_start, -1)],
        }


@dataclass(frozen=True)
class Suffixes:
    """A batch of sampled suffixes, each with the word hashes covered by its windows.

    Each row of ``words`` has the suffix's first word in column `MinimizerSampler.reach` and is zero-padded outside
    its windows. ``undecided[:, j]`` is true if the window starting at column j belongs to the suffix and has no
    known earlier occurrence.
    """

    bucket: np.ndarray
    doc: np.ndarray
    variant: np.ndarray
    position: np.ndarray
    words: np.ndarray
    undecided: np.ndarray

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch) -> "Suffixes":
        words, undecided = (
            to_bytes_and_offsets(batch[name])[0].reshape(len(batch), -1)
            for name in _SUFFIX_COLUMNS[4:]
        )
        return cls(
            *(batch[name].to_numpy() for name in _SUFFIX_COLUMNS[:4]),
            words.view(np.uint64),
            undecided.view(bool),
        )

    def to_arrow(self) -> pa.RecordBatch:
        columns = [self.bucket, self.doc, self.variant, self.position]
        for matrix in (self.words.view(np.uint8), self.undecided.view(np.uint8)):
            columns.append(
                to_binary_array(
                    matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
                )
            )
        return pa.record_batch(columns, names=_SUFFIX_COLUMNS)

    def take(self, rows: np.ndarray) -> "Suffixes":
        return Suffixes(*(getattr(self, name)[rows] for name in _SUFFIX_COLUMNS))


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    anchor_words: int = 10,
    bucket_size: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Remove duplicate passages of ``min_words`` or more words, keeping the first occurrence in the corpus.

    Occurrences are ordered by ``doc_id``, then by start position in the text. There are no false negatives:
    ``anchor_words`` and ``bucket_size`` only affect performance. Each input row is returned with its deduplicated
    ``text``, original word count (``n_words``), ``n_removed`` and ``removed_spans``.

    Null text has no words and stays null. Null ids sort last, and different texts with the same id are ordered by
    hash. Rows with the same id and text are treated as one document and get the same result. Output columns
    overwrite input columns of the same name. Empty input produces empty output.
    """
    return unwrap_input_row(
        _find_and_remove_passages(documents, min_words, anchor_words, bucket_size),
        *SPAN_REMOVAL_COLUMNS,
    )


def deduplicate_passages(
    documents: DataFrame, min_words: int = 50, anchor_words: int = 10
) -> DataFrame:
    """Remove duplicate passages as in `remove_repeated_passages`, returning only the input columns.

    Documents with all of their words removed are dropped, while those that had no words are kept. If there is an
    ``n_chars`` column, it is recomputed for modified texts.
    """
    deduplicated_df = _find_and_remove_passages(
        documents, min_words, anchor_words, SUFFIXES_PER_BUCKET
    )
    is_unchanged = col("n_removed") == 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in documents.columns:
        n_chars = length("text").cast(documents.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(n_chars)
        )
    # The inline generator blocks predicate pushdown, which would otherwise evaluate the span removal UDF twice.
    result = struct(
        row.alias("row"),
        (is_unchanged | (col("n_removed") < col("n_words"))).alias("stays"),
    )
    return deduplicated_df.select(inline(array(result))).filter("stays").select("row.*")


def _find_and_remove_passages(
    documents: DataFrame, min_words: int, anchor_words: int, bucket_size: int
) -> DataFrame:
    if not 1 <= anchor_words <= min_words:
        raise ValueError("An anchor needs from 1 to min_words words")
    spark = documents.sparkSession
    corpus = Corpus.measure(documents)
    sampler = MinimizerSampler(min_words, anchor_words)
    with short_lived_shuffles(spark), Scratch(spark, "suffixes") as scratch:
        candidates = _find_candidate_suffixes(corpus, sampler, bucket_size, scratch)
        # Which windows remain undecided depends on chunk boundaries. Materialize so both reads see the same rows.
        local_results = scratch.table(
            _match_within_partitions(
                join_document_lists(corpus.texts(), candidates), sampler, bucket_size
            )
        )
        undecided_df = local_results.filter(col("bucket").isNotNull()).select(
            _SUFFIX_COLUMNS
        )
        global_spans = (
            undecided_df.repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(_match_buckets, SPAN_SCHEMA)
        )
        spans = (
            local_results.filter(col("bucket").isNull())
            .select(global_spans.columns)
            .union(global_spans)
        )
        return remove_spans(
            corpus,
            materialize(spans.groupBy(DOCUMENT_KEY).agg(collect_spans()), "passages"),
        )


def _find_candidate_suffixes(
    corpus: Corpus, sampler: MinimizerSampler, bucket_size: int, scratch: Scratch
) -> DataFrame:
    """Find each document's sampled suffixes whose anchor occurs more than once in the corpus.

    The ``wanted`` column lists each candidate's position and its anchor's number of salt buckets (``spread``).
    """

    def sample_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            words = HashedWords.of(chunk["text"])
            minimizers = sampler.select(words)
            keys = {name: chunk[name].take(minimizers["row"]) for name in DOCUMENT_KEY}
            position = minimizers["place"] - words.offsets[minimizers["row"]]
            yield pa.record_batch(
                keys | {"position": position, "anchor": minimizers["anchor"]}
            )

    sampled_df = scratch.table(
        corpus.texts().mapInArrow(
            sample_suffixes, "doc long, variant long, position long, anchor long"
        )
    )
    anchor_count = col("size")
    repeated_anchors = scratch.table(
        sampled_df.groupBy("anchor")
        .agg(count("*").alias("size"))
        .filter(anchor_count > 1)
    )
    matched_df = salted_join(
        sampled_df,
        repeated_anchors,
        ["anchor"],
        "size",
        repeated_anchors.agg(F.max(anchor_count)).first()[0] or 0,
    )
    n_salts = when(
        anchor_count > bucket_size,
        ceil(anchor_count * (sampler.reach + 1) / bucket_size),
    ).otherwise(1)
    candidates = matched_df.groupBy(DOCUMENT_KEY).agg(
        collect_set(struct("position", n_salts.alias("spread"))).alias("wanted")
    )
    return scratch.replace(sampled_df, candidates)


def _match_within_partitions(
    texts: DataFrame, sampler: MinimizerSampler, bucket_size: int
) -> DataFrame:
    """Extract candidate suffixes and match them map-side, so each batch shuffles only one copy of each window."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            for suffixes, n_salts in _iter_candidate_suffixes(
                chunk, sampler, bucket_size
            ):
                spans, suffixes = _match_suffixes(suffixes)
                undecided_rows = pa.table(
                    _salt_hot_anchors(suffixes, n_salts).to_arrow()
                )
                yield from pa.concat_tables(
                    [spans, undecided_rows], promote_options="default"
                ).to_batches()

    return texts.mapInArrow(match_partition, _MATCH_SCHEMA)


def _iter_candidate_suffixes(
    chunk: pa.RecordBatch, sampler: MinimizerSampler, batch_size: int
) -> Iterator[tuple[Suffixes, np.ndarray]]:
    """Yield up to ``batch_size`` candidate suffixes at a time, bucketed by anchor, with each anchor's salt count."""
    words = HashedWords.of(chunk["text"])
    candidates = chunk["wanted"].flatten()
    minimizers = sampler.select(words)
    rows = np.repeat(np.arange(len(chunk)), chunk["wanted"].value_lengths().to_numpy())
    positions = candidates.field("position").to_numpy()
    n_salts = candidates.field("spread").to_numpy()
    indices = np.searchsorted(minimizers["place"], words.offsets[rows] + positions)
    for batch_slice in (
        slice(start, start + batch_size) for start in range(0, len(indices), batch_size)
    ):
        anchor_start, first_start, last_start = (
            minimizers[name][indices[batch_slice], None]
            for name in ("place", "first", "last")
        )
        word_indices = anchor_start + np.arange(-sampler.reach, sampler.min_words)
        in_window = (word_indices >= first_start) & (
            word_indices < last_start + sampler.min_words
        )
        undecided = (in_window & (word_indices <= last_start))[:, : sampler.reach + 1]
        keys = (chunk[name].to_numpy()[rows[batch_slice]] for name in DOCUMENT_KEY)
        context = words.hashes.take(word_indices, mode="clip") * in_window
        yield Suffixes(
            minimizers["anchor"][indices[batch_slice]],
            *keys,
            positions[batch_slice],
            context,
            undecided,
        ), n_salts[batch_slice]


def _salt_hot_anchors(suffixes: Suffixes, n_salts: np.ndarray) -> Suffixes:
    """Salt each hot anchor across ``n_salts`` buckets by window hash, keeping identical windows in the same bucket."""
    n_windows = suffixes.undecided.shape[1]
    window_salts = np.zeros(suffixes.undecided.shape, np.int64)
    is_hot = n_salts > 1
    words = suffixes.words[is_hot]
    window_hashes = hash_columns(
        *(
            words[:, offset : offset + n_windows]
            for offset in range(words.shape[1] - n_windows + 1)
        )
    )
    window_salts[is_hot] = window_hashes.view(np.int64) % n_salts[is_hot, None]
    rows, columns = np.nonzero(suffixes.undecided)
    row_salts, rows = np.divmod(
        np.unique(window_salts[rows, columns] * len(n_salts) + rows), len(n_salts)
    )
    replicated = suffixes.take(rows)
    bucket = hash_columns(replicated.bucket, row_salts).view(np.int64)
    return replace(
        replicated,
        bucket=bucket,
        undecided=replicated.undecided & (window_salts[rows] == row_salts[:, None]),
    )


def _match_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match suffixes sorted by bucket, buffering only the last bucket's undecided suffixes between batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        spans, suffixes = _match_suffixes(
            Suffixes.from_arrow(pa.concat_batches([*pending, batch]))
        )
        pending = [
            suffixes.take(
                (suffixes.bucket == suffixes.bucket[-1])
                & suffixes.undecided.any(axis=1)
            ).to_arrow()
        ]
        yield from spans.to_batches()


def _match_suffixes(suffixes: Suffixes) -> tuple[pa.Table, Suffixes]:
    """Find windows that have an earlier occurrence in this batch.

    Return their spans, and the suffixes with those windows cleared from ``undecided``.

    Two windows are equal if the longest common prefix (LCP) from the anchor covers them in both directions. In
    each direction, the suffixes with a long enough LCP form a contiguous run when sorted by the words on that side.
    """
    reach = suffixes.undecided.shape[1] - 1
    min_words = suffixes.words.shape[1] - reach
    right_ranks, right_lcp = _compute_ranks_and_lcp(suffixes.words[:, reach:])
    left_ranks, left_lcp = _compute_ranks_and_lcp(suffixes.words[:, reach::-1])
    corpus_order = np.lexsort((suffixes.position, suffixes.variant, suffixes.doc))
    corpus_ranks = np.empty_like(corpus_order)
    corpus_ranks[corpus_order] = np.cumsum(
        mark_run_starts(
            suffixes.doc[corpus_order],
            suffixes.variant[corpus_order],
            suffixes.position[corpus_order],
        )
    )
    is_duplicate = np.zeros_like(suffixes.undecided)
    for column in range(reach + 1):
        rows = corpus_order[suffixes.undecided[corpus_order, column]]
        n_left_words = reach - column
        right_runs = np.cumsum(right_lcp < min_words - n_left_words)[right_ranks[rows]]
        left_runs = np.cumsum(left_lcp <= n_left_words)[left_ranks[rows]]
        _, first_indices, group_ids = np.unique(
            right_runs << 32 | left_runs, return_index=True, return_inverse=True
        )
        is_duplicate[rows, column] = (
            corpus_ranks[rows] > corpus_ranks[rows[first_indices]][group_ids]
        )
    rows, columns = np.nonzero(is_duplicate)
    starts = suffixes.position[rows] - reach + columns
    spans = windows_to_spans(
        suffixes.doc[rows], suffixes.variant[rows], starts, min_words
    )
    return spans, replace(suffixes, undecided=suffixes.undecided & ~is_duplicate)


def _compute_ranks_and_lcp(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sort rank and the LCP array: the number of leading words shared with the previous rank."""
    words = np.ascontiguousarray(words)
    order = np.argsort(words.view(f"V{words.shape[1] * words.itemsize}").ravel())
    ranks = np.argsort(order)
    sorted_rows = words[order]
    return (
        ranks,
        np.r_[
            0,
            np.logical_and.accumulate(sorted_rows[1:] == sorted_rows[:-1], axis=1).sum(
                axis=1
            ),
        ],
    )

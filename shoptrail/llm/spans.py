"""Word span removal, the final step of both passage deduplication methods."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, collect_set, struct

from shoptrail.llm.arrays import hash_columns, mark_run_starts
from shoptrail.llm.corpus import Corpus, wrap_input_row, text_bytes, join_document_lists

SPAN_SCHEMA = "doc long, variant long, start long, end long"
SPAN_REMOVAL_COLUMNS = ("text", "n_words", "n_removed", "removed_spans")

_SPAN_REMOVAL_SCHEMA = "text binary, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_SPAN_REMOVAL_TYPE = pa.struct(
    dict(
        zip(
            SPAN_REMOVAL_COLUMNS,
            (pa.binary(), pa.int64(), pa.int64(), pa.list_(_SPAN_TYPE)),
        )
    )
)
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def windows_to_spans(
    doc: np.ndarray, variant: np.ndarray, start: np.ndarray, window_size: int
) -> pa.Table:
    """Merge overlapping or adjacent windows of ``window_size`` words into `SPAN_SCHEMA` rows."""
    order = np.argsort((hash_columns(doc, variant) >> 1) + start.astype(np.uint64))
    doc = doc[order]
    variant = variant[order]
    start = start[order].astype(np.int64)
    is_span_start = mark_run_starts(doc, variant)
    is_span_start[1:] |= np.diff(start) > window_size
    ends = start[np.roll(is_span_start, -1)] + window_size
    return pa.table(
        {
            "doc": doc[is_span_start],
            "variant": variant[is_span_start],
            "start": start[is_span_start],
            "end": ends,
        }
    )


def remove_spans(corpus: Corpus, spans: DataFrame) -> DataFrame:
    """Remove word spans from each document, returning the input as ``row`` along with `SPAN_REMOVAL_COLUMNS`.

    ``spans`` must have a ``spans`` column and at most one row per `DOCUMENT_KEY`. Its other columns are passed
    through. Spans are zero-based, half-open word ranges and may overlap. The remaining text keeps its formatting,
    and text with nothing to remove, including null text, is returned unchanged.
    """
    joined_df = join_document_lists(
        wrap_input_row(corpus.documents, *corpus.key()), spans, "left"
    ).withColumn("text", col("row.text"))
    result_df = joined_df.withColumn(
        "cut",
        arrow_udf(_remove_spans_from_texts, _SPAN_REMOVAL_SCHEMA)(
            text_bytes(), "spans"
        ),
    )
    result_columns = {name: col("cut")[name] for name in SPAN_REMOVAL_COLUMNS}
    return result_df.withColumns(
        result_columns | {"text": coalesce(col("cut.text").cast("string"), "text")}
    )


def collect_spans() -> Column:
    """Return an aggregate expression that collects a document's distinct `SPAN_SCHEMA` ranges as ``spans``."""
    return collect_set(struct("start", "end")).alias("spans")


def _remove_spans_from_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        map(
            _remove_spans_from_text, (text.as_py() for text in texts), spans.to_pylist()
        ),
        _SPAN_REMOVAL_TYPE,
    )


def _remove_spans_from_text(text: bytes, spans: list[dict] | None) -> tuple:
    if not spans:
        return None, len(text.split()), 0, []
    word_boundaries = np.flatnonzero(
        np.diff(
            _IS_WORD_BYTE[np.frombuffer(text, np.uint8)], prepend=False, append=False
        )
    )
    word_starts = word_boundaries[0::2]
    word_ends = word_boundaries[1::2]
    removed_spans = _merged((span["start"], span["end"]) for span in spans)
    parts, offset = [], 0
    for start, end in removed_spans:
        if start > 0:
            parts.append(text[offset : word_ends[start - 1]])
        offset = word_starts[end] if end < len(word_starts) else len(text)
        if start > 0 and end < len(word_starts):
            # Keep the whitespace from whichever side of the removed span has more newlines.
            separators = (
                text[word_ends[start - 1] : word_starts[start]],
                text[word_ends[end - 1] : offset],
            )
            parts.append(max(separators, key=lambda separator: separator.count(b"\n")))
    return (
        b"".join([*parts, text[offset:]]),
        len(word_starts),
        sum(end - start for start, end in removed_spans),
        removed_spans,
    )


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged

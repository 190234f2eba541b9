"""Detect license notices by classifying every paragraph and confirming the predictions with template matching."""

import re
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, arrow_udf, size, sort_array, substring
from pyspark.sql.pandas.types import from_arrow_type

from shoptrail.llm.arrays import lengths_to_offsets, slice_by_text_bytes
from shoptrail.llm.corpus import (
    bounded_sample,
    wrap_input_row,
    unwrap_input_row,
    text_bytes,
    text_or_empty,
)
from shoptrail.llm.license_model import (
    UNKNOWN,
    WINDOW_WORDS,
    LicenseModel,
    Words,
    fit_license_model,
    plain_words,
    sigmoid,
)
from shoptrail.llm.license_templates import LICENSE_FAMILIES, LicenseFamily

CHUNK_BYTES = 1 << 20
EXCERPT_CHARS = 400
# A newline ends a paragraph only after a full sentence or before a blank line, so line-wrapped notices stay intact.
PARAGRAPH_END = re.compile(rb"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))\s*")

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "paragraph": pa.int32(),
            "family": pa.string(),
            "probability": pa.float64(),
            "similarity": pa.float64(),
        }
    )
)


def train_license_model(
    documents: DataFrame,
    families: Sequence[LicenseFamily] = LICENSE_FAMILIES,
    max_excerpts: int = 2000,
) -> LicenseModel:
    """Train on the families' templates, using excerpts of at most ``max_excerpts`` documents as background text."""
    excerpts = documents.select(
        "doc_id", substring(text_or_empty(), 1, EXCERPT_CHARS).alias("excerpt")
    )
    sample = bounded_sample(excerpts, max_excerpts, "doc_id", "excerpt").collect()
    return fit_license_model([row.excerpt for row in sample], families)


def scan_licenses(
    documents: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Scan each document's full text and add ``findings``, the sorted distinct ``licenses``, and ``has_license``.

    Each finding has a zero-based ``paragraph`` index, the ``family``, the model's ``probability`` and the
    ``similarity`` to the family's closest template. If no template confirms a prediction, a paragraph that
    mentions a license is reported as "unknown" with a null similarity; any other paragraph is skipped.

    Null or empty text has no findings. Rows are scanned independently, so null ids, duplicate rows and empty
    input need no special handling. Output columns overwrite input columns of the same name.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[row_slice].to_pylist()
            for row_slice in slice_by_text_bytes(texts, CHUNK_BYTES)
        )
        chunk_findings = (
            _detect_licenses(chunk, model, min_probability, min_similarity)
            for chunk in chunks
        )
        return pa.array(chain.from_iterable(chunk_findings), _FINDINGS_TYPE)

    scanned = wrap_input_row(
        documents,
        arrow_udf(scan_batch, from_arrow_type(_FINDINGS_TYPE))(text_bytes()).alias(
            "findings"
        ),
    )
    summary_columns = {
        "has_license": size("findings") > 0,
        "licenses": sort_array(array_distinct("findings.family")),
    }
    return unwrap_input_row(
        scanned.withColumns(summary_columns), *summary_columns, "findings"
    )


def _detect_licenses(
    texts: list[bytes],
    model: LicenseModel,
    min_probability: float,
    min_similarity: float,
) -> list[list]:
    split_texts = [PARAGRAPH_END.split(text) for text in texts]
    paragraphs = list(map(plain_words, chain.from_iterable(split_texts)))
    offsets = lengths_to_offsets(list(map(len, split_texts)))
    probabilities = _score_paragraphs(paragraphs, model)
    findings: list[list] = [[] for _ in texts]
    for index in np.flatnonzero(probabilities.max(axis=1) >= min_probability):
        doc_index = np.searchsorted(offsets, index, side="right") - 1
        predicted = {
            name: p
            for name, p in zip(model.classes, probabilities[index].tolist())
            if p >= min_probability
        }
        matches = model.templates.matches(paragraphs[index], min_similarity)
        detected = [
            (family, predicted[family], matches[family])
            for family in sorted(predicted.keys() & matches.keys())
        ]
        if not detected and any(
            word.startswith(b"licens") for word in paragraphs[index]
        ):
            detected = [
                (UNKNOWN, predicted.get(UNKNOWN, max(predicted.values())), None)
            ]
        findings[doc_index] += [
            (index - offsets[doc_index], *finding) for finding in detected
        ]
    return findings


def _score_paragraphs(paragraphs: list[Words], model: LicenseModel) -> np.ndarray:
    """Return each paragraph's maximum probability per class over sliding windows with 50% overlap.

    Windowing prevents a long paragraph from diluting a short notice.
    """
    word_counts = np.array(list(map(len, paragraphs)))
    stride = WINDOW_WORDS // 2
    paragraph_ids = np.repeat(np.arange(len(paragraphs)), word_counts)
    positions, feature_ids = model.features(
        model.number(chain.from_iterable(paragraphs)), paragraph_ids
    )
    segment_offsets = lengths_to_offsets(np.maximum(2, -(-word_counts // stride)))
    segment_ids = (
        segment_offsets[paragraph_ids[positions]]
        + (positions - lengths_to_offsets(word_counts)[paragraph_ids[positions]])
        // stride
    )
    segment_scores = model.evidence(segment_ids, feature_ids, segment_offsets[-1])
    window_scores = segment_scores + np.roll(segment_scores, -1, axis=0)
    window_scores[segment_offsets[1:] - 1] = -np.inf
    return sigmoid(
        np.maximum.reduceat(window_scores, segment_offsets[:-1]) + model.intercepts
    )

"""DataFrame helpers shared by the corpus operators: word splitting, document keys, row wrapping and sampling."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY = ["doc", "variant"]
NULL_ID_SENTINEL = 2**63 - 1

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = threading.Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_previous_cleanup_settings: dict[SparkSession, str] = {}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 replaced by U+FFFD, since tokenizers require valid Unicode."""
    return make_valid_utf8(text_or_empty())


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace, without normalization."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def document_key(unique_ids: bool = False) -> list[Column]:
    """Build the `DOCUMENT_KEY` columns, which identify and order documents.

    ``doc`` is the id, with nulls sorted last. ``variant`` distinguishes different texts that share an id. Rows with
    the same id and text are treated as one document.
    """
    variant = (
        lit(0).cast("long")
        if unique_ids
        else xxhash64(text_or_empty(), isnull("doc_id"))
    )
    return [
        coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)).alias("doc"),
        variant.alias("variant"),
    ]


@dataclass(frozen=True)
class Corpus:
    """A table of documents with the statistics used to plan word-level processing: text size and id uniqueness."""

    documents: DataFrame
    n_bytes: int
    unique_ids: bool

    @classmethod
    def measure(cls, documents: DataFrame) -> "Corpus":
        sizes = documents.select("doc_id", octet_length(text_or_empty()).alias("size"))
        n_bytes, n_rows, n_ids = sizes.agg(
            F.sum("size"), count("*"), count_distinct("doc_id")
        ).first()
        return cls(documents, n_bytes or 0, n_rows == n_ids)

    def key(self) -> list[Column]:
        return document_key(self.unique_ids)

    def texts(self) -> DataFrame:
        """Select the `DOCUMENT_KEY` columns and ``text`` as UTF-8 bytes."""
        return self.documents.select(*self.key(), text_bytes().alias("text"))


def wrap_input_row(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and nest the input row in a ``row`` struct to avoid column name collisions."""
    return df.select(struct("*").alias("row"), *columns)


def unwrap_input_row(wrapped: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_columns``, which replace input columns of the same name."""
    input_columns = [
        name
        for name in wrapped.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return wrapped.select(
        *(col("row")[name].alias(name) for name in input_columns), *result_columns
    )


def join_document_lists(
    documents: DataFrame, lists: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to their stored lists on `DOCUMENT_KEY`, forcing a sort-merge join to prevent a broadcast.

    The lists grow with the corpus and are many times larger in memory than Spark's file-based size estimate.
    """
    return documents.join(lists.hint("merge"), DOCUMENT_KEY, how)


def bounded_sample(df: DataFrame, max_rows: int, *key_columns: str) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows for model fitting, using a hash of ``key_columns``."""
    uniform_hash = shiftrightunsigned(xxhash64(*key_columns), 11) / 2.0**53
    oversample_fraction = 2 * max_rows / max(df.count(), 1)
    return (
        df.filter(uniform_hash < oversample_fraction)
        .orderBy(uniform_hash)
        .limit(max_rows)
    )


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when each query ends instead of waiting for garbage collection.

    Intended for steps that end by writing a table. It limits a job's disk usage to that of its largest step.
    Safe to use from concurrent threads; the last one to exit restores the session's setting.
    """
    with _cleanup_lock:
        if not _cleanup_ref_counts[spark]:
            _previous_cleanup_settings[spark] = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _cleanup_lock:
            _cleanup_ref_counts[spark] -= 1
            if not _cleanup_ref_counts[spark]:
                del _cleanup_ref_counts[spark]
                spark.conf.set(
                    SHUFFLE_CLEANUP_SETTING, _previous_cleanup_settings.pop(spark)
                )

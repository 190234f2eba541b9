"""Tests for window doubling and sparse suffix array deduplication, validated against a brute-force reference."""

import random
from functools import partial

import pytest

from shoptrail.llm import queries
from shoptrail.llm.sparse_suffixes import remove_repeated_passages
from shoptrail.llm.window_doubling import PartitionConfig, remove_repeated_windows
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    deduplicate_windows,
    make_random_text,
    read_sample_rows,
    run_statement,
    words_of,
)

# The minimum repeat length is 12 words. Small buckets force multiple shuffle rounds and split anchor buckets.
METHODS = {
    "doubling": partial(remove_repeated_windows, window=12, max_words=12),
    "doubling in hops": partial(
        remove_repeated_windows,
        window=12,
        max_words=12,
        layout=PartitionConfig(700, fan_out=4),
    ),
    "suffixes": partial(remove_repeated_passages, min_words=12, anchor_words=3),
    "suffixes in split buckets": partial(
        remove_repeated_passages, min_words=12, anchor_words=2, bucket_size=25
    ),
}


def make_overlapping_texts() -> list[str | None]:
    """Generate texts with several kinds of repetition.

    Covers exact duplicates, repeats near the minimum length, a passage shared by many texts,
    periodic texts and texts with a two-word vocabulary.
    """
    rng = random.Random(5)
    shared = make_random_text(rng, 17)
    source = make_random_text(rng, 300).split()
    texts = [
        " ".join(source),
        *EDGE_CASE_TEXTS,
        "a " * 200,
        "a b c " * 40,
        " ".join(source),
        "\n".join(source[::-1]),
    ]
    for start, size in ((9, 11), (50, 12), (90, 13)):
        texts.append(
            " ".join(
                [make_random_text(rng, 4), *source[start : start + size], f"end{start}"]
            )
        )
    texts += [
        f"{make_random_text(rng, rng.randrange(15))} {shared}\n{make_random_text(rng, rng.randrange(15))}"
        for _ in range(60)
    ]
    texts += [make_random_text(rng, rng.randrange(90), vocabulary=2) for _ in range(25)]
    rng.shuffle(texts)
    return texts


def summary(result_df) -> list[tuple]:
    rows = collect_rows(result_df.select("doc_id", "n_words", "n_removed", "text"))
    return sorted(
        (doc_id, n_words, n_removed, words_of(text))
        for doc_id, n_words, n_removed, text in rows
    )


def expected_summary(rows: list[tuple], window: int) -> list[tuple]:
    deduplicated = deduplicate_windows((text for _, text in rows), window)
    sizes = [len(words_of(text)) for _, text in rows]
    return [
        (doc_id, size, size - len(words), words)
        for (doc_id, _), size, words in zip(rows, sizes, deduplicated)
    ]


@pytest.mark.parametrize("method", METHODS)
def test_removes_duplicate_passages_and_keeps_first_occurrence(spark, method):
    rows = list(enumerate(make_overlapping_texts(), start=-20))
    assert summary(METHODS[method](documents(spark, rows[::-1]))) == expected_summary(
        rows, 12
    )


def test_finds_all_matches_when_suffix_buckets_span_arrow_batches(spark):
    small_batch_spark = spark.newSession()
    rows = list(enumerate(make_overlapping_texts()))
    small_batch_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    assert summary(
        METHODS["suffixes"](documents(small_batch_spark, rows))
    ) == expected_summary(rows, 12)


@pytest.mark.parametrize("method", ["doubling", "suffixes"])
def test_handles_edge_case_rows(spark, method):
    rng = random.Random(1)
    duplicate, shared, tied = (make_random_text(rng, 14) for _ in range(3))
    rows = [
        (1, duplicate),
        (1, duplicate),
        (None, f"a\t{shared}\nb  c "),
        (2, shared),
        (3, None),
        (None, None),
    ]
    result_df = METHODS[method](
        documents(spark, [*rows, (4, f"{tied} x"), (4, f"{tied} y")])
    ).cache()
    spans_df = result_df.select(
        "doc_id", "text", "n_words", "removed_spans.start", "removed_spans.end"
    )
    assert_rows_equal(
        spans_df.filter("NOT doc_id <=> 4"),
        [
            *[(1, duplicate, 14, [], [])] * 2,
            (None, "a\nb  c ", 17, [1], [15]),
            (2, shared, 14, [], []),
            *[(doc_id, None, 0, [], []) for doc_id in (3, None)],
        ],
    )
    assert_rows_equal(result_df.filter("doc_id = 4").select("n_removed"), [(0,), (14,)])
    assert set(
        collect_rows(result_df.select("row", "doc", "spans", "cut", "`a.b`"))
    ) == {("row", "doc", "spans", "cut", "a.b")}
    result_df.unpersist()


@pytest.mark.parametrize("method", ["doubling", "suffixes"])
def test_matches_passage_at_end_of_very_long_text(spark, method):
    rng = random.Random(2)
    suffix = make_random_text(rng, 12)
    result_df = METHODS[method](
        documents(
            spark,
            [(1, f"{make_random_text(rng, 1_100_000)} {suffix}"), (2, f"own {suffix}")],
        )
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_removed"),
        [(1, 1_100_012, 0), (2, 13, 12)],
    )


def test_doubling_supports_odd_window_size_and_runs_until_no_repeats(spark):
    source = make_random_text(random.Random(3), 200).split()
    rows = [
        (0, " ".join(source)),
        *((size, " ".join(source[-size:])) for size in (20, 21, 41, 42, 90)),
    ]
    result_df = remove_repeated_windows(documents(spark, rows), window=21)
    expected = [
        (0, 0, 0),
        (20, 0, 0),
        (21, 21, 21),
        (41, 41, 21),
        (42, 42, 42),
        (90, 90, 84),
    ]
    assert_rows_equal(
        result_df.select("doc_id", "n_removed", "longest_repeat"), expected
    )


def test_substring_dedup_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.substring_dedup(spark, sample_dir("0.001")).drop(
        "longest_repeat"
    )
    assert_rows_equal(result_df, run_statement(sample_dir("0.001"), "window_removals"))


def test_suffix_array_dedup_query_matches_brute_force(spark, sample_dir):
    rows = sorted(read_sample_rows("0.01", "documents", "doc_id", "text"))
    assert summary(
        queries.suffix_array_dedup(spark, sample_dir("0.01"))
    ) == expected_summary(rows, 50)

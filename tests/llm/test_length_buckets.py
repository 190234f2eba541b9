"""Tests that bucket boundaries match an exhaustive search and that batches satisfy their invariants."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from tokenizers import Tokenizer

from shoptrail.llm import queries
from shoptrail.llm.length_buckets import (
    assign_batches,
    find_optimal_boundaries,
    pack_documents,
    build_padded_batches,
)
from shoptrail.llm.tokens import resolve_tokenizer_path
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_sample_rows

TOKENIZER = resolve_tokenizer_path(queries.TOKENIZER)


def padding(histogram: dict[int, int], boundaries) -> int:
    return sum(
        count * min(bound - size for bound in boundaries if bound >= size)
        for size, count in histogram.items()
    )


def assert_valid_batches(rows, n_buckets: int, token_budget: int) -> None:
    histogram = Counter(row.n_tokens for row in rows)
    batches = defaultdict(list)
    assert sum(row.padding for row in rows) == padding(
        histogram, find_optimal_boundaries(histogram, n_buckets)
    )
    for row in rows:
        assert 0 <= row.padding == row.padded_length - row.n_tokens
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_counts = Counter()
    for batch_rows in batches.values():
        [(bucket, length)] = {(row.bucket, row.padded_length) for row in batch_rows}
        assert sorted(row.slot for row in batch_rows) == list(range(len(batch_rows)))
        assert len(batch_rows) * length <= token_budget
        partial_batch_counts[bucket] += (len(batch_rows) + 1) * max(
            length, 1
        ) <= token_budget
    assert (
        len(partial_batch_counts) <= n_buckets
        and max(partial_batch_counts.values()) <= 1
    )


@pytest.mark.parametrize("seed", range(25))
def test_boundaries_minimize_padding(seed):
    rng = random.Random(seed)
    histogram = {
        length: rng.choice([1, 1, 5, 1000])
        for length in rng.sample(range(60), rng.randint(1, 12))
    }
    n_buckets, (*shorter_lengths, max_length) = rng.randint(1, 6), sorted(histogram)
    boundaries = find_optimal_boundaries(histogram, n_buckets)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    assert len(boundaries) <= n_buckets
    assert padding(histogram, boundaries) == min(
        padding(histogram, [*bounds, max_length]) for bounds in candidates
    )


def test_batching_skewed_lengths_is_independent_of_partitioning(spark):
    columns = (
        "id AS doc_id",
        "0 AS segment",
        "IF(id % 3 = 0, 77, id * id % 500) AS n_tokens",
    )
    other_spark = spark.newSession()
    other_spark.conf.set("spark.sql.shuffle.partitions", "19")
    rows = assign_batches(spark.range(6000).selectExpr(*columns), 5, 2000).collect()
    assert_valid_batches(rows, 5, 2000)
    assert_rows_equal(
        assign_batches(other_spark.range(0, 6000, 1, 3).selectExpr(*columns), 5, 2000),
        list(map(tuple, rows)),
    )


def test_raises_when_sequence_exceeds_token_budget(spark):
    with pytest.raises(ValueError, match="longer than token_budget"):
        assign_batches(
            spark.range(20).selectExpr(
                "id AS doc_id", "0 AS segment", "id AS n_tokens"
            ),
            2,
            10,
        )


def test_packing_preserves_all_tokens_of_edge_case_and_long_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice over"), (None, "twice over")]
    docs_df = documents(spark, rows)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    packed_df = pack_documents(
        docs_df, TOKENIZER, max_length=25, n_buckets=3, token_budget=100, with_ids=True
    )
    assert_valid_batches(packed_df.collect(), 3, 100)
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    segments = [
        (doc_id, pos, ids[pos : pos + 25])
        for doc_id, ids in encoded
        for pos in range(0, len(ids) or 1, 25)
    ]
    assert_rows_equal(packed_df.select("doc_id", "token_start", "ids"), segments)
    padded_batches = dict(
        collect_rows(build_padded_batches(packed_df, pad_id=-1).drop("lengths"))
    )
    assert all(
        padded_batches[row.batch_id][row.slot] == row.ids + [-1] * row.padding
        for row in packed_df.collect()
    )


def test_packing_query_packs_all_tokens_with_under_10_percent_padding(
    spark, sample_dir
):
    ids, texts = zip(*read_sample_rows("0.01", "documents", "doc_id", "text"))
    rows = queries.length_bucket_packing(spark, sample_dir("0.01")).collect()
    token_counts = Counter()
    assert_valid_batches(rows, 32, 65_536)
    for row in rows:
        token_counts[row.doc_id] += row.n_tokens
    encodings = Tokenizer.from_file(TOKENIZER).encode_batch(
        list(texts), add_special_tokens=False
    )
    assert token_counts == dict(zip(ids, map(len, encodings)))
    assert sum(row.padding for row in rows) < 0.1 * token_counts.total()

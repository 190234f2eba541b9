"""Tests for wavelet matrices against NumPy arrays, and for the token store against tokenizer output."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoptrail.llm import queries
from shoptrail.llm.token_store import TokenStore, write_token_store
from shoptrail.llm.tokens import resolve_tokenizer_path
from shoptrail.llm.wavelet import WaveletMatrix
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_sample_rows

TOKENIZER = resolve_tokenizer_path(queries.TOKENIZER)


def reference_token_store(rows: list[tuple], end_id: int) -> list[tuple]:
    """Return the document ID, start offset and token IDs for each row. Rows must already be sorted."""
    encodings = Tokenizer.from_file(TOKENIZER).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    ids = [[*encoding.ids, end_id] for encoding in encodings]
    return list(
        zip((doc_id for doc_id, _ in rows), accumulate(map(len, ids), initial=0), ids)
    )


@pytest.mark.parametrize(
    ("length", "n_ids"),
    [(1, 1), (256, 1), (255, 2), (512, 256), (3000, 257), (90_000, 200_000)],
)
def test_wavelet_matrix_operations_match_numpy(length, n_ids):
    ids = np.random.default_rng(length).integers(n_ids, size=length)
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token_id in {*ids[:5].tolist(), int(ids[-1]), n_ids}:
        for start, end in ((0, length), (length // 3, length - 1), (length, length)):
            expected = (start + np.flatnonzero(ids[start:end] == token_id)).tolist()
            assert matrix.occurrences(token_id, start, end).tolist() == expected
            assert matrix.count(token_id, start, end) == len(expected)


def test_sharded_store_reads_counts_and_searches_edge_case_rows(spark, tmp_path):
    samples = [
        (doc_id + 100, text)
        for doc_id, text in read_sample_rows("0.001", "documents", "doc_id", "text")[
            :25
        ]
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS, start=-3),
        (50, "twice"),
        (50, "twice"),
        *sorted(samples),
        (None, "the last"),
    ]
    write_token_store(
        documents(spark, rows[::-1]),
        str(tmp_path),
        TOKENIZER,
        end_id=70_000,
        shard_tokens=2000,
    )
    store = TokenStore(spark, str(tmp_path))
    expected = reference_token_store(rows, 70_000)
    assert (
        len(list(tmp_path.glob("shards/*.parquet")))
        == spark.read.parquet(str(tmp_path / "shards")).count()
        > 5
    )
    assert_rows_equal(
        store.documents(),
        [
            (*row[:2], len(row[2]), np.array(row[2], "<u4").tobytes())
            for row in expected
        ],
    )

    corpus = [token for *_, ids in expected for token in ids]
    assert (
        sorted(collect_rows(store.tokens(40, 9000))) == list(enumerate(corpus))[40:9000]
    )
    assert store.tokens(len(corpus), len(corpus) + 5).isEmpty()
    query_ids = [262, 70_000, 99_999]
    assert_rows_equal(
        store.counts(query_ids, 10, 20_000),
        [(token, corpus[10:20_000].count(token)) for token in query_ids],
    )
    postings = [
        (token, start + pos, doc_id, pos)
        for doc_id, start, ids in expected
        for pos, token in enumerate(ids)
    ]
    assert_rows_equal(
        store.occurrences(262),
        [posting[1:] for posting in postings if posting[0] == 262],
    )


def test_token_store_query_round_trips_ids_in_under_12_bits_per_token(
    spark, sample_dir, tmp_path
):
    expected = reference_token_store(
        sorted(read_sample_rows("0.01", "documents", "doc_id", "text")), 0
    )
    checksums = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in expected
    ]
    assert_rows_equal(
        queries.wavelet_token_store(spark, sample_dir("0.01"), str(tmp_path)), checksums
    )
    stored_bits = 8 * sum(
        file.stat().st_size for file in Path(tmp_path).rglob("*.parquet")
    )
    assert stored_bits < 12 * sum(n_tokens for _, _, n_tokens, _ in checksums)

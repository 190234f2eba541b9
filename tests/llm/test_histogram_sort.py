"""Tests for shard balance, sort order and slot assignment."""

import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from shoptrail.llm import queries
from shoptrail.llm.histogram_sort import shard_documents, write_shards
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    read_sample_rows,
)


def assert_balanced(rows, n_shards: int, tolerance: float) -> None:
    shards = defaultdict(list)
    target_size = sum(row.size for row in rows) / n_shards
    for row in rows:
        shards[row.shard].append(row)
    assert set(shards) <= set(range(n_shards))
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    cumulative_size = 0
    max_deviation = max(tolerance * target_size, max(row.size for row in rows) / 2) + 1
    for shard in range(n_shards):
        cumulative_size += sum(row.size for row in shards[shard])
        assert abs(cumulative_size - (shard + 1) * target_size) <= max_deviation


@pytest.mark.parametrize(("tolerance", "range_bytes"), [(0.0, 1 << 30), (0.01, 3000)])
def test_shards_are_balanced_with_many_duplicate_texts(spark, tolerance, range_bytes):
    rng = random.Random(4)
    rows = [
        (
            doc_id,
            make_random_text(rng, rng.randrange(12)) if doc_id % 3 else "the same text",
        )
        for doc_id in range(3000)
    ]
    sharded_df = shard_documents(
        documents(spark, rows), 7, tolerance, range_bytes=range_bytes
    )
    assert_balanced(sharded_df.collect(), 7, tolerance)
    assert_rows_equal(sharded_df.select("doc_id", "text"), rows)


def test_sorts_by_skewed_key_with_single_shuffle(spark, tmp_path):
    ids = [-(2**63), *range(-50, 400), *(2**power for power in range(10, 63)), None]
    docs_df = documents(spark, [(doc_id, "text") for doc_id in ids[::-1]])
    sharded_df = shard_documents(docs_df, 6, 0.0, [col("doc_id")], range_bytes=500)
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written = sorted(
        spark.read.parquet(str(tmp_path / "shards")).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    assert_balanced(written, 6, 0.0)
    assert [row.doc_id for row in written] == ids


def test_handles_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    sharded_df = shard_documents(documents(spark, rows), 40)
    assert_balanced(sharded_df.collect(), 40, 0.005)
    expected = [
        (doc_id, text, len((text or "").encode()) + 16, "key", "a.b")
        for doc_id, text in rows
    ]
    assert_rows_equal(
        sharded_df.select("doc_id", "text", "size", "key", "`a.b`"), expected
    )
    assert (
        len(set(collect_rows(sharded_df.filter("text = 'twice'").select("shard")))) == 1
    )


def test_sharding_query_assigns_all_documents_to_40_balanced_shards(spark, sample_dir):
    result_df = queries.histogram_sharding(spark, sample_dir("0.01"))
    assert_balanced(result_df.collect(), 40, 0.005)
    texts = [
        (doc_id, text.encode())
        for doc_id, text in read_sample_rows("0.01", "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert_rows_equal(result_df.drop("shard", "slot"), expected)
    assert result_df.dtypes[4:] == [
        ("shard", "int"),
        ("slot", "bigint"),
        ("grown_shard", "int"),
    ]

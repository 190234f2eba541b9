"""Tests for the pipeline stages on synthetic cases and for every query on empty tables."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from shoptrail.llm import queries
from shoptrail.llm.corpus import SHUFFLE_CLEANUP_SETTING
from shoptrail.workspace import materialize
from tests.builders import write_rows
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
)

QUERIES = [
    corpus_pipeline.run,
    queries.length_bucket_packing,
    queries.substring_dedup,
    queries.embedding_dedup,
    queries.wavelet_token_store,
    queries.quality_decision_list,
    queries.byte_bpe_round_trip,
    queries.simhash_dedup,
    queries.license_scan,
    queries.histogram_sharding,
    queries.suffix_array_dedup,
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(9)
    clean = {doc_id: make_random_text(rng, 400) for doc_id in [*range(10), None]}
    noisy = {
        doc_id: make_random_text(rng, 400).replace(" ", "### ")
        for doc_id in range(10, 20)
    }
    unique_text = make_random_text(rng, 300)
    passage = " ".join(clean[1].split()[100:151])
    duplicates = {
        20: clean[0],
        21: f"{clean[0]} w1",
        22: f"{unique_text}\n{passage}",
        23: passage,
    }
    rows = [
        *clean.items(),
        (3, clean[3]),
        *noisy.items(),
        *duplicates.items(),
        *enumerate(EDGE_CASE_TEXTS, start=30),
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id < 10)} for doc_id in range(4, 16)
    ]
    write_rows(tmp_path / "labels.parquet", "doc_id bigint, quality int", labels)

    docs_df, ids_by_stage = (
        documents(spark, rows).withColumn("n_chars", length("text").cast("long")),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        dtypes, docs_df = docs_df.dtypes, materialize(
            stage(spark, docs_df, str(tmp_path)), "stage"
        )
        ids_by_stage.append(
            sorted(
                (doc_id for (doc_id,) in collect_rows(docs_df.select("doc_id"))),
                key=str,
            )
        )
        assert docs_df.dtypes == dtypes
    assert ids_by_stage == [
        sorted([*clean, *extra], key=str)
        for extra in ([3, 20, 21, 22, 23], [22, 23], [22])
    ]
    assert_rows_equal(
        docs_df,
        [
            (doc_id, text, *CONFLICTING_COLUMN_NAMES, len(text))
            for doc_id, text in (clean | {22: unique_text}).items()
        ],
    )
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert_rows_equal(
        packed_df.select("doc_id"), [(doc_id,) for doc_id in ids_by_stage[-1]]
    )


def test_pipeline_packs_most_documents_and_cleans_up_intermediate_data(
    spark, sample_dir
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    packed_df = corpus_pipeline.run(spark, sample_dir("0.001"))
    assert 130 < packed_df.select("doc_id").distinct().count() < 180
    assert not [
        *checkpoint_dir.glob("pipeline-*"),
        *checkpoint_dir.glob("suffixes-*"),
        *checkpoint_dir.glob("simhash-*"),
    ]


@pytest.fixture(scope="module")
def results_without_rows(spark, sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no-corpus")
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    for table in ("documents", "labels", "embeddings"):
        filename = f"{table}.parquet"
        pq.write_table(
            pq.read_schema(Path(sample_dir("0.001"), filename)).empty_table(),
            data_dir / filename,
        )
    with ThreadPoolExecutor(4) as pool:
        futures = {
            query: pool.submit(lambda run: run(spark, str(data_dir)).collect(), query)
            for query in QUERIES
        }
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
    return futures


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(results_without_rows, query):
    assert results_without_rows[query].result() == []

"""Tests for the grid order join, validated against a full cosine similarity matrix."""

import math

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import queries
from shoptrail.llm.grid_order_join import (
    Block,
    _iter_candidate_slices,
    find_candidate_block_pairs,
    cluster_embeddings,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import read_sample_rows, label_connected_components


def embeddings(spark, rows):
    schema = pa.schema(
        {"vec_id": pa.int64(), "label": pa.int32(), "embedding": pa.list_(pa.float64())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).selectExpr(
        "*", "'x' AS node", "'y' AS kept", "'z' AS digest"
    )


def reference_groups(rows: list[tuple]) -> list[tuple]:
    ids, labels, vectors = map(np.array, zip(*sorted(rows)))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    cluster_ids = ids[
        label_connected_components(len(ids), np.argwhere(np.triu(adjacency)).tolist())
    ]
    return list(
        zip(
            ids.tolist(),
            adjacency.sum(axis=1).tolist(),
            cluster_ids.tolist(),
            (ids == cluster_ids).tolist(),
        )
    )


@pytest.mark.parametrize("block_values", [7 * 40, 1 << 17])
def test_neighbor_counts_and_clusters_match_brute_force(spark, block_values):
    rng = np.random.default_rng(3)
    scattered = rng.normal(size=(900, 7))
    clustered = scattered[0] + rng.normal(scale=0.25, size=(350, 7))
    vectors = [
        *scattered.tolist(),
        *clustered.tolist(),
        *[scattered[1].tolist()] * 300,
        (3 * scattered[2]).tolist(),
    ]
    rows = [
        (int(vec_id), int(vec_id % 5 == 0), vector)
        for vec_id, vector in zip(rng.permutation(9000), vectors)
    ]
    result_df = cluster_embeddings(
        embeddings(spark, rows), n_axes=4, block_values=block_values
    )
    assert_rows_equal(result_df, reference_groups(rows))


def test_embedding_dedup_query_matches_brute_force(spark, sample_dir):
    expected = reference_groups(
        read_sample_rows("0.1", "embeddings", "vec_id", "label", "embedding")
    )
    assert_rows_equal(queries.embedding_dedup(spark, sample_dir("0.1")), expected)


def test_handles_edge_case_rows(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    isolated = [
        *((1, vector) for vector in invalid * 2),
        (None, [1.0, 0.0]),
        (None, [1.0, 0.0]),
        (1, [1.0, 0.0, 0.0]),
    ]
    rows = [(100 + i, *row) for i, row in enumerate(isolated)]
    rows += [
        (7, 1, [1e300, 0.0]),
        (7, 1, [1e300, 0.0]),
        (None, 1, [1e-300, 0.0]),
        (9, 1, [1.0, 0.1]),
        (None, 2, [1.0]),
    ]
    expected = [
        (7, 3, 7, True),
        (7, 3, 7, True),
        (None, 3, 7, False),
        (9, 3, 7, False),
        (None, 0, None, True),
    ]
    expected += [(100 + i, 0, 100 + i, True) for i in range(len(isolated))]
    assert_rows_equal(cluster_embeddings(embeddings(spark, rows)), expected)


def test_prunes_distant_block_pairs(spark):
    df = spark.range(600).selectExpr(
        "id % 2 AS space", "id AS block", "array(id + 0D) low", "array(id + 1D) high"
    )
    expected = [
        (left % 2, left, right)
        for left in range(600)
        for right in (left, left + 2)
        if right < 600
    ]
    assert sorted(
        collect_rows(find_candidate_block_pairs(df, n_axes=1, epsilon=1.5))
    ) == sorted(expected)


def test_prunes_distant_slice_pairs_within_block():
    coordinates = np.arange(4096.0)[:, None]
    block = Block(np.arange(4096), np.ones(4096), coordinates, coordinates)
    slice_pairs = list(
        _iter_candidate_slices(
            block, slice(0, 4096), block, slice(0, 4096), epsilon=1.5
        )
    )
    assert len(slice_pairs) == 16 + 15

"""Tests for SimHash fingerprints and clusters, validated against per-bit sums and brute-force pair comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from shoptrail.llm import queries, simhash
from shoptrail.workspace import Scratch
from tests.builders import create_df
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    read_sample_rows,
    label_connected_components,
    words_of,
)


def plain_fingerprint(text: str | None) -> int:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(' '.join(shingle).encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_groups(fingerprints: list[int], max_distance: int = 4) -> list[int]:
    pairs = combinations(enumerate(fingerprints), 2)
    edges = [
        (src, dst)
        for (src, a), (dst, b) in pairs
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return label_connected_components(len(fingerprints), edges)


@pytest.mark.parametrize("prime", [2, 3, 5])
@pytest.mark.parametrize("max_distance", [0, 1, 3, 4])
def test_any_max_distance_segments_are_excluded_by_some_grid_mask(max_distance, prime):
    masks = simhash.build_grid_masks(max_distance, prime).view(np.uint64)
    diff_masks = [
        sum(3 << 2 * segment for segment in segments)
        for segments in combinations(range(32), max_distance)
    ]
    assert ((np.array(diff_masks, np.uint64)[:, None] & masks) == 0).any(axis=1).all()
    assert np.bitwise_count(masks).min() >= 32


def test_grid_count_grows_with_point_count():
    assert [
        len(simhash.cheapest_grids(4, n_points))
        for n_points in (0, 10**7, 10**10, 10**12)
    ] == [31, 31, 121, 781]


@pytest.mark.parametrize(("block_size", "prime"), [(8, 2), (1024, 2), (1024, 3)])
def test_connected_components_match_brute_force_with_dense_cells(
    spark, monkeypatch, block_size, prime
):
    monkeypatch.setattr(
        simhash,
        "cheapest_grids",
        lambda max_distance, _: simhash.build_grid_masks(max_distance, prime),
    )
    rng = random.Random(7)

    def flip_bits(fingerprint: int, positions: range, count: int) -> int:
        return fingerprint ^ sum(1 << bit for bit in rng.sample(positions, count))

    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))]
    clustered = [
        flip_bits(centers[2], range(40, 64), rng.randrange(12)) for _ in range(300)
    ]
    unsigned = {
        *centers,
        *clustered,
        *(flip_bits(center, range(64), rng.choice([4, 5])) for center in centers),
    }
    nodes = np.array(sorted(unsigned), np.uint64).view(np.int64).tolist()
    with Scratch(spark, "test") as scratch:
        edges_df = simhash.build_fingerprint_edges(
            create_df(spark, "node bigint", zip(nodes)), 4, scratch, block_size
        )
        edges = [
            (nodes.index(src), nodes.index(dst))
            for src, dst in collect_rows(edges_df.distinct())
        ]
    assert label_connected_components(len(nodes), edges) == reference_groups(nodes)


def test_simhash_dedup_query_matches_reference(spark, sample_dir):
    ids, texts = zip(*sorted(read_sample_rows("0.001", "documents", "doc_id", "text")))
    fingerprints = list(map(plain_fingerprint, texts))
    cluster_ids = [ids[component] for component in reference_groups(fingerprints)]
    assert len(set(cluster_ids)) < len(set(fingerprints))
    expected = list(
        zip(ids, (f"{fingerprint:016x}" for fingerprint in fingerprints), cluster_ids)
    )
    assert_rows_equal(queries.simhash_dedup(spark, sample_dir("0.001")), expected)


def test_handles_edge_case_rows(spark):
    long_text = make_random_text(random.Random(1), 70_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (3, "one"),
        (None, "ONE"),
        (None, "no id at all"),
    ]
    cluster_ids = [0, 0, 0, *range(3, len(EDGE_CASE_TEXTS) + 1), 3, 3, None]
    cluster_rows = collect_rows(simhash.cluster_by_simhash(documents(spark, rows)))
    actual = [
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in cluster_rows
    ]
    expected = [
        (doc_id, plain_fingerprint(text), cluster_id)
        for (doc_id, text), cluster_id in zip(rows, cluster_ids)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_keeps_exactly_one_row_per_cluster(spark):
    rng = random.Random(2)
    text, text_b, text_c = (make_random_text(rng, 3000) for _ in range(3))
    rows = [
        (5, text),
        (5, text),
        (9, f"{text} more"),
        (None, text),
        (5, text_b),
        (None, text_c),
        (None, text_c),
    ]
    deduplicated_df = simhash.remove_near_duplicates(
        documents(spark, [*rows, (7, None), (8, " ")])
    )
    assert_rows_equal(
        deduplicated_df,
        [
            (*row, *CONFLICTING_COLUMN_NAMES)
            for row in [(5, text), (5, text_b), (None, text_c), (7, None)]
        ],
    )

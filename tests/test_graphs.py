"""Test component, random walk, community, basket and similarity operators on cases the sample tables don't cover."""

import random
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from shoptrail.operators import baskets, communities, similarity, skew, walks
from shoptrail.operators.components import connected_components
from tests.builders import make_action, create_df
from tests.comparison import assert_rows_equal, collect_rows, count_shuffled_rows


def test_connected_components_of_long_chain_cycle_and_star(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        (301, 302),
        (302, 303),
        (303, 301),
        *((999, leaf) for leaf in range(400, 450)),
    ]
    result_df = connected_components(
        create_df(
            spark, "high bigint, low bigint", [(max(edge), min(edge)) for edge in edges]
        )
    )
    components = [range(200), (301, 302, 303), (*range(400, 450), 999)]
    assert_rows_equal(
        result_df,
        [(node, min(component)) for component in components for node in component],
    )


def collect_goal_probabilities(spark, transitions, goal_page):
    transitions_df = create_df(
        spark, "from_page bigint, to_page bigint, weight bigint", transitions
    )
    return dict(
        collect_rows(
            walks.compute_goal_probabilities(transitions_df, goal_page).select(
                "page_id", "pay_probability"
            )
        )
    )


def test_goal_probabilities_handle_dead_ends_and_near_absorbing_cycles(spark):
    transitions = [
        (1, 1, 1),
        (1, 2, 2),
        (1, None, 1),
        (2, 7, 1),
        (2, 3, 2),
        (2, 1, 1),
        (3, None, 1),
        (7, 3, 1),
    ]
    near_absorbing = [
        (10, 10, 9998),
        (10, 7, 1),
        (10, None, 1),
        (11, 12, 10**9),
        (12, 11, 10**9),
        (12, 10, 1),
    ]
    no_goal_path = [(20, 21, 5), (21, 22, 5), (22, 20, 5), (22, None, 1)]
    expected = {
        1: 0.2,
        2: 0.3,
        3: 0.0,
        7: 1.0,
        10: 0.5,
        11: 0.5,
        12: 0.5,
        20: 0.0,
        21: 0.0,
        22: 0.0,
    }
    assert collect_goal_probabilities(
        spark, transitions + near_absorbing + no_goal_path, 7
    ) == pytest.approx(expected, rel=1e-4, abs=0)


def test_goal_probabilities_match_linear_solver_for_600_pages(spark):
    rng, counts = random.Random(4), Counter()
    for page in range(1, 600):
        section = range(page // 30 * 30, page // 30 * 30 + 30)
        counts.update(
            {
                (page, target): rng.randint(1, 20)
                for target in (None, 1, *rng.sample(section, 3))
            }
        )
    counts[1, 0] += 5
    transition_matrix = np.zeros((600, 601))
    for (page, target), count in counts.items():
        transition_matrix[page, 600 if target is None else target] = count
    transition_matrix /= np.maximum(transition_matrix.sum(axis=1, keepdims=True), 1)
    expected = np.linalg.solve(np.eye(600) - transition_matrix[:, :600], np.eye(600)[0])
    actual = collect_goal_probabilities(
        spark, [(*transition, count) for transition, count in counts.items()], 0
    )
    assert actual == pytest.approx(
        {page: expected[page] for page in range(1, 600)}, rel=1e-4, abs=0
    )


@pytest.mark.parametrize("rows_per_shard", [2, skew.ROWS_PER_SHARD])
def test_communities_match_cliques_regardless_of_shard_size(
    spark, monkeypatch, rows_per_shard
):
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", rows_per_shard)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*"))
    cliques = [range(start, start + 5) for start in (10, 20, 30)]
    edges = [
        (14, 20),
        (24, 30),
        *(edge for clique in cliques for edge in combinations(clique, 2)),
    ]
    edges_df = walks.to_undirected_edges(
        create_df(
            spark,
            "source bigint, target bigint, weight bigint",
            [(*edge, 1) for edge in edges],
        )
    )
    result_df = communities.find_communities(edges_df.repartition(3)).drop(
        "link_weight"
    )
    assert_rows_equal(
        result_df, [(node, clique[0], 5) for clique in cliques for node in clique]
    )
    assert len(set(checkpoint_dir.glob("*")) - existing_checkpoints) == 1


def test_sweep_shuffles_each_edge_once_without_broadcast_joins(spark, monkeypatch):
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    cliques = [range(start, start + 40) for start in (0, 40)]
    edges = [(*edge, 1) for clique in cliques for edge in combinations(clique, 2)]
    edges_df = walks.to_undirected_edges(
        create_df(
            no_broadcast_spark, "source bigint, target bigint, weight bigint", edges
        )
    )
    original_sweep = communities._sweep
    shuffled_row_counts = []

    def instrumented_sweep(*args):
        assignments_df = original_sweep(*args)
        assignments_df.collect()
        shuffled_row_counts.append(count_shuffled_rows(assignments_df))
        return assignments_df

    monkeypatch.setattr(communities, "_sweep", instrumented_sweep)
    result_df = communities.find_communities(edges_df)
    assert_rows_equal(
        result_df, [(node, 39, clique[0], 40) for clique in cliques for node in clique]
    )
    assert 2 * len(edges) <= max(shuffled_row_counts) < 1.2 * 2 * len(edges)


def test_uniform_ring_splits_into_contiguous_communities(spark):
    ring = [(node, (node + 1) % 2000, 1) for node in range(2000)]
    edges_df = walks.to_undirected_edges(
        create_df(spark, "source bigint, target bigint, weight bigint", ring)
    )
    labels = dict(
        collect_rows(
            communities.find_communities(edges_df, min_gain=0.05).select(
                "node", "community_id"
            )
        )
    )
    assert sum(
        labels[source] == labels[target] for source, target, _ in ring
    ) > 0.8 * len(ring)


def test_large_order_is_not_exploded_into_all_pairs(make_shop):
    orders = [",".join(map(str, range(30_000))), "7,29999", *map(str, range(30_000))]
    shop = make_shop(
        user_visit_action=[make_action(order_product_ids=order) for order in orders]
    )
    result_df = baskets.find_frequent_product_pairs(shop.actions())
    assert_rows_equal(
        result_df.select("product_a", "product_b", "basket_count"), [(7, 29_999, 2)]
    )


def test_large_orders_sharing_one_product_generate_no_candidate_pairs(
    make_shop, monkeypatch
):
    grid = np.arange(10_000).reshape(100, 100)
    orders = [*grid, *grid.T, [0, 1, *range(20_000, 20_050)]]
    shop = make_shop(
        user_visit_action=[
            make_action(order_product_ids=",".join(map(str, order))) for order in orders
        ]
    )
    original_grow, pair_dfs = baskets._grow, []
    monkeypatch.setattr(
        baskets,
        "_grow",
        lambda *args: pair_dfs.append(original_grow(*args)) or pair_dfs[-1],
    )
    result_df = baskets.find_frequent_product_pairs(shop.actions())
    assert_rows_equal(
        result_df.select("product_a", "product_b", "basket_count"), [(0, 1, 2)]
    )
    assert [df.count() for df in pair_dfs] == [1]


def test_pair_counts_are_exact_for_large_and_duplicate_baskets(make_shop):
    rng = random.Random(3)
    orders = [
        rng.sample(range(400), size) for size in (300, 290, 150, 70, 40, *[4] * 60, 1)
    ]
    orders += orders[3:6] + [
        [0, 1, 2, *rng.sample(range(3, 900), 33)] for _ in range(36)
    ]
    shop = make_shop(
        user_visit_action=[
            make_action(order_product_ids=",".join(map(str, order * 2)))
            for order in orders
        ]
    )
    pair_counts = Counter(
        pair for order in orders for pair in combinations(sorted(order), 2)
    )
    result_df = baskets.find_frequent_product_pairs(shop.actions()).select(
        "product_a", "product_b", "basket_count"
    )
    assert_rows_equal(
        result_df, [(*pair, count) for pair, count in pair_counts.items() if count >= 2]
    )


def test_splitting_oversized_buckets_preserves_all_pairs(spark):
    crawler_views = [
        (product, f"crawler {i}") for product in range(60) for i in range(3)
    ]
    unshared_views = [
        (product, f"{product} {i}") for product in range(60) for i in range(6)
    ]
    paired_views = [(product, f"pair {product // 2}") for product in range(60)]
    views_df = create_df(
        spark,
        "click_product_id bigint, session_id string",
        crawler_views + unshared_views + paired_views,
    )
    unsplit_pairs = collect_rows(
        similarity.find_similar_products(views_df, crowded=100)
    )
    assert len(unsplit_pairs) >= 28
    assert set(unsplit_pairs) <= {
        (product, product + 1, 4, 0.25) for product in range(0, 60, 2)
    }
    assert_rows_equal(
        similarity.find_similar_products(views_df, crowded=1), unsplit_pairs
    )

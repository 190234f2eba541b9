"""Test approximate and model-based queries against exact values, brute-force results or held-out data."""

from bisect import bisect_left
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from shoptrail.plans.index import discover_queries
from tests.comparison import collect_rows, query_statement


def parametrize_query(query, *scales):
    """Parametrize a test to check the query's result on each dataset: "messy" or a sample scale factor."""
    return pytest.mark.parametrize(
        "case", [(query, scale) for scale in scales], ids="-".join
    )


@pytest.fixture(scope="module")
def folder_of(messy_dir, sample_dir):
    return lambda scale: messy_dir if scale == "messy" else sample_dir(scale)


@pytest.fixture(scope="module")
def results(request, spark, folder_of):
    def run_query(query, scale):
        return collect_rows(discover_queries()[query](spark, folder_of(scale)))

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {case: pool.submit(run_query, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def rows(results, case):
    return results[case].result()


@pytest.fixture
def exact(folder_of, case):
    return lambda *statement: query_statement(folder_of(case[1]), *statement)


def assert_close_counts(estimates, exact_counts, scales=None):
    errors = np.abs(np.subtract(estimates, exact_counts))
    scales = np.array(scales or exact_counts)
    assert np.mean(errors <= np.maximum(0.05 * scales, 2)) >= 0.95
    assert np.all(errors <= np.maximum(0.15 * scales, 5))


def area_under_roc(labels, scores):
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    assert all(0 <= score <= 1 for score in scores)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


@parametrize_query("approx_ad_reach", "messy", "0.1")
def test_ad_reach(rows, exact):
    daily_stats = exact(
        "unbanned_clicks",
        "SELECT ad_id, click_date, count(*), list(user_id) FROM it GROUP BY ALL ORDER BY 1, 2",
    )
    rows, users_by_ad, cumulative_reach = sorted(rows), defaultdict(set), []
    for ad, _, _, users in daily_stats:
        users_by_ad[ad].update(users)
        cumulative_reach.append(len(users_by_ad[ad]))
    assert [row[:3] for row in rows] == [day[:3] for day in daily_stats]
    assert_close_counts(
        [row[3] for row in rows], [len(set(day[3])) for day in daily_stats]
    )
    assert_close_counts([row[4] for row in rows], cumulative_reach)


@parametrize_query("approx_rolling_active_users", "messy", "0.1")
def test_rolling_active_users(rows, exact):
    daily_stats = exact(
        "valid_actions",
        """SELECT area, action_time::DATE, count(*), list(DISTINCT user_id) FROM it JOIN city_info USING (city_id)
           WHERE user_id IS NOT NULL GROUP BY ALL""",
    )
    users = {day[:2]: day[3] for day in daily_stats}
    assert sorted(row[:3] for row in rows) == sorted(day[:3] for day in daily_stats)
    for column, window in enumerate((1, 7, 30), start=3):
        exact_counts = [
            len(
                {
                    u
                    for lag in range(window)
                    for u in users.get((row[0], row[1] - timedelta(lag)), ())
                }
            )
            for row in rows
        ]
        assert_close_counts([row[column] for row in rows], exact_counts)


@parametrize_query("approx_category_audience_overlap", "messy", "0.1")
def test_audience_overlap(rows, exact):
    query = "SELECT click_category_id, list(user_id) FROM it WHERE click_category_id + user_id IS NOT NULL GROUP BY 1"
    audiences = {
        category: set(users) for category, users in exact("valid_actions", query)
    }
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(audiences), 2))
    assert all(
        0 <= intersection_size <= union_size
        for *_, union_size, intersection_size in rows
    )
    union_sizes = [len(audiences[a] | audiences[b]) for a, b, *_ in rows]
    assert_close_counts([row[2] for row in rows], union_sizes)
    assert_close_counts(
        [row[3] for row in rows],
        [len(audiences[a] & audiences[b]) for a, b, *_ in rows],
        union_sizes,
    )


@parametrize_query("approx_session_quantiles", "messy", "0.1")
def test_session_quantiles(rows, exact):
    query = "SELECT start_time::DATE, name, list(value) FROM (UNPIVOT it ON visit_length, step_length) GROUP BY ALL"
    metric_values = {
        (day, metric): np.array(values)
        for day, metric, values in exact("session_summary", query)
    }
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(values)) for key, values in metric_values.items()
    )
    for day, metric, count, *quantiles in rows:
        values = metric_values[day, metric]
        for fraction, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in values
            assert (values < quantile).sum() <= (fraction + 0.005) * count + 1
            assert (values <= quantile).sum() >= (fraction - 0.005) * count - 1


@parametrize_query("approx_hot_keywords", "messy", "0.1")
def test_hot_keywords(rows, exact):
    counts = dict(
        exact(
            "valid_actions",
            "SELECT search_keyword, count(*) FROM it WHERE search_keyword <> '' GROUP BY 1",
        )
    )
    total = sum(counts.values())
    assert (
        {row[0] for row in rows}
        >= {keyword for keyword, count in counts.items() if count >= 0.005 * total}
        != set()
    )
    for keyword, estimate, reported_total in rows:
        assert reported_total == total and counts[keyword] >= 0.004 * total
        assert abs(estimate - counts[keyword]) <= max(0.001 * total, 1)


@parametrize_query("approx_similar_products", "messy", "0.1")
def test_similar_products(rows, exact):
    exact_pairs = set(exact("all_similar_products"))
    assert len(set(rows)) == len(rows) >= 0.97 * len(exact_pairs) > 0
    assert set(rows) <= exact_pairs


@parametrize_query("product_browse_rank", "messy", "0.1")
def test_browse_rank(rows, exact):
    products = [
        product
        for (product,) in exact(
            "valid_actions", "SELECT DISTINCT click_product_id FROM it ORDER BY 1"
        )
    ][:-1]
    adjacency = np.zeros((len(products), len(products)))
    for source, target, weight in exact("product_moves"):
        adjacency[bisect_left(products, source), bisect_left(products, target)] = weight
    transition_matrix = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
    pagerank = np.linalg.solve(
        np.eye(len(products)) - 0.85 * transition_matrix.T, np.ones(len(products))
    )
    rows = sorted(rows)
    assert [row[:3] for row in rows] == list(
        zip(products, adjacency.sum(axis=0), adjacency.sum(axis=1))
    )
    assert [row[3] for row in rows] == pytest.approx(
        pagerank / pagerank.sum(), rel=1e-3
    )
    assert sum(row[3] for row in rows) == pytest.approx(1, abs=1e-9)


@parametrize_query("page_payment_probability", "messy")
def test_payment_probability(rows, exact):
    transitions = exact(
        "page_sequence", "SELECT page_id, second_page, count(*) FROM it GROUP BY ALL"
    )
    views, probabilities = Counter(), {7: 1.0}
    for page, _, count in transitions:
        views[page] += count
    for _ in range(600):
        updated_probabilities = Counter()
        for page, next_page, count in transitions:
            updated_probabilities[page] += (
                count / views[page] * probabilities.get(next_page, 0)
            )
        probabilities = {**updated_probabilities, 7: 1.0}
    exits = {page: count for page, next_page, count in transitions if next_page is None}
    expected = [
        (page, views[page], exits.get(page, 0) / views[page], probabilities[page])
        for page in sorted(views)
    ]
    assert np.array(sorted(rows)) == pytest.approx(np.array(expected), rel=1e-6)


@parametrize_query("product_communities", "messy", "0.001", "0.1")
def test_communities(rows, exact):
    edges, degrees = exact("product_moves"), Counter()
    for source, target, weight in edges:
        degrees.update({source: weight, target: weight})

    def compute_modularity(labels):
        degree_shares = Counter()
        for product, degree in degrees.items():
            degree_shares[labels[product]] += degree / degrees.total()
        internal_weight = sum(
            weight
            for source, target, weight in edges
            if labels[source] == labels[target]
        )
        return 2 * internal_weight / degrees.total() - sum(
            share**2 for share in degree_shares.values()
        )

    categories = dict(
        exact(
            "valid_actions",
            "SELECT click_product_id, min(click_category_id) FROM it GROUP BY 1",
        )
    )
    assert sorted(row[:2] for row in rows) == sorted(degrees.items())
    for _, _, community, size in rows:
        members = [row[0] for row in rows if row[2] == community]
        assert (min(members), len(members)) == (community, size)
    assert compute_modularity(
        {row[0]: row[2] for row in rows}
    ) >= 0.9 * compute_modularity(categories)


@parametrize_query("purchase_propensity", "0.1")
def test_purchase_propensity(rows, exact):
    labels_query = """SELECT session_id, min(action_time),
                         coalesce(max(action_time) FILTER (len(pay_product_ids) > 0)
                                  > min(action_time) + INTERVAL 60 SECOND, false)
                  FROM it GROUP BY 1 HAVING min(action_time) >= '2018-06-25'"""
    assert sorted(row[:3] for row in rows) == sorted(
        exact("valid_actions", labels_query)
    )
    *_, paid, scores = zip(*rows)
    assert area_under_roc(paid, scores) >= 0.65
    assert np.mean(scores) == pytest.approx(np.mean(paid), abs=0.03)


@parametrize_query("click_fraud_scores", "0.1")
def test_fraud_scores(rows, exact):
    labels_query = "SELECT user_id, user_id % 3, count(*), user_id IN (FROM ad_blacklist) FROM it GROUP BY user_id"
    assert sorted(row[:4] for row in rows) == sorted(
        exact("valid_clicks", labels_query)
    )
    *_, banned, scores = zip(*rows)
    assert area_under_roc(banned, scores) >= 0.8


@parametrize_query("product_recommendations", "messy", "0.1")
def test_recommendations(rows, exact):
    clicks_query = """SELECT DISTINCT user_id, product_id, action_time < '2018-06-25' FROM it
                 JOIN product_info ON product_id = click_product_id WHERE user_id IS NOT NULL"""
    history = defaultdict(set)
    holdout = set()
    popularity = Counter()
    recs_by_user = defaultdict(list)
    for user, product, is_train in exact("valid_actions", clicks_query):
        if is_train:
            history[user].add(product)
            popularity[product] += 1
        else:
            holdout.add((user, product))
    for user, *rec in sorted(rows):
        recs_by_user[user].append(rec)
    assert set(recs_by_user) == {
        user for user in history if len(history[user]) < len(popularity)
    }
    for user, recs in recs_by_user.items():
        ranks, products, scores = zip(*recs)
        assert ranks == tuple(
            range(1, min(10, len(popularity) - len(history[user])) + 1)
        )
        assert len(set(products) - history[user]) == len(products) and all(
            product in popularity for product in products
        )
        assert list(scores) == sorted(scores, reverse=True)
    if len(recs_by_user) >= 2000:
        popular = sorted(
            popularity, key=lambda product: (-popularity[product], product)
        )
        baseline = {
            (user, p)
            for user, seen in history.items()
            for p in [p for p in popular[: len(seen) + 10] if p not in seen][:10]
        }
        assert len({(row[0], row[2]) for row in rows} & holdout) > len(
            baseline & holdout
        )


@parametrize_query("user_segments", "0.001", "0.01", "0.1")
def test_user_segments(rows, exact):
    counts_query = """SELECT user_id, count(search_keyword), count(click_product_id), count(order_product_ids[1]),
                        count(pay_product_ids[1]) FROM it WHERE user_id IS NOT NULL GROUP BY 1"""
    assert sorted(row[:5] for row in rows) == sorted(
        exact("valid_actions", counts_query)
    )
    points = np.log1p(np.array(rows)[:, 1:5])
    segments = np.array(rows)[:, 5]
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), segments]
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert assigned_distances.sum() <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()


@parametrize_query("ad_click_forecast", "messy", "0.01", "0.1")
def test_click_forecast(rows, exact):
    hourly_clicks = exact(
        "unbanned_clicks",
        "SELECT province, date_trunc('hour', click_time), count(*) FROM it GROUP BY ALL",
    )
    counts = Counter(
        {(province, hour): count for province, hour, count in hourly_clicks}
    )
    grid_query = """SELECT DISTINCT province, unnest(range(TIMESTAMP '2018-06-30', TIMESTAMP '2018-07-01', INTERVAL 1 HOUR))
              FROM it WHERE click_time < '2018-06-30'"""
    expected = [
        (p, hour, counts[p, hour], counts[p, hour - timedelta(1)])
        for p, hour in exact("unbanned_clicks", grid_query)
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    actual, naive, forecast = np.array([row[2:] for row in rows]).T
    assert np.all(forecast >= 0)
    assert (
        actual.sum() < 1000
        or np.abs(forecast - actual).sum() < np.abs(naive - actual).sum()
    )


@parametrize_query("next_page_model", "messy", "0.1")
def test_next_page(rows, exact):
    examples = exact(
        "page_sequence",
        """SELECT * FROM (SELECT min(action_time) OVER (PARTITION BY session_id) < '2018-06-25', page_id, second_page,
                                 third_page FROM it) WHERE third_page IS NOT NULL""",
    )
    train_counts = defaultdict(Counter)
    test_counts = defaultdict(Counter)
    for is_train, previous, current, next_page in examples:
        (train_counts[current] if is_train else test_counts[previous, current])[
            next_page
        ] += 1
    assert sorted(row[:3] for row in rows) == sorted(
        (*context, pages.total()) for context, pages in test_counts.items()
    )
    assert all(
        prediction is not None and hits == test_counts[previous, current][prediction]
        for previous, current, _, prediction, hits in rows
    )
    most_frequent_next = {
        current: max(sorted(pages), key=pages.get)
        for current, pages in train_counts.items()
    }
    baseline_hits = sum(
        pages[most_frequent_next.get(current)]
        for (_, current), pages in test_counts.items()
    )
    assert (
        sum(row[2] for row in rows) < 20_000
        or sum(row[4] for row in rows) > baseline_hits
    )


@parametrize_query("product_embeddings", "0.01")
def test_embeddings_cluster_by_category_without_labels(rows, exact):
    categories = dict(
        exact(
            "valid_actions",
            "SELECT click_product_id, min(click_category_id) FROM it GROUP BY 1",
        )
    )
    assert sorted(row[0] for row in rows) == sorted(
        {product for edge in exact("product_moves") for product in edge[:2]}
    )
    labels = np.array([categories[row[0]] for row in rows])
    vectors = np.array([row[1] for row in rows])
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-5)
    nearest = (vectors @ vectors.T - 2 * np.eye(len(rows))).argmax(axis=1)
    assert np.mean(labels[nearest] == labels) >= 0.7

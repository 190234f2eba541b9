"""Tests for stratified session sampling."""

from collections import Counter
from datetime import date

import pytest

from shoptrail.operators import sampling
from shoptrail.plans.sessions.queries import sample_sessions, sampled_session_details
from tests.builders import make_action, at, create_df
from tests.comparison import assert_rows_equal, collect_rows, query_statement


def make_hourly_sessions(spark, hourly_counts):
    rows = [
        (f"{hour}-{index:04d}", at(hours=hour))
        for hour, count in enumerate(hourly_counts)
        for index in range(count)
    ]
    return create_df(spark, "session_id string, start_time timestamp", rows)


def test_quotas_are_exact_and_capped_at_hourly_session_count(spark):
    day = date(2018, 6, 24)
    quotas_df = sampling.allocate_hourly_quotas(
        make_hourly_sessions(spark, [58, 142]), budget=100
    )
    assert_rows_equal(
        quotas_df, [(day, 12, 58, 200, 100, 29), (day, 13, 142, 200, 100, 71)]
    )
    assert_rows_equal(
        sampling.allocate_hourly_quotas(
            make_hourly_sessions(spark, [2, 3]), budget=100
        ).select("quota"),
        [(2,), (3,)],
    )


def test_sample_is_deterministic_per_seed_and_uniform_across_ids(spark):
    population_df = make_hourly_sessions(spark, [2000])
    sampled_rows = collect_rows(
        sampling.sample_sessions_by_hour(population_df.coalesce(1), budget=400)
    )
    assert_rows_equal(
        sampling.sample_sessions_by_hour(population_df.repartition(7), budget=400),
        sampled_rows,
    )
    assert set(
        collect_rows(
            sampling.sample_sessions_by_hour(population_df, budget=400, seed=1)
        )
    ) != set(sampled_rows)
    quartile_counts = Counter(
        int(session_id[2:]) // 500 for *_, session_id in sampled_rows
    )
    assert all(70 <= quartile_counts[quartile] <= 130 for quartile in range(4))


@pytest.mark.parametrize("n_others", [0, 3000])
def test_small_and_large_samples_return_same_actions(spark, make_shop, n_others):
    actions_df = make_shop(
        user_visit_action=[
            make_action("drawn"),
            make_action("drawn"),
            make_action("other"),
        ]
    ).actions()
    sample_df = create_df(
        spark, "session_id string", zip(["drawn", *map(str, range(n_others))])
    )
    assert_rows_equal(
        sampling.drawn_actions(actions_df, sample_df),
        collect_rows(actions_df.filter("session_id = 'drawn'")),
    )


def test_sample_fills_each_quota_and_includes_all_session_actions(spark, messy_dir):
    sampled_rows = collect_rows(sample_sessions(spark, messy_dir))
    expected_slots = query_statement(
        messy_dir,
        "sample_quotas",
        "SELECT start_date, start_hour, unnest(range(1, quota + 1)) FROM it",
    )
    assert sorted(row[:3] for row in sampled_rows) == sorted(expected_slots)

    summary_sql = """SELECT min(action_time)::DATE, hour(min(action_time)), session_id, min(action_time),
                          array_to_string(list_sort(list_distinct(list(search_keyword))), ','),
                          array_to_string(list_sort(list_distinct(list(click_category_id))), ',')
                   FROM it GROUP BY session_id"""
    assert {row[:2] + row[3:] for row in sampled_rows} <= set(
        query_statement(messy_dir, "monthly_actions", summary_sql)
    )

    sampled_ids = {row[3] for row in sampled_rows}
    assert len(sampled_ids) == len(sampled_rows)
    actions = query_statement(
        messy_dir, "scan_actions", "SELECT * EXCLUDE (filed_date, city_id) FROM it"
    )
    assert_rows_equal(
        sampled_session_details(spark, messy_dir),
        [row for row in actions if row[1] in sampled_ids],
    )

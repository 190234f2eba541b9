"""Tests for the session, category, page and region reports against hand-computed results."""

from dataclasses import replace
from datetime import date

import pytest

from shoptrail.operators import categories, cohorts, pages, regions, sessions
from shoptrail.sources.tasks import Task
from tests.builders import make_action, at, create_df, user, make_visit
from tests.comparison import assert_rows_equal, collect_rows

ALL_USERS_TASK = Task(date(2018, 6, 1), date(2018, 6, 30))


def lengths(spark, rows):
    return create_df(spark, "visit_length bigint, step_length bigint", rows)


def test_session_summary_lists_sorted_distinct_keywords_and_categories(make_shop):
    search_actions = [
        make_action(user=7, search_keyword=keyword)
        for keyword in ("tea", "green tea", "tea")
    ]
    click_actions = [
        make_action(time=at(90), user=user_id, click_category_id=category_id)
        for user_id, category_id in ((3, 11), (None, 2), (7, 11), (7, -1))
    ]
    shop = make_shop(
        user_visit_action=[
            *search_actions,
            *click_actions,
            make_action("guest", user=None),
        ]
    )
    assert_rows_equal(
        sessions.describe_sessions(shop.actions()),
        [
            ("s", 3, at(), 90, 7, "green tea,tea", "2,11"),
            ("guest", None, at(), 0, 1, "", ""),
        ],
    )


def test_buckets_have_inclusive_bounds_and_exclude_zero_duration(spark):
    durations = [
        0,
        1,
        3,
        4,
        6,
        7,
        9,
        10,
        30,
        31,
        60,
        61,
        180,
        181,
        600,
        601,
        1800,
        1801,
    ]
    step_counts = [1, 3, 4, 6, 7, 9, 10, 30, 31, 60, *[61] * 8]
    counts_df = sessions.count_buckets(lengths(spark, zip(durations, step_counts)))
    assert collect_rows(counts_df) == [(18, *[2] * 8, 1, *[2] * 5, 8)]


def test_ratios_round_half_up_and_are_zero_for_empty_cohort(spark):
    [distribution] = sessions.compute_distribution(
        lengths(spark, [(2, 1)] * 29 + [(5, 1)] * 171)
    ).collect()
    assert (
        distribution.session_count,
        distribution.visit_length_1s_3s_ratio,
        distribution.visit_length_4s_6s_ratio,
    ) == (200, 0.15, 0.86)
    assert collect_rows(sessions.compute_distribution(lengths(spark, []))) == [
        (0, *[0.0] * 15)
    ]


@pytest.mark.parametrize(
    ("conditions", "expected"),
    [
        ({}, "abcde"),
        ({"start_age": 20, "end_age": 50}, "bc"),
        ({"start_age": 20}, "abcde"),
        ({"professionals": ("cook", "nurse")}, "ad"),
        ({"cities": ("Alton",), "sex": "female"}, "b"),
        ({"keywords": ("tea",)}, "c"),
        ({"category_ids": (1, 3)}, "a"),
    ],
)
def test_select_cohort_applies_all_active_filters(make_shop, conditions, expected):
    shop = make_shop(
        user_info=[
            user(1, 19, professional="cook", city="Alton", sex="male"),
            user(2, 20, professional="Cook", city="Alton", sex="female"),
            user(3, 50, sex="female"),
            user(4, 51, professional="nurse"),
            user(5, None),
        ],
        user_visit_action=[
            make_action("a", user=1, click_category_id=2),
            make_action("a", user=2, click_category_id=1),
            make_action("b", user=2, click_category_id=11, search_keyword="green tea"),
            make_action("c", user=3, search_keyword="tea"),
            make_action("d", user=4),
            make_action("e", user=5),
            make_action("unknown user", user=6),
            make_action("guest", user=None),
        ],
    )
    cohort_df = cohorts.select_cohort(
        shop.actions(), shop.users(), replace(ALL_USERS_TASK, **conditions)
    )
    assert_rows_equal(
        cohort_df.select("session_id"), [(session_id,) for session_id in expected]
    )


def test_single_action_contributes_to_click_order_and_pay_counts(make_shop):
    shop = make_shop(
        user_visit_action=[
            make_action(
                click_category_id=1, order_category_ids="2,2", pay_category_ids="2,3"
            )
        ]
    )
    totals_df = categories.category_totals(
        categories.session_category_counts(shop.actions())
    )
    assert_rows_equal(totals_df, [(1, 1, 0, 0, 1), (2, 0, 2, 1, 1), (3, 0, 0, 1, 1)])


def test_rankings_sort_by_clicks_orders_payments_then_lowest_id(spark):
    counts_df = create_df(
        spark,
        "session_id string, category_id bigint, click_count bigint, order_count bigint, pay_count bigint",
        [
            ("b", 9, 2, 0, 0),
            ("a", 9, 2, 0, 0),
            ("a", 8, 1, 2, 0),
            ("a", 7, 1, 1, 9),
            ("a", 6, 1, 1, 0),
            ("a", 5, 1, 1, 0),
        ],
    )
    top_categories_df = categories.top_categories(counts_df, n=4)
    assert_rows_equal(
        top_categories_df.select("ranking", "category_id"),
        [(1, 9), (2, 8), (3, 7), (4, 5)],
    )
    top_sessions_df = categories.top_sessions(
        categories.clicks_on_top_categories(counts_df, top_categories_df), n=1
    )
    assert_rows_equal(
        top_sessions_df,
        [(9, 1, "a", 2), (8, 1, "a", 1), (7, 1, "a", 1), (5, 1, "a", 1)],
    )


def test_conversion_rate_divides_direct_transitions_by_previous_step(make_shop):
    shop = make_shop(
        user_visit_action=[
            *make_visit("a", [1, 2, 3]),
            *make_visit("b", [2, 3]),
            *make_visit("c", [1, 9, 2]),
        ]
    )
    assert_rows_equal(
        pages.compute_flow_conversion(shop.actions(), [1, 2, 3, 4, 5]),
        [
            (1, 1, 2, 1, 2, 0.5),
            (2, 2, 3, 2, 1, 2.0),
            (3, 3, 4, 0, 2, 0.0),
            (4, 4, 5, 0, 0, None),
        ],
    )
    assert pages.compute_flow_conversion(shop.actions(), [1]).isEmpty()


def test_ordered_funnel_allows_intermediate_pages_and_time_gaps(make_shop):
    slow_visit = [
        make_action("slow", at(hours=hour), page)
        for hour, page in enumerate([3, 1, 3, 2, 9, 3])
    ]
    shop = make_shop(
        user_visit_action=[
            *slow_visit,
            *make_visit("backwards", [3, 2, 1]),
            *make_visit("elsewhere", [9]),
        ]
    )
    assert_rows_equal(
        pages.compute_ordered_funnel(shop.actions(), [1, 2, 3, 4]),
        [
            (1, 1, 2, None, 1.0),
            (2, 2, 1, 0.5, 0.5),
            (3, 3, 1, 1.0, 0.5),
            (4, 4, 0, 0.0, 0.0),
        ],
    )


def test_top_products_excludes_unknown_cities_and_products(make_shop):
    city_product_pairs = [
        (11, 5),
        (1, 5),
        (1, 5),
        (1, 7),
        (1, 6),
        (2, 7),
        *[(1, 99)] * 9,
        *[(404, 7)] * 9,
    ]
    shop = make_shop(
        user_visit_action=[
            make_action(city_id=city_id, click_product_id=product_id)
            for city_id, product_id in city_product_pairs
        ],
        city_info=[
            {"city_id": city_id, "city_name": "a", "area": area}
            for city_id, area in ((1, "华南"), (11, "华南"), (2, "东北"))
        ],
        product_info=[
            {
                "product_id": product_id,
                "extend_info": f'{{"product_status": {product_id - 5}}}',
            }
            for product_id in (5, 6, 7)
        ],
    )
    assert_rows_equal(
        regions.top_products(
            regions.area_product_clicks(shop.actions(), shop.cities()),
            shop.products(),
            n=2,
        ),
        [
            ("华南", "B Level", 5, "11:a,1:a", 3, None, "Self"),
            ("华南", "B Level", 6, "1:a", 1, None, "Third Party"),
            ("东北", "D Level", 7, "2:a", 1, None, "Third Party"),
        ],
    )

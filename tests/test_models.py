"""Tests that models and estimates depend only on their permitted inputs, with no data leakage."""

from datetime import date

from pyspark.sql.functions import col, desc, explode, lit

from shoptrail.models import forecast, propensity, segments
from shoptrail.operators import sketches
from tests.builders import make_action, at, clicks, user, make_visit
from tests.comparison import collect_rows


def test_session_features_exclude_actions_after_first_minute(make_shop):
    visit_kwargs = {"pages": [1, 4, 5], "user": None}
    later_payment = make_action("buyer", at(61), page=7, user=1, pay_product_ids="3")
    shop = make_shop(
        user_visit_action=[
            *make_visit("buyer", **visit_kwargs),
            later_payment,
            *make_visit("browser", **visit_kwargs),
        ],
        user_info=[user(1)],
    )
    non_buyer, buyer = sorted(
        collect_rows(
            propensity.extract_early_session_features(shop.actions(), shop.users())
        )
    )
    assert (non_buyer[2], buyer[2]) == (False, True)
    assert sorted(non_buyer[3]) == sorted(buyer[3])


def test_audience_estimates_depend_only_on_distinct_users(spark):
    def estimate_sizes(df):
        estimate_col = sketches.estimate_audience_size(col("audience"))
        return sorted(
            collect_rows(
                df.groupBy("size").agg(sketches.audience()).select("size", estimate_col)
            )
        )

    user_sizes_df = (
        spark.range(200_000)
        .toDF("user_id")
        .withColumn("size", explode(lit([5, 700, 800, 5000, 200_000])))
    )
    users_df = user_sizes_df.filter("user_id < size")
    estimates = estimate_sizes(users_df.coalesce(1))
    assert estimate_sizes(users_df.union(users_df).repartition(7)) == estimates
    assert estimate_sizes(users_df.orderBy(desc("user_id")).coalesce(1)) == estimates
    assert all(abs(estimate - size) <= 0.04 * size for size, estimate in estimates)


def test_forecast_excludes_target_day_and_is_robust_to_spikes(make_shop):
    history = [
        *clicks(20, at(days=-3)),
        *clicks(10, at(days=-2)),
        *clicks(500, at(days=-1)),
    ]
    holdout = [*clicks(40), *clicks(5, place="south barton")]
    hourly_rows = collect_rows(
        forecast.forecast_clicks(
            make_shop(ad_click_log=history + holdout).ad_clicks(), date(2018, 6, 24)
        )
    )
    assert len(hourly_rows) == 24
    assert [row for row in hourly_rows if any(row[2:])] == [
        ("north", at(), 40, 500, 20.0)
    ]


def test_identical_users_form_one_segment(make_shop):
    shop = make_shop(user_visit_action=[make_action(user=1), make_action(user=2)])
    assert sorted(collect_rows(segments.user_segments(shop.actions()))) == [
        (1, 0, 0, 0, 0, 0),
        (2, 0, 0, 0, 0, 0),
    ]

"""Micro-batch tests for streaming jobs: blacklisting, late data, corrections, outages and batch replays."""

import random
from datetime import date
from pathlib import Path

import pytest
from shoptrail.plans.streams import queries
from shoptrail.sinks.tables import Load
from shoptrail.sources import schemas
from shoptrail.sources.shop import Shop
from shoptrail.sources.streams import read_parquet_stream
from shoptrail.streaming.actions import PageConversionJob, SessionSummaryJob
from shoptrail.streaming.ad_clicks import (
    ClickBurstsJob,
    ClickPaymentsJob,
    DistinctClicksJob,
)
from shoptrail.streaming.ad_counts import (
    MinuteTrendJob,
    ProvinceTopAdsJob,
    SlidingHourJob,
)
from tests.builders import make_action, at, click, clicks, create_df, write_rows
from tests.comparison import assert_rows_equal, collect_rows

DAY = date(2018, 6, 24)


def create_messages_df(spark, rows: list[dict]):
    return create_df(
        spark, schemas.SCHEMAS[schemas.AD_LOG], [tuple(row.values()) for row in rows]
    )


@pytest.fixture
def nobody(spark):
    return create_df(spark, "user_id bigint", [])


@pytest.fixture
def feed(spark, tmp_path):
    """Run a job on one batch (a list of rows per input), processing it twice to simulate replay after a lost commit."""

    def run_batch(job, **rows_by_table):
        streams = []
        for table, rows in rows_by_table.items():
            input_dir = tmp_path / table
            write_rows(
                input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
                schemas.SCHEMAS[table],
                rows,
            )
            streams.append(
                read_parquet_stream(spark, str(input_dir), schemas.SCHEMAS[table])
            )
        job.handle = lambda batch, load: [
            type(job).handle(job, batch, load) for _ in range(2)
        ]
        job.catch_up(*streams, checkpoint=str(tmp_path / "checkpoint"))

    return run_batch


def test_stream_query_resumes_from_output_directory_in_new_session(spark, tmp_path):
    shop = Shop(spark, str(tmp_path / "shop"))
    output_dir = str(tmp_path / "output")
    write_rows(
        Path(shop.path(schemas.BLACKLIST)), schemas.SCHEMAS[schemas.BLACKLIST], []
    )
    for part, expected_count in enumerate((5, 10)):
        write_rows(
            Path(shop.path(schemas.AD_LOG), f"{part}.parquet"),
            schemas.SCHEMAS[schemas.AD_LOG],
            clicks(5),
        )
        counts_df = queries.stream_city_ad_clicks(
            spark.newSession(), shop.folder, output_dir
        )
        assert_rows_equal(counts_df.select("click_count"), [(expected_count,)])
    assert len(list(Path(output_dir, "ad_stat", "changes").iterdir())) == 2


def test_top_ads_update_removes_outranked_ad_and_preserves_other_days(
    journal, feed, nobody
):
    job = ProvinceTopAdsJob(journal, nobody)
    next_day = date(2018, 6, 25)
    feed(
        job,
        ad_click_log=[
            click(ad=9),
            *(click(at(days=1), ad=ad_id) for ad_id in (1, 2, 3, 4)),
        ],
    )
    feed(job, ad_click_log=[click(at(days=1), ad=4, place="north a_b")])
    assert_rows_equal(
        job.top_ads.read().drop("province"),
        [(DAY, 1, 9, 1), (next_day, 1, 4, 2), (next_day, 2, 1, 1), (next_day, 3, 2, 1)],
    )


def test_late_click_increments_existing_minute_count(journal, feed, nobody):
    job = MinuteTrendJob(journal, nobody)
    feed(job, ad_click_log=[*clicks(2), click(at(hours=5))])
    feed(job, ad_click_log=[click(at(59), arrival=at(hours=6))])
    assert_rows_equal(job.counts.read(), [(DAY, at(), 1, 3), (DAY, at(hours=5), 1, 1)])


def test_clicks_over_an_hour_late_are_routed_to_late_clicks_table(
    journal, feed, nobody
):
    job = SlidingHourJob(journal, nobody)
    feed(
        job,
        ad_click_log=[click(ad=1, arrival=at(3600)), click(ad=2, arrival=at(3600.001))],
    )
    assert_rows_equal(
        job.top_ads.read().drop("end_date"),
        [(at(minutes=i), 1, 1, 1, 1) for i in range(1, 61)],
    )
    assert_rows_equal(job.late_clicks.read().select("ad_id"), [(2,)])


def test_clicks_are_deduplicated_regardless_of_arrival_delay(journal, feed):
    job = DistinctClicksJob(journal)
    feed(job, ad_click_log=[click(), click()])
    feed(job, ad_click_log=[click(user="001", arrival=at(days=400)), click(at(0.001))])
    assert_rows_equal(job.clicks.read().select("click_time"), [(at(),), (at(0.001),)])


def test_late_click_merges_two_bursts_across_midnight(journal, feed):
    job = ClickBurstsJob(journal)
    feed(
        job, ad_click_log=[*clicks(5, at(-34, hours=12)), *clicks(5, at(30, hours=12))]
    )
    assert job.bursts().count() == 2
    feed(job, ad_click_log=[click(at(hours=12), arrival=at(days=9))])
    assert collect_rows(job.bursts()) == [
        (1, 1, at(-34, hours=12), at(34, hours=12), 11)
    ]


def test_clicks_and_payments_are_joined_regardless_of_arrival_order(
    journal, feed, nobody
):
    job = ClickPaymentsJob(journal, nobody)
    payment1, payment2 = (
        make_action("s", at(3600), user=user_id, pay_product_ids="5")
        for user_id in (1, 2)
    )
    feed(job, ad_click_log=[click(user=1)], user_visit_action=[payment2])
    feed(
        job,
        ad_click_log=[click(user=2), click(at(-0.001), user=2)],
        user_visit_action=[payment1, payment1, payment2],
    )
    assert_rows_equal(
        job.pairs.read().select("user_id", "lag_ms"), [(1, 3_600_000), (2, 3_600_000)]
    )


def test_late_action_updates_session_start_and_entry_page(journal, feed):
    job = SessionSummaryJob(journal)
    feed(job, user_visit_action=[make_action(page=4, user=None, pay_product_ids="5")])
    feed(job, user_visit_action=[make_action(time=at(days=-1), page=9, user=3)])
    assert collect_rows(job.sessions()) == [
        ("s", 3, at(days=-1), 86_400, 2, 9, 4, True)
    ]


def test_late_action_between_two_visits_retracts_their_transition(journal, feed):
    job = PageConversionJob(journal, [1, 2, 3])
    feed(
        job,
        user_visit_action=[
            make_action(time=at(days=day), page=page)
            for day, page in ((-3, 1), (3, 2), (4, 3))
        ],
    )
    assert_rows_equal(
        job.rates.read().select("step", "transition_count"), [(1, 1), (2, 1)]
    )
    feed(job, user_visit_action=[make_action(page=9)])
    assert_rows_equal(
        job.rates.read().select("step", "transition_count", "convert_rate"),
        [(1, 0, 0.0), (2, 1, None)],
    )


def test_stored_visits_are_fetched_only_for_existing_hours_updated_by_batch(
    spark, journal, monkeypatch
):
    job = PageConversionJob(journal, [1, 2, 3])
    lookup_calls = []
    original_look_up = job.visits.look_up

    def spy_look_up(keys_df, by):
        lookup_calls.append(sorted(collect_rows(keys_df.select("session_id"))))
        return original_look_up(keys_df, by)

    monkeypatch.setattr(job.visits, "look_up", spy_look_up)
    batches = [
        [("reopened", 0, 1), ("reopened", 20, 3), ("continued", 0, 1), ("idle", 0, 1)],
        [("reopened", 10, 2), ("continued", 3600, 2), ("fresh", 0, 1)],
    ]
    schema = (
        "epoch_hour bigint, session_id string, action_time timestamp, page_id bigint"
    )
    for batch_id, batch in enumerate(batches):
        visits = [
            (424_956 + seconds // 3600, session_id, at(seconds), page)
            for session_id, seconds, page in batch
        ]
        job.handle(create_df(spark, schema, visits), Load("stream", batch_id))
    assert lookup_calls == [[], [("reopened",)]]
    assert_rows_equal(
        job.rates.read().select("step", "transition_count", "convert_rate"),
        [(1, 2, 0.5), (2, 1, 0.5)],
    )

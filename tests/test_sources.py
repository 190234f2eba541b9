"""Tests for reading and parsing input sources. The malformed dates, lists and log lines are synthetic."""

import os
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from shoptrail.operators import quality
from shoptrail.operators.regions import label_products
from shoptrail.plans.defaults import MONTHLY_PARAMETERS, MONTHLY_TASK
from shoptrail.sources import schemas
from shoptrail.sources.actions import DateRange, get_rejected_actions
from shoptrail.sources.ad_log import decode_clicks, rejected_messages
from shoptrail.sources.shop import Shop
from shoptrail.sources.streams import (
    deliveries,
    read_kafka_stream,
    kafka_records_to_messages,
    read_table_stream,
)
from shoptrail.sources.tasks import InvalidTask, Task
from shoptrail.streaming.base import StreamJob
from tests.builders import (
    make_action,
    at,
    click,
    clicks,
    create_df,
    message,
    write_rows,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.odd_rows import ATTRIBUTES, BAD_DATES, BAD_LINES, BAD_TIMES


def test_actions_are_parsed_into_typed_columns(make_shop):
    raw = make_action(
        action_time="2018-06-24 3:04:05",
        search_keyword="",
        click_category_id=-1,
        click_product_id=-2,
        order_category_ids="1,2,",
        order_product_ids=" 007 ,x,7,1 2,1234567890123456789",
        pay_category_ids="junk",
    )
    expected = (
        date(2018, 6, 24),
        1,
        "s",
        1,
        datetime(2018, 6, 24, 3, 4, 5),
        None,
        None,
        -2,
        [1, 2],
        [7, 7],
        [],
        [],
        1,
    )
    assert collect_rows(make_shop(user_visit_action=[raw]).actions()) == [expected]


def test_invalid_actions_are_rejected_unchanged_with_a_reason(make_shop):
    cases = [
        *((make_action(session_id), "no_session") for session_id in (None, "")),
        *((make_action(date=text), "bad_date") for text in BAD_DATES),
        *((make_action(action_time=text), "bad_time") for text in BAD_TIMES),
    ]
    shop = make_shop(user_visit_action=[row for row, _ in cases])
    assert shop.actions().isEmpty()
    assert_rows_equal(
        get_rejected_actions(shop.raw(schemas.ACTIONS)).select(
            "session_id", "date", "action_time", "reason"
        ),
        [
            (row["session_id"], row["date"], row["action_time"], reason)
            for row, reason in cases
        ],
    )


def test_date_range_is_inclusive_and_filters_rejected_actions(make_shop):
    valid = [make_action(f"day {day}", at(days=day - 24)) for day in (9, 10, 12, 13)]
    invalid = [
        make_action("inside", date="2018-06-11", action_time="x"),
        make_action("outside", action_time="x"),
        make_action("undated", date=None),
    ]
    shop = make_shop(user_visit_action=valid + invalid)
    period = DateRange(date(2018, 6, 10), date(2018, 6, 12))
    assert_rows_equal(
        shop.actions(period).select("session_id"), [("day 10",), ("day 12",)]
    )
    assert_rows_equal(
        shop.invalid_actions(period).select("session_id"), [("inside",), ("undated",)]
    )


def test_all_rejected_actions_are_returned_with_many_distinct_invalid_dates(make_shop):
    shop = make_shop(
        user_visit_action=[make_action(date=f"day {i}") for i in range(2000)]
    )
    assert shop.invalid_actions(MONTHLY_TASK.period).count() == 2000


def test_actions_can_be_filtered_by_type(make_shop):
    shop = make_shop(
        user_visit_action=[
            make_action("click", click_product_id=3),
            make_action("bare", click_product_id=-1, pay_product_ids=""),
            make_action("payment", pay_product_ids="3"),
        ]
    )
    assert_rows_equal(shop.product_clicks().select("session_id"), [("click",)])
    clicks_or_payments_df = shop.actions(having=["click_product_id", "pay_product_ids"])
    assert_rows_equal(
        clicks_or_payments_df.select("session_id"), [("click",), ("payment",)]
    )


def test_every_message_is_either_decoded_or_rejected(make_shop):
    shop = make_shop(
        ad_click_log=[
            click(at(61.25), user="005000000001", ad="07", place="a_b c"),
            *map(message, BAD_LINES),
        ]
    )
    decoded_df = shop.ad_clicks().drop("message_id", "arrival_time")
    assert collect_rows(decoded_df) == [
        (at(61.25), date(2018, 6, 24), at(60), "a_b", "c", 5_000_000_001, 7)
    ]
    reasons = dict(
        collect_rows(rejected_messages(shop.ad_log()).select("log_line", "reason"))
    )
    assert set(reasons) == set(BAD_LINES)
    assert set(reasons.values()) == {
        "no_line",
        "wrong_field_count",
        "empty_field",
        "bad_time",
        "bad_id",
    }


def test_self_label_requires_valid_json_with_top_level_status_zero(make_shop):
    extend_info_values = [
        '{"product_status": 0}',
        *ATTRIBUTES,
        '{"product_status": 1}',
        '{"a": {"product_status": 0}}',
        "{}",
        "",
        None,
    ]
    shop = make_shop(
        product_info=[
            {"product_id": i, "extend_info": text}
            for i, text in enumerate(extend_info_values)
        ]
    )
    labels_df = label_products(shop.products()).drop("product_name")
    assert_rows_equal(
        labels_df,
        [
            (i, "Self" if i < 3 else "Third Party")
            for i in range(len(extend_info_values))
        ],
    )


def test_json_object_with_trailing_array_close_is_flagged_as_malformed(make_shop):
    df = make_shop(
        product_info=[
            {"product_id": 1, "extend_info": '{"product_status":0},null] junk'}
        ]
    ).products()
    failures_df = quality.count_failures(
        schemas.PRODUCTS, df, quality.build_quality_checks()[schemas.PRODUCTS]
    )
    assert [row[2:4] for row in collect_rows(failures_df) if "bad_json" in row] == [
        (1, 1)
    ]


def test_task_parameters_are_parsed_into_typed_fields(spark):
    assert Task.from_json(spark, MONTHLY_PARAMETERS) == MONTHLY_TASK
    lenient_json = """{startDate: "2018-06-01", endDate: "2018-06-02", startAge: "25",
                  cities: "a,, b", categoryIds: "1, 12,x"}"""
    expected = Task(
        date(2018, 6, 1),
        date(2018, 6, 2),
        start_age=25,
        cities=("a", " b"),
        category_ids=(1, 12),
    )
    assert Task.from_json(spark, lenient_json) == expected


@pytest.mark.parametrize(
    ("parameters", "problem"),
    [
        (None, "not a JSON object"),
        ('{"startDate": "2018-06-01", "', "not a JSON object"),
        (
            '{"startDate": "2018-06-01", "endDate": "2018-06-30"},null] junk',
            "not a JSON object",
        ),
        ('{"endDate": "2018-06-30"}', "startDate"),
        ('{"startDate": "2018-06-01", "endDate": "2018-06-31"}', "endDate"),
    ],
)
def test_task_without_valid_start_and_end_dates_raises(spark, parameters, problem):
    with pytest.raises(InvalidTask, match=problem):
        Task.from_json(spark, parameters)


def test_kafka_records_become_messages_with_distinct_ids(spark):
    line = click()["log_line"].encode()
    records = [
        (partition, offset, at(), line)
        for partition in (0, 1)
        for offset in (0, 1, 2**40)
    ]
    messages_df = kafka_records_to_messages(
        create_df(
            spark,
            "partition int, offset bigint, timestamp timestamp, value binary",
            records,
        )
    )
    assert len(
        set(collect_rows(decode_clicks(messages_df).select("message_id")))
    ) == len(records)


@pytest.mark.parametrize(
    ("max_per_batch", "throttle"), [(None, {}), (500, {"maxOffsetsPerTrigger": "500"})]
)
def test_kafka_stream_subscribes_from_latest_offset(spark, max_per_batch, throttle):
    mock_spark = Mock()
    mock_reader = mock_spark.readStream.format.return_value
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    mock_reader.options.return_value.load.return_value = create_df(
        spark, schema, [(0, 0, at(), b"a line")]
    )
    assert collect_rows(
        read_kafka_stream(mock_spark, "one:9092,two:9092", "clicks", max_per_batch)
    ) == [(0, at(), "a line")]
    mock_spark.readStream.format.assert_called_once_with("kafka")
    subscription = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "clicks",
        "startingOffsets": "latest",
    }
    mock_reader.options.assert_called_once_with(**subscription, **throttle)


class BatchRecorder(StreamJob):
    def __init__(self):
        self.batches = []

    def handle(self, batch, load):
        self.batches.append(
            sorted(arrival for (arrival,) in collect_rows(batch.select("arrival_time")))
        )


def test_deliveries_batch_each_message_once_by_id_modulo(make_shop, tmp_path):
    log_rows = [
        click(at(message_id)) | {"message_id": message_id}
        for message_id in (-4, -1, 0, 1, 3, 5)
    ]
    job = BatchRecorder()
    messages_df = make_shop(ad_click_log=log_rows).ad_log()
    for stream in deliveries(messages_df, str(tmp_path / "inbox"), 4):
        job.catch_up(stream, checkpoint=str(tmp_path / "checkpoint"))
    assert job.batches == [[at(-4), at(0)], [at(1), at(5)], [at(-1), at(3)]]


@pytest.mark.parametrize("n_files", [0, 1, 4])
def test_table_stream_reads_file_or_directory_in_place_exactly_once(
    spark, tmp_path, n_files
):
    job = BatchRecorder()
    shop = Shop(spark, str(tmp_path))
    log_rows = clicks(12)
    files = [
        Path(shop.path(schemas.AD_LOG), f"{part}.parquet") for part in range(n_files)
    ]
    files = files or [Path(shop.path(schemas.AD_LOG))]
    for part, file in enumerate(files):
        write_rows(file, schemas.SCHEMAS[schemas.AD_LOG], log_rows[part :: len(files)])
        os.utime(file, (0, 1_500_000_000 + part * 30 * 86_400))
    for _ in range(2):
        job.catch_up(
            read_table_stream(shop, schemas.AD_LOG),
            checkpoint=str(tmp_path / "checkpoint"),
        )
    assert (len(job.batches) > 1) == (n_files > 1)
    assert sorted(sum(job.batches, [])) == [at(second) for second in range(12)]
    assert (
        sorted(path for path in tmp_path.rglob("*.parquet") if path.is_file()) == files
    )

"""Tests for the batch jobs and CLI, verified through their output tables."""

import os
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

from shoptrail import cli
from shoptrail.jobs import crawlers, erasure, ingest, reports
from shoptrail.jobs.incremental import DailyCategoryTable, SessionTable
from shoptrail.jobs.warehouse import Warehouse
from shoptrail.operators.ads import USER_KEY, count_clicks
from shoptrail.plans.defaults import MONTHLY_PARAMETERS
from shoptrail.plans.index import discover_queries
from shoptrail.sinks.jdbc import JdbcStore
from shoptrail.sinks.parquet import ParquetStore
from shoptrail.sources import schemas
from shoptrail.sources.shop import SchemaMismatch, Shop
from shoptrail.workspace import OUTPUT_DIR_CONFIG_KEY
from tests.builders import (
    make_action,
    at,
    click,
    clicks,
    message,
    user,
    make_visit,
    write_rows,
)
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_rows


@pytest.fixture
def shoptrail(spark, monkeypatch, capsys):
    """Run a CLI command on the test Spark session and return its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name, master: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.strip()

    return run_cli


def test_session_report_writes_jdbc_tables(spark, shoptrail, messy_dir):
    url = JdbcStore.embedded(spark).url
    run_id = shoptrail(
        "session-report",
        "--data",
        messy_dir,
        "--task",
        MONTHLY_PARAMETERS,
        "--jdbc-url",
        url,
    )
    statements_by_table = {
        reports.SESSION_STAT: "session_distribution",
        reports.TOP_CATEGORIES: "top_categories",
        reports.TOP_SESSIONS: "top_sessions_per_category",
    }
    for table, statement in statements_by_table.items():
        assert_matches_sql(
            spark.read.jdbc(url, table).drop("run_id", "task_id"), messy_dir, statement
        )
    for table in (
        *statements_by_table,
        reports.SESSION_SAMPLE,
        reports.SESSION_DETAIL,
        reports.REJECTED_ACTIONS,
    ):
        assert set(collect_rows(spark.read.jdbc(url, table).select("run_id"))) == {
            (run_id,)
        }


def test_each_run_appends_with_new_run_id(spark, shoptrail, make_shop, tmp_path):
    shop = make_shop(user_visit_action=[*make_visit("s", [1, 2]), make_action("")])
    task_path = tmp_path / "task.json"
    task_path.write_text(
        '{"startDate": "2018-06-01", "endDate": "2018-06-30", "targetPageFlow": "1,2"}'
    )
    run_ids = {
        shoptrail(
            "page-conversion",
            "--data",
            shop.folder,
            "--task",
            f"@{task_path}",
            "--output",
            tmp_path,
        )
        for _ in range(2)
    }
    assert len(run_ids) == 2
    rates_df, rejected_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in (reports.PAGE_CONVERSION, reports.REJECTED_ACTIONS)
    )
    assert_rows_equal(
        rates_df.select("run_id", "convert_rate"), [(run_id, 1.0) for run_id in run_ids]
    )
    assert_rows_equal(
        rejected_df.select("run_id", "reason"),
        [(run_id, "no_session") for run_id in run_ids],
    )


@pytest.mark.parametrize(
    "invalid",
    [
        [],
        [
            make_action(None),
            make_action(None),
            make_action(date=None),
            make_action(action_time=""),
        ],
    ],
)
def test_combined_jobs_each_write_all_rejected_rows(
    spark, make_shop, tmp_path, invalid
):
    actions = [*make_visit("s", [1, 2]) * 2, *invalid, make_action("", at(days=60))]
    shop = make_shop(user_visit_action=actions, user_info=[user(1)])
    discover_queries()["warehouse_reports_job"](
        spark, shop.folder, output=str(tmp_path)
    )
    run_dirs = list((tmp_path / reports.REJECTED_ACTIONS).glob("run_id=*"))
    assert len(run_dirs) == (3 if invalid else 0)
    for run_dir in run_dirs:
        rejected_df = spark.read.parquet(str(run_dir)).select("session_id", "reason")
        assert_rows_equal(
            rejected_df,
            [
                (None, "no_session"),
                (None, "no_session"),
                ("s", "bad_date"),
                ("s", "bad_time"),
            ],
        )
    details_df = spark.read.parquet(str(tmp_path / reports.SESSION_DETAIL))
    assert_rows_equal(
        details_df.select("page_id", "action_time", "search_keyword"),
        [(1, at(), None), (2, at(1), None)] * 2,
    )


@pytest.mark.parametrize(
    "command", ["session-report", "page-conversion", "area-top-products"]
)
def test_task_missing_end_date_fails_without_output(
    shoptrail, empty_dir, tmp_path, capsys, command
):
    with pytest.raises(SystemExit, match="2"):
        shoptrail(
            command,
            "--data",
            empty_dir,
            "--task",
            '{"startDate": "2018-06-01"}',
            "--output",
            tmp_path,
        )
    assert "endDate is missing" in capsys.readouterr().err
    assert not any(tmp_path.iterdir())


def test_warehouse_load_overwrites_tables_and_preserves_values(
    spark, make_shop, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    assert (
        warehouse.load(make_shop(user_visit_action=[make_action("old")]))
        .actions()
        .count()
        == 1
    )
    source_shop = make_shop(
        user_visit_action=[
            make_action(date=""),
            make_action(date=None),
            make_action(" "),
            make_action(" "),
        ],
        user_info=[user(1)],
    )
    loaded_shop = warehouse.load(source_shop)
    assert_rows_equal(
        loaded_shop.raw(schemas.ACTIONS), collect_rows(source_shop.raw(schemas.ACTIONS))
    )

    write_rows(
        Path(source_shop.folder, "user_info.parquet"),
        "user_id string",
        [{"user_id": "2"}],
    )
    with pytest.raises(
        SchemaMismatch,
        match="user_id should be bigint but is string.*age should be int but is missing",
    ):
        warehouse.load(source_shop)
    assert_rows_equal(loaded_shop.users().select("user_id"), [(1,)])


def test_write_typed_actions_overwrites_only_incoming_partitions(make_shop, store):
    first_batch = make_shop(
        user_visit_action=[make_action("kept", at(days=-1)), make_action("replaced")]
    )
    second_batch = make_shop(
        user_visit_action=[make_action("new", order_product_ids="4,5")]
    )
    for shop in (first_batch, second_batch):
        table = ingest.write_typed_actions(shop.raw(schemas.ACTIONS), store)
    assert sorted(
        collect_rows(table.read().select("session_id", "order_product_ids"))
    ) == [("kept", []), ("new", [4, 5])]


def test_deduplication_is_idempotent(spark, messy_dir, store):
    ingest.write_distinct_actions(Shop(spark, messy_dir).raw(schemas.ACTIONS), store)
    rerun_report_df = ingest.write_distinct_actions(
        store.table(ingest.DISTINCT_ACTIONS).read(),
        ParquetStore.at(spark, None, "again"),
    )
    assert {
        (row.rows_in - row.rows_kept, row.sessions_affected, row.most_copies)
        for row in rerun_report_df.collect()
    } == {(0, 0, 1)}


def test_refresh_resumes_and_rewrites_only_partitions_with_late_data(
    shoptrail, make_shop, store
):
    shop = make_shop(
        user_visit_action=[
            make_action("other", at(days=-2), click_category_id=1),
            make_action("s", at(days=-1), user=5, click_category_id=1),
            make_action(
                "s",
                at(days=-1, seconds=-9),
                user=4,
                click_category_id=1,
                date="2018-06-24",
            ),
            make_action("s", at(), user=None, click_category_id=2),
        ]
    )
    unaffected_partition = Path(
        DailyCategoryTable(store).table.path, "action_date=2018-06-22"
    )
    file_listings = []
    for day in ("2018-06-23", "2018-06-24", "2018-06-24"):
        shoptrail(
            "refresh",
            "--data",
            shop.folder,
            "--output",
            store.folder.path,
            "--through",
            day,
        )
        file_listings.append(sorted(unaffected_partition.iterdir()))
    assert file_listings[0] == file_listings[-1]
    merged_df = SessionTable(store).sessions().filter("session_id = 's'")
    assert collect_rows(merged_df) == [
        ("s", 4, at(days=-1, seconds=-9), at(), 3, 2, date(2018, 6, 24))
    ]
    counts_df = (
        DailyCategoryTable(store)
        .table.read()
        .selectExpr("day(action_date)", "category_id", "click_count")
    )
    assert_rows_equal(counts_df, [(22, 1, 1), (23, 1, 2), (24, 2, 1)])


def test_ad_stream_command_handles_seeded_blacklist_and_out_of_order_files(
    spark, shoptrail, make_shop, tmp_path
):
    seed_dir = make_shop(ad_blacklist=[{"user_id": 2}]).folder
    path_args = (
        "--inbox",
        tmp_path / "inbox",
        "--output",
        tmp_path / "out",
        "--checkpoint",
        tmp_path / "checkpoint",
    )
    for file_index, messages in enumerate(
        [clicks(5, at(600), every=5), [*clicks(9, every=5), *clicks(1, user=2)]]
    ):
        write_rows(
            tmp_path / "inbox" / f"{file_index}.parquet",
            schemas.SCHEMAS[schemas.AD_LOG],
            messages,
        )
        shoptrail(
            "ad-stream", *path_args, "--seed-from", seed_dir, "--limit", 3, "--once"
        )
    for table in ("ad_blacklist", "ad_stat"):
        shoptrail(
            "export", table, "--store", tmp_path / "out", "--save", tmp_path / table
        )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "ad_blacklist")), [(1, at(15)), (2, None)]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "ad_stat")).select("click_count"), [(4,)]
    )


def test_warehouse_can_be_reloaded_and_queried_across_processes(
    spark, make_shop, tmp_path
):
    def run_in_subprocess(*args):
        command = [
            sys.executable,
            "-m",
            "shoptrail",
            "--master",
            "local[2]",
            *map(str, args),
        ]
        environment = os.environ | {"PYTHONPATH": str(Path(cli.__file__).parents[1])}
        subprocess.run(
            command,
            cwd=tmp_path,
            env=environment,
            check=True,
            capture_output=True,
            timeout=600,
        )

    old_shop, new_shop = (
        make_shop(user_visit_action=make_visit("s", [1, 2] * repeats))
        for repeats in (1, 3)
    )
    warehouse = Warehouse(spark, str(tmp_path / "spark-warehouse" / "shop.db"))
    warehouse.load(old_shop)
    run_in_subprocess("load-warehouse", "--data", new_shop.folder, "--into", "shop")
    input_args = "--data", old_shop.folder, "--database", "shop"
    run_in_subprocess(
        "page-conversion", *input_args, "--task", MONTHLY_PARAMETERS, "--output", "out"
    )
    first_step_df = spark.read.parquet(
        str(tmp_path / "out" / reports.PAGE_CONVERSION)
    ).filter("step = 1")
    assert_rows_equal(first_step_df.select("transition_count"), [(3,)])
    assert warehouse.open(old_shop.folder).actions().count() == 6


def test_missing_warehouse_exits_with_error_message(
    shoptrail, empty_dir, tmp_path, capsys
):
    with pytest.raises(SystemExit, match="2"):
        shoptrail(
            "task-reports",
            "--data",
            empty_dir,
            "--location",
            tmp_path / "nowhere",
            "--output",
            tmp_path,
        )
    assert "No warehouse has been loaded" in capsys.readouterr().err


def test_reports_from_separate_spark_sessions_append_to_output_dir(
    spark, make_shop, tmp_path
):
    shop = make_shop(user_visit_action=make_visit("s", [1, 2]))
    for spark_session in (spark.newSession(), spark.newSession()):
        spark_session.conf.set(OUTPUT_DIR_CONFIG_KEY, str(tmp_path))
        discover_queries()["page_conversion_job"](spark_session, shop.folder)
    assert (
        len(list((tmp_path / "reports" / reports.PAGE_CONVERSION).glob("run_id=*")))
        == 2
    )


@pytest.mark.parametrize(
    ("query", "table", "columns", "expected"),
    [
        (
            "decode_ad_log",
            "ad_log_rejects",
            ["log_line", "reason"],
            [("junk", "wrong_field_count")],
        ),
        (
            "normalize_actions",
            "action_rejects",
            ["session_id", "reason"],
            [("", "no_session")],
        ),
        ("dedupe_actions", "distinct_actions", ["session_id"], [("s",)]),
        ("drop_blacklisted", "ad_clicks", ["user_id"], [(1,)]),
        ("cohort_actions", "", ["session_id", "city_id"], [("s", 1)] * 2),
        (
            "task_session_reports",
            "task_rejects",
            ["task_id", "reason"],
            [(2, "the parameters are not a JSON object")],
        ),
        (
            "task_top_sessions",
            "top10_session",
            ["task_id", "category_id", "click_count"],
            [(1, 4, 2)],
        ),
    ],
)
def test_query_writes_side_outputs_to_output_dir(
    spark, shoptrail, make_shop, tmp_path, query, table, columns, expected
):
    shop = make_shop(
        user_visit_action=[
            make_action(click_category_id=4),
            make_action(click_category_id=4),
            make_action(""),
        ],
        user_info=[user(1)],
        ad_click_log=[click(user=1), click(user=2), message("junk")],
        ad_blacklist=[{"user_id": 2}],
        report_task=[
            {"task_id": 1, "task_params": MONTHLY_PARAMETERS},
            {"task_id": 2, "task_params": "{"},
        ],
    )
    shoptrail("query", query, "--data", shop.folder, "--output", tmp_path / "out")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out" / table)).select(columns), expected
    )


def test_filter_crawlers_quarantines_crawlers_and_is_idempotent(
    spark, shoptrail, make_shop, tmp_path
):
    def make_burst(session_id, seconds, user_id):
        return [make_action(session_id, at(-20), user=user_id)] * 30 + [
            make_action(session_id, at(seconds - 20), user=user_id)
        ] * 31

    actions = [
        *make_burst("fast", 59, 1),
        *make_burst("brisk", 60, 2),
        make_action("own"),
        make_action(""),
    ]
    for session_id, seconds in (("day", 86_400), ("more", 86_401)):
        actions += [
            make_action(session_id, user=None),
            make_action(session_id, at(seconds), user=None),
        ]
    shop = make_shop(user_visit_action=actions)
    clean_path = shoptrail(
        "filter-crawlers", "--data", shop.folder, "--output", tmp_path / "once"
    )
    quarantine_df = spark.read.parquet(
        str(tmp_path / "once" / crawlers.QUARANTINE_TABLE)
    )
    rejected_df = spark.read.parquet(
        str(tmp_path / "once" / reports.REJECTED_ACTIONS)
    ).drop("reason")
    expected_verdicts = [
        ("fast", "too_fast"),
        ("more", "too_long"),
        ("own", "same_account"),
    ]
    assert_rows_equal(
        quarantine_df.select("session_id", "verdict").distinct(), expected_verdicts
    )
    clean_df = Shop(spark, shop.folder, actions=clean_path).raw(schemas.ACTIONS)
    assert_rows_equal(
        clean_df.union(quarantine_df.drop("verdict")).union(rejected_df),
        collect_rows(shop.raw(schemas.ACTIONS)),
    )
    rerun_report_df = crawlers.filter_crawlers(clean_df, str(tmp_path / "twice"))
    assert_rows_equal(
        rerun_report_df.select("session_id", "peak_actions", "verdict"),
        [("brisk", 31, "kept"), ("day", 1, "kept")],
    )


def test_erasure_removes_rows_from_all_output_files_and_is_idempotent(
    spark, shoptrail, make_shop, tmp_path
):
    shop = make_shop(
        user_info=[user(1)],
        user_visit_action=[
            make_action(session_id, user=user_id)
            for session_id in ("shared", "")
            for user_id in (1, 777, None)
        ],
        ad_click_log=[click(user=1), click(user="0777"), message("junk")],
        ad_user_click_count=[
            {"date": "20180623", "user_id": 777, "ad_id": 1, "click_count": 1}
        ],
    )
    shoptrail("erase-accounts", "--data", shop.folder, "--output", tmp_path / "once")
    cleaned_shop = Shop(spark, str(tmp_path / "once"))
    assert {path.stem for path in Path(cleaned_shop.folder).iterdir()} == {
        erasure.ERASURE_REPORT,
        *erasure.ERASABLE_TABLES,
    }
    assert_rows_equal(
        cleaned_shop.raw(schemas.ACTIONS).select("session_id", "user_id"),
        [("shared", 1), ("", 1), ("", None)],
    )
    assert (
        cleaned_shop.ad_log().count() == 2
        and cleaned_shop.stored_user_clicks().isEmpty()
    )
    shop.users().write.parquet(cleaned_shop.path(schemas.USERS))
    rerun_report_df = erasure.erase_closed_accounts(
        cleaned_shop, str(tmp_path / "twice")
    )
    assert collect_rows(rerun_report_df.groupBy().sum("rows_erased", "rows_kept")) == [
        (0, 5)
    ]


def test_builtin_queries_can_be_listed_and_saved(spark, shoptrail, messy_dir, tmp_path):
    assert "top_categories: The cohort's ten best categories" in shoptrail("list")
    shoptrail(
        "query", "product_status", "--data", messy_dir, "--save", tmp_path / "result"
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), messy_dir, "product_status"
    )

"""Tests for the Parquet and embedded database sinks, including retried and interrupted writes."""

import random
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from shoptrail.files import StorageDirectory
from shoptrail.sinks import journal as journal_module
from shoptrail.sinks.jdbc import JdbcStore, Transaction
from shoptrail.sinks.parquet import ParquetTable
from shoptrail.sinks.tables import CLEARED, TableSpec, Load, ReportRun
from tests.builders import create_df
from tests.comparison import assert_rows_equal, count_scanned_rows

COUNTS_SPEC = TableSpec(
    "counts",
    "day date, place string, ad bigint, clicks bigint",
    ("day", "place", "ad"),
    "day",
    "ad",
)
MONDAY = date(2018, 6, 25)
TUESDAY = date(2018, 6, 26)
EXISTING_ROWS = [
    (MONDAY, "a", 1, 5),
    (TUESDAY, "a", 1, 5),
    (TUESDAY, "a", 2, 5),
    (TUESDAY, "A", 1, 5),
]
INCOMING_ROWS = [(TUESDAY, "a", 1, 2), (TUESDAY, "a", 3, 2)]
EXPECTED_SUMMED_ROWS = [
    EXISTING_ROWS[0],
    (TUESDAY, "a", 1, 7),
    *EXISTING_ROWS[2:],
    INCOMING_ROWS[1],
]
FIRST = Load("stream", 0)
SECOND = Load("stream", 1)


@pytest.fixture(params=["journal", "jdbc"])
def any_store(request, spark, journal):
    return journal if request.param == "journal" else JdbcStore.embedded(spark)


@pytest.fixture
def incoming(spark):
    return create_df(spark, COUNTS_SPEC.schema, INCOMING_ROWS)


def create_populated_table(store):
    table = store.table(COUNTS_SPEC)
    assert table.read().isEmpty()
    existing_df = create_df(store.spark, COUNTS_SPEC.schema, EXISTING_ROWS)
    write = (
        table.replace_partitions if isinstance(table, ParquetTable) else table.append
    )
    write(existing_df)
    return table


def test_add_is_idempotent_per_load(any_store, incoming):
    create_populated_table(any_store).add(incoming, FIRST)
    reopened_table = any_store.table(COUNTS_SPEC)
    reopened_table.add(incoming, FIRST)
    assert_rows_equal(reopened_table.read(), EXPECTED_SUMMED_ROWS)
    assert (
        reopened_table.has_load(FIRST)
        and not reopened_table.has_load(SECOND)
        and not reopened_table.has_load(Load("other"))
    )


def test_add_removes_rows_whose_counts_sum_to_zero(any_store, incoming):
    table = create_populated_table(any_store)
    table.add(incoming, FIRST)
    table.add(incoming.withColumn("clicks", -col("clicks")), SECOND)
    table.add(incoming, FIRST)
    assert_rows_equal(table.read(), EXISTING_ROWS)


def test_tombstone_deletes_its_group_without_being_inserted(any_store, incoming):
    table = create_populated_table(any_store)
    table.replace_groups(incoming.withColumn(CLEARED, lit(True)), ["day", "place"])
    assert_rows_equal(table.read(), [EXISTING_ROWS[0], EXISTING_ROWS[3]])


def test_add_supports_long_string_keys(spark, any_store):
    rows = [(MONDAY, "x" * 40_000 + suffix, 1, 1) for suffix in ("a", "A", "a ")]
    table = any_store.table(COUNTS_SPEC)
    table.add(create_df(spark, COUNTS_SPEC.schema, rows), FIRST)
    table.add(create_df(spark, COUNTS_SPEC.schema, rows[:1]), SECOND)
    assert_rows_equal(table.read(), [(*rows[0][:3], 2), *rows[1:]])


def test_upsert_overwrites_even_with_lower_count(any_store, incoming):
    table = create_populated_table(any_store)
    table.upsert(incoming)
    table.upsert(incoming)
    assert_rows_equal(
        table.read(), [EXISTING_ROWS[0], *EXISTING_ROWS[2:], *INCOMING_ROWS]
    )


def test_replace_groups_overwrites_only_incoming_groups(any_store, incoming):
    table = create_populated_table(any_store)
    table.replace_groups(incoming, ["day", "place"])
    assert_rows_equal(
        table.read(), [EXISTING_ROWS[0], EXISTING_ROWS[3], *INCOMING_ROWS]
    )
    assert_rows_equal(table.read([MONDAY, date(2018, 6, 27)]), EXISTING_ROWS[:1])


def test_insert_new_adds_each_missing_key_once(any_store, incoming):
    table = create_populated_table(any_store)
    table.insert_new(incoming.union(incoming))
    table.insert_new(incoming)
    assert_rows_equal(table.read(), [*EXISTING_ROWS, INCOMING_ROWS[1]])


def test_lookup_returns_rows_of_matching_groups_without_duplicates(any_store, incoming):
    with create_populated_table(any_store).look_up(
        incoming, ["day", "place"]
    ) as matched_df:
        assert_rows_equal(matched_df, EXISTING_ROWS[1:3])


@pytest.mark.parametrize("in_database", [False, True])
def test_report_run_preserves_duplicates_and_previous_runs(spark, store, in_database):
    target_store = JdbcStore.embedded(spark) if in_database else store
    first_run = ReportRun(target_store)
    second_run = ReportRun(target_store)
    first_run.append("report", create_df(spark, "remark string", [("old",)]))
    second_run.append(
        "report", create_df(spark, "remark string", [("new",), ("new",), (None,)])
    )
    assert_rows_equal(first_run.read("report"), [(first_run.run_id, "old")])
    assert_rows_equal(
        second_run.read("report").drop("run_id"), [("new",), ("new",), (None,)]
    )


def test_merge_does_not_rewrite_unaffected_partitions(store, incoming):
    table = create_populated_table(store)
    monday_partition = Path(table.path, f"day={MONDAY}")
    mtimes_before = {
        file: file.stat().st_mtime_ns for file in monday_partition.iterdir()
    }
    table.add(incoming, "first")
    assert {
        file: file.stat().st_mtime_ns for file in monday_partition.iterdir()
    } == mtimes_before


def test_merge_recovers_from_interrupted_overwrite(store, incoming, monkeypatch):
    table = create_populated_table(store)
    original_overwrite = ParquetTable._overwrite_partitions

    def fail_after_partial_write(self, df):
        original_overwrite(self, df.limit(1))
        raise OSError("storage lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ParquetTable, "_overwrite_partitions", fail_after_partial_write)
        table.add(incoming, "first")
    reopened_table = store.table(COUNTS_SPEC)
    reopened_table.add(incoming, "first")
    assert_rows_equal(reopened_table.read(), EXPECTED_SUMMED_ROWS)
    reopened_table.replace_partitions(incoming)
    assert reopened_table.loads() == ["first"]
    assert_rows_equal(reopened_table.read(), [EXISTING_ROWS[0], *INCOMING_ROWS])


def test_read_ignores_uncommitted_files(journal, incoming, monkeypatch):
    table = create_populated_table(journal)

    def fail_publish(folder, name, text):
        raise OSError("storage lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StorageDirectory, "publish_text", fail_publish)
        table.add(incoming, FIRST)
    assert_rows_equal(table.read(), EXISTING_ROWS)
    journal.table(COUNTS_SPEC).add(incoming, FIRST)
    assert_rows_equal(journal.read(COUNTS_SPEC.name), EXPECTED_SUMMED_ROWS)


@pytest.mark.parametrize("kinds", [["add"], ["replace"], ["add", "replace"]])
def test_compaction_preserves_rows_and_bounds_file_count(
    spark, journal, monkeypatch, kinds
):
    monkeypatch.setattr(journal_module, "FOLD_AT", 2)
    rng = random.Random(1)
    table = journal.table(COUNTS_SPEC)
    expected = Counter()
    for batch_id in range(14):
        ad_id, clicks = rng.randrange(3), rng.choice([-1, 1, 1])
        batch_df = create_df(spark, COUNTS_SPEC.schema, [(MONDAY, "a", ad_id, clicks)])
        if rng.choice(kinds) == "add":
            table.add(batch_df, Load("stream", batch_id))
            expected[ad_id] += clicks
        else:
            table.upsert(batch_df.withColumn(CLEARED, lit(clicks < 0)))
            expected[ad_id] = max(clicks, 0)
    assert_rows_equal(
        table.read(),
        [(MONDAY, "a", ad_id, clicks) for ad_id, clicks in expected.items() if clicks],
    )
    assert len(table.version().changes) <= 3
    assert (
        len(list(Path(journal.folder.path, COUNTS_SPEC.name, "changes").iterdir())) <= 9
    )


def test_lookup_skips_other_dates_and_most_unmatched_keys(spark, journal):
    table = journal.table(replace(COUNTS_SPEC, name="many"))
    columns = (
        "DATE'2018-06-25' + int(id % 3) AS day",
        "'a' AS place",
        "id AS ad",
        "1 AS clicks",
    )
    table.append(spark.range(0, 900_000, 1, 1).selectExpr(*columns))
    with table.look_up(
        create_df(spark, COUNTS_SPEC.schema, [(MONDAY, "a", 3000, 0)]), table.keys
    ) as matched_df:
        assert matched_df.collect() == [(MONDAY, "a", 3000, 1)]
        assert count_scanned_rows(matched_df) < 100_000


def test_failed_transaction_rolls_back_counts_and_load_record(
    spark, incoming, monkeypatch
):
    table = create_populated_table(JdbcStore.embedded(spark))
    original_execute = Transaction.execute

    def fail_last_statement(self, sql, *parameters):
        original_execute(self, sql, *parameters)
        if " VALUES " in sql:
            raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Transaction, "execute", fail_last_statement)
        table.add(incoming, FIRST)
    assert_rows_equal(table.read(), EXISTING_ROWS)
    assert not table.has_load(FIRST)


def test_rows_staged_twice_by_task_retry_are_deduplicated(spark, incoming, monkeypatch):
    table = create_populated_table(JdbcStore.embedded(spark))
    original_write = JdbcStore.write
    repeat_counts = [2]

    def duplicate_first_write(self, df, name):
        for _ in range(
            repeat_counts.pop() if repeat_counts and not df.isEmpty() else 1
        ):
            original_write(self, df, name)

    monkeypatch.setattr(JdbcStore, "write", duplicate_first_write)
    table.add(incoming, FIRST)
    assert not repeat_counts
    assert_rows_equal(table.read(), EXPECTED_SUMMED_ROWS)
    repeat_counts.append(2)
    table.upsert(incoming)
    assert_rows_equal(
        table.read(), [EXISTING_ROWS[0], *EXISTING_ROWS[2:], *INCOMING_ROWS]
    )

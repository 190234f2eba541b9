"""Tests for physical plans: predicate pushdown, pruning, shuffles and scan counts."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, sha1, when

from shoptrail.operators.ads import drop_blacklisted
from shoptrail.operators.sessions import with_users
from shoptrail.plans.index import discover_queries
from shoptrail.sources.actions import DateRange
from shoptrail.sources.schemas import ACTIONS, SCHEMAS
from shoptrail.sources.shop import Shop
from shoptrail.workspace import materialize, get_shared_dir
from tests.builders import make_action, at
from tests.comparison import count_scanned_rows

QUERIES = discover_queries()


def get_final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


@pytest.fixture(scope="module")
def plan_of(spark, messy_dir):
    verbose_spark = spark.newSession()
    verbose_spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return lambda name: get_final_plan(QUERIES[name](verbose_spark, messy_dir))


def test_scans_push_down_date_and_age_filters_and_prune_columns(plan_of):
    plan = plan_of("session_distribution")
    assert (
        "GreaterThanOrEqual(date,2018-06-01), LessThanOrEqual(date,2018-06-30)" in plan
    )
    assert "GreaterThanOrEqual(age,20), LessThanOrEqual(age,50)" in plan
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "date:string,user_id:bigint,session_id:string,action_time:string",
        "user_id:bigint,age:int",
    ]


def test_session_sampling_uses_broadcast_semi_join(plan_of):
    assert re.search(
        r"BroadcastHashJoin \[session_id.*LeftSemi", plan_of("sample_sessions")
    )


def test_invalid_actions_prunes_partitions_outside_date_range(
    spark, make_shop, tmp_path
):
    rows = [
        *(make_action("", at(days=day)) for day in range(20)),
        make_action(date="junk"),
    ] * 10
    shop = Shop(spark, str(tmp_path))
    make_shop(user_visit_action=rows).raw(ACTIONS).write.partitionBy("date").parquet(
        shop.path(ACTIONS)
    )
    rejected_df = shop.invalid_actions(DateRange(at().date(), at().date()))
    assert len(rejected_df.collect()) == count_scanned_rows(rejected_df) == 20


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("session_report_job", 3),
        ("page_conversion_job", 2),
        ("area_top_products_job", 2),
        # One scan each for the load, the three reports, the sample, and the rejected rows shared by all three jobs.
        ("warehouse_reports_job", 6),
    ],
)
def test_report_job_scans_once_each_for_reports_rejects_and_sample(
    spark, messy_dir, monkeypatch, name, scans
):
    rows_read = spark.sparkContext.accumulator(0)
    original_raw = Shop.raw

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_and_count(shop, table):
        return (
            original_raw(shop, table).mapInArrow(count_rows, SCHEMAS[table])
            if table == ACTIONS
            else original_raw(shop, table)
        )

    n_rows = Shop(spark, messy_dir).raw(ACTIONS).count()
    monkeypatch.setattr(Shop, "raw", read_and_count)
    QUERIES[name](spark, messy_dir)
    assert rows_read.value == scans * n_rows


def test_product_click_filter_is_pushed_down(plan_of):
    assert "Not(EqualTo(click_product_id,-1))" in plan_of("area_product_clicks")


@pytest.mark.parametrize(
    "name",
    [
        "page_transitions",
        "page_conversion",
        "page_engagement",
        "task_page_conversion",
        "filter_sessions",
        "keyword_performance",
        "unpaid_orders",
        "concurrent_sessions",
        "orphan_key_audit",
        "reconcile_ad_stat",
        "ad_log_lateness",
    ],
)
def test_query_scans_log_once_without_nested_loop_joins_or_python_udfs(plan_of, name):
    plan = plan_of(name)
    # The lateness report scans the log once up front to materialize delay counts, so its final plan has no log scan.
    expected_scans = 0 if name == "ad_log_lateness" else 1
    assert (
        len(re.findall(r"FileScan parquet .*(user_visit_action|ad_click_log)", plan))
        == expected_scans
    )
    assert not re.search("CartesianProduct|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    "name", ["top_sessions_per_category", "area_top_products", "province_top_ads"]
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


def count_per_unbanned_user(clicks, blacklist):
    return drop_blacklisted(clicks, blacklist).groupBy("user_id", "payload").count()


@pytest.mark.parametrize(
    "join", [drop_blacklisted, count_per_unbanned_user, with_users]
)
def test_hot_key_triggers_skew_join_when_broadcast_is_disabled(spark, join):
    skew_spark = spark.newSession()
    skew_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skew_spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    skew_spark.conf.set("spark.sql.shuffle.partitions", "32")
    skew_spark.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
    )
    skew_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    skewed_user_id = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("user_id")
    skewed_df = skew_spark.range(0, 90_000, 1, 8).select(
        skewed_user_id, sha1(col("id").cast("string")).alias("payload")
    )
    users_df = skew_spark.range(1000).selectExpr(
        "id AS user_id", "1 AS age", "'' AS professional", "'' AS city", "'' AS sex"
    )
    assert "SortMergeJoin(skew=true)" in get_final_plan(join(skewed_df, users_df))


def test_materialize_writes_to_configured_shared_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_without_shared_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))

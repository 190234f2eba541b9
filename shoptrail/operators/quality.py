"""Input data quality checks: rule violations, orphan keys, duplicate rows and column profiles."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from shoptrail.functions.labels import product_attributes
from shoptrail.functions.text import has_invalid_id
from shoptrail.operators.skew import count_duplicate_rows
from shoptrail.sources import schemas
from shoptrail.sources.actions import ID_LIST_COLUMNS, validity_rules
from shoptrail.sources.ad_log import is_click


def build_quality_checks() -> dict[str, dict[str, Column]]:
    """Return the failure conditions for raw rows, keyed by table name and then check name."""
    rules = validity_rules()
    is_late = col("date").try_cast("date") > col("action_time").try_cast("date")
    return {
        schemas.ACTIONS: {
            **{name: ~rule for name, rule in rules.items()},
            "no_user": col("user_id").isNull(),
            "bad_list_item": reduce(
                or_, (has_invalid_id(col(name)) for name in ID_LIST_COLUMNS)
            ),
            "late": is_late & rules["bad_date"] & rules["bad_time"],
        },
        schemas.AD_LOG: {"bad_line": ~is_click()},
        schemas.PRODUCTS: {"bad_json": product_attributes(col("extend_info")).isNull()},
        schemas.USERS: {"no_age": col("age").isNull() | (col("age") < 0)},
    }


def count_failures(
    table_name: str, df: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    """Count failing rows in a single pass, returning one row per check."""
    counts = df.agg(
        count("*").alias("total_rows"),
        *(
            count_if(condition).alias(check_name)
            for check_name, condition in checks.items()
        )
    )
    return counts.unpivot(
        "total_rows", list(checks), "check_name", "failed_rows"
    ).select(
        lit(table_name).alias("table_name"), "check_name", "total_rows", "failed_rows"
    )


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts for each column in a single pass."""
    cells = posexplode(
        array([col(column).cast("string") for column in df.columns])
    ).alias("place", "value")
    value_counts = df.select(cells).groupBy("place", "value").count()
    # Add a zero count per column so that an empty table's columns still appear in the profile.
    zero_counts = df.sparkSession.range(0, len(df.columns), 1, 1).select(
        col("id").cast("int"), lit(None), lit(0)
    )
    column_name = get(lit(df.columns), "place").alias("column_name")
    return (
        value_counts.union(zero_counts)
        .groupBy(lit(table_name).alias("table_name"), column_name)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("value").isNull(), col("count"))).alias("null_count"),
            count("value").alias("distinct_count"),
        )
    )


def find_orphan_keys(
    actions: DataFrame, users: DataFrame, cities: DataFrame, products: DataFrame
) -> DataFrame:
    """Return foreign keys missing from their dimension table, with source column, usage counts and time range."""
    dimensions = {"user_id": users, "city_id": cities, "product_id": products}
    dimension_keys = (
        df.select(lit(key).alias("key"), col(key).alias("missing_id"))
        for key, df in dimensions.items()
    )
    column_name = col("column_name")
    key_usage = _summarize_foreign_keys(actions).withColumn(
        "key",
        when(column_name.isin(list(dimensions)), column_name).otherwise("product_id"),
    )
    orphans = key_usage.join(
        reduce(DataFrame.union, dimension_keys), ["key", "missing_id"], "left_anti"
    )
    return orphans.select(key_usage.drop("key").columns)


def count_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as ``copies``."""
    return count_duplicate_rows(df, df.columns, "copies")


def daily_excess(counted_actions: DataFrame) -> DataFrame:
    """Summarize duplicates per ``filed_date``: raw rows, distinct rows, affected sessions and maximum copies."""
    return counted_actions.groupBy(col("date").cast("date").alias("filed_date")).agg(
        F.sum("copies").alias("rows_in"),
        count("*").alias("rows_kept"),
        count_distinct(when(col("copies") > 1, col("session_id"))).alias(
            "sessions_affected"
        ),
        F.max("copies").alias("most_copies"),
    )


def _summarize_foreign_keys(actions: DataFrame) -> DataFrame:
    scalar_keys = {
        name: array(name) for name in ("user_id", "city_id", "click_product_id")
    }
    array_keys = {name: col(name) for name in ("order_product_ids", "pay_product_ids")}
    key_structs = [
        struct(lit(name).alias("column_name"), ids.alias("ids"))
        for name, ids in (scalar_keys | array_keys).items()
    ]
    return (
        actions.select("session_id", "action_time", inline(array(key_structs)))
        .withColumn("missing_id", explode("ids"))
        .dropna(subset="missing_id")
        .groupBy("column_name", "missing_id")
        .agg(
            count("*").alias("use_count"),
            count_distinct("session_id").alias("session_count"),
            F.min("action_time").alias("first_seen"),
            F.max("action_time").alias("last_seen"),
        )
    )

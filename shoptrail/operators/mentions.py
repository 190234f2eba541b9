"""Explode actions into one row per category or product interaction: a click, order or payment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    isnotnull,
    posexplode,
    size,
    when,
)

ACTION_TYPES = ("click", "order", "pay")
COUNT_COLUMNS = tuple(f"{action_type}_count" for action_type in ACTION_TYPES)
CATEGORY_COLUMNS = ("click_category_id", "order_category_ids", "pay_category_ids")
PRODUCT_COLUMNS = ("click_product_id", "order_product_ids", "pay_product_ids")


def category_mentions(actions: DataFrame) -> DataFrame:
    """Explode category ids into ``category_id`` and ``kind``. Duplicate ids in a list each produce a row."""
    return explode_categories_outer(actions).filter(isnotnull("category_id"))


def explode_categories_outer(actions: DataFrame) -> DataFrame:
    """Like `category_mentions`, but emit a "click" row for every action, even if its category is null."""
    return _explode_ids(actions, "category_id", *CATEGORY_COLUMNS)


def explode_products(actions: DataFrame) -> DataFrame:
    """Explode product ids into ``product_id`` and ``kind``. Duplicate ids in a list each produce a row."""
    return _explode_ids(actions, "product_id", *PRODUCT_COLUMNS).filter(
        isnotnull("product_id")
    )


def count_interactions(interactions: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count clicks, orders and payments per group in a single pass."""
    return interactions.groupBy(*group_cols).agg(*interaction_count_aggs())


def interaction_count_aggs() -> list[Column]:
    return [
        count_if(col("kind") == action_type).alias(f"{action_type}_count")
        for action_type in ACTION_TYPES
    ]


def interaction_sum_aggs() -> list[Column]:
    """Return aggregate expressions that sum the counts from `count_interactions`."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def _explode_ids(
    actions: DataFrame, output_col: str, click_col: str, order_col: str, pay_col: str
) -> DataFrame:
    position = col("_place")
    ids = posexplode(concat(array(click_col), order_col, pay_col)).alias(
        "_place", output_col
    )
    action_type = (
        when(position == 0, "click")
        .when(position <= size(order_col), "order")
        .otherwise("pay")
    )
    return actions.select("*", ids).withColumn("kind", action_type).drop("_place")

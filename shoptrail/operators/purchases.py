"""In-session conversion from searches and clicks to orders and payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    try_divide,
    unix_seconds,
    when,
)

from shoptrail.functions.text import normalize_keyword
from shoptrail.functions.times import HOUR, MINUTE
from shoptrail.operators.mentions import (
    category_mentions,
    count_interactions,
    explode_products,
)
from shoptrail.operators.sequences import forward_fill
from shoptrail.sources.actions import is_payment


def keyword_performance(actions: DataFrame) -> DataFrame:
    """Count searches per keyword, and attribute product clicks and payments to the session's most recent search.

    If several searches occur in the same second, attribution goes to the keyword that sorts last.
    """
    per_second = actions.groupBy(
        "session_id",
        "action_time",
        normalize_keyword("search_keyword").alias("keyword"),
    ).agg(
        count("*").alias("actions"),
        count("click_product_id").alias("product_clicks"),
        count_if(is_payment()).alias("payments"),
    )
    attributed = forward_fill(
        per_second, ["session_id"], unix_seconds("action_time"), col("keyword"), HOUR
    )
    # Every row is attributed to the latest search. A search row also counts towards its own keyword.
    is_own_keyword = col("role") == 0
    exploded = attributed.select(
        "*", posexplode(array("keyword", "carried")).alias("role", "subject")
    )
    metrics = {
        "search_count": F.sum(when(is_own_keyword, col("actions")).otherwise(0)),
        "session_count": lit(1),
        "product_clicks": F.sum(
            when(is_own_keyword, 0).otherwise(col("product_clicks"))
        ),
        "payments": F.sum(when(is_own_keyword, 0).otherwise(col("payments"))),
    }
    return (
        exploded.dropna(subset="subject")
        .groupBy(col("subject").alias("keyword"), "session_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .groupBy("keyword")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def unpaid_orders(actions: DataFrame, grace_seconds: int = 30 * MINUTE) -> DataFrame:
    """Return ordered products not paid for in their session within ``grace_seconds``, with any later payment time."""
    keys = ["session_id", "product_id"]
    per_second = count_interactions(
        explode_products(actions).filter(col("kind") != "click"), *keys, "action_time"
    )
    payment_time = when(col("pay_count") > 0, col("action_time"))
    with_next_payment = forward_fill(
        per_second, keys, -unix_seconds("action_time"), payment_time, HOUR
    )
    payment_delay = unix_seconds("carried") - unix_seconds("action_time")
    return with_next_payment.filter(
        (col("order_count") > 0)
        & (payment_delay.isNull() | (payment_delay > grace_seconds))
    ).select(
        "session_id",
        col("action_time").alias("order_time"),
        "product_id",
        col("order_count").alias("units"),
        col("carried").alias("paid_later_at"),
    )


def compute_category_funnel(actions: DataFrame) -> DataFrame:
    """For each clicked category, count the sessions that click it, then order it, then pay for it."""
    keys = ["session_id", "category_id"]
    action_time = col("action_time")
    action_type = col("kind")
    clicked = (
        category_mentions(actions)
        .groupBy(keys)
        .agg(
            F.min(when(action_type == "click", action_time)).alias("first_click"),
            F.max(when(action_type == "pay", action_time)).alias("last_pay"),
        )
        .dropna(subset="first_click")
    )
    orders = actions.select(
        "session_id", explode("order_category_ids").alias("category_id"), action_time
    ).distinct()
    stage_times = (
        clicked.join(orders, keys, "left")
        .groupBy(*keys, "last_pay")
        .agg(
            F.min(when(action_time >= col("first_click"), action_time)).alias(
                "first_order"
            )
        )
    )
    funnel = stage_times.groupBy("category_id").agg(
        count("*").alias("clicked_sessions"),
        count("first_order").alias("ordered_sessions"),
        count_if(col("last_pay") >= col("first_order")).alias("paid_sessions"),
    )
    return funnel.withColumns(
        {
            "order_rate": try_divide("ordered_sessions", "clicked_sessions"),
            "pay_rate": try_divide("paid_sessions", "ordered_sessions"),
        }
    )

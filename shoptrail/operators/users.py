"""User-level reports: retention, profiles, visits and households. Each action is attributed to its own user id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    struct,
)

from shoptrail.functions.times import MINUTE, time_bucket_index, utc_date
from shoptrail.operators.ads import mark_banned
from shoptrail.operators.components import find_member_components
from shoptrail.operators.sequences import assign_run_numbers
from shoptrail.operators.skew import salted_join
from shoptrail.sources.actions import is_order, is_payment
from shoptrail.workspace import materialize


def filter_signed_in(actions: DataFrame) -> DataFrame:
    return actions.filter(col("user_id").isNotNull())


def compute_retention(actions: DataFrame) -> DataFrame:
    """Compute daily retention for user cohorts defined by first active date."""
    user_days = (
        filter_signed_in(actions)
        .select("user_id", utc_date("action_time").alias("day"))
        .distinct()
    )
    cohorts = user_days.withColumn(
        "cohort_date", F.min("day").over(Window.partitionBy("user_id"))
    )
    active_counts = cohorts.groupBy(
        "cohort_date", datediff("day", "cohort_date").alias("day_offset")
    ).count()
    cohort_size = F.max("count").over(Window.partitionBy("cohort_date"))
    return active_counts.select(
        "cohort_date",
        "day_offset",
        cohort_size.alias("cohort_users"),
        col("count").alias("active_users"),
        (col("count") / cohort_size).alias("retention_rate"),
    )


def build_activity_profiles(
    users: DataFrame, actions: DataFrame, ad_clicks: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Return one row per user, active or not, with shop activity, most clicked category, ad clicks and ban status."""
    session_days = actions.groupBy(
        "user_id", "session_id", utc_date("action_time").alias("day")
    ).agg(
        count("*").alias("action_count"),
        count_if(is_order()).alias("order_count"),
        count_if(is_payment()).alias("payment_count"),
        F.max("action_time").alias("last_action_time"),
    )
    activity = session_days.groupBy("user_id").agg(
        count_distinct("session_id").alias("session_count"),
        F.sum("action_count").alias("action_count"),
        count_distinct("day").alias("active_days"),
        F.sum("order_count").alias("order_count"),
        F.sum("payment_count").alias("payment_count"),
        F.max("last_action_time").alias("last_action_time"),
    )
    category_clicks = (
        actions.dropna(subset="click_category_id")
        .groupBy("user_id", "click_category_id")
        .count()
    )
    most_clicked = F.min(struct(-col("count"), "click_category_id"))[
        "click_category_id"
    ]
    top_categories = category_clicks.groupBy("user_id").agg(
        most_clicked.alias("top_category_id")
    )
    profiles = (
        users.select("user_id")
        .join(activity, "user_id", "left")
        .join(top_categories, "user_id", "left")
        .join(
            ad_clicks.groupBy("user_id").agg(count("*").alias("ad_clicks")),
            "user_id",
            "left",
        )
        .fillna(
            0,
            [
                "session_count",
                "action_count",
                "active_days",
                "order_count",
                "payment_count",
                "ad_clicks",
            ],
        )
    )
    return mark_banned(profiles, blacklist)


def visits(actions: DataFrame, max_gap_seconds: int = 30 * MINUTE) -> DataFrame:
    """Sessionize each user's actions into visits across session ids, splitting on gaps over ``max_gap_seconds``."""
    bucket_keys = ["user_id", "slot"]
    segments = (
        filter_signed_in(actions)
        .groupBy(
            "user_id",
            time_bucket_index("action_time", max_gap_seconds).alias("slot"),
            "session_id",
        )
        .agg(
            F.min("action_time").alias("start_time"),
            F.max("action_time").alias("end_time"),
            count("*").alias("actions"),
        )
    )
    segments = materialize(segments, "visit-pieces")
    bounds = F.min("start_time").alias("start_time"), F.max("end_time").alias(
        "end_time"
    )
    time_buckets = segments.groupBy(bucket_keys).agg(
        *bounds, count("*").alias("pieces")
    )
    numbered = assign_run_numbers(
        time_buckets, ["user_id"], "start_time", "end_time", max_gap_seconds * 1000
    )
    visit_numbers = numbered.select(
        *bucket_keys, "pieces", col("run_no").alias("visit_no")
    )
    return (
        salted_join(segments, visit_numbers, bucket_keys, "pieces")
        .groupBy("user_id", "visit_no")
        .agg(
            *bounds,
            F.sum("actions").alias("action_count"),
            count_distinct("session_id").alias("session_count")
        )
    )


def find_households(actions: DataFrame) -> DataFrame:
    """Find households as connected components of users who share sessions. An isolated user is a household of one."""
    memberships = materialize(
        filter_signed_in(actions).select("session_id", "user_id").distinct(),
        "memberships",
    )
    # All users of a session are in one household, so attribute it to its lowest user id to avoid double counting.
    owners = memberships.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"), lit(1).alias("sessions")
    )
    per_user = (
        memberships.unionByName(owners, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(count("sessions").alias("sessions"))
    )
    members = per_user.join(
        find_member_components(memberships, ["session_id"], "user_id"),
        "user_id",
        "left",
    )
    members = members.select(
        "user_id", coalesce("component", "user_id").alias("household_id"), "sessions"
    )
    members = materialize(members, "household-members")
    totals = members.groupBy("household_id").agg(
        count("*").alias("household_size"),
        F.sum("sessions").alias("household_sessions"),
    )
    members_with_totals = salted_join(
        members, totals, ["household_id"], "household_size"
    )
    return members_with_totals.select(
        "user_id", "household_id", "household_size", "household_sessions"
    )

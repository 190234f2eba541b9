"""Purchase propensity model that predicts a later payment from the first minute of a session."""

from datetime import datetime

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    lit,
    log2,
    struct,
    unix_seconds,
    when,
)

from shoptrail.functions.times import MINUTE
from shoptrail.models.classifier import fit_and_score
from shoptrail.operators.sessions import summarize_sessions
from shoptrail.operators.skew import salted_join
from shoptrail.sources.actions import is_order, is_payment
from shoptrail.workspace import materialize

NUM_HASH_FEATURES = 4096


def purchase_propensity(
    actions: DataFrame, users: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on sessions that start before ``cutoff`` and score the remaining sessions."""
    session_features = materialize(
        extract_early_session_features(actions, users), "session-openings"
    )
    encoder = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    examples = encoder.transform(session_features)
    is_train = col("start_time") < cutoff
    scored = fit_and_score(
        examples.filter(is_train),
        examples.filter(~is_train),
        "paid",
        regularization=0.02,
    )
    return scored.select("session_id", "start_time", "paid", "score")


def extract_early_session_features(
    actions: DataFrame, users: DataFrame, window_seconds: int = MINUTE
) -> DataFrame:
    """Extract feature tokens (``traits``) from the first ``window_seconds`` of each session.

    The ``paid`` label indicates a payment after that window. The user ID is also taken from the window only,
    since a later sign-in would leak the label.
    """
    sessions = summarize_sessions(
        actions, last_payment=F.max(when(is_payment(), col("action_time")))
    )
    paid = (_seconds_since_start("last_payment") > window_seconds).eqNullSafe(True)
    sessions = materialize(
        sessions.select("session_id", "start_time", "step_length", paid.alias("paid")),
        "session-labels",
    )
    early_activity = (
        salted_join(actions, sessions, ["session_id"], "step_length")
        .filter(_seconds_since_start("action_time") <= window_seconds)
        .groupBy("session_id", "start_time", "paid")
        .agg(
            F.min("user_id").alias("user_id"),
            count("*").alias("actions"),
            count("search_keyword").alias("searches"),
            count("click_product_id").alias("clicks"),
            count_if(is_order()).alias("orders"),
            count_if(is_payment()).alias("payments"),
            F.min(struct("action_time", "page_id")).alias("first"),
            F.max(struct("action_time", "page_id")).alias("last"),
            collect_set("page_id").alias("pages"),
        )
        .join(users.select("user_id", "age", "sex"), "user_id", "left")
    )
    feature_exprs = {
        **{
            name: _log_bucket(name)
            for name in ("actions", "searches", "clicks", "orders", "payments")
        },
        "entry": col("first.page_id"),
        "latest": col("last.page_id"),
        "active": floor(_seconds_since_start("last.action_time") / 10),
        "guest": col("user_id").isNull(),
        "decade": floor(col("age") / 10),
        "sex": col("sex"),
    }
    feature_tokens = array(
        [concat_ws("=", lit(name), expr) for name, expr in feature_exprs.items()]
    )
    all_tokens = concat(feature_tokens, col("pages").cast("array<string>"))
    return early_activity.select(
        "session_id", "start_time", "paid", all_tokens.alias("traits")
    )


def _log_bucket(count_col: str) -> Column:
    """Bucket a count on a log scale with three buckets per doubling. Small counts each get their own bucket."""
    return floor(3 * log2(col(count_col) + 1))


def _seconds_since_start(time_col: str) -> Column:
    return unix_seconds(time_col) - unix_seconds("start_time")

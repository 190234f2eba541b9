"""Next-page prediction from a visitor's last two pages."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, struct, when

from shoptrail.operators.sequences import build_session_steps
from shoptrail.workspace import materialize

CONTEXT_COLUMNS = ["previous_page", "current_page"]
# Smoothing pseudo-count: the bigram prior carries the weight of this many observations of a two-page context.
PRIOR_COUNT = 10


def evaluate_next_page(actions: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on sessions that start before ``cutoff`` and report predictions and hit counts for the rest."""
    trigram_counts = materialize(_count_page_trigrams(actions, cutoff), "page-cases")
    predictions = predict_next_page(
        trigram_counts.filter(~col("earlier")), trigram_counts.filter("earlier")
    )
    hits = when(col("next_page") == col("predicted_page"), col("cases")).otherwise(0)
    return (
        predictions.groupBy(*CONTEXT_COLUMNS, "predicted_page")
        .agg(F.sum("cases").alias("case_count"), F.sum(hits).alias("hit_count"))
        .select(*CONTEXT_COLUMNS, "case_count", "predicted_page", "hit_count")
    )


def predict_next_page(contexts: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``predicted_page``. Unseen contexts back off to the current page, then to the most frequent next page."""
    bigrams = (
        train_df.groupBy("current_page", "next_page")
        .agg(F.sum("cases").alias("seen"))
        .withColumn(
            "share",
            col("seen") / F.sum("seen").over(Window.partitionBy("current_page")),
        )
    )
    smoothed_count = col("cases") + PRIOR_COUNT * col("share")
    top_trigrams = (
        train_df.join(bigrams, ["current_page", "next_page"])
        .groupBy(CONTEXT_COLUMNS)
        .agg(_argmax_next_page(smoothed_count).alias("two"))
    )
    top_bigrams = bigrams.groupBy("current_page").agg(
        _argmax_next_page(PRIOR_COUNT * col("share")).alias("one")
    )
    top_page = (
        train_df.groupBy("next_page")
        .agg(F.sum("cases").alias("seen"))
        .agg(_argmax_next_page(col("seen"))["next_page"])
    )
    candidates = contexts.join(top_trigrams, CONTEXT_COLUMNS, "left").join(
        top_bigrams, "current_page", "left"
    )
    best_candidate = least("two", "one")["next_page"]
    return candidates.select(
        *contexts.columns,
        coalesce(best_candidate, top_page.scalar()).alias("predicted_page")
    )


def _count_page_trigrams(actions: DataFrame, cutoff: datetime) -> DataFrame:
    """Count page trigrams, split by session start time. A session's first trigram starts at its first action."""
    trigram_cols = [*CONTEXT_COLUMNS, "next_page"]
    steps = build_session_steps(actions, "page_id", 2).withColumnsRenamed(
        dict(zip(["page_id", "next_1", "next_2"], trigram_cols))
    )
    return (
        steps.filter(col("next_page").isNotNull())
        .groupBy("session_id", *trigram_cols)
        .agg(F.sum("weight").alias("cases"), F.min("action_time").alias("first_time"))
        .withColumn(
            "earlier",
            F.min("first_time").over(Window.partitionBy("session_id")) < cutoff,
        )
        .groupBy("earlier", *trigram_cols)
        .agg(F.sum("cases").alias("cases"))
    )


def _argmax_next_page(score: Column) -> Column:
    return F.min(struct((-score).alias("doubt"), "next_page"))

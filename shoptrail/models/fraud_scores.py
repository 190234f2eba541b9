"""Click fraud scoring based on how closely a user's ad clicks resemble those of banned users."""

from functools import partial, reduce

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    lit,
    log,
    pmod,
    when,
)

from shoptrail.functions.times import utc_hour
from shoptrail.models.classifier import fit_and_score
from shoptrail.operators.ads import count_clicks, mark_banned
from shoptrail.workspace import materialize, run_concurrently

NIGHT_END_HOUR = 6


def compute_fraud_scores(
    clicks: DataFrame, blacklist: DataFrame, n_folds: int = 3
) -> DataFrame:
    """Return each user's out-of-fold fraud score, from a model trained only on the other folds."""
    users = mark_banned(click_habits(clicks), blacklist).withColumn(
        "fold", pmod("user_id", lit(n_folds)).cast("int")
    )
    examples = materialize(users, "click-habits").withColumn(
        "features", array_to_vector("habits")
    )

    def score_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        return fit_and_score(
            examples.filter(~is_held_out),
            examples.filter(is_held_out),
            "banned",
            regularization=0.001,
        )

    scored_folds = run_concurrently(
        clicks.sparkSession, *(partial(score_fold, fold) for fold in range(n_folds))
    )
    return reduce(DataFrame.union, scored_folds).select(
        "user_id", "fold", "click_count", "banned", "score"
    )


def click_habits(clicks: DataFrame) -> DataFrame:
    """Build each user's ``habits`` features: click volume, rate, ad concentration, location count and time of day."""
    click_count = col("click_count")
    user_ad_stats = (
        count_clicks(clicks, ["user_id", "ad_id", "minute_start"])
        .groupBy("user_id", "ad_id")
        .agg(
            F.sum(click_count).alias("click_count"),
            F.max(click_count).alias("busiest_minute"),
            count("*").alias("minutes"),
            F.sum(
                when(utc_hour("minute_start") < NIGHT_END_HOUR, click_count).otherwise(
                    0
                )
            ).alias("at_night"),
        )
    )
    user_stats = user_ad_stats.groupBy("user_id").agg(
        F.sum(click_count).alias("click_count"),
        F.max(click_count).alias("favourite_ad"),
        count("*").alias("ads"),
        F.max("busiest_minute").alias("busiest_minute"),
        F.sum("minutes").alias("minutes"),
        F.sum("at_night").alias("at_night"),
    )
    location_counts = clicks.groupBy("user_id").agg(
        count_distinct("province", "city").alias("places")
    )
    log_counts = [
        log(name)
        for name in ("click_count", "favourite_ad", "ads", "busiest_minute", "places")
    ]
    ratios = [
        col(name) / (click_count + 1)
        for name in ("favourite_ad", "minutes", "at_night", "places")
    ]
    return user_stats.join(location_counts, "user_id").select(
        "user_id", "click_count", array(*log_counts, *ratios).alias("habits")
    )

"""User segmentation by search, click, order and payment counts."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_if, lit, log1p

from shoptrail.models.classifier import MAX_ITERATIONS, warn_if_not_converged
from shoptrail.operators.users import filter_signed_in
from shoptrail.sources.actions import is_order, is_payment
from shoptrail.workspace import materialize, run_concurrently

ACTIVITY_COLUMNS = ("searches", "product_clicks", "order_count", "payment_count")


def user_segments(
    actions: DataFrame, n_segments: int = 5, n_init: int = 3
) -> DataFrame:
    """Return each user's activity counts and k-means cluster on ``ln(1 + count)``, using the best of ``n_init`` runs.

    Many users have identical counts, so the model is fitted on distinct points weighted by frequency.
    """
    user_activity = (
        filter_signed_in(actions)
        .groupBy("user_id")
        .agg(
            count("search_keyword").alias("searches"),
            count("click_product_id").alias("product_clicks"),
            count_if(is_order()).alias("order_count"),
            count_if(is_payment()).alias("payment_count"),
        )
    )
    user_activity = materialize(user_activity, "user-activity")
    features = array_to_vector(array([log1p(name) for name in ACTIVITY_COLUMNS]))
    distinct_activity = (
        user_activity.groupBy(*ACTIVITY_COLUMNS)
        .count()
        .sortWithinPartitions(*ACTIVITY_COLUMNS)
    )
    points = materialize(distinct_activity, "activity-points").withColumn(
        "features", features
    )
    if points.count() < 2:
        return user_activity.withColumn("segment", lit(0))
    estimators = (
        KMeans(
            k=n_segments,
            seed=seed,
            weightCol="count",
            predictionCol="segment",
            maxIter=MAX_ITERATIONS,
            tol=0.005,
        )
        for seed in range(n_init)
    )
    models = run_concurrently(
        actions.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    warn_if_not_converged(best_model.summary.numIter)
    return best_model.transform(user_activity.withColumn("features", features)).drop(
        "features"
    )

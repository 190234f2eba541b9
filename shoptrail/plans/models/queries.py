"""Prediction, recommendation, clustering and embedding queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.models import (
    embeddings,
    forecast,
    fraud_scores,
    next_page,
    propensity,
    recommendations,
    segments,
)
from shoptrail.operators.mentions import PRODUCT_COLUMNS
from shoptrail.plans.ads.queries import unbanned_clicks
from shoptrail.plans.defaults import FORECAST_DAY, TRAINING_CUTOFF
from shoptrail.sources.shop import Shop


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of a payment after the first minute, for each session from the cutoff onward."""
    shop = Shop(spark, data_dir)
    return propensity.purchase_propensity(shop.actions(), shop.users(), cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten unseen products per user, training on interactions before the cutoff."""
    shop = Shop(spark, data_dir)
    train_df = shop.actions(having=PRODUCT_COLUMNS).filter(col("action_time") < cutoff)
    return recommendations.recommend(train_df, shop.products())


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by search, click, order and payment activity."""
    return segments.user_segments(Shop(spark, data_dir).actions())


def click_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user with ad clicks by similarity to blacklisted users."""
    shop = Shop(spark, data_dir)
    return fraud_scores.compute_fraud_scores(shop.ad_clicks(), shop.blacklist())


def ad_click_forecast(
    spark: SparkSession, data_dir: str, day: date = FORECAST_DAY
) -> DataFrame:
    """Forecast a day's hourly ad clicks per province from earlier days, and return them with the actual counts."""
    return forecast.forecast_clicks(unbanned_clicks(Shop(spark, data_dir)), day)


def next_page_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the next page for each two-page sequence and evaluate accuracy from the cutoff onward."""
    return next_page.evaluate_next_page(Shop(spark, data_dir).actions(), cutoff)


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an embedding per product, trained on session click sequences."""
    return embeddings.product_embeddings(Shop(spark, data_dir).product_clicks())

"""User retention, activity, sessionization and account linking queries."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import sketches, users
from shoptrail.sources.shop import Shop


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for user cohorts grouped by first-seen date."""
    return users.compute_retention(Shop(spark, data_dir).actions())


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per account with shop activity, favourite category, ad clicks and ban status."""
    shop = Shop(spark, data_dir)
    return users.build_activity_profiles(
        shop.users(), shop.actions(), shop.ad_clicks(), shop.blacklist()
    )


def split_sessions_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's actions, starting a new visit after more than 30 minutes of inactivity."""
    return users.visits(Shop(spark, data_dir).actions())


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share sessions into households."""
    return users.find_households(Shop(spark, data_dir).actions())


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling daily, weekly and monthly active users per area and day."""
    shop = Shop(spark, data_dir)
    return sketches.estimate_rolling_active_users(shop.actions(), shop.cities())

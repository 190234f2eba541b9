"""Product search, browsing, similarity and purchase queries."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import (
    baskets,
    communities,
    purchases,
    regions,
    similarity,
    sketches,
    walks,
)
from shoptrail.sources.shop import Shop


def product_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each catalog product as first-party or third-party."""
    return regions.label_products(Shop(spark, data_dir).products())


def keyword_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches and subsequent product clicks and payments per keyword."""
    return purchases.keyword_performance(Shop(spark, data_dir).actions())


def approx_hot_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keywords that account for at least 0.5% of searches, with approximate counts."""
    return sketches.find_frequent_keywords(
        Shop(spark, data_dir).actions(having=["search_keyword"])
    )


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordered products that were not paid for within 30 minutes."""
    return purchases.unpaid_orders(
        Shop(spark, data_dir).actions(having=["order_product_ids", "pay_product_ids"])
    )


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with confidence and lift."""
    return baskets.find_frequent_product_pairs(
        Shop(spark, data_dir).actions(having=["order_product_ids"])
    )


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs viewed in largely the same sessions. The search is approximate and may miss a few."""
    return similarity.find_similar_products(Shop(spark, data_dir).product_clicks())


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clicked product's PageRank on the product transition graph."""
    return walks.compute_product_page_rank(Shop(spark, data_dir).product_clicks())


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the product transition graph."""
    edges_df = walks.to_undirected_edges(
        walks.product_moves(Shop(spark, data_dir).product_clicks())
    )
    return communities.find_communities(edges_df).withColumnRenamed(
        "node", "product_id"
    )

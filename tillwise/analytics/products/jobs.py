"""Product jobs over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.analytics.products import baskets, rankings
from tillwise.sources.tables import Tables


def top_products_by_category(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the top ``n`` products by revenue in each category."""
    tables = Tables(spark, data_dir)
    return rankings.top_products_by_category(
        tables["fact_order_items"], tables["dim_products"], n
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative revenue share: A (first 80%), B (next 15%) and C (the long tail)."""
    return rankings.product_abc_classes(Tables(spark, data_dir)["fact_order_items"])


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought together more than once, for cross-selling."""
    return baskets.product_pairs(Tables(spark, data_dir)["fact_order_items"])


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products connected by co-purchases, for bundling and store layout."""
    return baskets.copurchase_groups(Tables(spark, data_dir)["fact_order_items"])


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank centrality in the co-purchase graph."""
    return baskets.product_centrality(Tables(spark, data_dir)["fact_order_items"])


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category itemsets of any size that occur frequently in orders."""
    tables = Tables(spark, data_dir)
    return baskets.frequent_category_sets(
        tables["fact_order_items"], tables["dim_products"]
    )

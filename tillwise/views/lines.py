"""Views of order lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from tillwise.analytics.products.rankings import product_revenue
from tillwise.analytics.revenue.drilldown import (
    category_sort_order,
    state_category_revenue,
)
from tillwise.functions.exact import ratio
from tillwise.operators.joins import lookup
from tillwise.operators.skew import HotKeys
from tillwise.sources.tables import Tables


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order line facts as jobs read them: schema-validated and otherwise unchanged."""
    return Tables(spark, data_dir)["fact_order_items"]


def lines_with_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with a known product and customer, enriched with category and state."""
    tables = Tables(spark, data_dir)
    items = tables["fact_order_items"]
    lines = lookup(items, tables["dim_products"], "product_key", "inner")
    lines = lookup(
        lines, tables["dim_users"], "user_key", "inner", HotKeys(items, "user_key")
    )
    return lines.select(
        "order_id", "line_no", "category_name", "customer_state", "price"
    )


def mean_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's mean selling price, rounded to the cent (half away from zero)."""
    product_totals = product_revenue(order_lines(spark, data_dir))
    return product_totals.select(
        "product_key", ratio("revenue", "line_count").alias("mean_price")
    )


def revenue_by_state_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum order line revenue by state and category."""
    tables = Tables(spark, data_dir)
    return state_category_revenue(
        tables["fact_order_items"], tables["dim_products"], tables["dim_users"]
    )


def category_ranks_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories within each state. The top category report shows only rank 1."""
    rank = row_number().over(
        Window.partitionBy("customer_state").orderBy(*category_sort_order())
    )
    return revenue_by_state_and_category(spark, data_dir).withColumn(
        "category_rank", rank
    )

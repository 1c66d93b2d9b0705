"""Product rankings by revenue from priced line items, including duplicates and orders of any status."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, when

from tillwise.functions.columns import null_safe_equal
from tillwise.functions.exact import MONEY_TOTAL, percent, quotient, total
from tillwise.operators.ranking import top_per_group
from tillwise.operators.sequences import (
    group_sum,
    with_window_columns,
    row_number,
    running_sum,
)
from tillwise.sources.scratch import materialize


def product_revenue(items: DataFrame) -> DataFrame:
    """Aggregate ``line_count`` and ``revenue`` per product over line items with a non-null price."""
    return (
        items.dropna(subset=["product_key", "price"])
        .groupBy("product_key")
        .agg(count("*").alias("line_count"), total("price").alias("revenue"))
    )


def top_products_by_category(
    items: DataFrame, products: DataFrame, n: int = 10
) -> DataFrame:
    """Return each category's top ``n`` products with their share of its revenue. Ties go to the lowest key."""
    product_sales = materialize(product_revenue(items).join(products, "product_key"))
    top_products = top_per_group(
        product_sales,
        ["category_name"],
        [desc("revenue"), "product_key"],
        n,
        "product_rank",
    )
    category_totals = product_sales.groupBy("category_name").agg(
        total("revenue").alias("category_revenue")
    )
    return (
        top_products.alias("best")
        .join(
            category_totals.alias("all"),
            null_safe_equal("best", "all", ["category_name"]),
        )
        .select(
            "best.category_name",
            "product_rank",
            "product_key",
            "line_count",
            "revenue",
            percent("revenue", "category_revenue").alias("category_share_pct"),
        )
    )


def product_abc_classes(
    items: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and add their cumulative revenue share and ABC class.

    The class is based on the cumulative share of the preceding products, so the product that
    crosses a threshold stays in the higher class.
    """
    ranked = with_window_columns(
        materialize(product_revenue(items).filter(col("revenue") > 0)),
        [],
        [-col("revenue"), "product_key"],
        product_rank=row_number(),
        so_far=running_sum("revenue"),
        overall=group_sum("revenue"),
    )
    total_revenue = col("overall").cast(MONEY_TOTAL)
    prior_revenue_x100 = (col("so_far") - col("revenue")).cast(MONEY_TOTAL) * 100
    abc_class = (
        when(prior_revenue_x100 < total_revenue * a_percent, "A")
        .when(prior_revenue_x100 < total_revenue * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_key",
        "revenue",
        "product_rank",
        quotient("so_far", total_revenue).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )

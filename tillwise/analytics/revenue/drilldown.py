"""Line item revenue by state, category and month.

Includes every line item with a known product and customer, regardless of order status and without
deduplication. A null state or category forms its own group, and names are not translated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc_nulls_first,
    explode,
    lit,
    row_number,
    when,
)

from tillwise.analytics.sales import deduplicate_orders, with_dates
from tillwise.functions.exact import total
from tillwise.operators.joins import lookup
from tillwise.operators.ranking import first_per_group
from tillwise.operators.sizing import repartition_by_input_size
from tillwise.operators.skew import HotKeys


def state_category_revenue(
    items: DataFrame, products: DataFrame, users: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Sum ``revenue`` per ``customer_state`` and ``category_name``; null if no line item has a price.

    Pass the skewed product keys as ``hot`` to reuse them when ``items`` is also probed for another join.
    """
    return (
        lookup(
            items.select("user_key", "product_key", "price"),
            products,
            "product_key",
            "inner",
            hot,
        )
        .groupBy("user_key", "category_name")
        .agg(total("price").alias("revenue"))
        .join(users, "user_key")
        .groupBy("customer_state", "category_name")
        .agg(total("revenue").alias("revenue"))
    )


def category_sort_order() -> list[Column]:
    return [desc_nulls_first("revenue"), asc_nulls_last("category_name")]


def top_category_by_state(
    items: DataFrame,
    products: DataFrame,
    users: DataFrame,
    limit: int = 15,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return each state's top category, for the ``limit`` states whose top category has the highest revenue.

    Categories with null revenue rank first to expose missing prices.
    Ties are broken by name, ascending. See :func:`state_category_revenue` for ``hot``.
    """
    revenue = state_category_revenue(items, products, users, hot)
    return (
        first_per_group(revenue, ["customer_state"], category_sort_order())
        .withColumnRenamed("category_name", "top_category")
        .orderBy(desc_nulls_first("revenue"), asc_nulls_last("customer_state"))
        .limit(limit)
    )


def revenue_drilldown(
    items: DataFrame,
    products: DataFrame,
    users: DataFrame,
    orders: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Build a cube of line counts, exact distinct buyer counts and revenue over state, category and month.

    The ``by_`` flags distinguish subtotals from groups whose key is actually null.

    Each buyer is counted only in their first cell of each subtotal. This makes buyer counts additive, so only
    aggregated cells need to be expanded into subtotals. Window partitions are bounded by the number of
    categories and months, even for shared accounts.
    """
    order_months = repartition_by_input_size(
        deduplicate_orders(with_dates(orders, dates), "year_month"), "order_id"
    )
    lines = lookup(
        items.select("order_id", "user_key", "product_key", "price"),
        products,
        "product_key",
        "inner",
    )
    purchases = (
        lookup(lines, order_months, "order_id", "left", HotKeys(items, "order_id"))
        .groupBy("user_key", "category_name", "year_month")
        .agg(count("*").alias("line_count"), total("price").alias("revenue"))
    )
    first_row_flags = {
        "buyers": _is_first_row_per_buyer(),
        "category_buyers": _is_first_row_per_buyer("category_name"),
        "cell_buyers": _is_first_row_per_buyer("category_name", "year_month"),
        "month_buyers": _is_first_row_per_buyer("year_month"),
    }
    line_count = F.sum("line_count").alias("line_count")
    revenue = total("revenue").alias("revenue")
    group_flags = {
        "customer_state": "by_state",
        "category_name": "by_category",
        "year_month": "by_month",
    }
    cells = (
        repartition_by_input_size(purchases, "user_key")
        .join(users.select("user_key", "customer_state"), "user_key")
        .withColumns(first_row_flags)
        .groupBy(*group_flags)
        .agg(
            line_count,
            revenue,
            *(count_if(name).alias(name) for name in first_row_flags)
        )
    )
    for column, flag in group_flags.items():
        cells = _with_subtotal(cells, column, flag)
    # Each customer belongs to one state, so buyer counts are already additive across states.
    buyers = (
        when(col("by_category") & col("by_month"), col("cell_buyers"))
        .when(col("by_category"), col("category_buyers"))
        .when(col("by_month"), col("month_buyers"))
        .otherwise(col("buyers"))
    )
    return cells.groupBy(*group_flags.values(), *group_flags).agg(
        line_count, F.sum(buyers).alias("customers"), revenue
    )


def _is_first_row_per_buyer(*group_cols: str) -> Column:
    """Flag one row per customer for each combination of ``group_cols`` values."""
    order_cols = [
        name for name in ("category_name", "year_month") if name not in group_cols
    ] or [lit(0)]
    return (
        row_number().over(
            Window.partitionBy("user_key", "customer_state", *group_cols).orderBy(
                *order_cols
            )
        )
        == 1
    )


def _with_subtotal(df: DataFrame, column: str, flag: str) -> DataFrame:
    """Expand each row into a detail row (``flag`` true) and a subtotal row (``flag`` false, ``column`` null)."""
    expanded = df.withColumn(flag, explode(lit([True, False])))
    return expanded.withColumn(column, when(col(flag), col(column)))

"""Tables for dashboard tools."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when, zeroifnull

from tillwise.analytics.sales import select_order_calendar, deduplicate_orders
from tillwise.functions.dates import as_date
from tillwise.functions.exact import total, sum_or_zero
from tillwise.operators.joins import lookup, union_all
from tillwise.operators.skew import HotKeys
from tillwise.sources.tables import Tables
from tillwise.warehouse.catalog import translate_categories
from tillwise.warehouse.star import MergedStar


def build_line_extract(tables: Tables) -> DataFrame:
    """Return distinct order lines enriched with order date, status, channel, customer state and English category.

    The joins never drop or duplicate lines. Unmatched lookups produce nulls.
    """
    items = tables["fact_order_items"]
    orders = tables["fact_orders"]
    enriched_orders = lookup(
        orders, select_order_calendar(tables["dim_date"]), "date_key"
    )
    enriched_orders = lookup(
        enriched_orders,
        tables["dim_marketing_channel"],
        "channel_id",
        hot=HotKeys(orders, "channel_id"),
    )
    lookup_tables = {
        "order_id": deduplicate_orders(
            enriched_orders, "order_date", "order_status", "channel_name"
        ),
        "user_key": tables["dim_users"].select("user_key", "customer_state"),
        "product_key": translate_categories(
            tables["dim_products"], tables["category_translation"]
        ),
    }
    lines = items.distinct()
    hot_keys = HotKeys(items, *lookup_tables)
    for join_key, table in lookup_tables.items():
        lines = lookup(lines, table, join_key, hot=hot_keys.only(join_key))
    return lines.select(
        "order_id",
        "line_no",
        "order_date",
        "order_status",
        "channel_name",
        "customer_state",
        "category_name",
        "price",
    )


def compute_star_totals(star: MergedStar) -> DataFrame:
    """Compute control totals per month and state for reconciling a load.

    Includes order and line counts, their amounts, and new customers across all order statuses. The fact tables
    must be deduplicated, as they are after a merge. Rows with unmatched lookups are grouped under null.
    """
    group_keys = ["year_month", "customer_state"]
    users = star["dim_users"]
    orders = star["fact_orders"]
    items = star["fact_order_items"].select("order_id", "user_key", "price")
    dated_orders = lookup(orders, select_order_calendar(star["dim_date"]), "date_key")
    hot_keys = star.hot_in_lines
    is_new_customer = col("order_date") == as_date("first_order_date")
    order_totals = (
        lookup(dated_orders, users, "user_key", hot=star.hot_buyers)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("orders"),
            total("total_payment_value").alias("payment_total"),
            count_distinct(when(is_new_customer, col("user_key"))).alias(
                "new_customers"
            ),
        )
    )
    lines = lookup(
        items,
        dated_orders.select("order_id", "year_month"),
        "order_id",
        hot=hot_keys.only("order_id"),
    )
    lines = lookup(lines, users, "user_key", hot=hot_keys.only("user_key"))
    line_totals = lines.groupBy(*group_keys).agg(
        count("*").alias("line_count"), total("price").alias("line_total")
    )

    def sum_measure(name: str) -> Column:
        return (
            sum_or_zero(name) if name.endswith("_total") else zeroifnull(F.sum(name))
        ).alias(name)

    measures = ("orders", "payment_total", "line_count", "line_total", "new_customers")
    return (
        union_all([order_totals, line_totals])
        .groupBy(*group_keys)
        .agg(*map(sum_measure, measures))
    )

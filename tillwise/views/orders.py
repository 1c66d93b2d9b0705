"""Order-level views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    desc_nulls_first,
    desc_nulls_last,
    struct,
    when,
)

from tillwise.analytics.sales import (
    deduplicate_orders,
    filter_known_customers,
    latest_sale_date,
    load_sales,
    with_dates,
)
from tillwise.functions.dates import as_date
from tillwise.functions.parsing import parse_amount
from tillwise.functions.rules import HORIZON_DAYS, is_valid_order
from tillwise.operators.joins import lookup
from tillwise.operators.ranking import sort_evenly
from tillwise.operators.sequences import (
    deduplicate_with_next,
    with_window_columns,
    row_number,
)
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables

_PAYMENT = "total_payment_value"
_ORDER_HISTORY_WINDOW = (["user_key"], ["order_date", "order_id"])


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that count as revenue."""
    return _orders(spark, data_dir).filter(is_valid_order())


def orders_with_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with an ``is_valid`` flag, which is null when the status is null."""
    return _orders(spark, data_dir).withColumn("is_valid", is_valid_order())


def unpaid_valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid orders with a zero or negative payment, which lower the average order value."""
    return _orders(spark, data_dir).filter(is_valid_order() & ~(col(_PAYMENT) > 0))


def payments_in_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's customer and payment in integer cents, for tools with no decimal type."""
    cents = (col(_PAYMENT) * 100).cast("long")
    return _orders(spark, data_dir).select(
        "order_id", col("user_key").alias("customer"), cents.alias("cents")
    )


def payment_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order as 'paid', 'free' or 'refund', or null if the amount is missing."""
    payment = col(_PAYMENT)
    payment_class = (
        when(payment > 0, "paid").when(payment == 0, "free").when(payment < 0, "refund")
    )
    return _orders(spark, data_dir).select(
        "order_id", _PAYMENT, payment_class.alias("payment_class")
    )


def parsed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw payment string with its exact parsed amount, which is null for malformed input."""
    amount = parse_amount("payment_value").alias("amount")
    return Tables(spark, data_dir)["raw_payments"].select(
        "order_id", "payment_seq", "payment_value", amount
    )


def orders_with_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders from known channels, enriched with the channel name and type."""
    tables = Tables(spark, data_dir)
    orders = lookup(
        tables["fact_orders"], tables["dim_marketing_channel"], "channel_id", "inner"
    )
    return orders.select("order_id", "channel_name", "channel_type", _PAYMENT)


def first_day_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return acquisition orders: those of any status placed on the customer's recorded first order date."""
    return _get_orders_with_first_day(Tables(spark, data_dir)).filter(
        col("order_date") == col("first_day")
    )


def early_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders of any status placed 0 to 180 days (inclusive) after the customer's recorded first order date."""
    is_within_horizon = col("order_date").between(
        col("first_day"), date_add("first_day", HORIZON_DAYS)
    )
    return _get_orders_with_first_day(Tables(spark, data_dir)).filter(is_within_horizon)


def orders_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose payment exceeds the mean across all sales."""
    sales = load_sales(Tables(spark, data_dir))
    payment_stats = sales.agg(
        struct(F.sum(_PAYMENT).alias("sum"), count(_PAYMENT).alias("count"))
    ).scalar()
    is_above_average = col(_PAYMENT) * payment_stats["count"] > payment_stats["sum"]
    return sales.filter(is_above_average).select("order_id", "order_date", _PAYMENT)


def order_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the dataset's latest sale date and the sale's age in days as of that date."""
    sales = load_sales(Tables(spark, data_dir))
    sales_with_last_day = sales.select(
        "order_id", "order_date", latest_sale_date(sales).alias("last_day")
    )
    return sales_with_last_day.withColumn(
        "days_observed", datediff("last_day", "order_date")
    )


def order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each known customer's distinct sales from 1, ordered by date and order ID."""
    orders = materialize(_load_customer_orders(spark, data_dir).distinct())
    return with_window_columns(
        orders, *_ORDER_HISTORY_WINDOW, order_number=row_number()
    )


def next_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known customer's distinct sales with the date of that customer's next sale."""
    orders = deduplicate_with_next(
        _load_customer_orders(spark, data_dir), *_ORDER_HISTORY_WINDOW
    )
    return orders.withColumn("next_order_date", col("next.order_date")).drop("next")


def sales_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales sorted by date and order ID."""
    sales = load_sales(Tables(spark, data_dir))
    return sort_evenly(
        sales.select("order_date", "order_id", "user_key", _PAYMENT),
        "order_date",
        "order_id",
    )


def orders_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders sorted by payment descending, nulls first."""
    orders = _orders(spark, data_dir).select("order_id", "order_status", _PAYMENT)
    return sort_evenly(orders, desc_nulls_first(_PAYMENT), "order_id")


def largest_orders(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the top ``k`` distinct valid orders by payment."""
    orders = deduplicate_orders(valid_orders(spark, data_dir), "user_key", _PAYMENT)
    return orders.orderBy(desc_nulls_last(_PAYMENT), "order_id").limit(k)


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["fact_orders"]


def _load_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_known_customers(load_sales(Tables(spark, data_dir))).select(
        "order_id", "user_key", "order_date"
    )


def _get_orders_with_first_day(tables: Tables) -> DataFrame:
    orders = with_dates(tables["fact_orders"], tables["dim_date"])
    return lookup(orders, tables["dim_users"], "user_key", "inner").select(
        "order_id",
        "user_key",
        "order_date",
        as_date("first_order_date").alias("first_day"),
    )

"""Sales: the valid, dated orders used as input to the revenue, retention and marketing reports.

A DataFrame named ``sales`` has the columns of ``fact_orders`` plus ``order_date`` and ``year_month``.
It still contains exact duplicates and orders without a customer; each report documents how it handles them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, first, lead, min_by, row_number

from tillwise.functions.exact import total, sum_or_zero
from tillwise.functions.rules import HORIZON_DAYS, is_valid_order
from tillwise.operators.joins import lookup
from tillwise.operators.ranking import top_per_group
from tillwise.sources.tables import Tables


def select_order_calendar(dates: DataFrame) -> DataFrame:
    """Select the ``dim_date`` columns joined to orders, renaming ``full_date`` to ``order_date``."""
    return dates.select("date_key", col("full_date").alias("order_date"), "year_month")


def with_dates(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Add ``order_date`` and ``year_month``, dropping orders with no match in the date dimension."""
    return lookup(orders, select_order_calendar(dates), "date_key", "inner")


def get_valid_sales(orders: DataFrame, dates: DataFrame) -> DataFrame:
    return with_dates(orders.filter(is_valid_order()), dates)


def load_sales(tables: Tables) -> DataFrame:
    return get_valid_sales(tables["fact_orders"], tables["dim_date"])


def filter_known_customers(sales: DataFrame) -> DataFrame:
    """Keep only sales with a non-null ``user_key``."""
    return sales.filter(col("user_key").isNotNull())


def deduplicate_orders(sales: DataFrame, *columns: str) -> DataFrame:
    """Select ``order_id`` and ``columns``, dropping the duplicates left by repeated loads."""
    return sales.select("order_id", *columns).distinct()


def latest_sale_date(sales: DataFrame) -> Column:
    """Return the latest sale date, which ends the observation window, as a scalar subquery."""
    return sales.agg(F.max("order_date")).scalar()


def is_fully_observed(
    start_date_col: str, sales: DataFrame, days: int | Column = HORIZON_DAYS
) -> Column:
    """Check whether ``sales`` extends at least ``days`` past ``start_date_col``, so churn can be determined."""
    return datediff(latest_sale_date(sales), start_date_col) >= days


def get_first_orders(sales: DataFrame) -> DataFrame:
    """Return each customer's first row by date, then order ID, with ``first_order_date`` and ``second_order_date``.

    Each task emits at most two rows per customer, so shared accounts do not cause skew.
    """
    first_two_orders = top_per_group(
        sales, ["user_key"], ["order_date", "order_id"], 2, "order_number"
    )
    customer_window = Window.partitionBy("user_key").orderBy("order_date", "order_id")
    return (
        first_two_orders.withColumn(
            "second_order_date", lead("order_date").over(customer_window)
        )
        .filter(col("order_number") == 1)
        .drop("order_number")
        .withColumnRenamed("order_date", "first_order_date")
    )


def aggregate_daily_customer_revenue(sales: DataFrame) -> DataFrame:
    """Sum ``revenue`` per known customer and ``order_date`` over deduplicated orders.

    Each row also carries the customer's acquisition attributes: ``first_order_date`` and the first order's
    ``channel_id`` and ``year_month``. ``is_first`` flags each customer's earliest row. Orders are aggregated by
    day before the window is applied, so the number of days bounds the partition size, even for shared accounts.
    """
    orders = deduplicate_orders(
        filter_known_customers(sales),
        "user_key",
        "channel_id",
        "order_date",
        "year_month",
        "total_payment_value",
    )
    daily_totals = orders.groupBy("user_key", "order_date", "year_month").agg(
        total("total_payment_value").alias("revenue"),
        F.min("order_id").alias("order_id"),
        min_by("channel_id", "order_id").alias("channel_id"),
    )
    customer_window = Window.partitionBy("user_key").orderBy("order_date", "order_id")
    return daily_totals.select(
        "user_key",
        "order_date",
        "revenue",
        (row_number().over(customer_window) == 1).alias("is_first"),
        first("order_date").over(customer_window).alias("first_order_date"),
        first("channel_id").over(customer_window).alias("channel_id"),
        first("year_month").over(customer_window).alias("year_month"),
    )


def aggregate_customer_rfm(sales: DataFrame) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` and ``monetary`` per known customer over deduplicated orders."""
    sales = filter_known_customers(sales)
    return (
        deduplicate_orders(sales, "user_key", "order_date", "total_payment_value")
        .groupBy("user_key")
        .agg(
            F.max("order_date").alias("last_order_date"),
            count("*").alias("frequency"),
            sum_or_zero("total_payment_value").alias("monetary"),
        )
        .withColumn(
            "recency_days", datediff(latest_sale_date(sales), "last_order_date")
        )
        .select("user_key", "recency_days", "frequency", "monetary")
    )

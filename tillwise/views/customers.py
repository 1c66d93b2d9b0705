"""Views with one row per customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, datediff, desc_nulls_last

from tillwise.analytics.sales import (
    get_first_orders,
    is_fully_observed,
    filter_known_customers,
    load_sales,
)
from tillwise.functions.dates import as_date, month_start
from tillwise.functions.exact import zero_if_null, total
from tillwise.functions.rules import HORIZON_DAYS
from tillwise.operators.ranking import first_per_group
from tillwise.sources.tables import Tables


def customer_first_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first order date as recorded in ``dim_users``."""
    return Tables(spark, data_dir)["dim_users"].select(
        "user_key", as_date("first_order_date").alias("first_day")
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's cohort: their recorded first order date, truncated to the start of the month."""
    cohort = month_start("first_order_date").alias("cohort_month")
    return Tables(spark, data_dir)["dim_users"].select("user_key", cohort)


def first_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known customer's first sale by date, breaking ties by order id."""
    sales = filter_known_customers(load_sales(Tables(spark, data_dir))).select(
        "user_key", "order_id", "order_date", "channel_id"
    )
    return first_per_group(sales, ["user_key"], ["order_date", "order_id"])


def fully_observed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose first sale is old enough for them to be included in churn reports."""
    sales = load_sales(Tables(spark, data_dir))
    return _get_first_order_dates(sales).filter(
        is_fully_observed("first_order_date", sales)
    )


def repeat_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last date on which each customer can place a second order to avoid counting as churned."""
    deadline = date_add("first_order_date", HORIZON_DAYS)
    return _get_first_order_dates(load_sales(Tables(spark, data_dir))).withColumn(
        "repeat_deadline", deadline
    )


def days_to_second_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days between each customer's first and second sale, or null if there is no second sale."""
    gap_days = datediff("second_order_date", "first_order_date").alias(
        "days_to_second_order"
    )
    return get_first_orders(load_sales(Tables(spark, data_dir))).select(
        "user_key", gap_days
    )


def customers_with_last_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer in ``dim_users`` with their latest sale date, or null if they have no sales."""
    return _get_users_with_totals(Tables(spark, data_dir)).select(
        "user_key", "customer_state", "last_order_date"
    )


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime revenue for every customer in ``dim_users``, defaulting to 0."""
    return _get_users_with_totals(Tables(spark, data_dir)).select(
        "user_key", zero_if_null("revenue").alias("revenue")
    )


def customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers in ``dim_users`` sorted by descending revenue, with nulls last."""
    customers = _get_users_with_totals(Tables(spark, data_dir)).select(
        "user_key", "revenue"
    )
    return customers.orderBy(desc_nulls_last("revenue"), "user_key")


def _get_first_order_dates(sales: DataFrame) -> DataFrame:
    return sales.groupBy("user_key").agg(F.min("order_date").alias("first_order_date"))


def _get_users_with_totals(tables: Tables) -> DataFrame:
    totals = (
        load_sales(tables)
        .groupBy("user_key")
        .agg(
            F.max("order_date").alias("last_order_date"),
            total("total_payment_value").alias("revenue"),
        )
    )
    return tables["dim_users"].join(totals, "user_key", "left")

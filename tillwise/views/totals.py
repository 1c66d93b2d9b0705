"""Views of orders and spend aggregated by channel and period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    when,
)

from tillwise.analytics.marketing.spend import (
    CHANNEL_MONTH,
    channel_revenue,
    channel_spend,
    monthly_spend,
)
from tillwise.analytics.revenue.trends import aov_trend, daily_revenue, monthly_revenue
from tillwise.analytics.sales import load_sales, with_dates
from tillwise.functions.exact import MONEY_TOTAL, mean, percent, ratio, total
from tillwise.functions.rules import is_valid_order
from tillwise.sources.csv_files import to_single_sorted_partition
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse


def last_sales_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sale date as a measure of data freshness."""
    return load_sales(Tables(spark, data_dir)).agg(
        F.max("order_date").alias("last_day")
    )


def orders_by_channel_and_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per channel and status, including null and misspelled values."""
    orders = Tables(spark, data_dir)["fact_orders"]
    return orders.groupBy("channel_id", "order_status").agg(count("*").alias("orders"))


def buyers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers with a sale in each month."""
    return (
        load_sales(Tables(spark, data_dir))
        .groupBy("year_month")
        .agg(count_distinct("user_key").alias("buyers"))
    )


def aov_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value (AOV) per channel."""
    return (
        load_sales(Tables(spark, data_dir))
        .groupBy("channel_id")
        .agg(mean("total_payment_value").alias("aov"))
    )


def void_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total orders and void (canceled or unavailable) orders per month."""
    tables = Tables(spark, data_dir)
    orders_by_month = with_dates(tables["fact_orders"], tables["dim_date"]).groupBy(
        "year_month"
    )
    return orders_by_month.agg(
        count("*").alias("orders"), count_if(~is_valid_order()).alias("void_orders")
    )


def customers_with_void_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers with a canceled or unavailable order per channel."""
    customer_count = count_distinct(when(~is_valid_order(), col("user_key")))
    return (
        Tables(spark, data_dir)["fact_orders"]
        .groupBy("channel_id")
        .agg(customer_count.alias("customers"))
    )


def lost_revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments for canceled and unavailable orders per channel; null if there are none."""
    lost_revenue = total(when(~is_valid_order(), col("total_payment_value")))
    return (
        Tables(spark, data_dir)["fact_orders"]
        .groupBy("channel_id")
        .agg(lost_revenue.alias("lost_revenue"))
    )


def channel_revenue_and_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time revenue and spend for each channel with both, even if it is not in the channel dimension."""
    tables = Tables(spark, data_dir)
    return channel_revenue(tables["fact_orders"]).join(
        channel_spend(tables["fact_channel_spend"]), "channel_id"
    )


def monthly_revenue_and_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue from distinct sales and total spend for each channel and month with both."""
    tables = Tables(spark, data_dir)
    return monthly_revenue(load_sales(tables)).join(
        monthly_spend(tables["fact_channel_spend"]), CHANNEL_MONTH
    )


def monthly_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's monthly margin (revenue minus spend) as an amount and a percentage of revenue."""
    margin = (col("revenue") - col("spend")).cast(MONEY_TOTAL)
    totals = monthly_revenue_and_spend(spark, data_dir)
    return totals.select(
        *CHANNEL_MONTH,
        margin.alias("margin"),
        percent(margin, "revenue").alias("margin_pct")
    )


def monthly_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's monthly return on ad spend (ROAS); null when spend is zero."""
    return monthly_revenue_and_spend(spark, data_dir).select(
        *CHANNEL_MONTH, ratio("revenue", "spend").alias("roas")
    )


def channel_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distinct sales per channel and month, sorted by month and then by revenue descending."""
    totals = monthly_revenue(load_sales(Tables(spark, data_dir)))
    return totals.orderBy(
        "year_month", desc_nulls_last("revenue"), asc_nulls_last("channel_id")
    )


def weekly_revenue_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's daily revenue from distinct sales with its 7-day moving average."""
    window_7d = (
        Window.partitionBy("channel_id").orderBy("order_date").rowsBetween(-6, 0)
    )
    moving_average = ratio(
        F.sum("revenue").over(window_7d), count("revenue").over(window_7d)
    )
    return daily_revenue(load_sales(Tables(spark, data_dir))).withColumn(
        "revenue_7d_avg", moving_average
    )


def store_daily_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the ``daily_revenue`` table, which aggregates distinct sales per channel and day."""
    revenue = daily_revenue(load_sales(Tables(spark, data_dir)))
    return Warehouse(spark, out_dir).table("daily_revenue").replace(revenue).read()


def export_aov_trend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the average order value trend as a single CSV file sorted by month."""
    trend = to_single_sorted_partition(
        aov_trend(load_sales(Tables(spark, data_dir))), "year_month"
    )
    return Warehouse(spark, out_dir).export("aov_trend").replace(trend).read()

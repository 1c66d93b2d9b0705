"""Revenue jobs over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.analytics.revenue import (
    drilldown,
    growth,
    payments,
    periods,
    scorecard,
    trends,
)
from tillwise.analytics.sales import load_sales
from tillwise.functions.rules import HORIZON_DAYS
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse
from tillwise.warehouse.delivery import get_accepted_orders
from tillwise.warehouse.merges import with_order_month


def monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly dashboard KPIs: traffic, sales, spend, blended acquisition cost and year-over-year growth."""
    tables = Tables(spark, data_dir)
    return scorecard.monthly_scorecard(
        load_sales(tables), tables["fact_events"], tables["fact_channel_spend"]
    )


def aov_trend(spark: SparkSession, data_dir: str, window_months: int = 3) -> DataFrame:
    """Report monthly average order value and its moving average (three months by default)."""
    return trends.aov_trend(load_sales(Tables(spark, data_dir)), window_months)


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily revenue anomalies, such as outages or promotions, against each channel's previous four weeks."""
    return trends.daily_revenue_anomalies(load_sales(Tables(spark, data_dir)))


def top_category_by_state(
    spark: SparkSession, data_dir: str, limit: int = 15
) -> DataFrame:
    """Report each state's top category, for the ``limit`` states whose top category has the highest revenue."""
    tables = Tables(spark, data_dir)
    return drilldown.top_category_by_state(
        tables["fact_order_items"], tables["dim_products"], tables["dim_users"], limit
    )


def revenue_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute all subtotals by state, category and month, since a dashboard cannot sum distinct buyer counts."""
    tables = Tables(spark, data_dir)
    return drilldown.revenue_drilldown(
        tables["fact_order_items"],
        tables["dim_products"],
        tables["dim_users"],
        tables["fact_orders"],
        tables["dim_date"],
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's revenue change into new, returning, expansion, contraction and lost revenue."""
    return growth.revenue_bridge(load_sales(Tables(spark, data_dir)))


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index to separate price changes from shifts in product mix."""
    tables = Tables(spark, data_dir)
    return growth.price_index(load_sales(tables), tables["fact_order_items"])


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each year's revenue is among the top customers."""
    return growth.revenue_concentration(load_sales(Tables(spark, data_dir)))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment amounts and delays by payment type for a raw data delivery."""
    tables = Tables(spark, data_dir)
    return payments.payment_mix(
        get_accepted_orders(tables["raw_orders"]), tables["raw_payments"]
    )


def period_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Compare each channel's sales year over year for a period (default: the last complete quarter)."""
    tables = Tables(spark, data_dir)
    period = periods.Period.chosen(tables["dim_date"], first_day, last_day)
    return periods.compare_year_over_year(
        _load_partitioned_orders(tables, out_dir), tables["dim_date"], period
    )


def period_cohort_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Report 180-day revenue for customers acquired in a period (default: the last fully observed quarter)."""
    tables = Tables(spark, data_dir)
    dates = tables["dim_date"]
    users = tables["dim_users"]
    period = periods.Period.chosen(dates, first_day, last_day, days_after=HORIZON_DAYS)
    return periods.cohort_revenue_by_age(
        _load_partitioned_orders(tables, out_dir), dates, users, period
    )


def _load_partitioned_orders(tables: Tables, out_dir: str | None) -> DataFrame:
    """Load orders partitioned by month, falling back to an ``orders_by_month`` copy rebuilt when the orders change."""
    if (partitioned_orders := tables.divided("fact_orders", "order_month")) is not None:
        return partitioned_orders
    orders = tables["fact_orders"]
    fingerprint = tables.fingerprint(["fact_orders"])
    table = Warehouse(tables.spark, out_dir).table("orders_by_month")
    return (
        table
        if table.has(fingerprint)
        else table.replace(with_order_month(orders), fingerprint)
    ).read()

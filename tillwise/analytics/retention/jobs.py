"""Retention jobs over the tables in ``data_dir``. Output tables are written to ``out_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.analytics.retention import (
    activity,
    buyers,
    churn,
    cohorts,
    snapshots,
    value,
)
from tillwise.analytics.sales import load_sales
from tillwise.functions.rules import HORIZON_DAYS
from tillwise.sources.csv_files import to_single_sorted_partition
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse


def customer_retention(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild ``fact_customer_retention``: whether each customer ordered again within 180 days."""
    retention = churn.customer_retention(load_sales(Tables(spark, data_dir)))
    return (
        Warehouse(spark, out_dir)
        .table("fact_customer_retention")
        .replace(retention)
        .read()
    )


def customer_value(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the retention table, then ``fact_customer_value_180d``: each customer's spend in their first 180 days."""
    sales = load_sales(Tables(spark, data_dir))
    warehouse = Warehouse(spark, out_dir)
    retention = (
        warehouse.table("fact_customer_retention")
        .replace(churn.customer_retention(sales))
        .read()
    )
    return (
        warehouse.table("fact_customer_value_180d")
        .replace(value.customer_value(retention, sales))
        .read()
    )


def cohort_churn(
    spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute churn by first-order month (180-day horizon by default), to compare newer and older cohorts."""
    return churn.cohort_churn(
        churn.customer_retention(load_sales(Tables(spark, data_dir)), horizon_days)
    )


def churn_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's churn at several horizons, to show its sensitivity to the 180-day default."""
    return churn.churn_by_horizon(load_sales(Tables(spark, data_dir)))


def order_churn_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the monthly share of orders with no repeat order within 180 days as a single CSV file."""
    summary = churn.order_churn_summary(load_sales(Tables(spark, data_dir)))
    export = Warehouse(spark, out_dir).export("order_churn_summary")
    return (
        export.replace(to_single_sorted_partition(summary, "cohort_month"))
        .read()
        .orderBy("cohort_month")
    )


def order_churn_flags(
    spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return order-level churn flags, for drilling down from the monthly churn export to individual customers."""
    return churn.order_churn_flags(load_sales(Tables(spark, data_dir)), horizon_days)


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohort retention matrix: active customers and revenue per customer, by cohort and month."""
    return cohorts.cohort_retention_matrix(load_sales(Tables(spark, data_dir)))


def repeat_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to second order by channel, accounting for right-censoring of recent customers."""
    return cohorts.repeat_survival_curve(load_sales(Tables(spark, data_dir)))


def repeat_rate_by_first_category(
    spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute the repeat purchase rate by first-order product category."""
    tables = Tables(spark, data_dir)
    return cohorts.repeat_rate_by_first_category(
        load_sales(tables),
        tables["fact_order_items"],
        tables["dim_products"],
        horizon_days,
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer on recency, frequency and monetary value (RFM) for campaign targeting."""
    return value.rfm_scores(load_sales(Tables(spark, data_dir)))


def customer_lifecycle_by_month(
    spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Break down monthly changes in the customer base into new, lapsed and reactivated customers."""
    return activity.customer_lifecycle_by_month(
        load_sales(Tables(spark, data_dir)), horizon_days
    )


def active_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 30-day and 180-day active customer counts."""
    return activity.active_customers_daily(load_sales(Tables(spark, data_dir)))


def customer_month_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild ``customer_month_snapshots``: each customer's orders, revenue and sessions as of each month end."""
    tables = Tables(spark, data_dir)
    monthly_snapshots = snapshots.month_end_snapshots(
        load_sales(tables), tables["fact_events"]
    )
    return (
        Warehouse(spark, out_dir)
        .table("customer_month_snapshots")
        .replace(monthly_snapshots)
        .read()
    )


def exact_buyer_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Refresh the daily buyer bitmaps and roll them up into distinct buyer counts by month, quarter and year."""
    return buyers.buyer_rollup(_buyer_bitmaps(spark, data_dir, out_dir, since))


def buyer_flows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Refresh the daily buyer bitmaps and count new, retained and returning buyers per month."""
    return buyers.buyer_flows(_buyer_bitmaps(spark, data_dir, out_dir, since))


def _buyer_bitmaps(
    spark: SparkSession, data_dir: str, out_dir: str | None, since: str | None
) -> DataFrame:
    tables = Tables(spark, data_dir)
    output = Warehouse(spark, out_dir).table("buyer_bitmaps")
    return buyers.update_bitmaps(
        output,
        load_sales(tables),
        tables.fingerprint(["fact_orders", "dim_date"]),
        since,
    )

"""Approximate aggregation jobs over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.analytics.estimates import distinct, distributions
from tillwise.analytics.sales import load_sales
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse


def approx_funnel_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a compact sketch per day and stage, then roll up the funnel by period using only those sketches."""
    sketches = distinct.build_daily_stage_sketches(
        Tables(spark, data_dir)["fact_events"]
    )
    sketch_table = (
        Warehouse(spark, out_dir).table("daily_stage_sketches").replace(sketches)
    )
    return distinct.estimate_funnel_rollup(sketch_table.read())


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 180-day active customers per channel and day, to within about 1%."""
    return distinct.estimate_active_customers(load_sales(Tables(spark, data_dir)))


def approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap of each channel pair to identify redundant marketing spend."""
    tables = Tables(spark, data_dir)
    return distinct.estimate_channel_overlap(
        tables["fact_events"], tables["dim_marketing_channel"]
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value, which are robust to outliers."""
    return distributions.estimate_order_value_quantiles(
        load_sales(Tables(spark, data_dir))
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with at least 0.5% of their table's rows, e.g. placeholder sessions, shared accounts and best sellers."""
    tables = Tables(spark, data_dir)
    return distributions.find_heavy_hitters(
        {
            "session_id": tables["fact_events"],
            "user_key": tables["fact_orders"],
            "product_key": tables["fact_order_items"],
        }
    )

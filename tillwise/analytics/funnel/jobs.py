"""Funnel jobs over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.analytics.funnel import (
    conversion,
    ordered,
    sessions,
    significance,
    timing,
)
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each stage and the drop-off from the previous stage."""
    return conversion.conversion_funnel(Tables(spark, data_dir)["fact_events"])


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session conversion rates per marketing channel."""
    tables = Tables(spark, data_dir)
    return conversion.channel_funnel(
        tables["fact_events"], tables["dim_marketing_channel"]
    )


def conversion_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test differences in channel conversion rates for statistical significance."""
    tables = Tables(spark, data_dir)
    return significance.conversion_significance(
        tables["fact_events"], tables["dim_marketing_channel"]
    )


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the strict funnel by month and channel, requiring stages to occur in order."""
    return ordered.ordered_funnel(Tables(spark, data_dir)["fact_events"])


def time_to_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean minutes between consecutive stages to identify funnel bottlenecks."""
    return timing.time_to_convert(Tables(spark, data_dir)["fact_events"])


def time_to_purchase_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper percentiles of time to purchase per channel."""
    return timing.time_to_purchase_percentiles(Tables(spark, data_dir)["fact_events"])


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observed stage transitions within sessions, including loops, backward steps and exits."""
    return sessions.stage_transitions(Tables(spark, data_dir)["fact_events"])


def session_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild ``fact_sessions`` so that session-level queries can avoid scanning the event log."""
    summary = sessions.summarize_sessions(Tables(spark, data_dir)["fact_events"])
    return Warehouse(spark, out_dir).table("fact_sessions").replace(summary).read()


def stitch_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild ``stitched_events``, backfilling the customer key on pre-login events for attribution."""
    stitched_events = sessions.stitch_customers(Tables(spark, data_dir)["fact_events"])
    return (
        Warehouse(spark, out_dir)
        .table("stitched_events")
        .replace(stitched_events)
        .read()
    )

"""Marketing spend and return on ad spend (ROAS)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    desc_nulls_last,
    min_by,
    zeroifnull,
)

from tillwise.analytics.sales import (
    deduplicate_orders,
    filter_known_customers,
    with_dates,
)
from tillwise.functions.columns import sort_key
from tillwise.functions.dates import month_start, format_year_month
from tillwise.functions.exact import MONEY_TOTAL, zero_if_null, ratio, total
from tillwise.functions.rules import SESSION_START, is_stage, is_valid_order
from tillwise.operators.joins import union_all

CHANNEL_MONTH = ["channel_id", "year_month"]


def monthly_spend(spend: DataFrame) -> DataFrame:
    """Sum ``spend`` by channel and month, including duplicates, top-ups and credits."""
    return spend.groupBy(*CHANNEL_MONTH).agg(total("spend_amount").alias("spend"))


def channel_spend(spend: DataFrame) -> DataFrame:
    """Return all-time ``total_spend`` per channel."""
    return spend.groupBy("channel_id").agg(total("spend_amount").alias("total_spend"))


def channel_revenue(orders: DataFrame) -> DataFrame:
    """Sum all-time ``revenue`` from valid orders by order channel, including undated orders and duplicates."""
    return (
        orders.filter(is_valid_order())
        .groupBy("channel_id")
        .agg(total("total_payment_value").alias("revenue"))
    )


def roas_by_channel(
    orders: DataFrame, spend: DataFrame, channels: DataFrame
) -> DataFrame:
    """Compute ROAS for each known channel with both revenue and spend, highest first. Zero spend yields null."""
    return (
        channel_revenue(orders)
        .join(channel_spend(spend), "channel_id")
        .join(channels, "channel_id")
        .select("channel_name", "channel_type", "revenue", "total_spend")
        .withColumn("roas", ratio("revenue", "total_spend"))
        .orderBy(desc_nulls_last("roas"), "channel_name", "channel_type", "revenue")
    )


def roas_by_acquisition_channel(
    sales: DataFrame, spend: DataFrame, channels: DataFrame
) -> DataFrame:
    """Compute ROAS for every known channel, attributing each customer's revenue to their first order's channel."""
    acquisition_totals = (
        deduplicate_orders(
            filter_known_customers(sales),
            "user_key",
            "channel_id",
            "order_date",
            "total_payment_value",
        )
        .groupBy("user_key")
        .agg(
            min_by("channel_id", sort_key("order_date", "order_id")).alias(
                "channel_id"
            ),
            total("total_payment_value").alias("revenue"),
        )
        .groupBy("channel_id")
        .agg(count("*").alias("customers"), total("revenue").alias("revenue"))
    )
    return (
        channels.select("channel_id", "channel_name")
        .join(acquisition_totals, "channel_id", "left")
        .join(channel_spend(spend), "channel_id", "left")
        .withColumns(
            {"customers": zeroifnull("customers"), "revenue": zero_if_null("revenue")}
        )
        .withColumn("roas", ratio("revenue", "total_spend"))
    )


def spend_coverage(
    spend: DataFrame,
    events: DataFrame,
    orders: DataFrame,
    dates: DataFrame,
    channels: DataFrame,
) -> DataFrame:
    """Summarize spend records, started sessions and orders of any status for each channel-month that has any.

    ``planned_spend`` is the session count multiplied by the channel's planned cost per session.
    """
    spend_totals = spend.groupBy(*CHANNEL_MONTH).agg(
        count("*").alias("spend_rows"), total("spend_amount").alias("booked_spend")
    )
    session_counts = (
        events.filter(is_stage(SESSION_START))
        .dropna(subset=["session_id", "stage_timestamp"])
        .groupBy("channel_id", month_start("stage_timestamp").alias("month"))
        .agg(count_distinct("session_id").alias("sessions"))
        .withColumn("year_month", format_year_month("month"))
    )
    order_counts = (
        with_dates(orders, dates)
        .groupBy(*CHANNEL_MONTH)
        .agg(count_distinct("order_id").alias("orders"))
    )
    total_sessions = zeroifnull(F.sum("sessions"))
    return (
        union_all([spend_totals, session_counts, order_counts])
        .dropna(subset=CHANNEL_MONTH)
        .join(channels, "channel_id", "left")
        .groupBy(*CHANNEL_MONTH)
        .agg(
            zeroifnull(F.sum("spend_rows")).alias("spend_rows"),
            total("booked_spend").alias("booked_spend"),
            total_sessions.alias("sessions"),
            (total_sessions * F.max("avg_cost_per_session"))
            .cast(MONEY_TOTAL)
            .alias("planned_spend"),
            zeroifnull(F.sum("orders")).alias("orders"),
        )
    )

"""Session counts and conversion rates by funnel stage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc_nulls_first,
    first,
    lag,
    when,
)

from tillwise.functions.exact import percent
from tillwise.functions.rules import (
    ADD_TO_CART,
    CHECKOUT_START,
    PURCHASE,
    SESSION_START,
    is_stage,
)
from tillwise.operators.joins import lookup


def count_sessions_by_stage(events: DataFrame) -> DataFrame:
    """Compute ``sessions_reached`` per (stage_order, stage). Nulls in either key form their own group."""
    return events.groupBy("stage_order", "stage").agg(
        count_distinct("session_id").alias("sessions_reached")
    )


def funnel_sort_order() -> list[Column]:
    return [asc_nulls_last("stage_order"), asc_nulls_last("stage")]


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Count distinct sessions per stage, with conversion rates from the first and previous stages.

    Each distinct (stage_order, stage) is a stage and is counted independently, so a rate can exceed
    100% and a drop-off can be negative. See the ``ordered`` module for the strict funnel.
    """
    # These unpartitioned windows run over one aggregated row per stage, not the raw events.
    sort_order = funnel_sort_order()
    sessions_reached = col("sessions_reached")
    first_stage_sessions = first(sessions_reached).over(Window.orderBy(*sort_order))
    prev_stage_sessions = lag(sessions_reached).over(Window.orderBy(*sort_order))
    metrics = {
        "pct_of_total": percent(sessions_reached, first_stage_sessions),
        "pct_of_prev_stage": percent(sessions_reached, prev_stage_sessions),
        "drop_off_count": prev_stage_sessions - sessions_reached,
    }
    return count_sessions_by_stage(events).withColumns(metrics).orderBy(*sort_order)


def channel_funnel(events: DataFrame, channels: DataFrame) -> DataFrame:
    """Compute sessions, purchases and three conversion rates per known channel, highest conversion first.

    A stage that a channel never reaches is null, not 0. The denominator of ``view_to_cart_pct`` is
    started sessions, not product views.
    """
    channel_events = lookup(
        events, channels.select("channel_id", "channel_name"), "channel_id", "inner"
    )
    # Other events only indicate that a channel has traffic, so null out their session IDs to reduce the shuffle.
    session_id = when(
        is_stage(SESSION_START, ADD_TO_CART, CHECKOUT_START, PURCHASE),
        col("session_id"),
    )
    stage_counts = channel_events.groupBy("channel_name", "stage", "stage_order").agg(
        count_distinct(session_id).alias("reached")
    )

    def get_session_count(stage: str) -> Column:
        # If a stage is logged under several stage_order values, use the one with the most sessions.
        return F.max(when(is_stage(stage), col("reached")))

    starts = get_session_count(SESSION_START)
    purchases = get_session_count(PURCHASE)
    return (
        stage_counts.groupBy("channel_name")
        .agg(
            starts.alias("sessions"),
            purchases.alias("purchases"),
            percent(purchases, starts).alias("overall_conversion_pct"),
            percent(get_session_count(ADD_TO_CART), starts).alias("view_to_cart_pct"),
            percent(purchases, get_session_count(CHECKOUT_START)).alias(
                "checkout_to_purchase_pct"
            ),
        )
        .orderBy(desc_nulls_first("overall_conversion_pct"), "channel_name")
    )

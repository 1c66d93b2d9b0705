"""Attribution of orders to the session starts (touchpoints) that preceded them.

Orders have no time of day, so a touchpoint counts toward an order if it falls on the order date or within
the look-back window. Touchpoints are matched to orders with window functions because a join
would be many-to-many and cause a row explosion for shared accounts.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    explode_outer,
    lit,
    struct,
    unix_date,
    when,
)

from tillwise.analytics.sales import deduplicate_orders, filter_known_customers
from tillwise.functions.dates import as_date
from tillwise.functions.exact import mean, quotient, sum_or_zero
from tillwise.functions.rules import (
    LOOK_BACK_DAYS,
    SESSION_START,
    follows_within,
    is_stage,
)
from tillwise.operators.joins import union_all
from tillwise.operators.sequences import deduplicate_with_next, running_max


def filter_touchpoints(events: DataFrame) -> DataFrame:
    """Return session starts with a non-null customer, timestamp and channel. Duplicates are retained."""
    return (
        events.filter(is_stage(SESSION_START))
        .select("user_key", "stage_timestamp", "channel_id")
        .dropna()
    )


def last_touch_attribution(
    sales: DataFrame, events: DataFrame, look_back_days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Return each order with its last touch's time and channel, or nulls. Ties go to the lowest channel ID."""
    # Bitwise NOT reverses the channel ID ordering without overflow, so the max struct breaks ties by lowest ID.
    touch = struct(
        col("stage_timestamp").alias("at"),
        bitwise_not("channel_id").alias("complement"),
    )
    touches = filter_touchpoints(events).select(
        "user_key", as_date("stage_timestamp").alias("order_date"), touch.alias("touch")
    )
    orders = sales.select(
        "user_key", "order_date", "order_id", "channel_id", "total_payment_value"
    )
    # Touchpoints have a null order ID, so they sort before orders on the same date.
    timeline = deduplicate_with_next(
        union_all([orders, touches]),
        ["user_key"],
        ["order_date", "order_id", "touch"],
        last=running_max("touch"),
    )
    in_look_back = follows_within(as_date("last.at"), "order_date", look_back_days)
    return timeline.filter(col("touch").isNull()).select(
        "order_id",
        "order_date",
        col("channel_id").alias("order_channel_id"),
        "total_payment_value",
        when(in_look_back, col("last.at")).alias("touch_at"),
        when(in_look_back, bitwise_not("last.complement")).alias("touch_channel_id"),
    )


def multi_touch_attribution(
    sales: DataFrame,
    events: DataFrame,
    half_life_days: float = math.inf,
    look_back_days: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Attribute orders and revenue by month and channel, splitting each order across its touchpoints.

    A touchpoint's weight halves for every ``half_life_days`` before the order; by default weights are equal.
    Orders without touchpoints are attributed to the null channel, so monthly totals reconcile with sales.
    """
    daily_touches = (
        filter_touchpoints(events)
        .groupBy("user_key", as_date("stage_timestamp").alias("day"), "channel_id")
        .agg(count_distinct("stage_timestamp").alias("touches"))
    )
    daily_orders = (
        deduplicate_orders(
            sales, "user_key", "order_date", "year_month", "total_payment_value"
        )
        .groupBy("user_key", col("order_date").alias("day"), "year_month")
        .agg(
            count("*").alias("orders"),
            sum_or_zero("total_payment_value").alias("revenue"),
        )
    )
    # The collected array is bounded: at most one entry per channel and day in the look-back window.
    look_back_window = (
        Window.partitionBy("user_key")
        .orderBy(unix_date("day"))
        .rangeBetween(-look_back_days, 0)
    )
    touches = collect_list(
        when(col("touches").isNotNull(), struct("channel_id", "day", "touches"))
    )

    def decay_weight(touch: Column) -> Column:
        return touch["touches"] * F.pow(
            0.5, datediff("day", touch["day"]) / half_life_days
        )

    share = coalesce(quotient(decay_weight(col("claim")), "all_weights"), lit(1.0))
    return (
        union_all([daily_orders, daily_touches])
        .withColumn("claims", touches.over(look_back_window))
        .filter(col("orders").isNotNull())
        .withColumn(
            "all_weights",
            aggregate("claims", lit(0.0), lambda acc, touch: acc + decay_weight(touch)),
        )
        .withColumn("claim", explode_outer("claims"))
        .groupBy("year_month", col("claim.channel_id").alias("channel_id"))
        .agg(
            F.sum(col("orders") * share).alias("credited_orders"),
            F.sum(col("revenue") * share).alias("credited_revenue"),
        )
    )


def channel_switching(sales: DataFrame) -> DataFrame:
    """Count channel transitions between known customers' consecutive orders, with the mean days between them.

    Duplicates count once, and null is treated as its own channel. Shares sum to 1 for each ``from_channel_id``.
    """
    orders = filter_known_customers(sales).select(
        "user_key", "order_date", "order_id", "channel_id"
    )
    from_channel_total = F.sum("repeat_orders").over(
        Window.partitionBy("from_channel_id")
    )
    return (
        deduplicate_with_next(orders, ["user_key"], ["order_date", "order_id"])
        .filter(col("next").isNotNull())
        .groupBy(
            col("channel_id").alias("from_channel_id"),
            col("next.channel_id").alias("to_channel_id"),
        )
        .agg(
            count("*").alias("repeat_orders"),
            mean(datediff("next.order_date", "order_date")).alias("mean_days_between"),
        )
        .withColumn("share", quotient("repeat_orders", from_channel_total))
    )

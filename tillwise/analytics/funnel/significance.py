"""Statistical significance of conversion rate differences between channels."""

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    sqrt,
    when,
)

from tillwise.functions.columns import nulls_last, sort_key
from tillwise.functions.exact import quotient
from tillwise.functions.rules import PURCHASE, SESSION_START, is_stage


def conversion_significance(
    events: DataFrame, channels: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Compute each known channel's conversion rate, Wilson interval and z-score against all other channels.

    Each session is assigned to the channel of its earliest start, which keeps the samples disjoint, and
    converts if it has a purchase event. An absolute z-score above about 2 is statistically significant.
    """
    start_sort_key = when(
        is_stage(SESSION_START),
        sort_key(*nulls_last("stage_timestamp"), *nulls_last("channel_id")),
    )
    channel_counts = (
        events.filter(is_stage(SESSION_START, PURCHASE))
        .dropna(subset=["session_id"])
        .groupBy("session_id")
        .agg(
            min_by("channel_id", start_sort_key).alias("channel_id"),
            bool_or(is_stage(PURCHASE)).alias("bought"),
        )
        .groupBy("channel_id")
        .agg(count("*").alias("sessions"), count_if("bought").alias("purchases"))
        .join(channels, "channel_id", "left_semi")
    )

    z = NormalDist().inv_cdf((1 + confidence) / 2)
    n = col("sessions")
    rate = quotient("purchases", "sessions")
    center = (col("purchases") + z**2 / 2) / (n + z**2)
    margin = z * sqrt(n * rate * (1 - rate) + z**2 / 4) / (n + z**2)

    # An unpartitioned window is safe here because there is only one row per known channel.
    total_sessions, total_purchases = (
        F.sum(name).over(Window.partitionBy()) for name in ("sessions", "purchases")
    )
    pooled_rate = quotient(total_purchases, total_sessions)
    other_sessions = total_sessions - n
    variance = (
        pooled_rate * (1 - pooled_rate) * quotient(total_sessions, other_sessions) / n
    )
    rate_difference = rate - quotient(
        total_purchases - col("purchases"), other_sessions
    )
    return channel_counts.select(
        "*",
        rate.alias("conversion_rate"),
        greatest(center - margin, lit(0.0)).alias("rate_low"),
        least(center + margin, lit(1.0)).alias("rate_high"),
        quotient(rate_difference, sqrt(variance)).alias("z_score"),
    )

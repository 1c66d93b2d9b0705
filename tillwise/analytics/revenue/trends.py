"""Revenue by month and by day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    explode,
    least,
    lit,
    sequence,
    sqrt,
    unix_date,
)

from tillwise.analytics.sales import deduplicate_orders
from tillwise.functions.exact import mean, zero_if_null, quotient, ratio, total
from tillwise.sources.scratch import materialize

_CENTS = 100
_WIDE_INTEGER = "decimal(38,0)"


def aov_trend(sales: DataFrame, window_months: int = 3) -> DataFrame:
    """Compute monthly orders, revenue, average order value (AOV) and a moving average of AOV.

    Duplicates are included. Orders with a null amount are counted but excluded from AOV. The moving
    average is the unweighted mean of the rounded monthly values, over months that have orders.
    """
    # The unpartitioned window runs after aggregation, on just one row per month.
    rolling_window = Window.orderBy("year_month").rowsBetween(1 - window_months, 0)
    return (
        sales.groupBy("year_month")
        .agg(
            count("order_id").alias("orders"),
            total("total_payment_value").alias("revenue"),
            mean("total_payment_value").alias("aov"),
        )
        .withColumn(
            "aov_3mo_moving_avg",
            ratio(F.sum("aov").over(rolling_window), count("aov").over(rolling_window)),
        )
        .orderBy("year_month")
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate deduplicated sales into ``orders`` and ``revenue`` per month and channel."""
    return (
        deduplicate_orders(sales, "year_month", "channel_id", "total_payment_value")
        .groupBy("year_month", "channel_id")
        .agg(count("*").alias("orders"), total("total_payment_value").alias("revenue"))
    )


def daily_revenue(sales: DataFrame, at_least_days: int = 1) -> DataFrame:
    """Compute ``revenue`` per channel for every ``order_date`` from the first to the last sale across all channels.

    Orders are deduplicated, and days without orders are zero-filled. A series shorter than ``at_least_days``
    is padded at the start.
    """
    daily_totals = materialize(
        deduplicate_orders(sales, "channel_id", "order_date", "total_payment_value")
        .groupBy("channel_id", unix_date("order_date").alias("day"))
        .agg(total("total_payment_value").alias("revenue"))
    )
    first_day, last_day = F.min("day"), F.max("day")
    day_range = daily_totals.agg(
        sequence(least(first_day, last_day - (at_least_days - 1)), last_day)
    ).scalar()
    date_spine = (
        daily_totals.select("channel_id")
        .distinct()
        .select("channel_id", day_range.alias("days"))
    )
    return (
        date_spine.select("channel_id", explode("days").alias("day"))
        .unionByName(daily_totals, allowMissingColumns=True)
        .groupBy("channel_id", date_from_unix_date("day").alias("order_date"))
        .agg(zero_if_null(F.max("revenue")).alias("revenue"))
    )


def daily_revenue_anomalies(
    sales: DataFrame, baseline_days: int = 28, z_threshold: int = 3
) -> DataFrame:
    """Flag days when a channel's revenue is more than ``z_threshold`` standard deviations from its baseline mean.

    The baseline is the preceding ``baseline_days`` days. The comparison uses squared values in integer cents,
    so rounding can neither cause a false positive after a flat baseline nor hide an anomaly.
    """
    n = baseline_days
    baseline_window = (
        Window.partitionBy("channel_id").orderBy("order_date").rowsBetween(-n, -1)
    )
    cents = (col("revenue") * _CENTS).cast(_WIDE_INTEGER)
    daily_stats = daily_revenue(sales).select(
        "*",
        count("*").over(baseline_window).alias("days"),
        F.sum(cents).over(baseline_window).alias("sum"),
        F.sum(cents * cents).over(baseline_window).alias("sum_of_squares"),
    )
    # The sample variance is scaled by n * (n - 1), and the deviation from the mean by n.
    scaled_variance = col("sum_of_squares") * n - col("sum") * col("sum")
    scaled_deviation = cents * n - col("sum")
    return daily_stats.filter(col("days") == n).select(
        "channel_id",
        "order_date",
        "revenue",
        quotient("sum", lit(n * _CENTS)).alias("baseline_mean"),
        (sqrt(quotient(scaled_variance, lit(n * (n - 1)))) / _CENTS).alias(
            "baseline_stddev"
        ),
        (
            scaled_deviation * scaled_deviation * (n - 1)
            > scaled_variance * (n * z_threshold**2)
        ).alias("is_anomaly"),
    )

"""Month-end snapshots of customer metrics for point-in-time reporting.

Each order or session adds a positive delta in the month it enters the lookback window and a negative delta in the
month it expires. Deltas are aggregated per customer and month, and a running sum gives the metrics. This avoids
exploding orders or events across months, and limits even a shared account's window partition to one row per month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    date_add,
    datediff,
    explode,
    last_day,
    lead,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tillwise.analytics.sales import (
    deduplicate_orders,
    filter_known_customers,
    latest_sale_date,
)
from tillwise.functions.dates import as_date, calendar_months_between
from tillwise.functions.exact import zero_if_null, total
from tillwise.functions.rules import HORIZON_DAYS
from tillwise.operators.joins import union_all
from tillwise.operators.sizing import repartition_by_input_size


def month_end_snapshots(
    sales: DataFrame, events: DataFrame, window_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return one row per known customer and ``snapshot_date``, from their first sale month through the latest month.

    Each snapshot includes only activity on or before its date, and orders are deduplicated. The ``last_180d`` columns
    cover the snapshot date and the preceding ``window_days`` days.
    """
    sales = filter_known_customers(sales)
    month = col("snapshot_date")
    deltas = union_all(
        [
            _compute_order_deltas(sales, window_days),
            _compute_session_deltas(events, window_days),
        ]
    )
    monthly_deltas = (
        repartition_by_input_size(deltas, "user_key")
        .groupBy("user_key", "snapshot_date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("placed", "paid", "orders", "revenue", "sessions")
            ),
            F.max("order_date").alias("order_date"),
        )
    )
    customer_window = Window.partitionBy("user_key").orderBy("snapshot_date")

    def running_total(name: str) -> Column:
        return zeroifnull(F.sum(name).over(customer_window))

    metrics = monthly_deltas.select(
        "user_key",
        "snapshot_date",
        running_total("placed").alias("orders_to_date"),
        zero_if_null(running_total("paid")).alias("revenue_to_date"),
        running_total("orders").alias("orders_last_180d"),
        zero_if_null(running_total("revenue")).alias("revenue_last_180d"),
        F.max("order_date").over(customer_window).alias("last_order_date"),
        running_total("sessions").alias("sessions_last_180d"),
        calendar_months_between(month, lead(month).over(customer_window)).alias(
            "months"
        ),
    )
    intervals = metrics.withColumn(
        "months",
        least("months", calendar_months_between(month, latest_sale_date(sales)) + 1),
    )
    return (
        intervals.filter((col("orders_to_date") > 0) & (col("months") > 0))
        .withColumn("months", explode(sequence(lit(0), col("months") - 1)))
        .withColumn("snapshot_date", last_day(add_months(month, "months")))
        .withColumn("last_order_date", datediff(month, "last_order_date"))
        .withColumnRenamed("last_order_date", "recency_days")
        .drop("months")
    )


def _compute_order_deltas(sales: DataFrame, window_days: int) -> DataFrame:
    daily_totals = (
        deduplicate_orders(sales, "user_key", "order_date", "total_payment_value")
        .groupBy("user_key", "order_date")
        .agg(count("*").alias("placed"), total("total_payment_value").alias("paid"))
    )
    deltas = _expand_to_signed_deltas(
        daily_totals,
        last_day("order_date"),
        _expiry_month_end("order_date", window_days),
    )
    sign = col("sign")
    cumulative_columns = (
        when(sign > 0, col(name)).alias(name)
        for name in ("placed", "paid", "order_date")
    )
    rolling_columns = (sign * col("placed")).alias("orders"), (
        sign * col("paid")
    ).alias("revenue")
    return deltas.select(
        "user_key", "snapshot_date", *cumulative_columns, *rolling_columns
    )


def _compute_session_deltas(events: DataFrame, window_days: int) -> DataFrame:
    """Return signed session count deltas by customer and month end.

    A session active in several months counts once, because each of its intervals ends by the time the next starts.
    Sessions with the same interval are pre-aggregated, so a customer's row count is bounded by the date range.
    """
    event_date = as_date("stage_timestamp")
    session_months = (
        events.dropna(subset=["user_key", "session_id", "stage_timestamp"])
        .groupBy("user_key", "session_id", last_day(event_date).alias("month"))
        .agg(F.max(event_date).alias("last_seen"))
    )
    next_month = lead("month").over(
        Window.partitionBy("user_key", "session_id").orderBy("month")
    )
    session_months = session_months.withColumn(
        "until", least(next_month, _expiry_month_end("last_seen", window_days))
    )
    interval_counts = session_months.groupBy("user_key", "month", "until").agg(
        count("*").alias("sessions")
    )
    deltas = _expand_to_signed_deltas(interval_counts, col("month"), col("until"))
    return deltas.select(
        "user_key", "snapshot_date", (col("sign") * col("sessions")).alias("sessions")
    )


def _expiry_month_end(date_column: str, window_days: int) -> Column:
    """Return the first month end at which ``date_column`` has expired from the lookback window."""
    return last_day(date_add(date_column, window_days + 1))


def _expand_to_signed_deltas(
    df: DataFrame, start_date: Column, expiry_date: Column
) -> DataFrame:
    signed = df.withColumn("sign", explode(lit([1, -1])))
    return signed.withColumn(
        "snapshot_date", when(col("sign") > 0, start_date).otherwise(expiry_date)
    )

"""Payment types and payment delays for the orders in a raw data delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tillwise.functions.dates import MINUTES_PER_DAY, micros_between, minute_interval
from tillwise.functions.exact import percent, quotient, total
from tillwise.operators.joins import lookup
from tillwise.operators.skew import HotKeys
from tillwise.sources.records import validate_records

_MICROS_PER_HOUR = 3600e6


def payment_mix(accepted_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Summarize valid, deduplicated payments for ``accepted_orders`` and their delays by payment type.

    Delay metrics cover only payments made at or after the purchase. ``untimely`` counts the rest,
    including those with a null timestamp.
    """
    payments = validate_records(raw_payments, "raw_payments").good.distinct()
    orders = accepted_orders.select("order_id", "purchased_at")
    paid_at = col("paid_at")
    purchased_at = col("purchased_at")
    delay_micros = when(
        paid_at >= purchased_at, micros_between(purchased_at, paid_at)
    ).cast("decimal(20,0)")
    is_within_one_day = paid_at.between(
        purchased_at, purchased_at + minute_interval(MINUTES_PER_DAY)
    )
    return (
        lookup(payments, orders, "order_id", "inner", HotKeys(raw_payments, "order_id"))
        .groupBy("payment_type")
        .agg(
            count("*").alias("payments"),
            total("payment_value").alias("amount"),
            count_if(delay_micros.isNull()).alias("untimely"),
            percent(count_if(is_within_one_day), count(delay_micros)).alias(
                "within_a_day_pct"
            ),
            (
                quotient(F.sum(delay_micros), count(delay_micros)) / _MICROS_PER_HOUR
            ).alias("mean_delay_hours"),
        )
    )

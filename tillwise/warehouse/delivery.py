"""Transform a raw delivery into star schema rows.

A delivery contains order revisions, payments and order lines, which may be duplicated or out of order.
The accepted row for each order is its highest revision with a well-formed purchase timestamp.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, max_by, when

from tillwise.functions.columns import sort_key
from tillwise.functions.dates import date_key, as_date, format_year_month
from tillwise.functions.exact import MONEY
from tillwise.operators.joins import lookup, shuffle_unless_tiny
from tillwise.operators.ranking import first_per_group
from tillwise.operators.series import build_date_spine
from tillwise.operators.skew import HotKeys
from tillwise.sources.records import (
    ValidationResult,
    validate_records,
    split_by_reason,
    get_parse_error_reason,
    parse_text_column,
)

NO_ORDER = "no_accepted_order"


def get_accepted_orders(raw_orders: DataFrame) -> DataFrame:
    """Return each order's accepted row, of any status, with ``purchased_at`` as a timestamp and ``note`` dropped."""
    return get_latest_revisions(
        validate_records(raw_orders, "raw_orders").good.drop("note")
    )


def get_latest_revisions(orders: DataFrame) -> DataFrame:
    return first_per_group(orders, ["order_id"], [desc("revision")])


def validate_child_records(
    records: DataFrame,
    table: str,
    accepted_orders: DataFrame,
    hot: HotKeys | None = None,
) -> ValidationResult:
    """Deduplicate, validate and parse payments or order lines, adding the parent order's ``user_key``.

    Records with a malformed amount or no accepted order are rejected. If ``records`` is expensive to compute,
    pass the hot order keys of a base table as ``hot``.
    """
    orders = accepted_orders.select(
        "order_id", "user_key", lit(True).alias("has_order")
    )
    joined = lookup(
        records.distinct(),
        orders,
        "order_id",
        "left",
        hot or HotKeys(records, "order_id"),
        growing=True,
    )
    reason = coalesce(
        get_parse_error_reason(table), when(col("has_order").isNull(), NO_ORDER)
    )
    valid, rejected = split_by_reason(joined, reason)
    return ValidationResult(
        parse_text_column(valid, table).drop("has_order"),
        rejected.select(*records.columns, "reason"),
    )


def with_payments(accepted_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Add ``total_payment_value``, the sum of each order's distinct valid payments, or null if there are none."""
    payment_totals = (
        validate_records(raw_payments, "raw_payments")
        .good.select("order_id", "payment_seq", "payment_value")
        .distinct()
        .groupBy("order_id")
        .agg(F.sum("payment_value").cast(MONEY).alias("total_payment_value"))
    )
    return accepted_orders.join(shuffle_unless_tiny(payment_totals), "order_id", "left")


def build_order_facts(accepted_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Build ``fact_orders`` rows."""
    return with_payments(accepted_orders, raw_payments).select(
        "order_id",
        "user_key",
        "channel_id",
        date_key("purchased_at").alias("date_key"),
        "order_status",
        "total_payment_value",
    )


def build_line_facts(
    accepted_orders: DataFrame, raw_items: DataFrame, hot: HotKeys | None = None
) -> ValidationResult:
    """Build ``fact_order_items`` rows. Every distinct line is returned as either valid or rejected."""
    valid, rejected = validate_child_records(
        raw_items, "raw_order_items", accepted_orders, hot
    )
    return ValidationResult(
        valid.select("order_id", "line_no", "user_key", "product_key", "price"),
        rejected,
    )


def build_user_rows(accepted_orders: DataFrame) -> DataFrame:
    """Build ``dim_users`` rows with each customer's first order timestamp and latest non-null state."""
    recency_key = when(
        col("customer_state").isNotNull(), sort_key("purchased_at", "order_id")
    )
    return (
        accepted_orders.dropna(subset=["user_key"])
        .groupBy("user_key")
        .agg(
            F.min("purchased_at").alias("first_order_date"),
            max_by("customer_state", recency_key).alias("customer_state"),
        )
    )


def build_missing_date_rows(accepted_orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Build ``dim_date`` rows for days from the first to the last purchase that are missing from ``dates``."""
    return (
        build_date_spine(
            accepted_orders.select(as_date("purchased_at").alias("full_date")),
            "full_date",
        )
        .select(
            date_key("full_date").alias("date_key"),
            "full_date",
            format_year_month("full_date").alias("year_month"),
        )
        .join(dates, "date_key", "left_anti")
    )

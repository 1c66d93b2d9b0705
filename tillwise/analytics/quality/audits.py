"""Consistency audits for order, customer and session records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from tillwise.analytics.sales import (
    select_order_calendar,
    deduplicate_orders,
    with_dates,
)
from tillwise.functions.columns import any_of
from tillwise.functions.dates import as_date
from tillwise.functions.exact import MONEY_TOTAL, total
from tillwise.functions.rules import (
    PURCHASE,
    STAGES,
    is_converted,
    is_stage,
    is_valid_order,
)
from tillwise.operators.joins import lookup, union_all
from tillwise.sources.scratch import materialize


def reconcile_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders whose payment does not match their line total, with the first failed check as ``finding``."""
    payments = deduplicate_orders(orders, "total_payment_value").withColumn(
        "has_order", lit(True)
    )
    line_totals = (
        items.select("order_id", "line_no", "price")
        .distinct()
        .groupBy("order_id")
        .agg(
            count("*").alias("lines"),
            count("price").alias("priced"),
            total("price").alias("line_total"),
        )
    )
    payment = col("total_payment_value")
    difference = (payment - col("line_total")).cast(MONEY_TOTAL)
    finding = (
        when(col("has_order").isNull(), "no_order")
        .when(col("lines").isNull(), "no_lines")
        .when(payment.isNull() | (col("priced") < col("lines")), "missing_amount")
        .when(difference != 0, "mismatch")
    )
    return (
        payments.join(line_totals, "order_id", "full")
        .select(
            "order_id",
            payment,
            zeroifnull("lines").alias("line_count"),
            "line_total",
            difference.alias("difference"),
            finding.alias("finding"),
        )
        .filter(col("finding").isNotNull())
    )


def audit_first_order_dates(
    users: DataFrame, orders: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return customers whose recorded first order date, earliest order date and earliest valid order date disagree.

    Acquisition reports use the recorded date, while retention reports use the earliest valid order date.
    """
    recorded_dates = users.select(
        "user_key",
        lit(True).alias("in_dimension"),
        as_date("first_order_date").alias("recorded_date"),
    )
    observed_dates = (
        with_dates(orders.dropna(subset=["user_key"]), dates)
        .groupBy("user_key")
        .agg(
            F.min("order_date").alias("first_any_date"),
            F.min(when(is_valid_order(), col("order_date"))).alias("first_valid_date"),
        )
    )
    first_any = col("first_any_date")
    dates_match = first_any.eqNullSafe(col("recorded_date")) & first_any.eqNullSafe(
        col("first_valid_date")
    )
    return (
        recorded_dates.join(observed_dates, "user_key", "full")
        .filter(~dates_match)
        .fillna(False, ["in_dimension"])
    )


def audit_sessions(events: DataFrame) -> DataFrame:
    """Return sessions with an incorrect conversion prefix, a skipped stage, out-of-order stages or mixed channels."""
    sessions = (
        events.dropna(subset=["session_id"])
        .groupBy("session_id")
        .agg(
            *(
                bool_or(col("stage").eqNullSafe(stage)).alias(f"has_{stage}")
                for stage in STAGES
            ),
            *(
                F.min(when(is_stage(stage), col("stage_timestamp"))).alias(
                    f"{stage}_at"
                )
                for stage in STAGES
            ),
            (F.min("channel_id") < F.max("channel_id")).alias("channels_differ"),
        )
    )
    has_stage = [col(f"has_{stage}") for stage in STAGES]
    timestamps = [col(f"{stage}_at") for stage in STAGES]
    later_steps = range(1, len(STAGES))
    flags = {
        "prefix_without_purchase": is_converted() & ~has_stage[-1],
        "purchase_without_prefix": has_stage[-1] & ~is_converted(),
        "skipped_stage": any_of(
            has_stage[step] & ~has_stage[step - 1] for step in later_steps
        ),
        "time_reversed": any_of(
            timestamps[step] < earlier
            for step in later_steps
            for earlier in timestamps[:step]
        ),
        "mixed_channels": col("channels_differ"),
    }
    return (
        sessions.select(
            "session_id", *(flag.alias(name) for name, flag in flags.items())
        )
        .fillna(False, list(flags))
        .filter(any_of(col(name) for name in flags))
    )


def match_orders_to_sessions(
    orders: DataFrame, dates: DataFrame, events: DataFrame
) -> DataFrame:
    """Return a match ``status`` for each distinct order, valid or not, and each distinct unmatched purchase event.

    Orders and purchases are candidates if they share a non-null customer, channel and date. One-to-one candidates
    are 'matched'; multiple candidates are 'ambiguous'. Both sides are counted per key to avoid a many-to-many join,
    so cost stays linear even for a guest account with thousands of orders a day.
    """
    join_keys = ["user_key", "channel_id", "sale_date"]
    dated_orders = lookup(
        orders, select_order_calendar(dates), "date_key"
    ).withColumnRenamed("order_date", "sale_date")
    purchases = events.filter(is_stage(PURCHASE)).withColumn(
        "sale_date", as_date("stage_timestamp")
    )
    purchases = (
        purchases.select("session_id", *join_keys)
        .dropna(subset=["session_id"])
        .distinct()
    )
    orders_and_purchases = materialize(
        union_all([deduplicate_orders(dated_orders, *join_keys), purchases])
    )
    candidate_counts = (
        orders_and_purchases.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(
            count("order_id").alias("orders"),
            count("session_id").alias("purchases"),
            F.max("session_id").alias("partner"),
        )
        .filter(least("orders", "purchases") > 0)
    )
    is_order = col("order_id").isNotNull()
    is_matched = greatest("orders", "purchases").eqNullSafe(1)
    unmatched = (
        when(col("partner").isNotNull(), "ambiguous")
        .when(is_order, "no_session")
        .otherwise("no_order")
    )
    return (
        lookup(orders_and_purchases, candidate_counts, join_keys)
        .filter(is_order | ~is_matched)
        .select(
            "order_id",
            when(is_matched, col("partner"))
            .otherwise(col("session_id"))
            .alias("session_id"),
            *join_keys,
            when(is_matched, "matched").otherwise(unmatched).alias("status"),
        )
    )

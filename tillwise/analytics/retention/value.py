"""Customer value metrics and RFM scoring."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    datediff,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillwise.analytics.sales import (
    aggregate_customer_rfm,
    deduplicate_orders,
    filter_known_customers,
    get_valid_sales,
)
from tillwise.functions.dates import month_start
from tillwise.functions.exact import MONEY_TOTAL, zero_if_null, total
from tillwise.functions.rules import HORIZON_DAYS
from tillwise.operators.joins import lookup, prefilter, shuffle_unless_tiny
from tillwise.operators.sequences import group_sum, with_window_columns, running_sum
from tillwise.sources.scratch import materialize

_TOP_SCORE = 5
_lookup_customers = partial(lookup, growing=True)


def customer_value(
    retention: DataFrame,
    sales: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    join: Callable[..., DataFrame] = _lookup_customers,
) -> DataFrame:
    """Compute orders and revenue per customer in ``retention``, from day 0 through ``horizon_days`` inclusive.

    Duplicate orders count once in ``orders_180d`` but are all summed in ``revenue_180d``. The row
    representing orders without a customer matches no sales and gets zeros.

    Sales are joined to customers first, so rows beyond the horizon are filtered out before aggregation.
    Unless a customer key is skewed, that ``join`` is the only shuffle of the sales rows.
    ``retention`` is read twice, so it should be materialized.
    """
    orders = filter_known_customers(sales).select(
        "user_key", "order_id", "order_date", "total_payment_value"
    )
    horizon_totals = (
        join(
            orders,
            retention.select("user_key", "first_order_date"),
            "user_key",
            "inner",
        )
        .filter(datediff("order_date", "first_order_date").between(0, horizon_days))
        .groupBy("user_key")
        .agg(
            count_distinct("order_id").alias("orders"),
            total("total_payment_value").alias("revenue"),
        )
    )
    return retention.join(
        shuffle_unless_tiny(horizon_totals), "user_key", "left"
    ).select(
        "user_key",
        "channel_id",
        "first_order_date",
        month_start("first_order_date").alias("cohort_month"),
        "second_order_date",
        "is_repeat_180d",
        "is_churned_180d",
        datediff("second_order_date", "first_order_date").alias("days_to_second_order"),
        zeroifnull("orders").alias("orders_180d"),
        zeroifnull("revenue").cast(MONEY_TOTAL).alias("revenue_180d"),
    )


def cohort_value(customer_values: DataFrame) -> DataFrame:
    """Aggregate :func:`customer_value` output into customers, repeat customers and revenue per cohort month."""
    return customer_values.groupBy("cohort_month").agg(
        count("*").alias("eligible_customers"),
        F.sum("is_repeat_180d").alias("repeat_customers"),
        total("revenue_180d").alias("revenue_180d"),
    )


def with_sales_history(
    customers: DataFrame, orders: DataFrame, dates: DataFrame
) -> DataFrame:
    """Add ``earlier_orders``, ``earlier_revenue`` and ``last_order_date`` to a materialized subset of customers.

    Customers without sales are kept, with zero orders and revenue. Orders are prefiltered to these
    customers before the shuffle.
    """
    sales = get_valid_sales(prefilter(orders, customers, ["user_key"]), dates)
    history = (
        deduplicate_orders(sales, "user_key", "order_date", "total_payment_value")
        .groupBy("user_key")
        .agg(
            count("*").alias("earlier_orders"),
            total("total_payment_value").alias("earlier_revenue"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    zero_filled = {
        "earlier_orders": zeroifnull("earlier_orders"),
        "earlier_revenue": zero_if_null("earlier_revenue"),
    }
    return customers.join(history, "user_key", "left").withColumns(zero_filled)


def rfm_scores(sales: DataFrame) -> DataFrame:
    """Score each known customer from 1 to 5 on recency, frequency and monetary value.

    A score is 1 plus the number of full quintiles of customers ranked strictly lower, so ties get the
    same score. Thresholds are computed exactly, without sorting or joining the customer rows.
    """
    customers = materialize(aggregate_customer_rfm(sales))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    metrics = {score: metric.cast(MONEY_TOTAL) for score, metric in metrics.items()}
    thresholds = _compute_score_thresholds(customers, metrics)
    return customers.withColumns(
        {
            score: sum(
                (
                    (metric >= threshold).cast("int")
                    for threshold in thresholds.get(score, [])
                ),
                lit(1),
            )
            for score, metric in metrics.items()
        }
    )


def _compute_score_thresholds(
    customers: DataFrame, metrics: dict[str, Column]
) -> dict[str, list]:
    """Return each metric's minimum values for scores of 2 and up, omitting scores that no customer reaches."""
    entries = [
        struct(lit(score).alias("score"), metric.alias("merit"))
        for score, metric in metrics.items()
    ]
    histogram = materialize(
        customers.select(inline(array(*entries))).groupBy("score", "merit").count()
    )
    ranked = with_window_columns(
        histogram,
        ["score"],
        ["merit"],
        rank=running_sum("count"),
        of=group_sum("count"),
    )
    count_below = col("rank") - col("count")
    threshold_exprs = [
        F.min(when(count_below * _TOP_SCORE >= col("of") * quintile, col("merit")))
        for quintile in range(1, _TOP_SCORE)
    ]
    thresholds = ranked.groupBy("score").agg(
        array_compact(array(*threshold_exprs)).alias("steps")
    )
    return {row.score: row.steps for row in thresholds.collect()}

"""Customer-level and order-level churn.

These reports use ``sales`` as stored: duplicate rows count as separate orders, and all orders with a null customer
key are treated as one customer. Column names keep the ``180d`` label regardless of the requested horizon.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    when,
    zeroifnull,
)

from tillwise.analytics.sales import get_first_orders, is_fully_observed
from tillwise.functions.dates import month_start
from tillwise.functions.exact import MONEY_TOTAL, percent
from tillwise.functions.rules import HORIZON_DAYS, follows_within
from tillwise.operators.sequences import lead, with_window_columns, running_sum
from tillwise.operators.skew import DuplicateCompactor

HORIZONS = (30, 60, 90, 180, 365)


def customer_retention(
    sales: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    observed: DataFrame | None = None,
) -> DataFrame:
    """Return first and second order dates and churn flags for each customer observed for the full horizon.

    A second order on day 0 or on the horizon's last day counts as a repeat. More recent customers are excluded
    even if they have reordered, since including only those would inflate the repeat rate. If ``sales`` covers
    only a subset of customers, pass the full sales data as ``observed``.
    """
    is_observed = is_fully_observed(
        "first_order_date", sales if observed is None else observed, horizon_days
    )
    return with_repeat_flags(get_first_orders(sales).filter(is_observed), horizon_days)


def with_repeat_flags(
    first_orders: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Derive the :func:`customer_retention` columns from :func:`get_first_orders` rows, fully observed or not."""
    is_repeat = follows_within(
        "first_order_date", "second_order_date", horizon_days
    ).cast("int")
    return first_orders.select(
        "user_key",
        "channel_id",
        "first_order_date",
        "second_order_date",
        (1 - is_repeat).alias("is_churned_180d"),
        is_repeat.alias("is_repeat_180d"),
    )


def cohort_churn(retention: DataFrame) -> DataFrame:
    """Compute churn and repeat rates by first-order month from the output of :func:`customer_retention`."""
    return (
        retention.groupBy(month_start("first_order_date").alias("cohort_month"))
        .agg(
            count("*").alias("eligible_customers"),
            F.sum("is_churned_180d").alias("churned_customers"),
            F.sum("is_repeat_180d").alias("repeat_customers"),
        )
        .withColumn(
            "churn_rate_pct", percent("churned_customers", "eligible_customers")
        )
        .withColumn(
            "repeat_rate_180d_pct", percent("repeat_customers", "eligible_customers")
        )
        .orderBy("cohort_month")
    )


def churn_by_horizon(sales: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Compute churn by horizon and first-order channel, among customers observed for the full horizon."""
    horizon = col("horizon_days")
    is_churned = ~follows_within("first_order_date", "second_order_date", horizon)
    return (
        get_first_orders(sales)
        .withColumn("horizon_days", explode(lit(list(horizons))))
        .filter(is_fully_observed("first_order_date", sales, horizon))
        .groupBy("horizon_days", "channel_id")
        .agg(
            count("*").alias("eligible_customers"),
            count_if(is_churned).alias("churned_customers"),
        )
        .withColumn(
            "churn_rate_pct", percent("churned_customers", "eligible_customers")
        )
    )


def order_churn_summary(
    sales: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute, by order month, the share of orders with no repeat order within the horizon.

    Unlike :func:`cohort_churn`, this counts every order, including recent ones, so churn is overstated
    for the latest months.
    """
    # Only a customer's last order of the day can be churned, so aggregate by day before applying the window.
    next_order_date = F.lead("order_date").over(
        Window.partitionBy("user_key").orderBy("order_date")
    )
    return (
        sales.groupBy("user_key", "order_date")
        .agg(count("*").alias("orders"))
        .withColumn(
            "churned", ~follows_within("order_date", next_order_date, horizon_days)
        )
        .groupBy(month_start("order_date").alias("cohort_month"))
        .agg(
            F.sum("orders").alias("orders"), count_if("churned").alias("churned_after")
        )
        .withColumn("churn_rate_pct", percent("churned_after", "orders"))
        .orderBy("cohort_month")
    )


def order_churn_flags(sales: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Return each sale with its per-customer order number, next order date, churn flag and cumulative revenue."""
    amount = zeroifnull("total_payment_value").alias("amount")
    compactor = DuplicateCompactor(
        sales.select("user_key", "order_date", "order_id", amount)
    )
    history = with_window_columns(
        compactor,
        ["user_key"],
        ["order_date", "order_id"],
        rows_so_far=running_sum("copies"),
        revenue_so_far=running_sum((col("amount") * col("copies")).cast(MONEY_TOTAL)),
        following_date=lead("order_date"),
    )

    # Window values apply to the last duplicate in each compacted group. Earlier duplicates are offset from it.
    remaining_copies = col("copies") - col("copy")
    next_order_date = when(remaining_copies > 0, col("order_date")).otherwise(
        col("following_date")
    )
    return compactor.unfold(history).select(
        "user_key",
        (col("rows_so_far") - remaining_copies).alias("order_number"),
        "order_id",
        "order_date",
        next_order_date.alias("next_order_date"),
        datediff(next_order_date, "order_date").alias("days_to_next_order"),
        (~follows_within("order_date", next_order_date, horizon_days)).alias(
            "is_churn_after_this_order"
        ),
        (col("revenue_so_far") - col("amount") * remaining_copies)
        .cast(MONEY_TOTAL)
        .alias("revenue_to_date"),
    )

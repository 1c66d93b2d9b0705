"""Active customer counts over time.

Both reports convert each customer's order dates into +1 and -1 deltas and take a running sum over a date spine.
This gives exact results without a distinct count per period, and each window partition has at most one row per day.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tillwise.analytics.sales import filter_known_customers, latest_sale_date
from tillwise.functions.dates import month_start
from tillwise.functions.rules import HORIZON_DAYS, follows_within
from tillwise.operators.series import build_date_spine, build_month_spine

# Maps each output column to its lookback window in days.
LOOK_BACKS = {"customers_today": 0, "customers_30d": 30, "customers_180d": 180}


def active_customers_daily(
    sales: DataFrame, look_backs: Mapping[str, int] = LOOK_BACKS
) -> DataFrame:
    """Count, for each day, the distinct customers who ordered on that day or within each lookback window."""
    sales = filter_known_customers(sales)
    interval_counts = [
        struct(
            lit(days).alias("look_back"),
            count_if(~follows_within("previous_date", "order_date", days)).alias(
                "begun"
            ),
            count_if(~follows_within("order_date", "next_date", days)).alias("ended"),
        )
        for days in set(look_backs.values())
    ]
    start_delta = struct(
        col("order_date").alias("as_of_date"), col("begun").alias("change")
    )
    expiry_date = date_add("order_date", col("look_back") + 1)
    end_delta = struct(expiry_date.alias("as_of_date"), (-col("ended")).alias("change"))

    def sum_deltas(days: int) -> Column:
        return F.sum(when(col("look_back") == days, col("change")))

    daily_deltas = (
        _get_customer_order_dates(sales)
        .groupBy("order_date")
        .agg(array(*interval_counts).alias("spells"))
        .select("order_date", inline("spells"))
        .select("look_back", inline(array(start_delta, end_delta)))
        .groupBy("as_of_date")
        .agg(*(sum_deltas(days).alias(name) for name, days in look_backs.items()))
    )
    running_totals = [
        F.sum(name).over(Window.orderBy("as_of_date")).alias(name)
        for name in look_backs
    ]
    date_spine = build_date_spine(sales, "order_date").toDF("as_of_date")
    return date_spine.join(daily_deltas, "as_of_date", "left").select(
        "as_of_date", *running_totals
    )


def customer_lifecycle_by_month(
    sales: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Count new, lapsed and reactivated customers per month. Customers lapse after ``horizon_days`` with no order."""
    sales = filter_known_customers(sales)
    is_new = col("previous_date").isNull()
    is_reactivated = ~is_new & ~follows_within(
        "previous_date", "order_date", horizon_days
    )
    lapse_date = date_add("order_date", horizon_days + 1)
    is_lapsed = ~follows_within("order_date", "next_date", horizon_days) & (
        lapse_date <= latest_sale_date(sales)
    )
    transition_dates = {
        "new_customers": when(is_new, col("order_date")),
        "lapsed_customers": when(is_lapsed, lapse_date),
        "won_back_customers": when(is_reactivated, col("order_date")),
    }
    transition_counts = (
        _get_customer_order_dates(sales)
        .select(
            *(month_start(day).alias(name) for name, day in transition_dates.items())
        )
        .unpivot([], list(transition_dates), "turn", "month_start")
        .groupBy("month_start")
        .agg(*(count_if(col("turn") == name).alias(name) for name in transition_dates))
    )
    net_change = F.sum(
        col("new_customers") + col("won_back_customers") - col("lapsed_customers")
    )
    return (
        build_month_spine(sales, "order_date")
        .join(transition_counts, "month_start", "left")
        .fillna(0, list(transition_dates))
        .withColumn("active_customers", net_change.over(Window.orderBy("month_start")))
    )


def _get_customer_order_dates(sales: DataFrame) -> DataFrame:
    """Return each customer's distinct order dates with their ``previous_date`` and ``next_date``."""
    customer_window = Window.partitionBy("user_key").orderBy("order_date")
    adjacent_dates = {
        "previous_date": lag("order_date").over(customer_window),
        "next_date": lead("order_date").over(customer_window),
    }
    return sales.select("user_key", "order_date").distinct().withColumns(adjacent_dates)

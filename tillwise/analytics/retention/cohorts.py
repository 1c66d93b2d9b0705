"""Customer cohort analysis. Orders are deduplicated and limited to known customers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    first,
    lead,
    product,
    sequence,
    when,
)

from tillwise.analytics.sales import (
    deduplicate_orders,
    get_first_orders,
    is_fully_observed,
    filter_known_customers,
    latest_sale_date,
)
from tillwise.functions.dates import month_start, calendar_months_between
from tillwise.functions.exact import zero_if_null, percent, quotient, ratio, total
from tillwise.functions.rules import HORIZON_DAYS, follows_within
from tillwise.operators.joins import lookup


def cohort_retention_matrix(sales: DataFrame) -> DataFrame:
    """Return monthly active customers and revenue for each first-order cohort, zero-filling months with no orders."""
    sales = filter_known_customers(sales)
    cohort_activity = (
        deduplicate_orders(sales, "user_key", "order_date", "total_payment_value")
        .groupBy("user_key", month_start("order_date").alias("month"))
        .agg(total("total_payment_value").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_key")))
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("age"),
        )
        .agg(count("*").alias("active"), total("revenue").alias("revenue"))
    )

    # Fill gaps by exploding each active month to cover the inactive months that follow it.
    age_window = Window.partitionBy("cohort_month").orderBy("age")
    end_age = coalesce(
        lead("age").over(age_window) - 1,
        calendar_months_between("cohort_month", latest_sale_date(sales)),
    )
    has_orders = col("months_since") == col("age")
    matrix = (
        cohort_activity.withColumns(
            {"cohort_size": first("active").over(age_window), "through": end_age}
        )
        .withColumn("months_since", explode(sequence("age", "through")))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            when(has_orders, col("active")).otherwise(0).alias("active_customers"),
            zero_if_null(when(has_orders, col("revenue"))).alias("revenue"),
        )
    )
    revenue_to_date = F.sum("revenue").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return matrix.select(
        "*",
        percent("active_customers", "cohort_size").alias("retention_pct"),
        ratio(revenue_to_date, "cohort_size").alias("revenue_per_customer_to_date"),
    )


def repeat_survival_curve(sales: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of customers yet to reorder, by first-order channel.

    Customers without a second order are right-censored at the latest sale date.
    """
    sales = filter_known_customers(sales)
    observed_until = coalesce("second_order_date", latest_sale_date(sales))
    durations = (
        get_first_orders(
            deduplicate_orders(sales, "user_key", "channel_id", "order_date")
        )
        .withColumn("duration_days", datediff(observed_until, "first_order_date"))
        .groupBy("channel_id", "duration_days")
        .agg(count("*").alias("leaving"), count("second_order_date").alias("repeated"))
    )
    channel_window = Window.partitionBy("channel_id")
    at_risk = F.sum("leaving").over(channel_window.orderBy(desc("duration_days")))
    survival = product(1 - quotient("repeated", "at_risk")).over(
        channel_window.orderBy("duration_days")
    )
    return durations.withColumn("at_risk", at_risk).select(
        "channel_id",
        "duration_days",
        "at_risk",
        "repeated",
        (col("leaving") - col("repeated")).alias("censored"),
        survival.alias("survival"),
    )


def repeat_rate_by_first_category(
    sales: DataFrame,
    items: DataFrame,
    products: DataFrame,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Compute the repeat rate of fully observed customers, counting each under every category in their first order."""
    sales = filter_known_customers(sales)
    is_repeat = follows_within("first_order_date", "second_order_date", horizon_days)
    eligible_customers = (
        get_first_orders(deduplicate_orders(sales, "user_key", "order_date"))
        .filter(is_fully_observed("first_order_date", sales, horizon_days))
        .select("order_id", is_repeat.alias("repeats"))
    )
    return (
        lookup(
            items.select("order_id", "product_key"), products, "product_key", "inner"
        )
        .select("order_id", "category_name")
        .distinct()
        .join(eligible_customers, "order_id")
        .groupBy("category_name")
        .agg(
            count("*").alias("eligible_customers"),
            count_if("repeats").alias("repeat_customers"),
        )
        .withColumn(
            "repeat_rate_180d_pct", percent("repeat_customers", "eligible_customers")
        )
    )

"""Customer acquisition cost (CAC) and payback period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
    zeroifnull,
)

from tillwise.analytics.marketing.spend import CHANNEL_MONTH, monthly_spend
from tillwise.analytics.sales import (
    aggregate_daily_customer_revenue,
    is_fully_observed,
    filter_known_customers,
    with_dates,
)
from tillwise.functions.dates import as_date, calendar_months_between
from tillwise.functions.exact import quotient, ratio, total, sum_or_zero
from tillwise.functions.rules import HORIZON_DAYS, follows_within

_MIN_MONTHS_FOR_A_FIT = 3


def count_new_customers(
    orders: DataFrame, dates: DataFrame, users: DataFrame
) -> DataFrame:
    """Count customers who ordered on their ``first_order_date`` in ``users``, by channel and month.

    Orders of any status count. A customer with first-day orders in two channels is counted in both.
    """
    first_order_dates = users.select(
        "user_key", as_date("first_order_date").alias("order_date")
    )
    return (
        with_dates(orders, dates)
        .select("user_key", "order_date", *CHANNEL_MONTH)
        .distinct()
        .join(first_order_dates, ["user_key", "order_date"])
        .groupBy(*CHANNEL_MONTH)
        .agg(count("*").alias("new_customers"))
    )


def cac_by_channel_month(
    new_customers: DataFrame, spend: DataFrame, channels: DataFrame
) -> DataFrame:
    """Divide each spend record by the :func:`count_new_customers` result for its channel and month.

    A month with multiple spend records yields multiple rows. Months missing from either input are dropped.
    """
    return (
        new_customers.join(spend, CHANNEL_MONTH)
        .join(channels, "channel_id")
        .select("channel_name", "year_month", "new_customers", "spend_amount")
        .withColumn("cac", ratio("spend_amount", "new_customers"))
        .orderBy(
            "year_month",
            asc_nulls_last("cac"),
            "channel_name",
            "new_customers",
            "spend_amount",
        )
    )


def value_to_cac(
    sales: DataFrame,
    new_customers: DataFrame,
    spend: DataFrame,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Divide revenue per fully observed new customer within the horizon by CAC, for each channel and month."""
    cohorts = (
        aggregate_daily_customer_revenue(sales)
        .filter(col("channel_id").isNotNull())
        .filter(
            is_fully_observed(
                "first_order_date", filter_known_customers(sales), horizon_days
            )
        )
        .filter(follows_within("first_order_date", "order_date", horizon_days))
        .groupBy(*CHANNEL_MONTH)
        .agg(
            count_if("is_first").alias("eligible_customers"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )
    return (
        cohorts.join(new_customers, CHANNEL_MONTH, "left")
        .join(monthly_spend(spend), CHANNEL_MONTH, "left")
        .select(
            *CHANNEL_MONTH,
            "eligible_customers",
            quotient("revenue", "eligible_customers").alias("value_180d"),
            zeroifnull("new_customers").alias("new_customers"),
            quotient("spend", "new_customers").alias("cac"),
        )
        .withColumn("value_to_cac", quotient("value_180d", "cac"))
    )


def cac_payback(sales: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute the calendar months until each channel-month cohort's revenue covers its acquisition spend.

    Revenue includes the cohort's orders in all channels. ``payback_months`` is null until the
    spend is covered, and later refunds do not reset it.
    """
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy(*CHANNEL_MONTH).orderBy("age")
    )
    return (
        aggregate_daily_customer_revenue(sales)
        .groupBy(
            *CHANNEL_MONTH,
            calendar_months_between("first_order_date", "order_date").alias("age"),
        )
        .agg(
            count_if("is_first").alias("customers"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .join(monthly_spend(spend).filter(col("spend") > 0), CHANNEL_MONTH)
        .withColumn("covered", cumulative_revenue >= col("spend"))
        .groupBy(*CHANNEL_MONTH)
        .agg(
            F.sum("customers").alias("customers"),
            F.max("spend").alias("spend"),
            total("revenue").alias("revenue_to_date"),
            F.min(when(col("covered"), col("age"))).alias("payback_months"),
        )
    )


def spend_elasticity(new_customers: DataFrame, spend: DataFrame) -> DataFrame:
    """Fit a least-squares regression of monthly ln(new customers) on ln(spend) for each channel.

    The slope is the elasticity: 0.5 means that 1% more spend acquires about 0.5% more customers.
    """

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    y, x = log("new_customers"), log("spend")
    return (
        new_customers.join(monthly_spend(spend).filter(col("spend") > 0), CHANNEL_MONTH)
        .groupBy("channel_id")
        .agg(
            count("*").alias("months"),
            regr_slope(y, x).alias("elasticity"),
            regr_intercept(y, x).alias("intercept"),
            when(has_variance("new_customers"), regr_r2(y, x)).alias("r_squared"),
            has_variance("spend").alias("spend_varies"),
        )
        .filter((col("months") >= _MIN_MONTHS_FOR_A_FIT) & col("spend_varies"))
        .drop("spend_varies")
    )

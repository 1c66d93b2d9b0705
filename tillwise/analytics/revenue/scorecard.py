"""Scorecard of top-level KPIs, with one row per month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_distinct,
    lit,
    try_to_date,
    zeroifnull,
)

from tillwise.analytics.revenue.trends import monthly_revenue
from tillwise.analytics.sales import filter_known_customers
from tillwise.functions.dates import month_start, format_year_month
from tillwise.functions.exact import percent, ratio, total
from tillwise.functions.rules import SESSION_START, is_stage
from tillwise.operators.joins import union_all
from tillwise.sources.scratch import materialize


def monthly_scorecard(
    sales: DataFrame, events: DataFrame, spend: DataFrame
) -> DataFrame:
    """Aggregate traffic, sales, new customers and spend across all channels for each month with activity.

    Orders are deduplicated, and a customer is new in the month of their first sale. CAC and ROAS are
    blended: they compare total spend with all new customers and all revenue, regardless of channel.
    """
    monthly_sessions = (
        events.filter(is_stage(SESSION_START))
        .dropna(subset=["session_id", "stage_timestamp"])
        .groupBy(month_start("stage_timestamp").alias("month"))
        .agg(count_distinct("session_id").alias("sessions"))
        .withColumn("year_month", format_year_month("month"))
    )
    new_customers = (
        filter_known_customers(sales)
        .groupBy("user_key")
        .agg(F.min("year_month").alias("year_month"))
        .withColumn("new_customers", lit(1))
    )
    totals = materialize(
        union_all([monthly_sessions, monthly_revenue(sales), new_customers, spend])
        .groupBy("year_month")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("sessions", "orders", "new_customers")
            ),
            total("revenue").alias("revenue"),
            total("spend_amount").alias("spend"),
        )
    )
    month_next_year = format_year_month(
        add_months(try_to_date("year_month", "yyyy-MM"), 12)
    )
    prior_year = (
        totals.dropna(subset=["revenue"])
        .select(month_next_year, "revenue")
        .toDF("year_month", "last_year")
    )
    return totals.join(prior_year, "year_month", "left").select(
        *totals.columns,
        ratio("spend", "new_customers").alias("blended_cac"),
        ratio("revenue", "spend").alias("blended_roas"),
        percent(col("revenue") - col("last_year"), "last_year").alias(
            "revenue_growth_pct"
        ),
    )

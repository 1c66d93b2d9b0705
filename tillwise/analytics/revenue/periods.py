"""Period reports that scan only the order partitions for the selected dates.

Orders carry only a date key, so predicates on the date dimension cannot be pushed down to their scan. Adding the
partition month to the join keys enables dynamic partition pruning: Spark evaluates the date filter first and then
lists only the matching partitions. This works for any predicate, including one that selects non-contiguous dates.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    lit,
    trunc,
    when,
)

from tillwise.analytics.sales import select_order_calendar, deduplicate_orders
from tillwise.functions.dates import as_date, date_key_to_month
from tillwise.functions.exact import mean, percent, sum_or_zero
from tillwise.functions.rules import HORIZON_DAYS, is_valid_order
from tillwise.operators.joins import lookup

_AGE_BAND_DAYS = 30


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``. Empty if either bound is None."""

    first: date | None
    last: date | None

    @classmethod
    def chosen(
        cls, dates: DataFrame, first: str | None, last: str | None, days_after: int = 0
    ) -> Self:
        """Build a period from optional ISO dates. ``last`` defaults to the latest quarter end at least ``days_after``
        days before the end of ``dates``, and ``first`` to the start of the quarter containing ``last``.
        """
        quarter_end = date_sub(
            trunc(date_sub(F.max("full_date"), days_after - 1), "quarter"), 1
        )
        end = date.fromisoformat(last) if last else dates.agg(quarter_end).first()[0]
        start = (
            date.fromisoformat(first)
            if first
            else end and date(end.year, (end.month - 1) // 3 * 3 + 1, 1)
        )
        return cls(start, end)

    def holds(self, date_col: Column | str, months_earlier: int = 0) -> Column:
        """Check whether ``date_col`` falls within the period shifted back by ``months_earlier`` months."""
        bounds = as_date(lit(self.first)), date_add(as_date(lit(self.last)), 1)
        start, end_exclusive = (add_months(bound, -months_earlier) for bound in bounds)
        return (as_date(date_col) >= start) & (as_date(date_col) < end_exclusive)

    def extended(self, days: int) -> "Period":
        return Period(
            self.first,
            self.last and min(self.last, date.max - timedelta(days)) + timedelta(days),
        )


def get_sales_for_dates(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the sales for a subset of ``dim_date``, given orders partitioned by ``order_month``."""

    def with_partition_key(df: DataFrame, month: Column | str) -> DataFrame:
        # Date keys without a valid month are in the null partition, which a plain equi-join would never match.
        return df.withColumn("folder", coalesce(month, lit("")))

    selected_dates = with_partition_key(
        select_order_calendar(dates), date_key_to_month("date_key")
    )
    valid_orders = with_partition_key(orders.filter(is_valid_order()), "order_month")
    return lookup(valid_orders, selected_dates, ["folder", "date_key"], "inner").drop(
        "folder", "order_month"
    )


def compare_year_over_year(
    orders: DataFrame, dates: DataFrame, period: Period
) -> DataFrame:
    """Compare each channel's deduplicated orders, buyers, revenue and AOV for the period with a year earlier."""
    month_offsets = {"": 0, "_year_before": 12}
    selected_dates = dates.filter(
        period.holds("full_date") | period.holds("full_date", 12)
    )
    sales = deduplicate_orders(
        get_sales_for_dates(orders, selected_dates),
        "user_key",
        "channel_id",
        "order_date",
        "total_payment_value",
    )

    def build_metrics(suffix: str, months_earlier: int) -> list[Column]:
        in_period = period.holds("order_date", months_earlier)
        payment = when(in_period, col("total_payment_value"))
        return [
            count_if(in_period).alias(f"orders{suffix}"),
            count_distinct(when(in_period, col("user_key"))).alias(f"buyers{suffix}"),
            sum_or_zero(payment).alias(f"revenue{suffix}"),
            mean(payment).alias(f"aov{suffix}"),
        ]

    growth = percent(col("revenue") - col("revenue_year_before"), "revenue_year_before")
    metrics = sales.groupBy("channel_id").agg(
        *(expr for item in month_offsets.items() for expr in build_metrics(*item))
    )
    return metrics.withColumn("revenue_growth_pct", growth)


def cohort_revenue_by_age(
    orders: DataFrame,
    dates: DataFrame,
    users: DataFrame,
    period: Period,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Aggregate sales into 30-day age bands for customers whose recorded first order falls within the period.

    ``age_days`` is the band's lower bound, in days since the first order. Only partitions covering the period
    and the following horizon are scanned.
    """
    cohort = users.filter(period.holds("first_order_date")).select(
        "user_key", "first_order_date"
    )
    sales = get_sales_for_dates(
        orders, dates.filter(period.extended(horizon_days).holds("full_date"))
    )
    sales = sales.select("order_id", "user_key", "order_date", "total_payment_value")
    age = datediff("order_date", as_date("first_order_date"))
    horizon_sales = lookup(sales, cohort, "user_key", "inner").filter(
        age.between(0, horizon_days)
    )
    return (
        deduplicate_orders(
            horizon_sales.withColumn("age_days", age - age % _AGE_BAND_DAYS),
            *sales.columns[1:],
            "age_days",
        )
        .groupBy("age_days")
        .agg(
            count_distinct("user_key").alias("buyers"),
            count("*").alias("orders"),
            sum_or_zero("total_payment_value").alias("revenue"),
        )
        .orderBy("age_days")
    )

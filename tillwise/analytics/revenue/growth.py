"""Revenue growth drivers: customer movements, price changes and revenue concentration.

Rows are aggregated by month before any window is applied, so the number of months bounds the partition
size, even for shared accounts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    product,
    sqrt,
    struct,
    when,
    year,
)

from tillwise.analytics.sales import deduplicate_orders, filter_known_customers
from tillwise.functions.dates import month_start, calendar_months_between
from tillwise.functions.exact import (
    MONEY_TOTAL,
    zero_if_null,
    quotient,
    total,
    sum_or_zero,
)
from tillwise.operators.joins import lookup
from tillwise.operators.sequences import group_sum, with_window_columns, running_sum
from tillwise.operators.series import build_month_spine
from tillwise.operators.skew import HotKeys
from tillwise.sources.scratch import materialize

_MOVEMENTS = ("new", "returning", "expansion", "contraction", "lost")


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """Reconcile each month's opening and closing revenue, using the deduplicated orders of known customers.

    Movements are classified as new, returning (after at least one inactive month), expansion or contraction
    (versus the previous month), or lost for the month. The five movements sum exactly to the net change.
    """
    sales = filter_known_customers(sales)
    customer_window = Window.partitionBy("user_key").orderBy("month")
    months = (
        deduplicate_orders(sales, "user_key", "order_date", "total_payment_value")
        .groupBy("user_key", month_start("order_date").alias("month"))
        .agg(sum_or_zero("total_payment_value").alias("revenue"))
        .select(
            "month",
            "revenue",
            (col("revenue") - lag("revenue").over(customer_window)).alias("growth"),
            calendar_months_between(lag("month").over(customer_window), "month").alias(
                "since_last"
            ),
            calendar_months_between("month", lead("month").over(customer_window)).alias(
                "until_next"
            ),
        )
    )

    def build_entry(month: Column, movement: Column, amount: Column) -> Column:
        return struct(
            month.alias("month_start"),
            movement.alias("movement"),
            zero_if_null(amount).alias("amount"),
        )

    is_retained = col("since_last") == 1
    trend = when(col("growth") > 0, "expansion").otherwise("contraction")
    movement_type = (
        when(is_retained, trend).when(~is_retained, "returning").otherwise("new")
    )
    entries = array(
        build_entry(
            col("month"),
            movement_type,
            when(is_retained, col("growth")).otherwise(col("revenue")),
        ),
        build_entry(
            add_months("month", 1),
            lit("lost"),
            when(~col("until_next").eqNullSafe(1), -col("revenue")),
        ),
    )
    sums = [
        total(when(col("movement") == name, col("amount"))).alias(name)
        for name in _MOVEMENTS
    ]
    movements = (
        months.select(inline(entries))
        .groupBy("month_start")
        .agg(*sums, total("amount").alias("change"))
    )
    closing_revenue = zero_if_null(F.sum("change").over(Window.orderBy("month_start")))
    return (
        build_month_spine(sales, "order_date")
        .join(movements, "month_start", "left")
        .select(
            "month_start",
            (closing_revenue - zero_if_null("change"))
            .cast(MONEY_TOTAL)
            .alias("opening_revenue"),
            *(zero_if_null(name).alias(f"{name}_revenue") for name in _MOVEMENTS),
            closing_revenue.alias("closing_revenue"),
        )
    )


def price_index(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Compute a chained Fisher price index (first month = 100) from distinct line items with a positive price.

    Each month is compared with the previous one using only products sold in both, so a mix shift toward more
    expensive products raises the mean price but not the index. If no products match, the index carries forward.
    """
    orders = deduplicate_orders(
        sales.withColumn("month_start", month_start("order_date")), "month_start"
    )
    lines = (
        items.filter(col("price") > 0)
        .select("order_id", "line_no", "product_key", "price")
        .dropna()
    )
    window = Window.partitionBy("product_key").orderBy("month_start")
    is_consecutive = (
        calendar_months_between(lag("month_start").over(window), "month_start") == 1
    )
    monthly_prices = (
        lookup(
            lines.distinct(), orders, "order_id", "inner", HotKeys(items, "order_id")
        )
        .groupBy("product_key", "month_start")
        .agg(
            count("*").alias("units"),
            quotient(F.sum("price"), count("*")).alias("price"),
        )
        .withColumns(
            {
                f"old_{name}": when(is_consecutive, lag(name).over(window))
                for name in ("units", "price")
            }
        )
    )

    def compute_price_ratio(weight_col: str) -> Column:
        units = when(col("old_price").isNotNull(), col(weight_col))
        return quotient(F.sum(units * col("price")), F.sum(units * col("old_price")))

    chained_ratio = product(coalesce("price_ratio", lit(1.0))).over(
        Window.orderBy("month_start")
    )
    return (
        monthly_prices.groupBy("month_start")
        .agg(
            F.sum("units").alias("units"),
            count("old_price").alias("matched_products"),
            sqrt(compute_price_ratio("old_units") * compute_price_ratio("units")).alias(
                "price_ratio"
            ),
        )
        .withColumn("price_index", 100 * chained_ratio)
    )


def revenue_concentration(
    sales: DataFrame, top_percents: Sequence[int] = (1, 10)
) -> DataFrame:
    """Compute the exact Gini coefficient of customer revenue and the top customers' revenue share per year.

    Uses the deduplicated orders of known customers with positive revenue. A customer on the boundary
    of a top percentile is included pro rata.
    """
    histogram = materialize(
        deduplicate_orders(
            filter_known_customers(sales),
            "user_key",
            "order_date",
            "total_payment_value",
        )
        .groupBy(year("order_date").alias("order_year"), "user_key")
        .agg(total("total_payment_value").alias("amount"))
        .filter(col("amount") > 0)
        .groupBy("order_year", "amount")
        .agg(count("*").alias("n"))
    )
    ranked = with_window_columns(
        histogram,
        ["order_year"],
        [-col("amount")],
        rank=running_sum("n"),
        of=group_sum("n"),
    )
    amount = col("amount")
    n = col("n")
    count_above = col("rank") - col("n")
    revenue = total((amount * n).cast(MONEY_TOTAL))

    def compute_top_share(percent: int) -> Column:
        included_count = greatest(
            least(col("of") * percent / 100 - count_above, n), lit(0)
        )
        return quotient(F.sum(included_count * amount), revenue).alias(
            f"top_{percent}_pct_share"
        )

    # The Gini coefficient is the revenue-weighted mean of (share of customers spending less - share spending more).
    share_diff = (col("of") - col("rank") - count_above) / col("of")
    return ranked.groupBy("order_year").agg(
        F.sum(n).alias("customers"),
        revenue.alias("revenue"),
        quotient(F.sum(share_diff * n * amount), revenue).alias("gini"),
        *map(compute_top_share, top_percents),
    )

"""Property-based tests for invariants that hold for any input."""

from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import (
    assert_same_rows,
    make_calendar_rows,
    create_df,
    collect_tuples,
)
from tillwise.analytics.retention.churn import (
    cohort_churn,
    customer_retention,
    order_churn_summary,
)
from tillwise.analytics.retention.value import customer_value
from tillwise.analytics.revenue.trends import aov_trend
from tillwise.analytics.sales import get_valid_sales
from tillwise.functions.exact import ratio

spark_examples = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)

CALENDAR = make_calendar_rows("2021-01-01", "2022-12-31")
DATE_KEYS = [
    int(f"{date(2021, 1, 1) + timedelta(days):%Y%m%d}")
    for days in (0, 1, 179, 180, 181, 360, 361, 600)
]
amounts = st.decimals(min_value=-(10**12), max_value=10**12, places=2)
order_lists = st.lists(
    st.tuples(
        st.integers(1, 8),
        st.none() | st.integers(1, 3),
        st.sampled_from(DATE_KEYS),
        st.sampled_from(["delivered", "placed", "canceled", None]),
        st.none() | amounts,
    ),
    min_size=10,
    max_size=40,
).map(lambda orders: [(order_id, *order) for order_id, order in enumerate(orders)])


def create_sales_df(spark, orders):
    return get_valid_sales(
        create_df(spark, "fact_orders", orders), create_df(spark, "dim_date", CALENDAR)
    )


def divide_half_up(numerator: Decimal, denominator: Decimal) -> Decimal | None:
    if denominator == 0:
        return None
    cents = Fraction(numerator) / Fraction(denominator) * 100
    return Decimal(int(cents + Fraction(1 if cents > 0 else -1, 2))) / 100


@spark_examples
@given(st.lists(st.tuples(amounts, amounts), min_size=50, max_size=200))
@example(
    [
        (Decimal(100), Decimal(20001)),
        (Decimal("2.01"), Decimal(2)),
        (Decimal("2.01"), Decimal(-2)),
    ]
)
@example([(Decimal(10**25), Decimal(3 * 10**20)), (Decimal(1), Decimal(0))])
@example(
    [
        (Decimal("9999999999999999.99"), Decimal(1)),
        (Decimal("-19999999999999999.97"), Decimal(2)),
    ]
)
def test_ratio_rounds_exact_quotient_once(spark, pairs):
    ratios = create_df(spark, "n DECIMAL(28,2), d DECIMAL(28,2)", pairs).select(
        ratio("n", "d")
    )
    assert collect_tuples(ratios) == [(divide_half_up(n, d),) for n, d in pairs]


@spark_examples
@given(order_lists)
def test_retention_value_and_cohort_reports_are_consistent(spark, orders):
    sales = create_sales_df(spark, orders)
    retention = customer_retention(sales)
    customer_values = customer_value(retention, sales).collect()
    cohorts = cohort_churn(retention).collect()
    assert all(
        customer.is_repeat_180d == (customer.orders_180d >= 2)
        for customer in customer_values
    )
    assert all(
        c.churned_customers + c.repeat_customers == c.eligible_customers
        for c in cohorts
    )
    assert sum(cohort.eligible_customers for cohort in cohorts) == len(customer_values)


@spark_examples
@given(order_lists)
def test_order_counts_match_across_monthly_reports(spark, orders):
    sales = create_sales_df(spark, orders)
    assert collect_tuples(aov_trend(sales).select("orders")) == collect_tuples(
        order_churn_summary(sales).select("orders")
    )


@spark_examples
@given(order_lists)
def test_retention_is_invariant_to_row_order_and_partitioning(spark, orders):
    shuffled_sales = create_sales_df(spark, orders[::-1]).repartition(5)
    assert_same_rows(
        customer_retention(shuffled_sales),
        customer_retention(create_sales_df(spark, orders)),
    )

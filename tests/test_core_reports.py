"""Tests for the core reports, using a dataset small enough to verify by hand."""

import pytest

from tests.support import collect_as_strings, make_calendar_rows, create_df
from tillwise.analytics.funnel.conversion import channel_funnel, conversion_funnel
from tillwise.analytics.funnel.timing import time_to_convert
from tillwise.analytics.marketing.acquisition import (
    cac_by_channel_month,
    count_new_customers,
)
from tillwise.analytics.marketing.spend import roas_by_channel
from tillwise.analytics.retention.churn import (
    cohort_churn,
    customer_retention,
    order_churn_summary,
)
from tillwise.analytics.retention.value import customer_value
from tillwise.analytics.revenue.drilldown import top_category_by_state
from tillwise.analytics.revenue.trends import aov_trend, daily_revenue_anomalies
from tillwise.analytics.sales import get_valid_sales
from tillwise.functions.rules import STAGES

ORDERS = [
    (1, 1, 1, 20210101, "delivered", "100.00"),
    (2, 1, 1, 20210630, "delivered", "50.00"),  # Day 180 counts as a repeat purchase.
    (3, 2, 2, 20210101, "delivered", "80.00"),
    (4, 2, 2, 20210701, "delivered", "20.00"),  # Day 181 counts as churn.
    (5, 3, 2, 20210115, "delivered", "10.00"),
    (
        6,
        3,
        3,
        20210115,
        "delivered",
        "30.02",
    ),  # Same day in another channel. January's mean is 55.005.
    (
        7,
        4,
        2,
        20210201,
        "canceled",
        "500.00",
    ),  # Counts as an acquisition, but not as a sale.
    (8, 4, 2, 20210301, "delivered", None),
    (9, 5, 1, 20210704, "delivered", "40.00"),  # Observed for exactly 180 days.
    (
        10,
        6,
        2,
        20210705,
        "delivered",
        "60.00",
    ),  # One day past the cutoff, so excluded despite the repeat purchase.
    (11, 6, 2, 20211231, "delivered", "70.00"),
    (
        12,
        7,
        1,
        20220301,
        "unavailable",
        "90.00",
    ),  # Must not extend the observation window.
    (13, 5, 1, 20210801, None, "25.00"),
]
FIRST_ORDER_DATES = [
    "2021-01-01",
    "2021-01-01",
    "2021-01-15",
    "2021-02-01",
    "2021-07-04",
    "2021-07-05",
    "2022-03-01",
]
STATES = ["AA", "AA", "BB", "BB", "CC", "CC", "CC"]
ORDER_ITEMS = [
    (1, 1, "60.00"),
    (2, 2, "60.00"),
    (3, 1, "10.00"),
    (4, 2, "500.00"),
    (5, 3, "40.00"),
    (6, 1, "30.00"),
]


def session(session_id, channel, *steps):
    return [
        (session_id, channel, STAGES[n - 1], n, time and f"2021-01-01 {time}", None)
        for n, time in steps
    ]


EVENTS = [
    *session(
        "S-1",
        1,
        (1, "10:00"),
        (2, "10:01:30"),
        (3, "10:04"),
        (4, "10:05"),
        (5, "10:10"),
    ),
    *session("S-2", 2, (1, "11:00"), (2, "11:01"), (2, "11:03"), (5, "11:09")),
    *session("N-1", 2, (1, "12:00"), (2, "12:02"), (3, "12:03")),
    *session("N-2", 2, (1, "14:00")),
    *session("s-3", 3, (1, "13:00"), (2, "13:30")),
]

ROWS_BY_TABLE = {
    "fact_orders": ORDERS,
    "fact_events": EVENTS,
    "fact_order_items": [(n, 1, *line) for n, line in enumerate(ORDER_ITEMS)],
    "fact_channel_spend": [
        (1, "2021-01", "0.00"),
        (2, "2021-01", "100.00"),
        (2, "2021-02", "30.00"),
        (2, "2021-04", "20.00"),
        (3, "2021-01", "12.00"),
    ],
    "dim_users": [
        (n, f"{day} 09:30", state)
        for n, (day, state) in enumerate(zip(FIRST_ORDER_DATES, STATES), start=1)
    ],
    "dim_products": [(1, "books"), (2, "toys"), (3, None)],
    "dim_date": make_calendar_rows("2021-01-01", "2022-03-31"),
    "dim_marketing_channel": [
        (1, "seo", "free"),
        (2, "search_ads", "paid"),
        (3, "social_ads", "paid"),
    ],
}


@pytest.fixture
def table(spark):
    return lambda name, *extra_rows: create_df(
        spark, name, [*ROWS_BY_TABLE[name], *extra_rows]
    )


@pytest.fixture
def sales(table):
    return lambda *extra_orders: get_valid_sales(
        table("fact_orders", *extra_orders), table("dim_date")
    )


def collect_customer_values(sales_df):
    return sorted(
        collect_as_strings(customer_value(customer_retention(sales_df), sales_df))
    )


def test_funnel_counts_each_stage_independently(table):
    assert collect_as_strings(conversion_funnel(table("fact_events"))) == [
        "1 session_start 5 100.00 - -",
        "2 product_view 4 80.00 80.00 1",
        "3 add_to_cart 2 40.00 50.00 2",
        "4 checkout_start 1 20.00 50.00 1",
        "5 purchase 2 40.00 200.00 -1",
    ]


def test_funnel_rates_are_null_when_first_stage_has_no_sessions(table):
    funnel_df = conversion_funnel(table("fact_events", (None, 1, "landing", 0)))
    assert collect_as_strings(funnel_df)[:2] == [
        "0 landing 0 - - -",
        "1 session_start 5 - - -5",
    ]


@pytest.mark.parametrize(
    "extra",
    [[], [("N-3", 9, "session_start", 1)], [("N-3", 1, "session_start", 0)]],
    ids=["as it is", "unknown channel", "start under a second number"],
)
def test_channel_funnel(table, extra):
    assert collect_as_strings(
        channel_funnel(table("fact_events", *extra), table("dim_marketing_channel"))
    ) == [
        "social_ads 1 - - - -",
        "seo 1 1 100.00 100.00 100.00",
        "search_ads 3 1 33.33 33.33 -",
    ]


def test_time_to_convert(table):
    assert collect_as_strings(time_to_convert(table("fact_events"))) == [
        "product_view 3 1.5",
        "add_to_cart 1 2.5",
        "checkout_start 1 1.0",
        "purchase 2 5.5",
    ]


@pytest.mark.parametrize(
    "view_at, row", [("14:54:54", "product_view 4 -0.2"), (None, "product_view 4 1.5")]
)
def test_time_to_convert_averages_negative_durations_and_only_counts_nulls(
    table, view_at, row
):
    events_df = table("fact_events", *session("S-4", 1, (1, "15:00"), (2, view_at)))
    assert collect_as_strings(time_to_convert(events_df))[0] == row


def test_cac_includes_canceled_first_orders(table):
    new_customers_df = count_new_customers(
        table("fact_orders", ORDERS[2]), table("dim_date"), table("dim_users")
    )
    assert collect_as_strings(
        cac_by_channel_month(
            new_customers_df,
            table("fact_channel_spend"),
            table("dim_marketing_channel"),
        )
    ) == [
        "seo 2021-01 1 0.00 0.00",
        "social_ads 2021-01 1 12.00 12.00",
        "search_ads 2021-01 2 100.00 50.00",
        "search_ads 2021-02 1 30.00 30.00",
    ]


def test_roas_includes_orders_with_unmatched_date_key(table):
    orders_df = table("fact_orders", (14, 1, 3, 19990101, "delivered", "5.98"))
    assert collect_as_strings(
        roas_by_channel(
            orders_df, table("fact_channel_spend"), table("dim_marketing_channel")
        )
    ) == [
        "social_ads paid 36.00 12.00 3.00",
        "search_ads paid 240.00 150.00 1.60",
        "seo free 190.00 0.00 -",
    ]


def test_aov_moving_average_uses_rounded_monthly_values(sales):
    assert collect_as_strings(aov_trend(sales())) == [
        "2021-01 4 220.02 55.01 55.01",
        "2021-03 1 - - 55.01",
        "2021-06 1 50.00 50.00 52.51",
        "2021-07 3 120.00 40.00 45.00",
        "2021-12 1 70.00 70.00 53.33",
    ]


def test_top_categories(table):
    dimensions = table("dim_products"), table("dim_users")
    expected = ["BB toys 500.00", "AA books 60.00", "CC - 40.00"]
    assert (
        collect_as_strings(
            top_category_by_state(table("fact_order_items"), *dimensions)
        )
        == expected
    )
    assert (
        collect_as_strings(
            top_category_by_state(table("fact_order_items"), *dimensions, limit=2)
        )
        == expected[:2]
    )
    null_price_df = table("fact_order_items", (9, 1, 5, 2, None))
    assert (
        collect_as_strings(top_category_by_state(null_price_df, *dimensions))[0]
        == "CC toys -"
    )


def test_retention_includes_only_fully_observed_customers(sales):
    assert sorted(collect_as_strings(customer_retention(sales()))) == [
        "1 1 2021-01-01 2021-06-30 0 1",
        "2 2 2021-01-01 2021-07-01 1 0",
        "3 2 2021-01-15 2021-01-15 0 1",
        "4 2 2021-03-01 - 1 0",
        "5 1 2021-07-04 - 1 0",
    ]


def test_custom_horizon_changes_churn_flag_and_observation_cutoff(sales):
    rows = sorted(collect_as_strings(customer_retention(sales(), horizon_days=179)))
    assert (rows[0], rows[-1]) == (
        "1 1 2021-01-01 2021-06-30 1 0",
        "6 2 2021-07-05 2021-12-31 0 1",
    )


def test_cohort_churn(sales):
    assert collect_as_strings(cohort_churn(customer_retention(sales()))) == [
        "2021-01-01 3 1 2 33.33 66.67",
        "2021-03-01 1 1 0 100.00 0.00",
        "2021-07-01 1 1 0 100.00 0.00",
    ]


def test_customer_value(sales):
    assert collect_customer_values(sales()) == [
        "1 1 2021-01-01 2021-01-01 2021-06-30 1 0 180 2 150.00",
        "2 2 2021-01-01 2021-01-01 2021-07-01 0 1 181 1 80.00",
        "3 2 2021-01-15 2021-01-01 2021-01-15 1 0 0 2 40.02",
        "4 2 2021-03-01 2021-03-01 - 0 1 - 1 0.00",
        "5 1 2021-07-04 2021-07-01 - 0 1 - 1 40.00",
    ]


def test_duplicate_order_counts_as_repeat_and_increases_revenue_but_not_order_count(
    sales,
):
    assert (
        collect_customer_values(sales(ORDERS[2]))[1]
        == "2 2 2021-01-01 2021-01-01 2021-01-01 1 0 0 1 160.00"
    )


def test_null_user_key_produces_one_zero_value_row(sales):
    anonymous_order = (14, None, 1, 20210101, "delivered", "5.00")
    assert (
        collect_customer_values(sales(anonymous_order))[0]
        == "- 1 2021-01-01 2021-01-01 - 0 1 - 0 0.00"
    )


def test_order_churn_includes_recent_orders(sales):
    assert collect_as_strings(order_churn_summary(sales())) == [
        "2021-01-01 4 2 50.00",
        "2021-03-01 1 1 100.00",
        "2021-06-01 1 1 100.00",
        "2021-07-01 3 2 66.67",
        "2021-12-01 1 1 100.00",
    ]


@pytest.mark.parametrize(
    "amounts, is_anomaly",
    [
        (["0.10", "0.10", "0.10", "0.10"], False),
        (["0.10", "0.10", "0.10", "0.11"], True),
        (["0.10", "0.20", "0.30", "0.50"], False),
        (["0.10", "0.20", "0.30", "0.51"], True),
    ],
)
def test_flags_anomalies_strictly_beyond_three_standard_deviations(
    spark, table, amounts, is_anomaly
):
    orders_df = create_df(
        spark,
        "fact_orders",
        [(n, 1, 1, 20210101 + n, "placed", amount) for n, amount in enumerate(amounts)],
    )
    daily_df = daily_revenue_anomalies(
        get_valid_sales(orders_df, table("dim_date")), baseline_days=3
    )
    assert [row.is_anomaly for row in daily_df.collect()] == [is_anomaly]

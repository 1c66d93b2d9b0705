"""Tests comparing estimates with exact results. `large_shop` saturates the sketches; `awkward_shop` covers edge cases."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import run_duckdb_sql, collect_tuples
from tillwise.analytics.estimates import jobs
from tillwise.functions.rules import STAGES

SALES_SQL = "fact_orders JOIN dim_date USING (date_key) WHERE order_status NOT IN ('canceled', 'unavailable')"


@pytest.fixture(params=["large_shop", "awkward_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def collect_by_key(df):
    return {row[:-1]: row[-1] for row in collect_tuples(df)}


def assert_within_five_percent(estimates, exact_counts):
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(2, 0.05 * count)
        for key, count in exact_counts.items()
    )


def test_funnel_rollup(hostile, shop):
    exact_sql = f"""
        SELECT period, stage, count(DISTINCT session_id)
        FROM fact_events, unnest([strftime(stage_timestamp, '%Y-%m'), strftime(stage_timestamp, '%Y'), 'all']) p(period)
        WHERE stage IN {STAGES} AND session_id IS NOT NULL AND stage_timestamp IS NOT NULL GROUP BY ALL"""
    assert_within_five_percent(
        collect_by_key(jobs.approx_funnel_rollup(hostile, shop)),
        collect_by_key(run_duckdb_sql(exact_sql, shop)),
    )


def test_active_customers(hostile, shop):
    exact_sql = f"""
        WITH sales AS (SELECT * FROM {SALES_SQL} AND user_key IS NOT NULL)
        SELECT full_date + age::INT AS day, channel_id, count(DISTINCT user_key) FROM sales, range(181) r(age)
        WHERE day <= (SELECT max(full_date) FROM sales) GROUP BY ALL"""
    assert_within_five_percent(
        collect_by_key(jobs.approx_active_customers(hostile, shop)),
        collect_by_key(run_duckdb_sql(exact_sql, shop)),
    )


def test_channel_overlap(hostile, shop):
    audiences_sql = """
        SELECT channel_id, list(DISTINCT user_key) FROM fact_events JOIN dim_marketing_channel USING (channel_id)
        WHERE user_key IS NOT NULL GROUP BY ALL"""
    audiences = {
        channel: set(users)
        for channel, users in collect_tuples(run_duckdb_sql(audiences_sql, shop))
    }
    pairs = collect_tuples(jobs.approx_channel_overlap(hostile, shop))
    assert sorted(pair[:2] for pair in pairs) == sorted(
        (a, b) for a in audiences for b in audiences if a < b
    )
    for a, b, approx_union, approx_intersection in pairs:
        exact_union = len(audiences[a] | audiences[b])
        assert (
            approx_union == pytest.approx(exact_union, rel=0.02)
            and 0 <= approx_intersection <= approx_union
        )
        assert approx_intersection == pytest.approx(
            len(audiences[a] & audiences[b]), abs=0.02 * exact_union
        )


def test_order_value_quantiles(hostile, shop):
    payments_sql = f"""
        SELECT coalesce(year_month, 'all'), list_sort(list(total_payment_value))
        FROM {SALES_SQL} AND total_payment_value IS NOT NULL GROUP BY ROLLUP (year_month)"""
    payments = dict(collect_tuples(run_duckdb_sql(payments_sql, shop)))
    rows = collect_tuples(jobs.approx_order_value_quantiles(hostile, shop))
    assert sorted(row[0] for row in rows) == sorted(payments)
    for period, order_count, *quantiles in rows:
        values = payments[period]
        assert order_count == len(values) and quantiles == sorted(quantiles)
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(values, value)
            upper_rank = bisect_right(values, value)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (q + 0.002) * order_count + 1
                and upper_rank >= (q - 0.002) * order_count - 1
            )


def test_heavy_keys(hostile, shop):
    estimates = collect_by_key(jobs.approx_heavy_keys(hostile, shop))
    table_by_column = {
        "session_id": "fact_events",
        "user_key": "fact_orders",
        "product_key": "fact_order_items",
    }
    for column, table in table_by_column.items():
        counts_sql = f"SELECT {column}::VARCHAR, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY ALL"
        counts = dict(collect_tuples(run_duckdb_sql(counts_sql, shop)))
        n = sum(counts.values())
        heavy_hitters = {
            value: estimate
            for (name, value), estimate in estimates.items()
            if name == column
        }
        assert {
            value for value, count in counts.items() if count >= 0.005 * n
        } <= heavy_hitters.keys()
        for value, estimate in heavy_hitters.items():
            assert (
                counts[value] >= 0.004 * n
                and abs(estimate - counts[value]) <= 0.001 * n
            )

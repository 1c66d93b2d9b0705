"""Tests for how the revenue drill-down scales with input size."""

from tests.support import collect_as_strings, create_sequential_df, sum_plan_metric
from tillwise.analytics.revenue.drilldown import revenue_drilldown


def create_drilldown_inputs(spark, num_rows):
    tables = [
        create_sequential_df(spark, name, num_rows)
        for name in ("fact_order_items", "dim_products", "dim_users")
    ]
    return (
        *tables,
        create_sequential_df(spark, "fact_orders", num_rows),
        create_sequential_df(spark, "dim_date", 3),
    )


def test_aggregates_before_expanding_rows_for_subtotals(spark):
    small_count, large_count = (
        sum_plan_metric(
            revenue_drilldown(*create_drilldown_inputs(spark, n)),
            "Generate",
            "numOutputRows",
        )
        for n in (30, 3000)
    )
    assert 0 < small_count == large_count


def test_duplicate_customer_counts_as_one_buyer(spark):
    items_df, products_df, users_df, orders_df, dates_df = create_drilldown_inputs(
        spark, 30
    )
    expected_df, actual_df = (
        revenue_drilldown(items_df, products_df, df, orders_df, dates_df)
        for df in (users_df, users_df.union(users_df))
    )
    assert sorted(
        collect_as_strings(actual_df.drop("line_count", "revenue"))
    ) == sorted(collect_as_strings(expected_df.drop("line_count", "revenue")))

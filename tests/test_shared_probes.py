"""Tests that post-load steps share the samples used for hot key detection."""

from tests.support import assert_same_rows, run_duckdb_sql
from tillwise.analytics.retention import jobs as retention
from tillwise.analytics.revenue import jobs as revenue
from tillwise.operators.skew import RowSample
from tillwise.plain_sql import get_job_sql
from tillwise.plans.jobs import refresh_star_schema
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse


def test_refresh_samples_orders_and_items_once_each_despite_nulls_and_duplicates(
    hostile, awkward_shop, tmp_path, monkeypatch
):
    def spy_init(sample, df):
        sampled_columns.append(df.columns)
        original_init(sample, df)

    sampled_columns = []
    original_init = RowSample.__init__
    monkeypatch.setattr(RowSample, "__init__", spy_init)
    totals_df = refresh_star_schema(hostile, awkward_shop, tmp_path)
    assert [
        keys for keys in sampled_columns if {"user_key", "product_key"} & set(keys)
    ] == [
        ["user_key"],
        ["order_id", "user_key", "product_key"],
    ]
    assert_same_rows(
        totals_df, run_duckdb_sql(get_job_sql(refresh_star_schema), awkward_shop)
    )

    warehouse = Warehouse(hostile, tmp_path)
    warehouse.table("dim_products").replace(
        Tables(hostile, awkward_shop)["dim_products"]
    )
    exported_df = warehouse.export("top_category_by_state").read()
    standalone_df = revenue.top_category_by_state(hostile, tmp_path)
    # CSV does not distinguish nulls from empty strings.
    assert_same_rows(exported_df.fillna(""), standalone_df.fillna(""))
    customer_value_df = warehouse.table("fact_customer_value_180d").read()
    assert_same_rows(customer_value_df, retention.customer_value(hostile, tmp_path))

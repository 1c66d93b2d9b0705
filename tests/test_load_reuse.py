"""Tests that a load reuses intermediate results instead of rescanning the same tables."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    collect_as_strings,
    assert_same_rows,
    create_df,
    run_duckdb_sql,
    write_tables,
)
from tillwise import session
from tillwise.operators.key_index import KeyIndex
from tillwise.operators.skew import RowSample
from tillwise.plain_sql import get_job_sql
from tillwise.plans.jobs import publish_current_star
from tillwise.sources.outputs import Output
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse
from tillwise.warehouse import ledger, merges


def spy_on_method(monkeypatch, target, method_name, capture):
    """Patch a method and return a list that records ``capture(*args)`` for each call."""
    calls, original = [], getattr(target, method_name)
    monkeypatch.setattr(
        target,
        method_name,
        lambda *args: calls.append(capture(*args)) or original(*args),
    )
    return calls


def test_load_avoids_redundant_order_scans_and_join_sampling(
    hostile, awkward_shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "_ACTIONS_AT_ONCE", 1)
    sample_inputs = spy_on_method(
        monkeypatch, RowSample, "__init__", lambda _, df: df.inputFiles()
    )
    write_inputs = spy_on_method(
        monkeypatch,
        DataFrameWriter,
        "parquet",
        lambda writer, _: writer._df.inputFiles(),
    )
    totals = publish_current_star(hostile, awkward_shop, tmp_path)
    assert_same_rows(
        totals, run_duckdb_sql(get_job_sql(publish_current_star), awkward_shop)
    )
    assert [
        {"/".join(file.split("/")[-4:-2]) for file in files} for files in sample_inputs
    ] == [
        {"ledger/raw_order_items"},
        {"ledger/raw_payments"},
    ]
    # One scan each for the referenced orders, the ledger and the accepted rows.
    assert (
        sum(
            any(file.endswith("raw_orders.parquet") for file in files)
            for files in write_inputs
        )
        == 3
    )


@pytest.mark.parametrize("session_name", ["spark", "hostile"])
def test_only_ingested_revisions_update_dim_users(request, session_name, tmp_path):
    def load_batch(name, **tables):
        ledger.load(Tables(spark, write_tables(tmp_path / name, **tables)), warehouse)

    spark = request.getfixturevalue(session_name)
    warehouse = Warehouse(spark, tmp_path / "out")
    order = (1, 1, 7, "AA", 1, "placed", "2021-03-01 10:00:00")
    null_revision = (3, None, 8, "CC", *order[4:])
    null_user = (4, 1, None, "DD", *order[4:])
    load_batch(
        "first",
        raw_orders=[
            order,
            order,
            null_revision,
            null_user,
            (None, 1, 9, "EE", *order[4:]),
        ],
    )
    load_batch(
        "second",
        raw_orders=[(2, 1, 7, "BB", *order[4:])],
        raw_payments=[(1, 1, "card", "5.00")] * 2,
    )
    assert collect_as_strings(
        warehouse.table("dim_users").read().select("user_key", "customer_state")
    ) == ["7 BB"]
    orders = (
        warehouse.table("fact_orders").read().select("order_id", "total_payment_value")
    )
    assert sorted(collect_as_strings(orders)) == ["1 5.00", "2 -", "3 -", "4 -"]


def test_merge_reads_index_once_and_indexes_only_new_or_moved_orders(
    spark, tmp_path, monkeypatch
):
    def create_orders(status, *order_dates):
        return create_df(
            spark,
            "fact_orders",
            [
                (order_id, 7, 1, date_key, status, "1.00")
                for order_id, date_key in order_dates
            ],
        )

    target = Warehouse(spark, tmp_path).table("fact_orders")
    target.replace(
        merges.with_order_month(
            create_orders(
                "placed", (1, 20210101), (2, 20210101), (3, None), (4, 20210101)
            )
        )
    )
    lookups = spy_on_method(monkeypatch, KeyIndex, "_near", lambda *_: True)
    updates = create_orders(
        "shipped", (1, 20210102), (2, 20210201), (3, None), (4, None), (5, None)
    )
    for _ in range(2):
        merges.merge_orders(target, updates)
    merges.merge_orders(
        target, create_orders("placed", (None, 20210301), (6, 20210301), (6, 20210301))
    )
    merges.merge_orders(target, create_orders("placed"))
    assert len(lookups) == 4
    assert sorted(collect_as_strings(target.read().select("order_id", "date_key"))) == [
        "- 20210301",
        "1 20210102",
        "2 20210201",
        "3 -",
        "4 -",
        "5 -",
        "6 20210301",
        "6 20210301",
    ]
    index = Output(
        spark, tmp_path / "indexes", "fact_orders_by_order_id", "key_range"
    ).read()
    assert sorted(collect_as_strings(index.select("order_id", "order_month"))) == [
        "1 2021-01",
        "2 2021-01",
        "2 2021-02",
        "3 -",
        "4 -",
        "4 2021-01",
        "5 -",
        "6 2021-03",
        "6 2021-03",
    ]

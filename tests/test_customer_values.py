"""Tests comparing incremental customer values with a full recompute. Any file corruption is intentional."""

import random
from datetime import date, timedelta

import pytest

from tests.support import (
    collect_as_strings,
    assert_same_rows,
    list_parquet_files,
    create_df,
    corrupt_files,
)
from tillwise.analytics.retention.churn import customer_retention
from tillwise.analytics.retention.value import customer_value
from tillwise.functions.rules import is_valid_order
from tillwise.sources.warehouse import Warehouse
from tillwise.warehouse.customer_values import CustomerValues

ORDERS_SCHEMA = """order_id BIGINT, user_key BIGINT, channel_id BIGINT, order_date DATE, order_status STRING,
    total_payment_value DECIMAL(18,2)"""
FAR, FARTHER = 1 << 30, 1 << 40
HISTORY = [
    (1, 7, 1, "2021-01-10", "placed", "10.00"),
    (2, FAR, 2, "2021-02-10", "placed", "20.00"),
    (3, FARTHER, 3, "2021-03-10", "placed", "30.00"),
]


def init_customer_values(spark, folder, initial_orders=HISTORY):
    values = CustomerValues(Warehouse(spark, folder))
    values.start(create_df(spark, ORDERS_SCHEMA, initial_orders))
    return values


def recompute_customer_values(spark, orders):
    sales_df = create_df(spark, ORDERS_SCHEMA, orders).filter(is_valid_order())
    return customer_value(customer_retention(sales_df), sales_df)


def test_incremental_updates_match_full_recompute(hostile, tmp_path):
    rng = random.Random(3)

    def make_random_order(order_id):
        user_key = rng.choice(
            [None, 1, 1, 1, *range(2, 12), *range(FAR, FAR + 10), -FARTHER]
        )
        order_date = date(2021, 1, 1) + timedelta(
            rng.choice([0, 1, 90, 180, 181, 270, 400, 500])
        )
        status = rng.choice(["placed", "placed", "canceled", None])
        payment = rng.choice(["1.10", "-7.00", None])
        return order_id, user_key, rng.choice([1, 2, None]), order_date, status, payment

    orders = {order_id: make_random_order(order_id) for order_id in range(60)}
    values = init_customer_values(hostile, tmp_path, [*orders.values()] * 2)
    for _ in range(2):
        batch = {
            order_id: make_random_order(order_id)
            for order_id in rng.sample(range(90), 25)
        }
        orders |= batch
        values.apply(create_df(hostile, ORDERS_SCHEMA, batch.values()))
        assert_same_rows(
            values.observed(), recompute_customer_values(hostile, orders.values())
        )


def test_reassigning_order_reads_only_old_and_new_customer_partitions(spark, tmp_path):
    values = init_customer_values(spark, tmp_path)
    assert values.apply(create_df(spark, ORDERS_SCHEMA, HISTORY)).isEmpty()
    unaffected_files = {
        file
        for file in list_parquet_files(tmp_path)
        if file.parent.name == f"user_range={FARTHER}"
    }
    assert corrupt_files(unaffected_files) == 2
    changes_df = values.apply(
        create_df(spark, ORDERS_SCHEMA, [(2, 7, 2, "2021-02-10", "placed", "25.00")])
    )
    assert sorted(
        collect_as_strings(
            changes_df.select("change", "old.user_key", "new.revenue_180d")
        )
    ) == [
        f"deleted {FAR} -",
        "updated 7 35.00",
    ]
    assert unaffected_files <= list_parquet_files(tmp_path)


def test_retry_recovers_interrupted_run_and_later_sale_completes_observation_windows(
    spark, tmp_path, monkeypatch
):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    values = init_customer_values(spark, tmp_path)
    batch = [(4, 8, 1, "2021-08-09", "placed", "40.00")]
    assert values.observed().isEmpty()
    monkeypatch.setattr(values.orders, "replace_partitions", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        values.apply(create_df(spark, ORDERS_SCHEMA, batch))

    values = init_customer_values(spark, tmp_path)
    values.apply(create_df(spark, ORDERS_SCHEMA, batch))
    assert values.orders.read().count() == 4 and values.observed().count() == 2
    assert_same_rows(
        values.observed(), recompute_customer_values(spark, HISTORY + batch)
    )

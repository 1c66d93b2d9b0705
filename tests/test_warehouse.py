"""Tests for the persisted output and idempotency of the warehouse load jobs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import (
    collect_as_strings,
    assert_same_rows,
    make_calendar_rows,
    list_parquet_files,
    create_df,
    corrupt_files,
    write_tables,
)
from tillwise.analytics.retention.jobs import customer_retention
from tillwise.sources.outputs import Output
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse
from tillwise.warehouse import jobs, merges

HISTORY = {
    "dim_date": make_calendar_rows("2021-01-01", "2021-12-31"),
    "dim_users": [(1, "2021-01-10 08:00", "AA"), (2, None, "BB")],
    "fact_orders": [
        (1, 1, 1, 20210110, "placed", "10.00"),
        (2, 2, 1, 20210210, "placed", "20.00"),
        (3, 3, 1, 20210310, "placed", "30.00"),
        (4, 4, 1, 20211201, "placed", "40.00"),
    ],
}


@pytest.fixture
def shop(spark, tmp_path):
    """Write an input batch that moves February's only order to March and adds one past the end of ``dim_date``."""
    raw_orders = [
        (2, 1, 3, "CC", 1, "placed", "2021-03-20 10:00:00"),
        (2, 2, 3, "CC", 1, "canceled", "not a time"),
        (5, 1, 1, "DD", 2, "placed", "2022-06-01 10:00:00"),
    ]
    raw_payments = [(2, 1, "card", "25"), (2, 2, "card", "1,5"), (9, 1, "card", "5")]
    return write_tables(
        tmp_path / "shop", **HISTORY, raw_orders=raw_orders, raw_payments=raw_payments
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "out")


def test_invalid_orders_and_payments_are_quarantined_with_raw_values(
    spark, shop, warehouse
):
    jobs.build_fact_orders(spark, shop, warehouse.folder)
    orders = (
        warehouse.staged("quarantine/raw_orders")
        .read()
        .select("purchased_at", "reason")
    )
    payments = (
        warehouse.staged("quarantine/raw_payments")
        .read()
        .select("payment_value", "reason")
    )
    assert collect_as_strings(orders) == ["not a time malformed_purchased_at"]
    assert sorted(collect_as_strings(payments)) == [
        "1,5 malformed_payment_value",
        "5 no_accepted_order",
    ]


def test_every_distinct_order_item_is_loaded_or_quarantined(
    spark, awkward_shop, warehouse
):
    loaded_keys = jobs.build_fact_order_items(
        spark, awkward_shop, warehouse.folder
    ).select("order_id", "line_no")
    rejected_keys = (
        warehouse.staged("quarantine/raw_order_items")
        .read()
        .select("order_id", "line_no")
    )
    source_keys = (
        Tables(spark, awkward_shop)["raw_order_items"]
        .select("order_id", "line_no")
        .distinct()
    )
    assert_same_rows(loaded_keys.union(rejected_keys), source_keys)


def test_build_dim_date_does_not_insert_duplicate_dates(spark, shop, warehouse):
    assert jobs.build_dim_date(spark, shop, warehouse.folder).count() == 152
    assert jobs.build_dim_date(spark, shop, warehouse.folder).count() == 0
    dim_date = spark.read.parquet(f"{warehouse.folder}/dim_date")
    assert (dim_date.count(), len(dim_date.inputFiles())) == (365 + 152, 1)


@pytest.mark.parametrize(
    "upsert",
    [jobs.upsert_fact_orders, jobs.upsert_fact_order_items, jobs.upsert_dim_users],
)
def test_upsert_is_idempotent(spark, awkward_shop, warehouse, upsert):
    first_result = upsert(spark, awkward_shop, warehouse.folder)
    second_result = upsert(spark, awkward_shop, warehouse.folder)
    assert_same_rows(second_result, first_result.withColumn("action", lit("unchanged")))


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.upsert_fact_orders, "fact_orders"),
        (jobs.refresh_monthly_revenue, "monthly_revenue"),
    ],
)
def test_only_affected_month_partitions_are_rewritten(
    spark, shop, warehouse, tmp_path, job, table
):
    job(spark, write_tables(tmp_path / "no delivery", **HISTORY), warehouse.folder)
    target = warehouse.table(table)
    january_files, march_files = (
        target.read([month]).inputFiles() for month in ("2021-01", "2021-03")
    )
    job(spark, shop, warehouse.folder)
    assert list(target.partitions()) == ["2021-01", "2021-03", "2021-12", "2022-06"]
    assert target.read(["2021-01"]).inputFiles() == january_files
    assert target.read(["2021-03"]).inputFiles() != march_files


def test_unaffected_month_partitions_are_not_read(spark, shop, warehouse, tmp_path):
    jobs.upsert_fact_orders(
        spark, write_tables(tmp_path / "no delivery", **HISTORY), warehouse.folder
    )
    target = warehouse.table("fact_orders")
    assert (
        corrupt_files(
            file
            for month in ("01", "12")
            for file in Path(target.path).glob(f"*=2021-{month}/*.parquet")
        )
        == 2
    )
    files_before = list_parquet_files(Path(target.path))
    preview = jobs.preview_order_merge(spark, shop, warehouse.folder)
    assert sorted(collect_as_strings(preview)) == [
        "2021-02 0 0 0 1 -20.00",
        "2021-03 0 0 1 0 25.00",
        "2022-06 1 0 0 0 0.00",
    ]
    assert list_parquet_files(Path(target.path)) == files_before
    jobs.upsert_fact_orders(spark, shop, warehouse.folder)
    merged = target.read(["2021-02", "2021-03", "2022-06"]).select(
        "order_id", "order_month"
    )
    assert sorted(collect_as_strings(merged)) == ["2 2021-03", "3 2021-03", "5 2022-06"]


def test_order_index_handles_partition_moves_interrupted_merge_and_reload(
    spark, warehouse, monkeypatch
):
    def make_order_df(date_key):
        return create_df(spark, "fact_orders", [(1, 7, 1, date_key, "placed", "1.00")])

    def merge_and_get_date_keys(date_key):
        merges.merge_orders(target, make_order_df(date_key))
        return collect_as_strings(target.read().select("date_key"))

    def simulate_crash(*_):
        raise InterruptedError

    target = warehouse.table("fact_orders").replace(
        merges.with_order_month(make_order_df(20210101))
    )
    assert [merge_and_get_date_keys(date_key) for date_key in (None, 20210301)] == [
        ["-"],
        ["20210301"],
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(target, "replace_partitions", simulate_crash)
        merge_and_get_date_keys(20210401)
    assert merge_and_get_date_keys(20210501) == ["20210501"]
    Output(spark, warehouse.folder, "fact_orders", "order_month").replace(
        merges.with_order_month(make_order_df(20220101))
    )
    assert merge_and_get_date_keys(20210601) == ["20210601"]


@pytest.mark.parametrize("job", [jobs.upsert_dim_users, jobs.customer_state_history])
def test_unaffected_user_partitions_are_not_read_or_rewritten(
    spark, warehouse, tmp_path, job
):
    users = [(1, None, "AA"), (5 << 30, None, "BB")]
    job(spark, write_tables(tmp_path / "before", dim_users=users), warehouse.folder)
    unaffected_files = {
        file
        for file in list_parquet_files(tmp_path / "out")
        if file.parent.name == f"user_range={5 << 30}"
    }
    assert corrupt_files(unaffected_files)
    batch_dir = write_tables(
        tmp_path / "delivery",
        raw_orders=[(1, 1, 1, "CC", 1, "placed", "2021-03-20 10:00:00")],
    )
    result = job(spark, batch_dir, warehouse.folder)
    assert unaffected_files <= list_parquet_files(tmp_path / "out")
    updated_partition = spark.read.parquet(
        *(file for file in result.inputFiles() if "user_range=0" in file)
    )
    assert "CC" in collect_as_strings(updated_partition.select("customer_state"))


def test_monthly_revenue_refresh_is_idempotent(spark, shop, warehouse):
    for _ in range(2):
        assert sorted(
            collect_as_strings(
                jobs.refresh_monthly_revenue(spark, shop, warehouse.folder)
            )
        ) == [
            "2021-01 1 1 10.00 False",
            "2021-03 1 2 55.00 True",
            "2021-12 1 1 40.00 False",
            "2022-06 2 1 - True",
        ]


def test_incremental_retention_refresh_matches_full_rebuild(spark, shop, warehouse):
    changes = jobs.refresh_customer_retention(spark, shop, warehouse.folder).select(
        "user_key", "change"
    )
    assert sorted(collect_as_strings(changes)) == [
        "1 updated",
        "2 deleted",
        "3 updated",
        "4 inserted",
    ]
    assert jobs.refresh_customer_retention(spark, shop, warehouse.folder).isEmpty()

    jobs.build_dim_date(spark, shop, warehouse.folder)
    jobs.upsert_fact_orders(spark, shop, warehouse.folder)
    assert_same_rows(
        warehouse.table("fact_customer_retention").read(),
        customer_retention(spark, warehouse.folder),
    )


def test_retention_refresh_ignores_table_built_from_duplicate_orders(
    spark, sample_shop, warehouse
):
    customer_retention(spark, sample_shop, warehouse.folder)
    changes = jobs.refresh_customer_retention(spark, sample_shop, warehouse.folder)
    assert_same_rows(changes, jobs.refresh_customer_retention(spark, sample_shop))


def test_unaffected_order_item_partitions_are_not_rewritten(spark, warehouse, tmp_path):
    recent_order_id = 5 << 30
    history = {
        "fact_order_items": [
            (order_id, 1, 7, 5, "1.00") for order_id in (-1, 1, recent_order_id)
        ]
    }
    jobs.upsert_fact_order_items(
        spark, write_tables(tmp_path / "before", **history), warehouse.folder
    )
    target = warehouse.table("fact_order_items")
    files_before = set(target.read().inputFiles())
    order = (recent_order_id + 1, 1, 7, "AA", 1, "placed", "2021-03-20 10:00:00")
    batch_dir = write_tables(
        tmp_path / "delivery",
        raw_orders=[order],
        raw_order_items=[(recent_order_id + 1, 1, 5, "2")],
    )
    assert jobs.upsert_fact_order_items(spark, batch_dir, warehouse.folder).count() == 4
    assert (len(files_before), len(files_before & set(target.read().inputFiles()))) == (
        3,
        2,
    )


def test_state_history_handles_replayed_late_and_corrected_orders(
    spark, warehouse, tmp_path
):
    def load_and_get_history(batch_name, *raw_orders):
        batch_dir = write_tables(
            tmp_path / batch_name, **HISTORY, raw_orders=raw_orders
        )
        versions = jobs.customer_state_history(spark, batch_dir, warehouse.folder)
        projected = versions.select(
            "user_key", "version", "customer_state", F.month("valid_from"), "is_current"
        )
        return sorted(collect_as_strings(projected))

    initial_orders = [
        (10, 1, 1, "CC", 1, "placed", "2022-01-01 00:00:00"),
        (11, 1, 1, "CC", 1, "placed", "2022-03-01 00:00:00"),
        (12, 1, 2, "ZZ", 1, "placed", "2022-02-01 00:00:00"),
    ]
    expected_history = [
        "1 1 AA - False",
        "1 2 CC 1 True",
        "2 1 BB - False",
        "2 2 ZZ 2 True",
    ]
    assert load_and_get_history("first", *initial_orders) == expected_history
    assert load_and_get_history("again", *initial_orders) == expected_history
    assert load_and_get_history(
        "reassigned", (12, 2, 1, "ZZ", 1, "placed", "2022-02-01 00:00:00")
    ) == [
        "1 1 AA - False",
        "1 2 CC 1 False",
        "1 3 ZZ 2 False",
        "1 4 CC 3 True",
        "2 1 BB - True",
    ]

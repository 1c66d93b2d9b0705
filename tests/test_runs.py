"""Tests for restartable pipeline runs, including resuming after an interruption."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.support import (
    collect_as_strings,
    assert_same_rows,
    write_raw_csv_files,
    create_df,
    corrupt_files,
    run_duckdb_sql,
    collect_tuples,
    write_tables,
)
from tillwise.directory import BATCH_JOBS
from tillwise.plain_sql import get_job_sql
from tillwise.plans.imports import FINANCIAL_REPORTS, import_star, load_delivery
from tillwise.plans.jobs import refresh_star_schema, refresh_warehouse, run_all_reports
from tillwise.sources.outputs import Output
from tillwise.sources.schemas import RAW_TABLES, SchemaError
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.ingest import ingest_delivery


@contextmanager
def publishing(stop_at: str | None = None):
    """Record published table names and raise ``InterruptedError`` just before ``stop_at`` is committed."""
    published = []

    def spy_on_commit(commit):
        def wrapper(table, *args):
            if Path(table.path).name == stop_at:
                raise InterruptedError
            published.append(Path(table.path).name)
            return commit(table, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Output, "_commit", spy_on_commit(Output._commit))
        yield published


def test_interrupted_report_run_resumes_with_unfinished_reports(
    spark, awkward_shop, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    with publishing(stop_at="aov_trend") as published_before, pytest.raises(
        InterruptedError
    ):
        run_all_reports(spark, awkward_shop, tmp_path)
    assert not warehouse.report("aov_trend").exists()

    with publishing() as published_after:
        manifest = collect_tuples(run_all_reports(spark, awkward_shop, tmp_path))
    assert published_before and sorted(published_before + published_after) == sorted(
        name for name, _, _ in manifest
    )
    assert len(manifest) == 9
    for name, row_count, column_count in manifest:
        expected = run_duckdb_sql(get_job_sql(BATCH_JOBS[name]), awkward_shop)
        assert (row_count, column_count) == expected.shape
        assert_same_rows(warehouse.report(name).read(), expected)


def test_empty_reports_are_published_and_new_input_replaces_them(spark, tmp_path):
    input_dir = write_tables(tmp_path / "shop")
    assert [
        report.row_count
        for report in run_all_reports(spark, input_dir, tmp_path / "out").collect()
    ] == [0] * 9
    write_tables(tmp_path / "shop", fact_events=[("N-1", 1, "session_start", 1)])
    assert ("conversion_funnel", 1, 6) in collect_tuples(
        run_all_reports(spark, input_dir, tmp_path / "out")
    )


def test_missing_column_fails_report_run_before_any_write(spark, tmp_path):
    input_dir = write_tables(tmp_path / "shop")
    Output(spark, input_dir, "dim_products").replace(
        create_df(spark, "product_key BIGINT", [(1,)])
    )
    with pytest.raises(SchemaError, match="category_name"):
        run_all_reports(spark, input_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_resumed_refresh_matches_uninterrupted_refresh(spark, awkward_shop, tmp_path):
    baseline = Warehouse(spark, tmp_path / "unbroken")
    resumed = Warehouse(spark, tmp_path / "stopped")
    expected = refresh_warehouse(spark, awkward_shop, baseline.folder)
    for stop_at in ("raw_payments", "fact_customer_value_180d"):
        with publishing(stop_at), pytest.raises(InterruptedError):
            refresh_warehouse(spark, awkward_shop, resumed.folder)
    with publishing() as published:
        assert_same_rows(
            refresh_warehouse(spark, awkward_shop, resumed.folder), expected
        )

    assert published == ["fact_customer_value_180d", "order_churn_summary"]
    quarantine_tables = ("quarantine/raw_orders", "quarantine/raw_payments")
    for name in (
        "dim_date",
        "dim_users",
        "fact_orders",
        "fact_order_items",
        *quarantine_tables,
    ):
        assert_same_rows(resumed.table(name).read(), baseline.table(name).read())
    assert_same_rows(
        *(
            warehouse.table("fact_customer_retention").read()
            for warehouse in (resumed, baseline)
        )
    )
    assert_same_rows(
        resumed.export("order_churn_summary").read(),
        baseline.export("order_churn_summary").read(),
    )


def test_incremental_deliveries_accumulate_in_warehouse(spark, tmp_path):
    deliveries = [
        [
            (1, 1, 7, "AA", 1, "placed", "2021-01-05 10:00:00"),
            (2, 1, 7, "AA", 1, "canceled", "2021-02-01 10:00:00"),
        ],
        [
            (2, 2, 7, "AA", 1, "placed", "2021-02-01 10:00:00"),
            (3, 1, 8, "AA", 1, "placed", "2021-12-01 10:00:00"),
        ],
    ]
    for index, raw_orders in enumerate(deliveries):
        payments = [(order[0], 1, "card", "10") for order in raw_orders]
        delivery_dir = write_tables(
            tmp_path / str(index), raw_orders=raw_orders, raw_payments=payments
        )
        cohorts_df = refresh_warehouse(spark, delivery_dir, tmp_path / "out")
    assert [row[1:] for row in collect_tuples(cohorts_df)] == [(1, 1, 20)]


def test_empty_inbox_leaves_history_unchanged(spark, awkward_shop, tmp_path):
    for table in RAW_TABLES:
        (tmp_path / "inbox" / table).mkdir(parents=True)
    assert ingest_delivery(spark, tmp_path / "inbox", tmp_path).isEmpty()
    refresh_warehouse(spark, tmp_path / "landed", tmp_path, history_dir=awkward_shop)
    assert_same_rows(
        Tables(spark, tmp_path)["fact_orders"],
        Tables(spark, awkward_shop)["fact_orders"].distinct(),
    )


def test_landed_deliveries_are_read_once_and_quarantine_is_deduplicated(
    spark, empty_shop, tmp_path
):
    def ingest_and_refresh(file_name, **csv_by_table):
        write_raw_csv_files(tmp_path / "inbox", file_name, **csv_by_table)
        ingest_delivery(spark, tmp_path / "inbox", tmp_path)
        refresh_warehouse(spark, tmp_path / "landed", tmp_path, history_dir=empty_shop)
        quarantined_df = (
            Warehouse(spark, tmp_path).table("quarantine/raw_payments").read()
        )
        return sorted(collect_as_strings(quarantined_df.select("order_id", "reason")))

    payments_csv = "1,1,card,10,\n2,1,card,20,\n9,1,card,90,\n"
    monday = {
        "raw_orders": "1,1,7,AA,1,placed,2021-01-05 10:00:00,\n",
        "raw_payments": payments_csv,
    }
    assert ingest_and_refresh("monday.csv", **monday) == [
        "2 no_accepted_order",
        "9 no_accepted_order",
    ]
    # Corrupt Monday's landed files so that any attempt to reread them fails.
    assert corrupt_files(tmp_path.glob("landed/raw_*/batch=*/*.parquet"))
    tuesday = {
        "raw_orders": "2,1,8,AA,1,placed,2021-01-06 10:00:00,\n",
        "raw_payments": "1,2,card,5,\n9,1,card,90,\n",
    }
    assert ingest_and_refresh("tuesday.csv", **tuesday) == ["9 no_accepted_order"]
    payment_totals_df = Tables(spark, tmp_path)["fact_orders"].select(
        "order_id", "total_payment_value"
    )
    assert sorted(collect_as_strings(payment_totals_df)) == ["1 15.00", "2 20.00"]


def test_load_tracks_pending_and_superseded_records_and_is_idempotent(spark, tmp_path):
    def make_order(revision, user_key, state):
        return 1, revision, user_key, state, 1, "placed", "2021-01-05 10:00:00"

    deliveries = [
        {
            "raw_order_items": [(1, 1, 5, "2.50"), (1, 2, 5, "2,50")],
            "raw_payments": [(2, 1, "card", "1")],
        },
        {"raw_orders": [make_order(2, 7, "AA")]},
        {
            "raw_orders": [
                make_order(1, 6, "ZZ"),
                make_order(3, 8, "BB"),
                make_order(2, 7, "AA"),
            ]
        },
    ]
    delivery_dirs = [
        write_tables(tmp_path / str(index), **tables)
        for index, tables in enumerate(deliveries)
    ]
    for delivery_dir in [*delivery_dirs, delivery_dirs[1]]:
        outcomes_df = load_delivery(spark, delivery_dir, tmp_path / "out")
    assert sorted(collect_as_strings(outcomes_df)) == [
        "raw_order_items 1 1 1 loaded 2",
        "raw_order_items 1 2 1 malformed -",
        "raw_orders 1 1 3 superseded -",
        "raw_orders 1 2 2 superseded 2",
        "raw_orders 1 3 3 loaded 3",
        "raw_payments 2 1 1 waiting -",
    ]
    assert collect_as_strings(Tables(spark, tmp_path / "out")["fact_order_items"]) == [
        "1 1 8 5 2.50"
    ]


def test_delivery_without_order_items_loads_pending_items_and_updates_existing_ones(
    spark, tmp_path
):
    first_delivery_dir = write_tables(
        tmp_path / "first",
        raw_orders=[(1, 1, 7, "AA", 1, "placed", "2021-01-05 10:00:00")],
        raw_order_items=[(1, 1, 5, "2.50"), (2, 1, 5, "4.00")],
    )
    load_delivery(spark, first_delivery_dir, tmp_path / "out")
    orders = [
        (1, 2, 8, "AA", 1, "placed", "2021-01-05 10:00:00"),
        (2, 1, 9, "AA", 1, "placed", "2021-01-06 10:00:00"),
    ]
    for name, rows in {"raw_orders": orders, "raw_payments": []}.items():
        create_df(spark, name, rows).write.parquet(f"{tmp_path}/second/{name}.parquet")
    assert (
        load_delivery(spark, tmp_path / "second", tmp_path / "out")
        .filter("status = 'waiting'")
        .isEmpty()
    )
    assert sorted(
        collect_as_strings(Tables(spark, tmp_path / "out")["fact_order_items"])
    ) == ["1 1 8 5 2.50", "2 1 9 5 4.00"]


def test_spend_correction_republishes_only_exports(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "shop",
        dim_marketing_channel=[(1, "search", "Paid")],
        fact_channel_spend=[(1, "2021-01", "30.00")],
        raw_orders=[(1, 1, 7, "AA", 1, "placed", "2021-01-05 10:00:00")],
    )
    refresh_star_schema(spark, input_dir, tmp_path / "out")
    corrected_df = create_df(spark, "fact_channel_spend", [(1, "2021-01", "45.00")])
    Output(spark, input_dir, "fact_channel_spend").replace(corrected_df)
    with publishing() as published:
        refresh_star_schema(spark, input_dir, tmp_path / "out")
    assert sorted(published) == [
        "cac_by_channel_month",
        "order_churn_summary",
        "top_category_by_state",
    ]
    cac_df = Warehouse(spark, tmp_path / "out").export("cac_by_channel_month").read()
    assert collect_as_strings(cac_df) == ["search 2021-01 1 45.00 45.00"]


def test_new_customer_appears_in_cac_and_category_exports(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "shop",
        dim_marketing_channel=[(1, "search", "Paid")],
        dim_products=[(5, "books")],
        fact_channel_spend=[(1, "2021-01", "30.00")],
        raw_orders=[(1, 1, 7, "AA", 1, "placed", "2021-01-05 10:00:00")],
        raw_order_items=[(1, 1, 5, "2.50")],
    )
    for _ in range(2):
        totals_df = refresh_star_schema(
            spark, input_dir, tmp_path / "out", f"{tmp_path}/dashboard"
        )
        assert collect_as_strings(totals_df) == ["2021-01 AA 1 0.00 1 2.50 1"]
    assert {
        file.name: file.read_text().splitlines()[1:]
        for file in tmp_path.glob("dashboard/*/*.csv")
    } == {
        "cac_by_channel_month.csv": ["search,2021-01,1,30.00,30.00"],
        "top_category_by_state.csv": ["AA,books,2.50"],
        "order_churn_summary.csv": ["2021-01-01,1,1,100.00"],
    }


def test_import_publishes_financial_reports_or_fails_before_any_write(
    spark, awkward_shop, tmp_path
):
    import_star(spark, awkward_shop, tmp_path / "out")
    for name in FINANCIAL_REPORTS:
        expected = run_duckdb_sql(get_job_sql(BATCH_JOBS[name]), awkward_shop)
        assert_same_rows(spark.read.parquet(f"{tmp_path}/out/reports/{name}"), expected)

    input_dir = write_tables(tmp_path / "shop")
    Output(spark, input_dir, "fact_order_items").replace(
        create_df(spark, "fact_order_items", []).drop("line_no")
    )
    with pytest.raises(SchemaError, match="line_no"):
        import_star(spark, input_dir, tmp_path / "refused")
    assert not (tmp_path / "refused").exists()

"""Tests for the published and repaired star schemas, including reads by external engines."""

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.support import (
    collect_as_strings,
    assert_same_rows,
    make_calendar_rows,
    list_parquet_files,
    run_duckdb_sql,
    collect_tuples,
    write_tables,
)
from tests.test_runs import publishing
from tillwise.plain_sql import get_job_sql
from tillwise.plans.jobs import publish_current_star
from tillwise.sources.schemas import STAR_TABLES, get_schema
from tillwise.sources.tables import Tables
from tillwise.warehouse.jobs import repair_star_schema
from tillwise.warehouse.repair import DIMENSION_KEYS


def test_interrupted_publish_resumes_to_merged_star_and_copies_only_changes(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path / "shop",
        dim_date=make_calendar_rows("2021-01-01", "2021-02-28"),
        dim_users=[(7, None, "AA"), (5 << 30, None, "BB")],
        fact_events=[("N-1", 1, "session_start", 1)] * 2,
        fact_orders=[
            (1, 7, 1, 20210105, "placed", "10.00"),
            *[(2, 7, 1, 20210205, "placed", "20.00")] * 2,
        ],
        raw_orders=[(2, 1, 7, "CC", 1, "placed", "2021-03-01 10:00:00")],
    )

    def read_published_orders():
        return sorted(
            duckdb.sql(
                f"SELECT order_id, date_key FROM '{tmp_path}/star/fact_orders/*.parquet'"
            ).fetchall()
        )

    with publishing(stop_at="loads"), pytest.raises(InterruptedError):
        publish_current_star(spark, input_dir, tmp_path / "out", tmp_path / "star")
    files_before = list_parquet_files(tmp_path / "star")
    assert read_published_orders() == [(1, 20210105), (2, 20210205)]

    for _ in range(2):
        totals_df = publish_current_star(
            spark, input_dir, tmp_path / "out", tmp_path / "star"
        )
        assert_same_rows(
            totals_df, run_duckdb_sql(get_job_sql(publish_current_star), input_dir)
        )
        assert read_published_orders() == [(1, 20210105), (2, 20210301)]
    replaced_tables = sorted(
        file.parent.name
        for file in files_before - list_parquet_files(tmp_path / "star")
    )
    assert replaced_tables == ["dim_date", "dim_users", "fact_orders"]
    for name in STAR_TABLES:
        assert spark.read.parquet(f"{tmp_path}/star/{name}").schema == get_schema(name)
        assert (
            pq.read_table(tmp_path / "star" / name).column_names
            == get_schema(name).names
        )


def test_star_repair_accounts_for_every_row_and_is_idempotent(
    spark, awkward_shop, tmp_path
):
    added_keys = collect_tuples(repair_star_schema(spark, awkward_shop, tmp_path))
    original = Tables(spark, awkward_shop)
    repaired = Tables(spark, tmp_path / "repaired")
    assert (
        added_keys
        and repair_star_schema(
            spark, tmp_path / "repaired", tmp_path / "again"
        ).isEmpty()
    )
    for name in STAR_TABLES:
        assert_same_rows(
            Tables(spark, tmp_path / "again/repaired")[name], repaired[name]
        )
        if name in DIMENSION_KEYS:
            new_keys_df = (
                repaired[name].exceptAll(original[name]).select(DIMENSION_KEYS[name])
            )
            assert sorted(collect_tuples(new_keys_df)) == sorted(
                row[1:2] for row in added_keys if row[0] == name
            )
        elif (tmp_path / "repaired/removed" / name).exists():
            assert_same_rows(repaired[name], original[name].distinct())
            removed_df = spark.read.parquet(f"{tmp_path}/repaired/removed/{name}")
            assert_same_rows(repaired[name].union(removed_df), original[name])
        else:
            assert_same_rows(repaired[name], original[name])


def test_placeholder_dimension_rows_infer_attributes_only_from_facts(hostile, tmp_path):
    orders = [
        (1, 7, 9, 20210314, "canceled"),
        (2, 7, None, 20210315, "placed"),
        (3, 8, None, 1, "placed"),
    ]
    input_dir = write_tables(
        tmp_path,
        dim_date=make_calendar_rows("2021-03-01", "2021-03-31"),
        fact_orders=orders,
    )
    repair_star_schema(hostile, input_dir, input_dir)
    repaired = Tables(hostile, tmp_path / "repaired")
    assert sorted(collect_as_strings(repaired["dim_users"])) == [
        "7 2021-03-14 00:00:00 -",
        "8 - -",
    ]
    assert collect_as_strings(repaired["dim_marketing_channel"]) == [
        "9 unknown unknown - -"
    ]

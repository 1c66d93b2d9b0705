"""Test reading and replacing catalog tables while preserving unrelated ones."""

from decimal import Decimal

import pyarrow as pa
import pytest

from tests.support import (
    collect_as_strings,
    assert_same_rows,
    make_calendar_rows,
    create_df,
    run_duckdb_sql,
    collect_tuples,
    write_tables,
)
from tillwise.directory import BATCH_JOBS
from tillwise.operators.joins import fits_broadcast
from tillwise.plain_sql import get_job_sql
from tillwise.plans.jobs import run_on_named_tables
from tillwise.plans.named import NAMED_TABLES, rebuild_named_tables
from tillwise.sources.namespace import Namespace
from tillwise.sources.schemas import ALL_TABLES, STAR_TABLES, SchemaError
from tillwise.sources.tables import Tables, register_tables
from tillwise.sources.warehouse import Warehouse


@pytest.fixture
def namespace(spark):
    return Namespace.new(spark)


def list_table_names(namespace):
    return {
        row.tableName
        for row in namespace.spark.sql(f"SHOW TABLES IN {namespace.name}").collect()
        if row.namespace
    }


def compute_expected_tables(folder):
    return {
        name: run_duckdb_sql(get_job_sql(BATCH_JOBS[report]), folder)
        for name, report in NAMED_TABLES.items()
    }


def compute_expected_profile(tables):
    for name, table in tables.items():
        for field, column in zip(table.schema, table.columns):
            values = column.drop_null().to_pylist()
            is_numeric = pa.types.is_integer(field.type) or pa.types.is_decimal(
                field.type
            )
            total = sum(map(Decimal, values)) if is_numeric and values else None
            yield name, field.name, len(column), column.null_count, len(
                set(values)
            ), total


def test_catalog_tables_reflect_latest_run_after_inputs_are_replaced(
    spark, namespace, empty_shop, awkward_shop
):
    spark.range(2).write.saveAsTable(f"{namespace.name}.unrelated")
    for data_dir in (empty_shop, awkward_shop):
        expected = compute_expected_tables(data_dir)
        assert sorted(
            collect_tuples(run_on_named_tables(spark, data_dir, namespace.name))
        ) == sorted(compute_expected_profile(expected))
        for name, expected_table in expected.items():
            assert_same_rows(
                spark.sql(f"SELECT * FROM {namespace.name}.{name}"), expected_table
            )
    assert list_table_names(namespace) == {*STAR_TABLES, *NAMED_TABLES, "unrelated"}
    assert spark.table(f"{namespace.name}.unrelated").count() == 2


def test_missing_table_fails_before_any_write(spark, namespace, awkward_shop):
    register_tables(awkward_shop, STAR_TABLES[1:], namespace)
    with pytest.raises(SchemaError, match="fact_events: no readable table in catalog:"):
        rebuild_named_tables(spark, namespace.name)
    assert (
        list_table_names(namespace) == set(STAR_TABLES[1:])
        and not Warehouse(spark, str(namespace)).contents()
    )


@pytest.mark.parametrize("kind", ["TABLE {} USING parquet", "VIEW {}"])
def test_conflicting_managed_table_or_view_is_renamed(spark, namespace, kind):
    spark.sql(
        f"CREATE {kind.format(namespace.qualified('picks'))} AS SELECT 'theirs' AS owner"
    )
    Warehouse(spark, str(namespace)).table("picks").replace(
        create_df(spark, "n INT", [(1,)])
    )
    (backup_name,) = list_table_names(namespace) - {"picks"}
    assert [
        collect_as_strings(namespace.open(name)) for name in ("picks", backup_name)
    ] == [["1"], ["theirs"]]


def test_jobs_read_and_upsert_catalog_tables(spark, namespace, tmp_path):
    data_dir = write_tables(
        tmp_path / "it's a shop",
        dim_date=make_calendar_rows("2021-01-01", "2021-03-31"),
        fact_orders=[
            (1, 7, 1, 20210105, "placed", "10.00"),
            (2, 7, 1, None, "placed", "20.00"),
        ],
        raw_orders=[(1, 1, 7, "AA", 1, "placed", "2021-03-05 10:00:00")],
        raw_payments=[(1, 1, "card", "30")],
    )
    register_tables(data_dir, ALL_TABLES, namespace)
    BATCH_JOBS["upsert_fact_orders"](spark, str(namespace), str(namespace))
    merged_df = spark.sql(
        f"SELECT order_id, order_month FROM {namespace.name}.fact_orders"
    )
    assert sorted(collect_as_strings(merged_df)) == ["1 2021-03", "2 -"]
    BATCH_JOBS["store_daily_revenue"](spark, str(namespace), str(namespace))
    assert collect_as_strings(
        spark.sql(f"SELECT sum(revenue) FROM {namespace.name}.daily_revenue")
    ) == ["30.00"]
    assert (
        Tables(spark, data_dir)["fact_orders"].filter("date_key = 20210105").count()
        == 1
    )


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_broadcast_size_estimate_reflects_current_table_files(
    spark, namespace, partition_by
):
    table = Warehouse(spark, str(namespace)).table("picks", partition_by)

    def overwrite_and_read(num_rows):
        table.replace(
            spark.range(num_rows).selectExpr("xxhash64(id) AS pick", "id % 2 AS part")
        )
        return namespace.open("picks")

    assert fits_broadcast(overwrite_and_read(10))
    spark.sql(f"ANALYZE TABLE {namespace.qualified('picks')} COMPUTE STATISTICS")
    assert not fits_broadcast(overwrite_and_read(2_000_000))

"""Tests for table storage, input schema validation and scratch space."""

import threading
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql.functions import assert_true, col, lit

from tests.support import (
    collect_as_strings,
    assert_same_rows,
    list_parquet_files,
    create_df,
    collect_tuples,
    write_tables,
)
from tillwise.sources import outputs
from tillwise.sources.files import Folder
from tillwise.sources.outputs import Output
from tillwise.sources.schemas import SchemaError, conform_to_schema
from tillwise.sources.scratch import materialize, release, get_checkpoint_folder
from tillwise.sources.tables import Tables


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "part STRING, n INT", values)


@pytest.fixture
def opened(spark, tmp_path):
    """Return a factory that opens a table with a fresh ``Output``, simulating a new run."""
    return lambda partition_by=None, name="table": Output(
        spark, tmp_path, name, partition_by
    )


def read_as_external_engine(table):
    """Return the table's sorted rows as read by DuckDB, or None if its path does not exist."""
    if not Path(table.path).exists():
        return None
    return sorted(
        duckdb.sql(f"SELECT part, n FROM '{table.path}/**/*.parquet'").fetchall()
    )


def test_replace_overwrites_existing_rows(opened, rows):
    opened().replace(rows(("a", 1), ("b", 2)))
    opened().replace(rows(("c", 3)))
    assert (
        collect_tuples(opened().read())
        == read_as_external_engine(opened())
        == [("c", 3)]
    )


def test_replace_can_read_from_target_table(opened, rows):
    table = opened().replace(rows(("a", 0)))
    for _ in range(3):
        table.replace(table.read().withColumn("n", col("n") + 1))
    assert collect_tuples(table.read()) == [("a", 3)]


def test_failed_write_leaves_existing_table_readable(spark, opened, rows):
    table = opened().replace(rows(("a", 1)))
    failing_df = spark.range(8).select(
        lit("b").alias("part"), assert_true(col("id") < 7).cast("int").alias("n")
    )
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="is not true"):
            write(failing_df)
    assert collect_tuples(table.read()) == read_as_external_engine(table) == [("a", 1)]


def test_partitions_are_replaced_or_cleared_without_touching_others(opened, rows):
    table = opened("part").replace(
        rows(("a/b=%é*", 1), (None, 2), ("gone", 3), ("kept", 4))
    )
    untouched_files = table.read(["kept"]).inputFiles()
    table.replace_partitions(
        rows(("a/b=%é*", 10), (None, 20)), ["a/b=%é*", None, "gone"]
    )
    assert set(collect_tuples(table.read())) == {
        ("a/b=%é*", 10),
        (None, 20),
        ("kept", 4),
    }
    assert table.read(["kept"]).inputFiles() == untouched_files


@pytest.mark.parametrize("partitions", [None, ["a", "gone"]])
def test_commit_interrupted_at_any_rename_never_exposes_partial_data(
    opened, rows, monkeypatch, partitions
):
    monkeypatch.setattr(outputs, "STALLED_SECONDS", 0)
    old_rows = [("a", 1), ("gone", 2), ("kept", 3)]
    incoming_rows = [("a", 4), ("kept", 5), ("new", 6)]
    original_rename = Folder.publish
    new_rows = sorted([*incoming_rows, ("kept", 3)]) if partitions else incoming_rows

    def write_with_interruption(renames_left, table):
        def rename_or_interrupt(*args):
            if next(renames_left) == 0:
                raise InterruptedError
            original_rename(*args)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Folder, "publish", rename_or_interrupt)
            try:
                (
                    table.replace_partitions(rows(*incoming_rows), partitions)
                    if partitions
                    else table.replace(rows(*incoming_rows))
                )
            except InterruptedError:
                return True
        return False

    for rename_count in count():
        table = opened("part", f"table{rename_count}").replace(rows(*old_rows))
        interrupted = write_with_interruption(count(rename_count, -1), table)
        assert read_as_external_engine(table) in (old_rows, None, new_rows)
        assert (
            sorted(collect_tuples(opened("part", table.name).read()))
            == read_as_external_engine(table)
            == (new_rows if rename_count else old_rows)
        )
        if not interrupted:
            break


def test_reader_waits_for_active_writer_without_renaming_files(
    opened, rows, monkeypatch
):
    table = opened("part").replace(rows(("a", 1), ("b", 2)))
    original_rename = Folder.publish
    rename_threads = set()
    read_futures = []

    def rename_with_concurrent_read(*args):
        rename_threads.add(threading.current_thread())
        original_rename(*args)
        read_futures.append(
            reader_pool.submit(lambda: sorted(collect_tuples(opened("part").read())))
        )
        time.sleep(0.2)

    with ThreadPoolExecutor(1) as reader_pool:
        monkeypatch.setattr(Folder, "publish", rename_with_concurrent_read)
        table.replace_partitions(rows(("a", 3)), ["a"])
    assert rename_threads == {threading.current_thread()}
    assert all(future.result() == [("a", 3), ("b", 2)] for future in read_futures)


def test_append_is_idempotent_per_label(opened, rows):
    for label in ["first", "first", "second"]:
        opened().declare(rows().schema).append(rows((label, 1)), label)
    assert sorted(collect_tuples(opened().read())) == [("first", 1), ("second", 1)]


def test_append_never_rewrites_existing_files(opened, rows):
    table = opened("part").declare(rows().schema)
    files = set()
    for n, part in enumerate(["quiet", "busy", "busy"]):
        files, previous_files = (
            set(table.append(rows((part, n))).read().inputFiles()),
            files,
        )
        assert previous_files < files
    assert read_as_external_engine(table) == [("busy", 1), ("busy", 2), ("quiet", 0)]


def test_output_exposes_latest_version_and_archives_previous_version(
    spark, tmp_path, rows
):
    Output(spark, tmp_path, "report").replace(rows(("a", 1)))
    output = Output(spark, tmp_path, "report")
    with pytest.raises(Exception, match="is not true"):
        output.replace(
            spark.range(8).select(assert_true(col("id") < 7).cast("int").alias("n"))
        )
    output.replace(output.read().withColumn("n", col("n") + 1))
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/report")) == [("a", 2)]
    assert collect_tuples(
        spark.read.parquet(*map(str, tmp_path.glob("_earlier/report-*")))
    ) == [("a", 1)]


def test_output_does_not_overwrite_unmanaged_directory(spark, tmp_path, rows):
    (tmp_path / "report").mkdir()
    with pytest.raises(FileExistsError):
        Output(spark, tmp_path, "report").replace(rows(("a", 1)))


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_cleanup_removes_only_files_from_same_run(opened, tmp_path, rows, partition_by):
    def overwrite(table, n):
        (
            table.replace_partitions(rows(("a", n)), ["a"])
            if partition_by
            else table.replace(rows(("a", n)))
        )

    opened(partition_by).replace(rows(("a", 0)))
    (tmp_path / "table/_notes.txt").write_text("not ours")
    table = opened(partition_by)
    for n, writer in enumerate([table, table, opened(partition_by), table, table], 1):
        overwrite(writer, n)
    retained_rows = [
        duckdb.sql(f"SELECT n FROM '{file}'").fetchall()
        for file in list_parquet_files(tmp_path)
    ]
    assert sorted(n for file_rows in retained_rows for (n,) in file_rows) == [
        0,
        2,
        3,
        5,
    ] and list(tmp_path.rglob("_notes.txt"))


def test_write_fails_when_concurrent_writer_commits_first(
    spark, opened, tmp_path, rows
):
    class SlowOutput(Output):
        def _save(self, df, staging_dir):
            opened().replace(rows(("quick", 1)))
            super()._save(df, staging_dir)

    with pytest.raises(FileExistsError):
        SlowOutput(spark, tmp_path, "table").replace(rows(("slow", 2)))
    assert collect_tuples(opened().read()) == [("quick", 1)]


def test_empty_partitioned_table_preserves_schema(opened, rows):
    emptied_table = (
        opened("part", "emptied")
        .replace(rows(("a", 1)))
        .replace_partitions(rows(), ["a"])
    )
    for table in (opened("part").replace(rows()), emptied_table):
        assert (table.read().dtypes, table.read().count()) == (
            [("part", "string"), ("n", "int")],
            0,
        )
        assert (read_as_external_engine(table), table.partitions()) == ([], {})


def test_all_schema_errors_are_reported_together(spark, tmp_path):
    create_df(spark, "product_key STRING", []).write.parquet(
        str(tmp_path / "dim_products.parquet")
    )
    with pytest.raises(SchemaError) as exc_info:
        Tables(spark, tmp_path).require(["dim_products", "dim_users"])
    for message in (
        "product_key is string, not bigint",
        "category_name is missing",
        "dim_users: no readable table",
    ):
        assert message in str(exc_info.value)


def test_narrower_numeric_types_and_missing_optional_columns_are_accepted_unless_strict(
    spark, tmp_path
):
    items_df = create_df(
        spark,
        "price DECIMAL(8,1), product_key INT, user_key BIGINT, extra STRING",
        [("1.5", 2, 3, "x")],
    )
    items_df.write.parquet(str(tmp_path / "fact_order_items.parquet"))
    expected = create_df(
        spark,
        "user_key BIGINT, product_key BIGINT, price DECIMAL(18,2)",
        [(3, 2, "1.50")],
    )
    assert_same_rows(Tables(spark, tmp_path)["fact_order_items"], expected)
    with pytest.raises(SchemaError, match="order_id is missing.*product_key is int"):
        Tables(spark, tmp_path).require(["fact_order_items"], strict=True)


@pytest.mark.parametrize("kind", ["DECIMAL(18,3)", "DECIMAL(19,2)", "STRING"])
def test_rejects_amount_types_that_may_not_fit_target_decimal(spark, kind):
    with pytest.raises(SchemaError, match="spend_amount"):
        conform_to_schema(
            create_df(
                spark, f"channel_id INT, year_month STRING, spend_amount {kind}", []
            ),
            "fact_channel_spend",
        )


def test_external_database_types_are_coerced_unless_strict(hostile):
    item_rows = [
        ("x1", 1, 1, price)
        for price in (0.1 + 0.2, 9_999_999_999_999.99, -1.006, 1e16, float("nan"))
    ]
    items_df = create_df(
        hostile,
        "order_id STRING, user_key BIGINT, product_key BIGINT, price DOUBLE",
        item_rows,
    )
    converted_df = conform_to_schema(items_df, "fact_order_items").select(
        "order_id", "price"
    )
    assert collect_as_strings(converted_df) == [
        "x1 0.30",
        "x1 9999999999999.99",
        "x1 -1.01",
        "x1 -",
        "x1 -",
    ]
    dates_df = create_df(
        hostile,
        "date_key INT, full_date TIMESTAMP_NTZ, year_month STRING",
        [(1, "2021-03-14", "2021-03")],
    )
    assert collect_as_strings(conform_to_schema(dates_df, "dim_date")) == [
        "1 2021-03-14 2021-03"
    ]
    with pytest.raises(SchemaError, match="order_id is string.*price is double"):
        conform_to_schema(items_df, "fact_order_items", strict=True)


def test_stored_table_takes_precedence_over_input_file(spark, tmp_path):
    input_dir = write_tables(tmp_path, dim_products=[(1, "old")])
    fingerprint = Tables(spark, input_dir).fingerprint(["dim_products"])
    assert Tables(spark, input_dir).fingerprint(["dim_products"]) == fingerprint
    Output(spark, tmp_path, "dim_products").replace(
        create_df(spark, "dim_products", [(1, "new")])
    )
    assert collect_tuples(Tables(spark, input_dir)["dim_products"]) == [(1, "new")]
    assert Tables(spark, input_dir).fingerprint(["dim_products"]) != fingerprint


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_release_deletes_only_intermediate_results(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    dfs = materialize(spark.range(3)), spark.read.parquet(f"{tmp_path}/given")
    files = [Path(df.inputFiles()[0].removeprefix("file://")) for df in dfs]
    release(*dfs)
    assert [file.exists() for file in files] == [False, True]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))

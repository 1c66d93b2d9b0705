"""Helpers for building small test tables and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.operators.skew import SAMPLE_FRACTION_CONF
from tillwise.sources.schemas import ALL_TABLES, RAW_TABLES, get_schema

# Disable broadcast joins, trigger hot key detection with only a few rows, and use a time zone with DST.
ADVERSARIAL_SPARK_CONF = {
    SAMPLE_FRACTION_CONF: "1.0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.shuffle.partitions": "3",
}


def create_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    """Create an Arrow table from tuples. Decimals, dates and timestamps may be given as strings."""
    arrow_schema = to_arrow_schema(schema)
    records = [
        {
            field.name: _coerce_value(value, field.type)
            for field, value in zip(arrow_schema, row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is either a known table name or a DDL string."""
    spark_schema = (
        get_schema(schema) if schema in ALL_TABLES else StructType.fromDDL(schema)
    )
    return spark.createDataFrame(create_arrow_table(spark_schema, rows), spark_schema)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in ALL_TABLES:
        pq.write_table(
            create_arrow_table(get_schema(name), tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_file(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode("utf-8"))
    return str(path)


def write_raw_csv_files(inbox: Path, file_name: str, **bodies: str) -> None:
    for table in RAW_TABLES:
        write_file(
            inbox / table / file_name,
            ",".join(get_schema(table).names) + "\n" + bodies.get(table, ""),
        )


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def corrupt_files(files: Iterable[Path]) -> int:
    """Overwrite files with invalid bytes so that any read fails, and return the number of files."""
    return len([file.write_bytes(b"ruined") for file in files])


def make_calendar_rows(start_date: str, end_date: str) -> list[tuple]:
    start = date.fromisoformat(start_date)
    end = date.fromisoformat(end_date)
    days = (start + timedelta(offset) for offset in range((end - start).days + 1))
    return [(int(f"{day:%Y%m%d}"), day, f"{day:%Y-%m}") for day in days]


def run_duckdb_sql(query: str, folder: str) -> pa.Table:
    """Run a query against the tables in ``folder`` using in-process DuckDB."""
    with duckdb.connect() as connection:
        for name in ALL_TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_as_strings(df: DataFrame) -> list[str]:
    """Collect rows as space-separated strings, preserving row order and rendering nulls as ``-``."""
    return [
        " ".join("-" if value is None else str(value) for value in row)
        for row in collect_tuples(df)
    ]


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table, in_order: bool = False
) -> None:
    """Assert that column names, types and rows match. Floating-point values are compared with a tolerance."""
    left = actual.toArrow()
    right = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(f.name, f.type) for f in left.schema] == [
        (f.name, f.type) for f in right.schema
    ]

    def get_non_float_key(row: tuple) -> str:
        return repr([None if isinstance(value, float) else value for value in row])

    actual_rows = collect_tuples(left)
    expected_rows = collect_tuples(right)
    if not in_order:
        actual_rows = sorted(actual_rows, key=get_non_float_key)
        expected_rows = sorted(expected_rows, key=get_non_float_key)
    actual_counts = Counter(map(get_non_float_key, actual_rows))
    expected_counts = Counter(map(get_non_float_key, expected_rows))
    extra = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert not extra and not missing, f"unexpected rows {extra}, missing rows {missing}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sum_plan_metric(df: DataFrame, node_name: str, metric: str) -> int:
    """Execute ``df`` and sum ``metric`` over all nodes named ``node_name`` in the executed plan."""

    def sum_subtree(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = node.metrics().apply(metric).value() if name == node_name else 0
        return node_value + sum(
            sum_subtree(children.apply(index)) for index in range(children.size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def create_sequential_df(spark: SparkSession, table: str, num_rows: int) -> DataFrame:
    """Generate rows for ``table`` with the row index in every BIGINT column. The size is known at planning time."""
    timestamp = timestamp_seconds(col("id") % 10**8)
    exprs_by_type = {"bigint": col("id"), "date": timestamp, "timestamp_ntz": timestamp}
    dtypes = {field.name: field.dataType.simpleString() for field in get_schema(table)}
    columns = [
        exprs_by_type.get(dtype, col("id") % 3).cast(dtype).alias(name)
        for name, dtype in dtypes.items()
    ]
    return spark.range(num_rows).select(*columns)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _coerce_value(value, dtype: pa.DataType):
    if not isinstance(value, str):
        return value
    if pa.types.is_decimal(dtype):
        return Decimal(value)
    if pa.types.is_timestamp(dtype):
        return datetime.fromisoformat(value)
    return date.fromisoformat(value) if pa.types.is_date(dtype) else value

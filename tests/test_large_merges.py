"""Tests that a multi-megabyte merge broadcasts neither the source nor the target rows."""

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from tests.support import get_executed_plan
from tillwise.operators.changes import merge
from tillwise.sources.outputs import Output


def test_large_merge_write_plans_contain_no_broadcast(spark, tmp_path, monkeypatch):
    def create_batch(start_id, value):
        keys_df = spark.range(start_id, start_id + 500_000, numPartitions=2)
        return keys_df.withColumns(
            {"part": col("id") % 2, "value": lit(value), "filler": xxhash64("id")}
        )

    def record_plan_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    table = Output(spark, tmp_path, "table", "part").replace(create_batch(0, 0))
    plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    merge(table, create_batch(100_000, 1), ["id"])
    assert plans and not any("BroadcastExchange" in plan for plan in plans)
    assert table.read().agg(count("*"), F.sum("value")).first() == (600_000, 500_000)

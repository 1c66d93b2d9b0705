"""Readers for raw tables landed by Spark's streaming file sink.

The sink records the files of each committed batch in the folder's ``_spark_metadata`` log. Spark's reader uses that
log, so it ignores uncommitted files left by an interrupted batch.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.records import parse_text_column
from tillwise.sources.schemas import get_schema

COMMIT_LOG = "_spark_metadata"
# Partition column of landed tables: the start time of the batch's first attempt, in epoch milliseconds.
BATCH = "batch"
# Lineage columns: each record's source file and that file's modification time, in epoch milliseconds.
FILE, FILE_TIME = "file", "file_time"
# The raw text of a record with the wrong number of fields or a non-numeric key.
CORRUPT_RECORD = "unreadable_record"
_LINEAGE_SCHEMA = f"{FILE} STRING, {FILE_TIME} BIGINT, {BATCH} BIGINT"


def read_landed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a raw table's parsed records with their lineage columns. An empty table still has the full schema."""
    schema = parse_text_column(
        spark.createDataFrame([], get_schema(table)), table
    ).schema
    return spark.read.schema(f"{schema.toDDL()}, {_LINEAGE_SCHEMA}").parquet(
        f"{folder}/{table}"
    )


def read_quarantine(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a raw table's malformed records as received, with a ``reason`` and their lineage columns."""
    schema = f"{get_schema(table).toDDL()}, {CORRUPT_RECORD} STRING, reason STRING, {_LINEAGE_SCHEMA}"
    return spark.read.schema(schema).parquet(f"{folder}/quarantine/{table}")


def list_committed_batches(landed_df: DataFrame) -> list[int]:
    """Return the IDs of the non-empty batches in a :func:`read_landed` result without opening any data files."""
    return sorted(
        {
            int(re.search(rf"/{BATCH}=(\d+)/[^/]+$", path)[1])
            for path in landed_df.inputFiles()
        }
    )

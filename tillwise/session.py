"""Spark session creation, tuning and utilities. None of these settings affect job results."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming and iterative jobs reuse more generated classes than the default 100-entry cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DEFAULT_SETTINGS = {
    # AQE switches to a shuffled hash join, avoiding sorts, when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
_ACTIONS_AT_ONCE = 4
_TINY_BYTES = 1 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` to use the value from ``spark-submit``."""
    builder = SparkSession.builder.appName("tillwise").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    for name, value in get_missing_settings(
        spark, _DEFAULT_SETTINGS | get_local_settings(spark)
    ).items():
        spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_local_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap shuffle partitions at the core count in local mode."""
    if not is_local(spark):
        return {}
    return {
        SHUFFLE_PARTITIONS_CONF: str(
            min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
        )
    }


def get_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set in the session."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, which is also the maximum useful number of splits for a hot key."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get(SHUFFLE_PARTITIONS_CONF))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_tiny_table_threshold(spark: SparkSession) -> int:
    """Return the maximum estimated size, in bytes, of a table that may be broadcast repeatedly."""
    return min(get_broadcast_threshold(spark), _TINY_BYTES)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings inside a ``with`` block and restore the previous values on exit.

    Settings that already have the requested value are neither set nor restored, so blocks may overlap across threads.
    """
    previous_values = {
        name: current
        for name, value in settings.items()
        if (current := spark.conf.get(name, None)) != value
    }
    try:
        for name in previous_values:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], columns: str
) -> DataFrame:
    """Create a small DataFrame from tuples and a DDL schema. Uses Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run ``action`` on each item in a thread pool, so small stages do not leave the cluster idle.

    If one call fails, the others finish before its exception is raised.
    """
    with ThreadPoolExecutor(_ACTIONS_AT_ONCE) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]

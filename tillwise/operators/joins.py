"""Joins between a large, possibly skewed table and a lookup table with few rows per key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from tillwise.functions.columns import fingerprint
from tillwise.operators.bloom import filter_by_keys
from tillwise.operators.skew import HotKeys
from tillwise.session import (
    get_broadcast_threshold,
    get_shuffle_partitions,
    get_tiny_table_threshold,
)

_MIN_SALTS = 128
# Minimum ratio of table size to key set size at which materializing the Bloom-filtered rows is worthwhile.
_MIN_BLOOM_GAIN = 8
_SALT, _WANTED = "_salt", "_wanted"
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
    growing: bool = False,
) -> DataFrame:
    """Perform ``rows.join(table, on, how)`` without sending all rows of a hot key to one task.

    ``table`` is broadcast if it fits the session's broadcast threshold. Otherwise ``rows`` is checked for hot
    keys, which triggers a job. Hot keys are salted across tasks and their matching rows in ``table`` are
    replicated for each salt. Pass ``hot`` from a base table when ``rows`` is expensive to compute. Salting reads
    every column of ``rows``, so select the required ones first. A ``growing`` table is broadcast only while
    it is tiny, as in :func:`shuffle_unless_tiny`.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
    join_keys = [on] if isinstance(on, str) else list(on)
    if (_is_tiny if growing else fits_broadcast)(table):
        return rows.join(broadcast(table), join_keys, how)
    if growing:
        table = table.hint("merge")
    hot = hot or HotKeys(rows, *join_keys)
    if not hot.exist():
        return rows.join(table, join_keys, how)

    num_salts = max(get_shuffle_partitions(rows.sparkSession), _MIN_SALTS)
    is_hot = hot.include(join_keys)
    # Salts must be deterministic across task retries, which rules out random numbers and sums of doubles.
    # Hash the input partition ID too, so that exact duplicates are also distributed.
    hash_columns = [name for name, dtype in rows.dtypes if "double" not in dtype]
    salt = pmod(F.hash(spark_partition_id(), *hash_columns), lit(num_salts))
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salted = rows.withColumn(_SALT, when(is_hot, salt).otherwise(0))
    return salted.join(
        table.withColumn(_SALT, all_salts), [*join_keys, _SALT], how
    ).drop(_SALT)


def prefilter(rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a superset of the ``rows`` whose ``keys`` occur in ``keys_df``, using null-safe matching.

    Spark cannot broadcast the preserved side of an outer or anti join, and would shuffle an entire large
    table to match a few rows. This filters it first: with a broadcast semi join if ``keys_df`` is tiny, otherwise
    with a Bloom filter, which triggers jobs and materializes the result. The Bloom filter is skipped unless
    ``keys_df`` is much smaller than ``rows``.
    """
    key_hashes = keys_df.select(fingerprint(keys).alias(_WANTED)).distinct()
    if _is_tiny(key_hashes):
        return rows.join(
            broadcast(key_hashes), fingerprint(keys) == col(_WANTED), "left_semi"
        )
    if _estimate_size_bytes(rows) < _MIN_BLOOM_GAIN * _estimate_size_bytes(key_hashes):
        return rows
    return filter_by_keys(rows, fingerprint(keys), key_hashes)


def shuffle_unless_tiny(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join unless ``table`` is tiny. Use this for join inputs that grow with the data.

    Spark's broadcast threshold uses compressed size, so it can admit millions of keys. Each broadcast is first
    collected on the driver, and a single load would do that for dozens of joins.
    """
    return table if _is_tiny(table) else table.hint("merge")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fits_broadcast(table: DataFrame) -> bool:
    """Whether Spark's size estimate of ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimate_size_bytes(table) <= get_broadcast_threshold(table.sparkSession)


def _is_tiny(table: DataFrame) -> bool:
    return _estimate_size_bytes(table) <= get_tiny_table_threshold(table.sparkSession)


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())

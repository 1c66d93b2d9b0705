"""Repartitioning based on estimated input size."""

from pyspark.sql import DataFrame

_INPUT_BYTES_PER_PARTITION = 4 << 20
# Above this limit, task startup overhead costs more than letting larger tasks spill.
_MAX_PARTITIONS = 50_000


def repartition_by_input_size(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by ``key``, with one partition per few MB of source data. The key should not be skewed.

    AQE coalesces shuffle partitions by compressed size, ignoring downstream sorts, aggregations and row expansion.
    It respects an explicit partition count, so a larger input produces more tasks rather than larger ones.
    """
    num_partitions = min(
        _estimate_input_bytes(df) // _INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS
    )
    is_small = num_partitions <= df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(key) if is_small else df.repartition(num_partitions, key)


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the tables that ``df`` reads, skipping those of unknown size."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < default_size)

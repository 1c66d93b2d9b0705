"""Sorting and top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tillwise.functions.columns import ColumnOrName


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, so each task shuffles
    at most ``n`` rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def sort_evenly(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Sort by ``order_by``, breaking ties by input partition ID to avoid skew when many rows share a sort key."""
    return df.orderBy(*order_by, spark_partition_id())

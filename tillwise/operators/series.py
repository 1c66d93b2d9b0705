"""Operators that generate rows: integer ranges and date spines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    least,
    lit,
    sequence,
    unix_date,
)

from tillwise.functions.dates import month_start
from tillwise.session import get_shuffle_partitions

_BLOCK_ROWS = 10_000


def explode_range(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbered from 1 in ``index_col``. Rows with a count below 1 are dropped.

    Long ranges are split into blocks and shuffled before being exploded, so no task generates an entire range.
    """
    block_start = explode(sequence(lit(1), col(count_col), lit(_BLOCK_ROWS)))
    blocks_df = df.filter(col(count_col) >= 1).withColumn(index_col, block_start)
    block_end = least(col(index_col) + (_BLOCK_ROWS - 1), col(count_col))
    # Blocks are small until exploded, so set the partition count explicitly to prevent AQE coalescing.
    repartitioned_df = blocks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *blocks_df.columns
    )
    return repartitioned_df.withColumn(
        index_col, explode(sequence(index_col, block_end))
    )


def build_date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return a single column ``date_col`` with every date from its minimum to its maximum in ``df``."""
    bounds_df = df.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    return bounds_df.select(
        explode(sequence(unix_date("first"), unix_date("last"))).alias(date_col)
    ).select(date_from_unix_date(date_col).alias(date_col))


def build_month_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return a single column ``month_start`` with the first day of every month in :func:`build_date_spine`."""
    return (
        build_date_spine(df, date_col)
        .select(month_start(date_col).alias("month_start"))
        .distinct()
    )

"""Estimate frequent values in a single pass without shuffling the raw values."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit, spark_partition_id

from tillwise.functions.columns import ColumnOrName, as_column

# Pre-aggregate sketches into this many groups so that no task receives one from every input split.
_MERGE_GROUPS = 128
# A frequent-items sketch with m counters has a maximum error of 3.5 / m times the row count.
_ERROR_PER_COUNTER = 3.5


def estimate_frequent_values(
    df: DataFrame, column: ColumnOrName, min_share: float, error: float
) -> DataFrame:
    """Return the non-null values estimated to account for at least ``min_share`` of all non-null values.

    The result has columns ``value`` and ``rows_estimate`` and at most 1 / (min_share - error) rows. Each
    estimate is off by at most ``error`` times the number of non-null values.
    """
    if not 0 < 2 * error <= min_share:
        raise ValueError("error must be positive and at most half of min_share")
    num_counters = math.ceil(_ERROR_PER_COUNTER / error)
    max_items = math.ceil(1 / (min_share - error))
    return (
        df.select(as_column(column).alias("value"))
        .dropna()
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
            count("*").alias("n"),
        )
        # Group by a constant so that empty input, which has no sketches to combine, yields no rows.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("n").alias("n"),
        )
        .select("n", inline(expr(f"approx_top_k_estimate(sketch, {max_items})")))
        .filter(col("count") >= col("n") * min_share)
        .select(col("item").alias("value"), col("count").alias("rows_estimate"))
    )

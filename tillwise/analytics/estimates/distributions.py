"""Approximate quantiles and heavy hitters."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from tillwise.functions.exact import MONEY
from tillwise.operators.frequent import estimate_frequent_values
from tillwise.operators.joins import union_all

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A KLL sketch of this size has a normalized rank error of about 0.02%.
_KLL_SIZE = 16_384


def estimate_order_value_quantiles(
    sales: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate payment quantiles per month and for 'all' months. Each quantile is an observed payment value.

    Amounts are sketched as integer cents to avoid floating-point error.
    """
    monthly_sketches = (
        sales.dropna(subset=["total_payment_value"])
        .select(
            "year_month", (col("total_payment_value") * 100).cast("long").alias("cents")
        )
        .groupBy("year_month")
        .agg(kll_sketch_agg_bigint("cents", _KLL_SIZE).alias("sketch"))
    )
    period_sketches = (
        monthly_sketches.withColumn(
            "year_month", explode(array("year_month", lit("all")))
        )
        .groupBy("year_month")
        .agg(kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"))
    )
    quantile_columns = [
        (kll_sketch_get_quantile_bigint("sketch", lit(q)).cast("decimal(18,0)") / 100)
        .cast(MONEY)
        .alias(name)
        for name, q in quantiles.items()
    ]
    return period_sketches.select(
        "year_month",
        kll_sketch_get_n_bigint("sketch").alias("orders"),
        *quantile_columns,
    )


def find_heavy_hitters(
    dfs_by_column: Mapping[str, DataFrame], min_share: float = 0.005
) -> DataFrame:
    """Find the values that account for at least ``min_share`` of the non-null values in each given column.

    There are no false negatives, and no value below ``0.8 * min_share`` is reported. The count error is
    at most ``0.1 * min_share`` of the non-null values.
    """
    max_error = min_share / 10
    return union_all(
        estimate_frequent_values(df, column, min_share - max_error, max_error).select(
            lit(column).alias("key_name"),
            col("value").cast("string").alias("key_value"),
            "rows_estimate",
        )
        for column, df in dfs_by_column.items()
    )

"""Exact distinct buyer counts for any period, computed from stored daily bitmaps.

Distinct counts are not additive, so each new period would require another scan of the orders. Bitmaps can be merged
with OR and, unlike sketches, are lossless. The low 15 bits of a customer key give the bit position and the remaining
bits give the ``bucket``, so each 64-bit key maps to exactly one bit. Storage is most compact with sequential keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    explode,
    inline,
    lit,
    shiftright,
    struct,
    trunc,
    when,
    year,
)

from tillwise.analytics.sales import filter_known_customers
from tillwise.functions.dates import month_start
from tillwise.sources.outputs import Output

_BIT_POSITION_BITS = 15
_GRAINS = ("month", "quarter", "year")


def build_daily_bitmaps(sales: DataFrame) -> DataFrame:
    """Build a ``buyers`` bitmap per ``order_date``, channel and bucket. A shared account counts as one buyer."""
    bit_position = col("user_key").bitwiseAND((1 << _BIT_POSITION_BITS) - 1)
    return (
        filter_known_customers(sales)
        .groupBy(
            "order_date",
            "channel_id",
            shiftright("user_key", _BIT_POSITION_BITS).alias("bucket"),
        )
        .agg(bitmap_construct_agg(bit_position).alias("buyers"))
        .withColumn("month", month_start("order_date"))
    )


def update_bitmaps(
    output: Output, sales: DataFrame, label: str, since: str | None = None
) -> DataFrame:
    """Refresh and return the stored bitmaps, partitioned by ``month``. ``label`` identifies the version of ``sales``.

    For an incremental refresh, set ``since`` to a date or month before which no order has changed. Partitions for
    earlier months are left untouched.
    """
    if output.has(label):
        return output.read()
    if since is None or not output.exists():
        return output.replace(build_daily_bitmaps(sales), label).read()
    first_month = f"{since[:7]}-01"
    updates = build_daily_bitmaps(
        sales.filter(col("order_date") >= lit(first_month).cast("date"))
    )
    return output.replace_partitions(
        updates, (month for month in output.partitions() if month >= first_month)
    ).read()


def buyer_rollup(bitmaps: DataFrame) -> DataFrame:
    """Count distinct ``buyers`` by month, quarter, year and all time, both overall and ``by_channel``."""
    periods = [
        struct(lit(name).alias("grain"), trunc("month", name).alias("period_start"))
        for name in _GRAINS
    ]
    periods.append(
        struct(lit("all").alias("grain"), lit(None).cast("date").alias("period_start"))
    )
    keys = ["grain", "period_start", "by_channel", "channel_id"]
    exploded_bitmaps = (
        _merge_bitmaps(bitmaps, "month", "channel_id")
        .select("*", inline(array(*periods)))
        .withColumn("by_channel", explode(lit([True, False])))
        .withColumn("channel_id", when(col("by_channel"), col("channel_id")))
    )
    return (
        _merge_bitmaps(exploded_bitmaps, *keys)
        .groupBy(*keys)
        .agg(F.sum(bitmap_count("buyers")).alias("buyers"))
    )


def buyer_flows(bitmaps: DataFrame) -> DataFrame:
    """Split each month's ``buyers`` into new, retained from the previous month, and returning after a gap."""
    bucket_window = Window.partitionBy("bucket").orderBy(
        year("month") * 12 + F.month("month")
    )

    def count_buyers(start_offset: int, end_offset: int) -> Column:
        return bitmap_count(
            bitmap_or_agg("buyers").over(
                bucket_window.rangeBetween(start_offset, end_offset)
            )
        )

    current_buyers = bitmap_count("buyers")
    unbounded = Window.unboundedPreceding
    counts = {
        "buyers": current_buyers,
        "new_buyers": count_buyers(unbounded, 0) - count_buyers(unbounded, -1),
        "retained_buyers": current_buyers + count_buyers(-1, -1) - count_buyers(-1, 0),
    }
    return (
        _merge_bitmaps(bitmaps, "month")
        .select("month", *(count.alias(name) for name, count in counts.items()))
        .groupBy("month")
        .agg(*(F.sum(name).alias(name) for name in counts))
        .withColumn(
            "returning_buyers",
            col("buyers") - col("new_buyers") - col("retained_buyers"),
        )
        .orderBy("month")
    )


def _merge_bitmaps(bitmaps: DataFrame, *keys: str) -> DataFrame:
    return bitmaps.groupBy(*keys, "bucket").agg(bitmap_or_agg("buyers").alias("buyers"))

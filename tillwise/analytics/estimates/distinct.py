"""Approximate distinct counts of sessions and customers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    desc,
    explode,
    first,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    substring,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    unix_date,
    when,
    xxhash64,
)

from tillwise.analytics.sales import filter_known_customers, latest_sale_date
from tillwise.functions.dates import as_date, format_year_month
from tillwise.functions.rules import HORIZON_DAYS, STAGES, is_stage
from tillwise.sources.scratch import materialize

# 2^14 HLL registers give a standard error of 0.8% in at most 16 KB; 2^16 theta sketch entries give 0.4% in 1 MB.
_HLL_LG_CONFIG_K = 14
_THETA_LG_NOM_ENTRIES = 16


def build_daily_stage_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of session IDs for each ``event_date`` and funnel ``stage``."""
    return (
        events.filter(is_stage(*STAGES))
        .dropna(subset=["session_id", "stage_timestamp"])
        # Hash the IDs first because the sketch ignores empty strings.
        .select(
            as_date("stage_timestamp").alias("event_date"),
            "stage",
            xxhash64("session_id").alias("id"),
        )
        .groupBy("event_date", "stage")
        .agg(hll_sketch_agg("id", _HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_funnel_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sessions per stage by month, year and 'all' from :func:`build_daily_stage_sketches` output."""
    month = format_year_month("event_date")
    return (
        sketches.withColumn(
            "period", explode(array(month, substring(month, 1, 4), lit("all")))
        )
        .groupBy("period", "stage")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("sessions_estimate"))
    )


def estimate_active_customers(
    sales: DataFrame, lookback_days: int = HORIZON_DAYS
) -> DataFrame:
    """Estimate distinct customers per day and channel who ordered that day or in the preceding ``lookback_days``.

    Dates are split into blocks the size of the sliding window. Each window is then a suffix of one block
    plus a prefix of the next, so it takes three sketch merges instead of one for every day in the window.
    """
    sales = filter_known_customers(sales)
    channel_window = Window.partitionBy("channel_id").orderBy("day")
    fill_end_day = least(
        lead("day").over(channel_window) - 1,
        col("day") + lookback_days,
        unix_date(latest_sale_date(sales)),
    )
    daily_sketches = (
        sales.groupBy("channel_id", unix_date("order_date").alias("day"))
        .agg(hll_sketch_agg("user_key", _HLL_LG_CONFIG_K).alias("sketch"))
        .withColumn("reach", fill_end_day)
        .select(
            "channel_id",
            "sketch",
            posexplode(sequence("day", "reach")).alias("age", "day"),
        )
        .withColumn("sketch", when(col("age") == 0, col("sketch")))
    )

    block_window = Window.partitionBy(
        "channel_id", floor(col("day") / (lookback_days + 1))
    )
    cumulative_sketches = {
        name: when(
            count("sketch").over(window) > 0, hll_union_agg("sketch").over(window)
        )
        for name, window in (
            ("head", block_window.orderBy("day")),
            ("tail", block_window.orderBy(desc("day"))),
        )
    }
    # If the window starts in the previous block, its first day's suffix sketch ("tail") covers that part.
    lookback_window = channel_window.rangeBetween(-lookback_days, 0)
    starts_in_previous_block = first("day").over(lookback_window) < col("day") - pmod(
        "day", lit(lookback_days + 1)
    )
    window_sketch = coalesce(hll_union("head", "tail"), "head", "tail")
    return (
        daily_sketches.withColumns(cumulative_sketches)
        .withColumn(
            "tail", when(starts_in_previous_block, first("tail").over(lookback_window))
        )
        .select(
            date_from_unix_date("day").alias("as_of_date"),
            "channel_id",
            hll_sketch_estimate(window_sketch).alias("customers_estimate"),
        )
    )


def estimate_channel_overlap(events: DataFrame, channels: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the signed-in audiences for each pair of known channels.

    Events are aggregated to one theta sketch per channel, so only the sketches are joined.
    """
    channel_sketches = materialize(
        events.dropna(subset=["user_key"])
        .groupBy("channel_id")
        .agg(theta_sketch_agg("user_key", _THETA_LG_NOM_ENTRIES).alias("sketch"))
        .join(channels.select("channel_id"), "channel_id")
    )
    following_window = Window.orderBy("channel_a").rowsBetween(
        1, Window.unboundedFollowing
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", _THETA_LG_NOM_ENTRIES)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        channel_sketches.toDF("channel_a", "sketch_a")
        .withColumn("channel_b", collect_list("channel_a").over(following_window))
        .withColumn("channel_b", explode("channel_b"))
        .join(channel_sketches.toDF("channel_b", "sketch_b"), "channel_b")
        .select(
            "channel_a",
            "channel_b",
            union_size.alias("either_estimate"),
            least(intersection_size, union_size).alias("both_estimate"),
        )
    )

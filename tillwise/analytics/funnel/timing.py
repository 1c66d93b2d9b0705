"""Time-to-conversion metrics for converted sessions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, min_by, when, zeroifnull

from tillwise.functions.columns import nulls_last, sort_key
from tillwise.functions.dates import micros_between
from tillwise.functions.exact import ratio
from tillwise.functions.rules import (
    CONVERTED_PREFIX,
    PURCHASE,
    SESSION_START,
    is_converted,
    is_stage,
)
from tillwise.operators.sequences import (
    group_sum,
    with_window_columns,
    lag,
    running_sum,
)
from tillwise.operators.skew import DuplicateCompactor
from tillwise.sources.scratch import materialize

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_MINUTE = 60 * _MICROS_PER_SECOND
_WIDE_INTEGER = "decimal(20,0)"


def with_previous_time(steps: DataFrame | DuplicateCompactor) -> DataFrame:
    """Add ``previous_at``, the session's previous event timestamp, ordering by stage number, time and label."""
    order_by = [
        *nulls_last("stage_order"),
        *nulls_last("stage_timestamp"),
        *nulls_last("stage"),
    ]
    return with_window_columns(
        steps, ["session_id"], order_by, previous_at=lag("stage_timestamp")
    )


def time_to_convert(
    events: DataFrame, converted_prefix: str = CONVERTED_PREFIX
) -> DataFrame:
    """Compute the mean minutes from the previous event to each stage in converted sessions.

    Events are ordered by stage number rather than time, so a gap can be negative or span a skipped
    stage. ``n_sessions`` counts events whose previous event has a timestamp, including duplicates.
    """
    converted = events.filter(is_converted(converted_prefix))
    steps = with_previous_time(
        DuplicateCompactor(
            converted.select("session_id", "stage_order", "stage_timestamp", "stage")
        )
    )

    # In a compacted row, only the first occurrence follows the previous event; its duplicates have a zero gap.
    has_previous = col("previous_at").isNotNull().cast("long")
    duplicate_count = when(
        col("stage_timestamp").isNotNull(), col("copies") - 1
    ).otherwise(0)
    gap_micros = micros_between("previous_at", "stage_timestamp")
    stage_totals = steps.groupBy("stage", "stage_order").agg(
        F.sum(has_previous + duplicate_count).alias("n_sessions"),
        (count(gap_micros) + F.sum(duplicate_count)).cast(_WIDE_INTEGER).alias("gaps"),
        zeroifnull(F.sum(gap_micros.cast(_WIDE_INTEGER))).alias("micros"),
    )
    mean_minutes = ratio("micros", col("gaps") * _MICROS_PER_MINUTE, places=1)
    return (
        stage_totals.filter(col("n_sessions") > 0)
        .orderBy(asc_nulls_last("stage_order"), asc_nulls_last("stage"))
        .select(
            "stage", "n_sessions", mean_minutes.alias("avg_minutes_since_prev_stage")
        )
    )


def time_to_purchase_percentiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of the seconds from first session start to first purchase, by start channel.

    Uses the nearest-rank method, without interpolation. Ranks come from a running count because
    Spark's ``percentile`` would buffer all of a channel's durations in a single task.
    """
    duration_counts = materialize(
        _compute_purchase_durations(events)
        .groupBy("channel_id", "micros")
        .agg(count("*").alias("n"))
    )
    ranked = with_window_columns(
        duration_counts,
        ["channel_id"],
        ["micros"],
        rank=running_sum("n"),
        of=group_sum("n"),
    )

    def percentile_seconds(percentile: int) -> Column:
        reaches_percentile = col("rank") * 100 >= col("of") * percentile
        return F.min(when(reaches_percentile, col("micros"))) / _MICROS_PER_SECOND

    return ranked.groupBy("channel_id").agg(
        F.sum("n").alias("sessions"),
        *(percentile_seconds(p).alias(f"p{p}_seconds") for p in percentiles),
    )


def _compute_purchase_durations(events: DataFrame) -> DataFrame:
    timestamp = col("stage_timestamp")
    start_sort_key = when(
        is_stage(SESSION_START), sort_key(timestamp, *nulls_last("channel_id"))
    )
    return (
        events.filter(
            is_converted() & is_stage(SESSION_START, PURCHASE) & timestamp.isNotNull()
        )
        .groupBy("session_id")
        .agg(
            min_by("channel_id", start_sort_key).alias("channel_id"),
            F.min(when(is_stage(SESSION_START), timestamp)).alias("started_at"),
            F.min(when(is_stage(PURCHASE), timestamp)).alias("purchased_at"),
        )
        .dropna(subset=["started_at", "purchased_at"])
        .select(
            "channel_id", micros_between("started_at", "purchased_at").alias("micros")
        )
    )

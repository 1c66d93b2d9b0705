"""Ordered funnel analysis, where a stage counts only if all earlier stages were reached in time order.

A session reaches each step at its first event of that stage at or after the previous step. Computing
this directly would require one join per stage. Instead, a single aggregation of each stage's min and max
timestamps resolves the funnel depth of nearly every session. Only unresolved sessions are reprocessed,
with events that occurred too early filtered out. Each iteration resolves at least one more step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    element_at,
    explode,
    get,
    greatest,
    lit,
    struct,
    when,
)

from tillwise.functions.dates import month_start
from tillwise.functions.exact import quotient
from tillwise.functions.rules import STAGES, funnel_step, is_stage, stage_label
from tillwise.operators.joins import lookup, union_all
from tillwise.sources.scratch import materialize

_STEPS = list(range(1, len(STAGES) + 1))


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions that reach each step in order, by the month and channel of their earliest start."""
    step_counts = [
        F.sum(when(col("depth") >= step, col("sessions")).otherwise(0))
        for step in _STEPS
    ]
    sessions_reached = get("reached", col("step") - 1)
    return (
        _count_sessions_by_depth(events)
        .groupBy("start_month", "channel_id")
        .agg(array(*step_counts).alias("reached"))
        .withColumn("step", explode(lit(_STEPS)))
        .select(
            "start_month",
            "channel_id",
            "step",
            stage_label("step").alias("stage"),
            sessions_reached.alias("sessions_reached"),
            quotient(sessions_reached, get("reached", col("step") - 2)).alias(
                "share_of_prev_step"
            ),
        )
    )


def _count_sessions_by_depth(events: DataFrame) -> DataFrame:
    """Count ``sessions`` by start month, channel and ``depth`` (the last step reached)."""
    timestamp = col("stage_timestamp")
    step = col("step")
    all_steps = steps = (
        events.filter(is_stage(*STAGES))
        .dropna(subset=["session_id", "stage_timestamp"])
        .select("session_id", "channel_id", timestamp, funnel_step().alias("step"))
    )
    lower_bound = element_at("earliest", step)
    is_candidate = when(step == 1, timestamp == lower_bound).otherwise(
        timestamp >= lower_bound
    )
    resolved_counts = []
    while True:
        session_counts = materialize(_aggregate_resolved_sessions(steps))
        resolved_counts.append(session_counts.filter(col("doubt").isNull()))
        unresolved_sessions = session_counts.filter(col("doubt").isNotNull()).select(
            "doubt.*"
        )
        if unresolved_sessions.isEmpty():
            return union_all(resolved_counts)
        steps = lookup(all_steps, unresolved_sessions, "session_id", "inner").filter(
            is_candidate
        )


def _aggregate_resolved_sessions(steps: DataFrame) -> DataFrame:
    """Return counts of resolved sessions, plus one row with a non-null ``doubt`` per unresolved session."""

    def value_at(step: int, column: str = "stage_timestamp") -> Column:
        return when(col("step") == step, col(column))

    channel = value_at(1, "channel_id")
    has_single_channel = (F.min(channel) == F.max(channel)) & (
        count(channel) == count(value_at(1))
    )
    sessions = steps.groupBy("session_id").agg(
        *(F.min(value_at(step)).alias(f"first_{step}") for step in _STEPS),
        *(F.max(value_at(step)).alias(f"last_{step}") for step in _STEPS),
        F.min(channel).alias("channel_id"),
        (
            has_single_channel
            | (count(channel) == 0)
            | (F.min(value_at(1)) == F.max(value_at(1)))
        ).alias("channel_is_certain"),
    )

    # ``earliest`` and ``latest`` bound the time at which a step is reached. The lower bound is null if
    # the step is definitely not reached, and the upper bound is null if it might not be.
    sessions = sessions.dropna(subset=["first_1"])
    sessions = sessions.withColumns(
        {"earliest_1": col("first_1"), "latest_1": col("first_1")}
    )
    for step in _STEPS[1:]:
        first = col(f"first_{step}")
        last = col(f"last_{step}")
        prev_earliest = col(f"earliest_{step - 1}")
        prev_latest = col(f"latest_{step - 1}")
        sessions = sessions.withColumns(
            {
                f"earliest_{step}": when(
                    last >= prev_earliest, greatest(first, prev_earliest)
                ),
                f"latest_{step}": when(first >= prev_latest, first).when(
                    last >= prev_latest, last
                ),
            }
        )

    def compute_depth(bound: str) -> Column:
        return sum(col(f"{bound}_{step}").isNotNull().cast("int") for step in _STEPS)

    is_resolved = col("channel_is_certain") & (
        compute_depth("earliest") == compute_depth("latest")
    )
    session_bounds = struct(
        "session_id", array(*(f"earliest_{step}" for step in _STEPS)).alias("earliest")
    )
    return sessions.groupBy(
        month_start("first_1").alias("start_month"),
        "channel_id",
        compute_depth("latest").alias("depth"),
        when(~is_resolved, session_bounds).alias("doubt"),
    ).agg(count("*").alias("sessions"))

"""Session summaries, stage transitions and identity stitching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    when,
)

from tillwise.functions.columns import nulls_last, sort_key
from tillwise.functions.exact import quotient
from tillwise.functions.rules import (
    PRODUCT_VIEW,
    funnel_step,
    is_converted,
    is_stage,
    stage_label,
)
from tillwise.operators.joins import lookup
from tillwise.operators.sequences import deduplicate_with_next
from tillwise.sources.scratch import materialize


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return each session's first non-null channel, start and end times, event counts and furthest stage.

    Duplicate events count once. ``converted`` is derived from the session ID, not from purchase events.
    """
    has_channel = col("channel_id").isNotNull()
    channel_sort_key = when(
        has_channel, sort_key(*nulls_last("stage_timestamp"), "channel_id")
    )
    return (
        events.dropna(subset=["session_id"])
        .distinct()
        .groupBy("session_id")
        .agg(
            min_by("channel_id", channel_sort_key).alias("channel_id"),
            F.min("stage_timestamp").alias("started_at"),
            F.max("stage_timestamp").alias("ended_at"),
            count("*").alias("event_count"),
            count_if(is_stage(PRODUCT_VIEW)).alias("product_views"),
            stage_label(F.max(funnel_step())).alias("furthest_stage"),
        )
        .withColumn("converted", is_converted())
    )


def stage_transitions(events: DataFrame) -> DataFrame:
    """Count transitions between consecutive stages in time order. A null ``to_stage`` marks the session end.

    Duplicate events count once. Shares sum to 1 for each ``from_stage``.
    """
    required_columns = ["session_id", "stage_timestamp", "stage"]
    steps = events.select(*required_columns, "stage_order").dropna(
        subset=required_columns
    )
    return (
        deduplicate_with_next(
            steps,
            ["session_id"],
            ["stage_timestamp", *nulls_last("stage_order"), "stage"],
        )
        .groupBy(col("stage").alias("from_stage"), col("next.stage").alias("to_stage"))
        .agg(count("*").alias("moves"), count_distinct("session_id").alias("sessions"))
        .withColumn(
            "share",
            quotient("moves", F.sum("moves").over(Window.partitionBy("from_stage"))),
        )
    )


def stitch_customers(events: DataFrame) -> DataFrame:
    """Return all events, filling null ``user_key`` values from the session and flagging them as ``stitched``.

    Sessions with multiple signed-in customers, such as those with a placeholder ID, are not stitched.
    """
    user_key = col("user_key")
    is_stitchable = (F.min(user_key) == F.max(user_key)) & (
        count(user_key) < count("*")
    )
    session_users = materialize(
        events.groupBy("session_id")
        .agg(when(is_stitchable, F.min(user_key)).alias("user_key"))
        .dropna()
    )
    anonymous = lookup(
        events.filter(user_key.isNull()).drop("user_key"), session_users, "session_id"
    )
    signed_in = events.filter(user_key.isNotNull()).withColumn("stitched", lit(False))
    return signed_in.unionByName(anonymous.withColumn("stitched", user_key.isNotNull()))

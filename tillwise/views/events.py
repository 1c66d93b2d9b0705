"""Views of the event log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, first, lag

from tillwise.analytics.funnel.conversion import (
    funnel_sort_order,
    count_sessions_by_stage,
)
from tillwise.analytics.funnel.timing import with_previous_time
from tillwise.functions.dates import micros_between, month_start
from tillwise.functions.rules import STAGES, is_converted, is_stage
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables


def converted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events from sessions marked as converted."""
    return _events(spark, data_dir).filter(is_converted())


def untimed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a session ID but no timestamp. Funnel counts include these; timing metrics do not."""
    return _events(spark, data_dir).filter(
        col("session_id").isNotNull() & col("stage_timestamp").isNull()
    )


def events_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per stage label. Useful for finding misspelled labels."""
    return _events(spark, data_dir).groupBy("stage").agg(count("*").alias("events"))


def events_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per month, grouping those without a timestamp under null."""
    month = month_start("stage_timestamp").alias("month_start")
    return _events(spark, data_dir).groupBy(month).agg(count("*").alias("events"))


def event_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and their non-null session IDs, timestamps and user keys per channel."""
    count_columns = {
        "events": "*",
        "with_session": "session_id",
        "with_time": "stage_timestamp",
        "signed_in": "user_key",
    }
    counts = [count(column).alias(name) for name, column in count_columns.items()]
    return _events(spark, data_dir).groupBy("channel_id").agg(*counts)


def stage_sessions_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sessions per channel, pivoted by stage. Stages with no events are null."""
    return (
        _events(spark, data_dir)
        .filter(is_stage(*STAGES))
        .groupBy("channel_id")
        .pivot("stage", list(STAGES))
        .agg(count_distinct("session_id"))
    )


def previous_stage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's session count alongside the previous stage's count."""
    previous_sessions = lag("sessions_reached").over(
        Window.orderBy(*funnel_sort_order())
    )
    return count_sessions_by_stage(_events(spark, data_dir)).withColumn(
        "previous_sessions", previous_sessions
    )


def first_stage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's session count alongside the first stage's count."""
    entering_sessions = first("sessions_reached").over(
        Window.orderBy(*funnel_sort_order())
    )
    return count_sessions_by_stage(_events(spark, data_dir)).withColumn(
        "entering_sessions", entering_sessions
    )


def previous_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct session step with the timestamp of the previous step in stage order."""
    steps = _events(spark, data_dir).select(
        "session_id", "stage_order", "stage", "stage_timestamp"
    )
    return with_previous_time(
        materialize(steps.dropna(subset=["session_id"]).distinct())
    )


def session_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's duration from first to last event, in fractional minutes."""
    duration_micros = micros_between(F.min("stage_timestamp"), F.max("stage_timestamp"))
    sessions = (
        _events(spark, data_dir).dropna(subset=["session_id"]).groupBy("session_id")
    )
    return sessions.agg((duration_micros / 60e6).alias("minutes"))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["fact_events"]

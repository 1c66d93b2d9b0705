"""Sessionization of signed-in customers' events into visits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count_if, explode, lit, when

from tillwise.functions.dates import as_date, minute_interval, time_bucket
from tillwise.functions.rules import PURCHASE
from tillwise.operators.changes import WITHDRAWN, upsert
from tillwise.operators.joins import union_all
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.base import StreamJob

_LONG_VISIT_MINUTES = 6 * 60


class CustomerVisits(StreamJob):
    """Groups each customer's events, across session ids, into visits that end after 30 minutes of inactivity.

    A late event can extend a stored visit or merge two, and Spark's session windows cannot emit such updates.
    Events in the same half-hour bucket always belong to one visit and are pre-aggregated, so even a shared
    account contributes at most 48 rows per day to the window that merges them.
    """

    name = "customer_visits"
    streamed = ("fact_events",)
    quiet_minutes = 30

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.visits = self.table(
            "visits",
            """user_key BIGINT, visit_start TIMESTAMP_NTZ, visit_end TIMESTAMP_NTZ, event_count BIGINT,
            purchased BOOLEAN, end_day DATE""",
            "end_day",
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        """Convert each event into a single-event visit."""
        return events.dropna(subset=["user_key", "stage_timestamp"]).select(
            "user_key",
            col("stage_timestamp").alias("visit_start"),
            col("stage_timestamp").alias("visit_end"),
            lit(1).alias("event_count"),
            col("stage").eqNullSafe(PURCHASE).alias("purchased"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        existing = self._stored_nearby(batch)
        intervals = _fold(
            batch, time_bucket("visit_start", self.quiet_minutes)
        ).unionByName(existing.drop("end_day"))

        user_window = Window.partitionBy("user_key").orderBy("visit_start", "visit_end")
        max_prev_end = F.max("visit_end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessionized = intervals.withColumn(
            "begins",
            col("visit_start") > max_prev_end + minute_interval(self.quiet_minutes),
        )
        sessionized = sessionized.withColumn(
            "visit", count_if("begins").over(user_window)
        )
        visits = _fold(sessionized, col("visit")).withColumn("end_day", _end_day())
        changes = union_all([visits, existing.withColumn(WITHDRAWN, lit(True))])
        upsert(
            self.visits, changes, ["user_key", "visit_start", "end_day"], str(batch_id)
        )

    def result(self) -> DataFrame:
        return self.visits.read().drop("end_day")

    def _stored_nearby(self, batch: DataFrame) -> DataFrame:
        """Return stored visits that overlap their customer's time range in the batch, padded by the inactivity gap."""
        gap = minute_interval(self.quiet_minutes)
        since = F.min("visit_start") - gap
        until = F.max("visit_end") + gap
        bounds = array(
            col("visit_start") - gap,
            col("visit_end") + gap + minute_interval(_LONG_VISIT_MINUTES),
        )
        partitions = self.visits.partitions_of(
            batch.select(explode(bounds.cast("array<date>")).alias("end_day"))
        )
        return (
            self.visits.read([*partitions, None])
            .join(
                batch.groupBy("user_key").agg(
                    since.alias("since"), until.alias("until")
                ),
                "user_key",
            )
            .filter(
                (col("visit_end") >= col("since"))
                & (col("visit_start") <= col("until"))
            )
            .drop("since", "until")
        )


def _end_day() -> Column:
    """Return a visit's partition value: its end date, or null for a long visit.

    This limits an event's lookup to its own date, one adjacent date and the null partition, which holds the few
    long visits that any event might overlap.
    """
    is_short = col("visit_end") - col("visit_start") <= minute_interval(
        _LONG_VISIT_MINUTES
    )
    return when(is_short, as_date("visit_end"))


def _fold(intervals: DataFrame, visit_key: Column) -> DataFrame:
    return (
        intervals.groupBy("user_key", visit_key.alias("visit"))
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("event_count").alias("event_count"),
            bool_or("purchased").alias("purchased"),
        )
        .drop("visit")
    )

"""Ingestion and aggregation of the event stream."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, lit, when, window

from tillwise.functions.dates import as_date, format_year_month
from tillwise.functions.exact import percent
from tillwise.functions.rules import (
    ADD_TO_CART,
    PURCHASE,
    SESSION_START,
    STAGES,
    is_stage,
)
from tillwise.operators.changes import upsert
from tillwise.operators.joins import prefilter, union_all
from tillwise.sources.outputs import Output
from tillwise.sources.records import get_missing_value_reason, split_by_reason
from tillwise.sources.schemas import get_schema
from tillwise.sources.scratch import materialize, release
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.base import StreamJob, flag_first_occurrences


class LandEvents(StreamJob):
    """Lands deduplicated events in a date-partitioned table and quarantines those missing a session id or timestamp.

    Duplicates share an event date, so the job needs no streaming state: each batch is deduplicated against the
    partitions it touches, and against the quarantine table if it has rejected rows. Replaying rows is idempotent.
    """

    name = "land_events"
    streamed = ("fact_events",)
    keeps_state = False

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        event_ddl = get_schema("fact_events").toDDL()
        self.landed = self.table(
            "events", f"{event_ddl}, event_date DATE", "event_date"
        )
        self.quarantine = self.table("quarantine", f"{event_ddl}, reason STRING")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        reason = get_missing_value_reason("session_id", "stage_timestamp")
        event_date = as_date("stage_timestamp")
        # Find the affected partitions and the rejected rows in one scan. Valid events keep only their date, while
        # rejected events keep their columns and get a null date.
        rejected_cols = [
            when(reason.isNotNull(), col(name)).alias(name) for name in batch.columns
        ]
        summary = materialize(
            batch.select(
                when(reason.isNull(), event_date).alias("event_date"), *rejected_cols
            ).distinct()
        )
        partitions = set(self.landed.partitions_of(summary))
        if None in partitions:
            rejected = summary.filter(col("event_date").isNull()).select(
                *batch.columns, reason.alias("reason")
            )
            _append_new_events(self.quarantine, rejected, self.quarantine.read())
        release(summary)
        if partitions := partitions - {None}:
            valid = split_by_reason(batch, reason).good
            _append_new_events(
                self.landed,
                valid.withColumn("event_date", event_date),
                self.landed.read(partitions),
            )

    def result(self) -> DataFrame:
        return self.landed.read()


def _append_new_events(table: Output, events: DataFrame, existing: DataFrame) -> None:
    """Append the distinct ``events`` that are not already in ``existing``.

    Uses an aggregation rather than a join so that duplicates are combined before the shuffle.
    """
    candidates = prefilter(existing, events, ["session_id", "stage_timestamp"])
    combined = union_all(
        [
            events.withColumn("is_new", lit(True)),
            candidates.withColumn("is_new", lit(False)),
        ]
    )
    deduplicated = combined.groupBy(*events.columns).agg(
        bool_and("is_new").alias("is_new")
    )
    table.append(deduplicated.filter("is_new").drop("is_new"))
    release(candidates)


class HourlyTraffic(StreamJob):
    """Counts events, session starts, carts and purchases per clock hour and channel, including duplicates.

    Counts are kept in Spark's state store. Each batch rewrites the month partitions containing the updated hours.
    """

    name = "hourly_traffic"
    streamed = ("fact_events",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.hours = self.table(
            "hours",
            """hour_start TIMESTAMP_NTZ, channel_id BIGINT, event_count BIGINT, session_starts BIGINT,
            carts BIGINT, purchases BIGINT, year_month STRING""",
            "year_month",
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return (
            events.groupBy(window("stage_timestamp", "1 hour"), "channel_id")
            .agg(
                count("*").alias("event_count"),
                count_if(is_stage(SESSION_START)).alias("session_starts"),
                count_if(is_stage(ADD_TO_CART)).alias("carts"),
                count_if(is_stage(PURCHASE)).alias("purchases"),
            )
            .withColumns(
                {
                    "hour_start": col("window.start"),
                    "year_month": format_year_month("window.start"),
                }
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        upsert(self.hours, batch, ["hour_start", "channel_id"], str(batch_id))

    def result(self) -> DataFrame:
        return self.hours.read().drop("year_month")


class ChannelFunnel(StreamJob):
    """Computes exact distinct session counts per known channel and stage, and their percentage of session starts."""

    name = "channel_funnel"
    streamed = ("fact_events",)
    static = ("dim_marketing_channel",)

    def __init__(self, warehouse: Warehouse, channels: DataFrame):
        super().__init__(warehouse)
        self.channels = channels.select("channel_id", "channel_name")
        self.funnel = self.table(
            "funnel",
            """channel_id BIGINT, stage STRING, channel_name STRING, sessions_reached BIGINT,
            pct_of_sessions DECIMAL(18,2)""",
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        funnel_events = (
            events.filter(is_stage(*STAGES))
            .select("channel_id", "stage", "session_id")
            .dropna()
        )
        matched_events = funnel_events.join(self.channels, "channel_id", "left_semi")
        conditions = {stage: is_stage(stage) for stage in STAGES}
        return flag_first_occurrences(
            matched_events, ["channel_id", "session_id"], **conditions
        ).drop("session_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.funnel.has(str(batch_id)):
            return
        sessions = col("sessions_reached")
        increments = (
            batch.groupBy("channel_id")
            .agg(*(count_if(stage).alias(stage) for stage in STAGES))
            .unpivot("channel_id", list(STAGES), "stage", "sessions_reached")
            .filter(sessions > 0)
        )
        starts = F.max(when(is_stage(SESSION_START), sessions)).over(
            Window.partitionBy("channel_id")
        )
        funnel = (
            increments.unionByName(self.funnel.read().select(*increments.columns))
            .groupBy("channel_id", "stage")
            .agg(F.sum(sessions).alias("sessions_reached"))
            .join(self.channels, "channel_id")
            .select(
                "channel_id",
                "stage",
                "channel_name",
                sessions,
                percent(sessions, starts).alias("pct_of_sessions"),
            )
        )
        self.funnel.replace(funnel, str(batch_id))

    def result(self) -> DataFrame:
        return self.funnel.read()

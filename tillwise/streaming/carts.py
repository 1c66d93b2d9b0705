"""Streaming detection of abandoned carts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from tillwise.functions.dates import minute_interval, time_bucket_date, time_bucket
from tillwise.functions.rules import ADD_TO_CART, PURCHASE, is_stage
from tillwise.operators.changes import WITHDRAWN, upsert
from tillwise.operators.joins import lookup, union_all
from tillwise.operators.skew import HotKeys
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.base import StreamJob

_SLOT_KEYS = ["session_id", "slot", "day"]
_CART_KEYS = [*_SLOT_KEYS, "cart_at"]
_SLOT_SCHEMA = "session_id STRING, slot BIGINT, day DATE"


class AbandonedCarts(StreamJob):
    """Tracks add-to-cart events with no purchase in the same session within the next hour, for sending reminders.

    A late-arriving purchase retracts its cart from the table. Events are bucketed into time slots of
    ``wait_minutes``, so a cart only needs checking against the last purchase in its own slot and the first in the
    next. Storing only these two bounds avoids joining each cart to every purchase.
    """

    name = "abandoned_carts"
    streamed = ("fact_events",)
    wait_minutes = 60

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.cleared = self.table(
            "cleared",
            f"{_SLOT_SCHEMA}, until TIMESTAMP_NTZ, since TIMESTAMP_NTZ",
            "day",
        )
        cart_ddl = "cart_at TIMESTAMP_NTZ, channel_id BIGINT, user_key BIGINT"
        self.carts = self.table("carts", f"{_SLOT_SCHEMA}, {cart_ddl}", "day")

    def prepare(self, events: DataFrame) -> DataFrame:
        return (
            events.filter(is_stage(ADD_TO_CART, PURCHASE))
            .dropna(subset=["session_id", "stage_timestamp"])
            .withColumn("slot", time_bucket("stage_timestamp", self.wait_minutes))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_ranges = self._cleared_times(batch.filter(is_stage(PURCHASE)))
        self.cleared.append(new_ranges, str(batch_id))

        new_carts = batch.filter(is_stage(ADD_TO_CART)).withColumnRenamed(
            "stage_timestamp", "cart_at"
        )
        new_carts = new_carts.withColumn("day", self._day()).select(
            *_CART_KEYS, "channel_id", "user_key"
        )
        slots = new_carts.select(*_SLOT_KEYS).union(new_ranges.select(*_SLOT_KEYS))
        partitions = self.cleared.partitions_of(slots)
        ranges = _merge_cleared_ranges(
            lookup(
                self.cleared.read(partitions), slots.distinct(), _SLOT_KEYS, "left_semi"
            )
        )
        existing_carts = lookup(
            self.carts.read(partitions), slots.distinct(), _SLOT_KEYS, "left_semi"
        )
        carts = (
            union_all([new_carts, existing_carts.withColumn("listed", lit(True))])
            .groupBy(*_CART_KEYS)
            .agg(
                *(
                    F.min(name).alias(name)
                    for name in ("channel_id", "user_key", "listed")
                )
            )
        )
        is_converted = (col("cart_at") <= col("until")) | (
            col("cart_at") >= col("since")
        )
        changes = lookup(carts, ranges, _SLOT_KEYS, hot=HotKeys(slots, *_SLOT_KEYS))
        changes = changes.withColumn(WITHDRAWN, coalesce(is_converted, lit(False)))
        upsert(
            self.carts,
            changes.filter(~col(WITHDRAWN) | col("listed")),
            _CART_KEYS,
            str(batch_id),
        )

    def result(self) -> DataFrame:
        return self.carts.read().select(
            "session_id", "cart_at", "channel_id", "user_key"
        )

    def _cleared_times(self, purchases: DataFrame) -> DataFrame:
        """Return time bounds per session and slot: carts added up to ``until`` or from ``since`` on have converted."""
        purchase_ts = col("stage_timestamp")
        null_ts = lit(None).cast("timestamp_ntz")
        current_slot = struct(
            "slot", purchase_ts.alias("until"), null_ts.alias("since")
        )
        previous_slot = struct(
            (col("slot") - 1).alias("slot"),
            null_ts.alias("until"),
            (purchase_ts - minute_interval(self.wait_minutes)).alias("since"),
        )
        slots = purchases.select(
            "session_id", inline(array(current_slot, previous_slot))
        )
        return _merge_cleared_ranges(slots.withColumn("day", self._day()))

    def _day(self) -> Column:
        return time_bucket_date("slot", self.wait_minutes)


def _merge_cleared_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy(*_SLOT_KEYS).agg(
        F.max("until").alias("until"), F.min("since").alias("since")
    )

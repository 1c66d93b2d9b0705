"""Incremental join of the order and payment streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub, explode, inline, lit, struct

from tillwise.functions.dates import MINUTES_PER_DAY, as_date, minute_interval
from tillwise.operators.changes import WITHDRAWN, upsert
from tillwise.operators.joins import lookup, union_all
from tillwise.sources.records import validate_records
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.base import StreamJob

_ORDER_DAY_KEYS = ["order_id", "day"]
_ORDER_DAY_SCHEMA = "order_id BIGINT, day DATE"
_PLACEMENT_KEYS = ["order_id", "purchased_at", "day"]


class OrderPayments(StreamJob):
    """Left-joins each order to the payments made within 24 hours of purchase. Unpaid orders have null payment columns.

    A stream-stream outer join requires a watermark and would drop late rows. Instead, both sides are stored
    partitioned by order date, and each batch is joined to the matching partitions of the other side.
    An order's unpaid row is retracted when a matching payment arrives.
    """

    name = "order_payments"
    streamed = ("raw_orders", "raw_payments")

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        payment_ddl = "payment_seq INT, paid_at TIMESTAMP_NTZ"
        self.placements = self.table(
            "placements", f"{_ORDER_DAY_SCHEMA}, purchased_at TIMESTAMP_NTZ", "day"
        )
        self.payments = self.table(
            "payments", f"{_ORDER_DAY_SCHEMA}, {payment_ddl}", "day"
        )
        self.matches = self.table(
            "matches",
            f"order_id BIGINT, purchased_at TIMESTAMP_NTZ, {payment_ddl}, day DATE",
            "day",
        )

    def prepare(self, orders: DataFrame, payments: DataFrame) -> DataFrame:
        valid_orders = validate_records(orders, "raw_orders").good
        valid_orders = valid_orders.select(
            "order_id", as_date("purchased_at").alias("day"), "purchased_at"
        )
        # A payment can match an order from the same or the previous day, so write it to both partitions.
        order_date = explode(
            array(as_date("paid_at"), date_sub(as_date("paid_at"), 1))
        ).alias("day")
        valid_payments = payments.dropna(subset=["paid_at"]).select(
            "order_id", order_date, "payment_seq", "paid_at"
        )
        return union_all([valid_orders, valid_payments])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_orders = (
            batch.select(*_ORDER_DAY_KEYS, "purchased_at")
            .dropna(subset=["purchased_at"])
            .distinct()
        )
        new_payments = (
            batch.select(*_ORDER_DAY_KEYS, "payment_seq", "paid_at")
            .dropna(subset=["paid_at"])
            .distinct()
        )
        partitions = self.placements.partitions_of(batch)
        all_orders = self.placements.append(new_orders, str(batch_id)).read(partitions)
        all_payments = self.payments.append(new_payments, str(batch_id)).read(
            partitions
        )

        matches = _match_payments(all_payments, new_orders).unionByName(
            _match_payments(new_payments, all_orders)
        )
        # Every order starts with an unpaid row. Each match emits a paid row and a tombstone for the unpaid one.
        paid_row = struct("payment_seq", "paid_at", lit(False).alias(WITHDRAWN))
        tombstone = struct(
            lit(None).alias("payment_seq"),
            lit(None).alias("paid_at"),
            lit(True).alias(WITHDRAWN),
        )
        changes = (
            union_all(
                [
                    new_orders,
                    matches.select(
                        *_PLACEMENT_KEYS, inline(array(paid_row, tombstone))
                    ),
                ]
            )
            .groupBy(*_PLACEMENT_KEYS, "payment_seq", "paid_at")
            .agg(F.max(WITHDRAWN).alias(WITHDRAWN))
        )
        upsert(self.matches, changes, [*_PLACEMENT_KEYS, "payment_seq"], str(batch_id))

    def result(self) -> DataFrame:
        return self.matches.read().drop("day")


def _match_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    in_window = col("paid_at").between(
        col("purchased_at"), col("purchased_at") + minute_interval(MINUTES_PER_DAY)
    )
    return lookup(payments, orders, _ORDER_DAY_KEYS, "inner").filter(in_window)

"""Incremental retention and customer value updates, whose cost scales with the delivery rather than the full history.

The standard tables need a full rebuild because a newer sale moves the observation cutoff for every customer. This
module stores a row for every customer, fully observed or not, and applies the cutoff at read time. Each row depends
only on that customer's orders, so a delivery recomputes only customers with an added, removed or updated sale.

Order history is read from a narrow projection of the fact table, partitioned by customer key range like the values
table. A key index on it identifies the previous customer when a correction reassigns an order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff

from tillwise.analytics.retention.churn import with_repeat_flags
from tillwise.analytics.retention.value import customer_value
from tillwise.analytics.sales import get_first_orders
from tillwise.functions.rules import HORIZON_DAYS, is_valid_order
from tillwise.operators.changes import (
    UNCHANGED,
    get_affected_rows,
    with_changes_applied,
    apply_changes,
    find_changes,
    find_pending_changes,
)
from tillwise.operators.joins import prefilter
from tillwise.operators.key_index import KeyIndex
from tillwise.sources.scratch import materialize, release
from tillwise.sources.warehouse import Warehouse
from tillwise.warehouse.merges import with_user_range

_ORDER, _CUSTOMER = ["order_id"], ["user_key"]


class CustomerValues:
    """Maintain a warehouse's ``customer_orders`` and ``customer_values`` tables.

    Each order counts once. As in the standard reports, orders without a customer share one row, which has no revenue.
    """

    def __init__(self, warehouse: Warehouse):
        self.orders = warehouse.table("customer_orders")
        self.values = warehouse.table("customer_values")

    def start(self, orders: DataFrame) -> None:
        """Initialize any missing tables from dated orders of any status."""
        self.orders.create_if_missing(_to_storage_layout(orders).distinct())
        if not self.values.exists():
            values = _compute_customer_values(self.orders.read())
            self.values.replace(values)
            release(values)

    def apply(self, incoming_orders: DataFrame) -> DataFrame:
        """Upsert dated orders of any status (one row per order) and return the changes to customer values.

        Orders are written last, so an interrupted run can be recovered by rerunning it before the next delivery.
        """
        staged_orders = materialize(_to_storage_layout(incoming_orders))
        order_changes = find_pending_changes(self.orders, staged_orders, _ORDER)
        affected_customers = materialize(
            get_affected_rows(order_changes)
            .filter("is_sale")
            .select("user_key", "user_range")
            .distinct()
        )
        partitions = self.values.partitions_of(affected_customers)

        # The prefilter keeps or drops all of a customer's rows together, so false positives are harmless.
        history, old_values = (
            prefilter(table.read(partitions), affected_customers, _CUSTOMER)
            for table in (self.orders, self.values)
        )
        new_values = _compute_customer_values(
            with_changes_applied(history, order_changes, _ORDER)
        )
        snapshots = (
            _join_on_customer(values, affected_customers, "left_semi")
            for values in (old_values, new_values)
        )
        value_changes = materialize(find_changes(*snapshots, _CUSTOMER, deletes=True))

        apply_changes(self.values, value_changes, _CUSTOMER)
        KeyIndex(self.orders, *_ORDER).enter(staged_orders)
        apply_changes(self.orders, order_changes, _ORDER)
        release(
            staged_orders,
            order_changes,
            affected_customers,
            history,
            old_values,
            new_values,
        )
        return value_changes

    def read(self) -> DataFrame:
        """Return each customer's value to date, with ``last_order_date`` and ``is_observed`` (full horizon elapsed)."""
        values = self.values.read().drop("user_range")
        cutoff_date = values.agg(F.max("last_order_date")).scalar()
        return values.withColumn(
            "is_observed", datediff(cutoff_date, "first_order_date") >= HORIZON_DAYS
        )

    def observed(self) -> DataFrame:
        """Return fully observed customers, matching a full rebuild of ``fact_customer_value_180d``."""
        return self.read().filter("is_observed").drop("last_order_date", "is_observed")

    def with_actions(self, changes: DataFrame) -> DataFrame:
        """Return :meth:`read` with an ``action`` column: each customer's change type in ``changes``, or 'unchanged'."""
        actions = changes.filter(col("new").isNotNull()).select(
            "new.user_key", col("change").alias("action")
        )
        return _join_on_customer(self.read(), actions, "left").fillna(
            UNCHANGED, ["action"]
        )


def _to_storage_layout(orders: DataFrame) -> DataFrame:
    is_sale = is_valid_order().eqNullSafe(True).alias("is_sale")
    columns = "order_id", "user_key", "channel_id", "order_date", "total_payment_value"
    return with_user_range(orders.select(*columns, is_sale))


def _compute_customer_values(orders: DataFrame) -> DataFrame:
    """Compute and materialize one row per customer with a sale in the stored ``orders``."""
    sales = orders.filter("is_sale")
    retention = materialize(with_repeat_flags(get_first_orders(sales)))
    last_order_dates = sales.groupBy("user_key").agg(
        F.max("order_date").alias("last_order_date")
    )
    values = materialize(
        with_user_range(
            _join_on_customer(
                customer_value(retention, sales), last_order_dates, "inner"
            )
        )
    )
    release(retention)
    return values


def _join_on_customer(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join two tables with one row per customer, using null-safe equality on ``user_key``."""
    right = right.withColumnRenamed("user_key", "other_key")
    return left.join(right, col("user_key").eqNullSafe(col("other_key")), how).drop(
        "other_key"
    )

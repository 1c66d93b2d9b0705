"""Merge a delivery into warehouse tables.

Each merge updates its target table in one step and is idempotent for the same delivery.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    struct,
    when,
)

from tillwise.analytics.retention.churn import customer_retention
from tillwise.analytics.revenue.trends import monthly_revenue
from tillwise.analytics.sales import deduplicate_orders
from tillwise.functions.columns import key_range
from tillwise.functions.dates import as_date, date_key_to_month, format_year_month
from tillwise.functions.exact import sum_or_zero
from tillwise.functions.rules import is_valid_order
from tillwise.operators.changes import (
    with_changes_applied,
    apply_changes,
    classify_changes,
    find_changes,
    merge,
    find_pending_changes,
)
from tillwise.operators.joins import lookup, prefilter, shuffle_unless_tiny
from tillwise.sources.csv_files import to_single_sorted_partition
from tillwise.sources.outputs import Output
from tillwise.sources.scratch import materialize, release
from tillwise.warehouse.delivery import build_user_rows, build_missing_date_rows

_DEDUPLICATED_ORDERS_LABEL = "each order once"


def with_order_month(orders: DataFrame) -> DataFrame:
    """Add ``order_month``, the partition column for order facts; null if ``date_key`` has no valid month."""
    return orders.withColumn("order_month", date_key_to_month("date_key"))


def with_order_range(rows: DataFrame) -> DataFrame:
    """Add ``order_range``, the partition column for order lines and raw delivery records."""
    return rows.withColumn("order_range", key_range("order_id"))


def with_user_range(rows: DataFrame) -> DataFrame:
    """Add ``user_range``, the partition column for customer tables."""
    return rows.withColumn("user_range", key_range("user_key"))


def with_partition_column(rows: DataFrame, table_name: str) -> DataFrame:
    """Add the partition column of the given star schema table, if it has one."""
    transforms = {
        "fact_orders": with_order_month,
        "fact_order_items": with_order_range,
        "dim_users": with_user_range,
    }
    return transforms[table_name](rows) if table_name in transforms else rows


def merge_orders(
    target: Output, facts: DataFrame, label: str | None = None
) -> DataFrame:
    """Upsert full order rows, reading and rewriting only their old and new month partitions. Returns the changes."""
    return merge(target, with_order_month(facts), ["order_id"], label)


def preview_orders(target: Output, facts: DataFrame) -> DataFrame:
    """Preview :func:`merge_orders`: change counts and net payment change (all order statuses) per affected month."""
    incoming_orders = materialize(with_order_month(facts))
    changes = find_pending_changes(target, incoming_orders, ["order_id"])
    release(incoming_orders)
    is_new_version = col("arrives")
    is_update = col("old").isNotNull()
    month_changed = is_update & ~col("old.order_month").eqNullSafe(
        col("new.order_month")
    )
    row = when(is_new_version, col("new")).otherwise(col("old"))
    return (
        changes.withColumn("arrives", explode(lit([True, False])))
        .filter(is_new_version | is_update)
        .groupBy(row["order_month"].alias("order_month"))
        .agg(
            count_if(~is_update).alias("inserted"),
            count_if(is_new_version & is_update & ~month_changed).alias("corrected"),
            count_if(is_new_version & month_changed).alias("moved_in"),
            count_if(~is_new_version & month_changed).alias("moved_out"),
            sum_or_zero(
                when(is_new_version, 1).otherwise(-1) * row["total_payment_value"]
            ).alias("payment_change"),
        )
    )


def merge_lines(
    target: Output, lines: DataFrame, label: str | None = None
) -> DataFrame:
    """Upsert order lines, reading and rewriting only their ``order_range`` partitions. Returns the changes."""
    return merge(
        target, with_order_range(lines), ["order_id", "line_no", "order_range"], label
    )


def merge_users(
    target: Output, accepted_orders: DataFrame, label: str | None = None
) -> DataFrame:
    """Upsert customers, keeping the earliest first order date and preferring the incoming state. Returns the changes.

    Only the partitions of the delivery's customers are read, and only those with changes are rewritten.
    """
    incoming_users = materialize(with_user_range(build_user_rows(accepted_orders)))
    candidates = prefilter(
        target.read(target.partitions_of(incoming_users)), incoming_users, ["user_key"]
    )
    existing_users = shuffle_unless_tiny(candidates).select(
        "user_key", struct("*").alias("old")
    )
    merged_row = struct(
        "user_key",
        least("first_order_date", "old.first_order_date").alias("first_order_date"),
        coalesce("customer_state", "old.customer_state").alias("customer_state"),
        "user_range",
    )
    changes = materialize(
        classify_changes(
            incoming_users.join(existing_users, "user_key", "left").withColumn(
                "new", merged_row
            )
        )
    )
    release(incoming_users, candidates)
    apply_changes(target, changes, ["user_key"], label)
    return changes


def extend_calendar(
    target: Output, accepted_orders: DataFrame, label: str | None = None
) -> DataFrame:
    """Add and return the missing date rows for the orders. The date dimension is small, so it is fully rewritten."""
    missing_dates = materialize(build_missing_date_rows(accepted_orders, target.read()))
    target.replace(
        to_single_sorted_partition(
            target.read().unionByName(missing_dates), "date_key"
        ),
        label,
    )
    return missing_dates


def with_purchase_dates(accepted_orders: DataFrame) -> DataFrame:
    """Derive ``order_date`` and ``year_month`` from ``purchased_at``, even for dates missing from ``dim_date``."""
    return accepted_orders.withColumns(
        {
            "order_date": as_date("purchased_at"),
            "year_month": format_year_month("purchased_at"),
        }
    )


def refresh_monthly_revenue(
    target: Output, existing_orders: DataFrame, incoming_orders: DataFrame
) -> list[str]:
    """Recompute revenue for the current and previous months of the incoming orders, and return those months.

    ``existing_orders`` and ``incoming_orders`` are dated orders of any status. ``existing_orders`` must not
    include the delivery yet, because it supplies the previous month of each corrected order.
    """
    incoming_orders = materialize(incoming_orders)
    order_months = existing_orders.select("order_id", "year_month")
    replaced = lookup(
        order_months, incoming_orders.select("order_id"), "order_id", "left_semi"
    )
    affected_months = target.partitions_of(
        replaced.unionByName(incoming_orders.select(*replaced.columns))
    )
    columns = ["year_month", "channel_id", "total_payment_value"]
    sales = _merge_valid_orders(
        existing_orders.filter(col("year_month").isin(affected_months)),
        incoming_orders,
        columns,
    )
    target.replace_partitions(monthly_revenue(sales), affected_months)
    return affected_months


def refresh_retention(
    target: Output, existing_orders: DataFrame, incoming_orders: DataFrame
) -> DataFrame:
    """Refresh a retention table and return the changes.

    The table is first built from ``existing_orders`` if it is missing or was written by a job that counts duplicate
    orders as repeat purchases. All customers are recomputed, not just those in the delivery: a later last order
    extends the observation window, which also changes the rows of customers with no new activity.
    """
    columns = ["user_key", "channel_id", "order_date"]
    keys = ["user_key"]
    if not target.has(_DEDUPLICATED_ORDERS_LABEL):
        baseline = customer_retention(
            deduplicate_orders(existing_orders.filter(is_valid_order()), *columns)
        )
        target.replace(baseline, _DEDUPLICATED_ORDERS_LABEL)
    updated = customer_retention(
        _merge_valid_orders(existing_orders, incoming_orders, columns)
    )
    changes = materialize(find_changes(target.read(), updated, keys, deletes=True))
    target.replace(
        with_changes_applied(target.read(), changes, keys), _DEDUPLICATED_ORDERS_LABEL
    )
    return changes


def _merge_valid_orders(
    existing_orders: DataFrame, incoming_orders: DataFrame, columns: list[str]
) -> DataFrame:
    """Return the deduplicated valid orders after incoming orders of any status replace their existing rows."""
    unchanged = deduplicate_orders(
        existing_orders.filter(is_valid_order()), *columns
    ).join(incoming_orders, "order_id", "left_anti")
    return unchanged.unionByName(
        incoming_orders.filter(is_valid_order()).select(*unchanged.columns)
    )

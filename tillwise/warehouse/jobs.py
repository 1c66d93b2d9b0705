"""Warehouse jobs. They read the star schema and a delivery in ``data_dir`` and write to ``out_dir``.

``build_`` jobs stage a delivery in isolation. ``upsert_`` and ``refresh_`` jobs merge it into a target
table, which is initialized from the table in ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count

from tillwise.analytics.retention.value import with_sales_history
from tillwise.analytics.revenue.trends import monthly_revenue
from tillwise.analytics.sales import load_sales, with_dates
from tillwise.functions.dates import format_year_month
from tillwise.operators.changes import with_actions
from tillwise.session import run_concurrently, create_small_dataframe
from tillwise.sources.outputs import Output
from tillwise.sources.records import validate_records
from tillwise.sources.schemas import AMOUNT_COLUMNS, STAR_TABLES
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse
from tillwise.warehouse import (
    buckets,
    catalog,
    delivery,
    exports,
    merges,
    recovery,
    repair,
    restatements,
)
from tillwise.warehouse.customer_values import CustomerValues
from tillwise.warehouse.state_history import StateHistory


def translate_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild ``dim_products_english``, the product dimension with English category names."""
    tables = Tables(spark, data_dir)
    products = catalog.translate_categories(
        tables["dim_products"], tables["category_translation"]
    )
    return (
        Warehouse(spark, out_dir).table("dim_products_english").replace(products).read()
    )


def build_dim_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extend ``dim_date`` so that no delivered order is dropped from reports. Returns the new date rows."""
    tables = Tables(spark, data_dir)
    target = (
        Warehouse(spark, out_dir)
        .table("dim_date")
        .create_if_missing(tables["dim_date"])
    )
    return merges.extend_calendar(
        target, delivery.get_accepted_orders(tables["raw_orders"])
    )


def build_dim_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the delivery's customers, each with their first order time and latest state."""
    users = delivery.build_user_rows(
        delivery.get_accepted_orders(Tables(spark, data_dir)["raw_orders"])
    )
    return Warehouse(spark, out_dir).staged("dim_users").replace(users).read()


def build_fact_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the delivery's orders with their payment totals, and quarantine rejected orders and payments."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    orders = tables["raw_orders"]
    payments = tables["raw_payments"]
    accepted_orders = _accepted(tables)
    warehouse.staged("quarantine/raw_orders").replace(
        validate_records(orders, "raw_orders").rejected
    )
    rejected_payments = delivery.validate_child_records(
        payments, "raw_payments", accepted_orders
    ).rejected
    warehouse.staged("quarantine/raw_payments").replace(rejected_payments)
    return (
        warehouse.staged("fact_orders")
        .replace(delivery.build_order_facts(accepted_orders, payments))
        .read()
    )


def build_fact_order_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the delivery's valid order lines with their customer, and quarantine rejected lines with a reason."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    valid_lines, rejected_lines = delivery.build_line_facts(
        _accepted(tables), tables["raw_order_items"]
    )
    warehouse.staged("quarantine/raw_order_items").replace(rejected_lines)
    return warehouse.staged("fact_order_items").replace(valid_lines).read()


def upsert_fact_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and corrected orders into ``fact_orders``. Returns all orders with an ``action``."""
    target, facts = _load_stored_and_delivered_orders(
        Tables(spark, data_dir), Warehouse(spark, out_dir)
    )
    changes = merges.merge_orders(target, facts)
    return with_actions(target.read().select(*facts.columns), changes, "order_id")


def preview_order_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Preview which months a delivery would change and by how much, to avoid accidentally restating closed months."""
    return merges.preview_orders(
        *_load_stored_and_delivered_orders(
            Tables(spark, data_dir), Warehouse(spark, out_dir)
        )
    )


def preview_restatements(
    spark: SparkSession, data_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Preview how a delivery would change the order value, churn, acquisition and channel revenue metrics.

    The star schema is read from ``history_dir`` (default: ``data_dir``). Orders are deduplicated, as in a warehouse.
    """
    incoming = Tables(spark, data_dir)
    history = Tables(spark, history_dir or data_dir)
    star = restatements.StarTables(
        materialize(history["fact_orders"].distinct()),
        history["dim_users"],
        history["dim_date"],
    )
    merged = restatements.simulate_delivery(
        star, incoming["raw_orders"], incoming["raw_payments"]
    )
    return restatements.compute_restatements(star, merged)


def recover_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    date_order: str | None = None,
) -> DataFrame:
    """Repair records rejected for their timestamp or amount format, and write them as the ``recovered`` delivery.

    ``data_dir`` is a delivery, an ``ingest`` output folder, or a warehouse. ``date_order`` is 'day_first' or
    'month_first' for slash-separated dates, and is inferred from the data by default. Returns every malformed record
    with its ``repaired`` text and the ``rules`` applied; both are null if the record cannot be repaired.
    """
    return recovery.recover_malformed_records(
        data_dir, Warehouse(spark, out_dir), date_order
    )


def upsert_fact_order_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the delivery's valid order lines into ``fact_order_items``. Returns all lines with an ``action``."""
    tables = Tables(spark, data_dir)
    target = Warehouse(spark, out_dir).table("fact_order_items")
    target.create_if_missing(
        merges.with_order_range(tables["fact_order_items"].distinct())
    )
    valid_lines = delivery.build_line_facts(
        _accepted(tables), tables["raw_order_items"]
    ).good
    changes = merges.merge_lines(target, valid_lines)
    return with_actions(
        target.read().select(*valid_lines.columns), changes, "order_id", "line_no"
    )


def upsert_dim_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the delivery's customers into ``dim_users``. Returns all customers with an ``action``."""
    tables = Tables(spark, data_dir)
    target = (
        Warehouse(spark, out_dir)
        .table("dim_users")
        .create_if_missing(merges.with_user_range(tables["dim_users"]))
    )
    changes = merges.merge_users(
        target, delivery.get_accepted_orders(tables["raw_orders"])
    )
    return with_actions(target.read().drop("user_range"), changes, "user_key")


def refresh_monthly_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update ``monthly_revenue`` for the delivery, rewriting only the affected month partitions.

    Run this before the delivery is merged into the orders in ``data_dir``: the previous month of a
    corrected order is only available from its old row.
    """
    tables = Tables(spark, data_dir)
    target = Warehouse(spark, out_dir).table("monthly_revenue")
    target.create_if_missing(monthly_revenue(load_sales(tables)))
    accepted_orders = delivery.get_accepted_orders(tables["raw_orders"])
    incoming_orders = merges.with_purchase_dates(
        delivery.with_payments(accepted_orders, tables["raw_payments"])
    )
    affected_months = merges.refresh_monthly_revenue(
        target, _load_dated_orders(tables), incoming_orders
    )
    return target.read().withColumn(
        "rewritten", col("year_month").isin(affected_months)
    )


def refresh_customer_retention(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update ``fact_customer_retention`` for the delivery. Returns the changed rows with their change type."""
    tables = Tables(spark, data_dir)
    target = Warehouse(spark, out_dir).table("fact_customer_retention")
    changes = merges.refresh_retention(
        target,
        _load_dated_orders(tables),
        merges.with_purchase_dates(_accepted(tables)),
    )
    return changes.withColumn("row", coalesce("new", "old")).select(
        "row.user_key",
        "change",
        "row.channel_id",
        "row.first_order_date",
        "row.second_order_date",
        "row.is_repeat_180d",
    )


def refresh_customer_value(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update ``customer_values`` for the customers whose sales the delivery changes.

    Returns every customer's retention and 180-day value, whether the customer is fully observed, and an ``action``.
    """
    tables = Tables(spark, data_dir)
    customer_values = CustomerValues(Warehouse(spark, out_dir))
    if not customer_values.values.exists():
        customer_values.start(_load_dated_orders(tables))
    incoming_orders = delivery.with_payments(
        delivery.get_accepted_orders(tables["raw_orders"]), tables["raw_payments"]
    )
    return customer_values.with_actions(
        customer_values.apply(merges.with_purchase_dates(incoming_orders))
    )


def customer_state_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the customer state history, used to attribute each sale to the customer's state at purchase time."""
    tables = Tables(spark, data_dir)
    history = StateHistory(Warehouse(spark, out_dir))
    history.start(tables["dim_users"])
    history.apply(_accepted(tables))
    return history.versions.read().drop("user_range")


def dashboard_line_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild ``dashboard_lines``, a denormalized table partitioned by month that dashboards can read without joins."""
    lines = exports.build_line_extract(Tables(spark, data_dir))
    target = Warehouse(spark, out_dir).table("dashboard_lines")
    return (
        target.replace(lines.withColumn("order_month", format_year_month("order_date")))
        .read()
        .drop("order_month")
    )


def export_star_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the eight star schema tables as CSV. Returns control totals computed from the written files."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    tables.require(STAR_TABLES)

    def export_table(name: str) -> tuple:
        totals = warehouse.export(name).replace(tables[name]).control_totals()
        return (
            name,
            totals.rows,
            totals.blank_fields,
            totals.sums.get(AMOUNT_COLUMNS.get(name)),
        )

    schema = "table_name STRING, row_count BIGINT, blank_fields BIGINT, amount_total DECIMAL(28,2)"
    return create_small_dataframe(
        spark, run_concurrently(spark, export_table, STAR_TABLES), schema
    )


def repair_star_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a star schema with deduplicated facts and placeholders for missing customers, products and channels."""
    return repair.repair_star(Tables(spark, data_dir), Warehouse(spark, out_dir))


def delivery_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify a delivery's new customers and report the sales history of its returning customers."""
    tables = Tables(spark, data_dir)
    customers = (
        delivery.get_accepted_orders(tables["raw_orders"])
        .dropna(subset=["user_key"])
        .groupBy("user_key")
    )
    customers = materialize(customers.agg(count("*").alias("delivered_orders")))
    return with_sales_history(customers, tables["fact_orders"], tables["dim_date"])


def bucketed_customer_value(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bucket_count: int | None = None,
) -> DataFrame:
    """Bucket the star schema by customer, then rebuild retention and customer value from it without a shuffle."""
    tables = Tables(spark, data_dir)
    star = buckets.CustomerBuckets(Warehouse(spark, out_dir), bucket_count).lay_out(
        tables
    )
    sales = buckets.sales(star, tables["dim_date"])
    retention = star.store(
        "fact_customer_retention", buckets.compute_bucketed_retention(sales)
    )
    return star.store(
        "fact_customer_value_180d", buckets.compute_bucketed_value(retention, sales)
    ).whole()


def bucketed_state_category_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bucket_count: int | None = None,
) -> DataFrame:
    """Bucket the star schema by customer, then compute line revenue by state and category without shuffling lines."""
    tables = Tables(spark, data_dir)
    star = buckets.CustomerBuckets(Warehouse(spark, out_dir), bucket_count).lay_out(
        tables
    )
    return buckets.state_category_revenue(star, tables["dim_products"])


def _load_stored_and_delivered_orders(
    tables: Tables, warehouse: Warehouse
) -> tuple[Output, DataFrame]:
    target = warehouse.table("fact_orders").create_if_missing(
        merges.with_order_month(tables["fact_orders"].distinct())
    )
    return target, delivery.build_order_facts(
        delivery.get_accepted_orders(tables["raw_orders"]), tables["raw_payments"]
    )


def _accepted(tables: Tables) -> DataFrame:
    return materialize(delivery.get_accepted_orders(tables["raw_orders"]))


def _load_dated_orders(tables: Tables) -> DataFrame:
    return with_dates(tables["fact_orders"], tables["dim_date"])

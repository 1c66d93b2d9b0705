"""Ingestion entry points: import a full star schema from another database, or load an incremental delivery."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.analytics.sales import select_order_calendar, deduplicate_orders
from tillwise.functions.exact import total
from tillwise.operators.joins import lookup
from tillwise.plans.reports import publish_reports
from tillwise.session import run_concurrently
from tillwise.sources.schemas import STAR_TABLES
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse
from tillwise.warehouse import ledger

IMPORTED_TABLES = tuple(name for name in STAR_TABLES if name != "fact_events")
FINANCIAL_REPORTS = (
    "cac_by_channel_month",
    "roas_by_channel",
    "aov_trend",
    "top_category_by_state",
    "customer_value",
)


def import_star(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import an external star schema and publish its financial reports.

    The source may use floating-point amounts, timestamps for dates or string order IDs. All rows are written to
    ``<out_dir>/<table>.parquet``, with amounts rounded to the cent. Nothing is written if a table or column is
    missing. Returns each stored order's date, payment and line total for reconciliation.
    """
    source = Tables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    source.require(IMPORTED_TABLES, complete=True)
    run_concurrently(
        spark,
        lambda name: warehouse.table(f"{name}.parquet").replace(source[name]),
        IMPORTED_TABLES,
    )
    star = Tables(spark, warehouse.folder)
    publish_reports(star, warehouse, FINANCIAL_REPORTS, IMPORTED_TABLES)

    orders = lookup(
        star["fact_orders"], select_order_calendar(star["dim_date"]), "date_key"
    )
    order_lines = (
        star["fact_order_items"].select("order_id", "line_no", "price").distinct()
    )
    line_totals = order_lines.groupBy("order_id").agg(
        total("price").alias("line_total")
    )
    return deduplicate_orders(orders, "order_date", "total_payment_value").join(
        line_totals, "order_id", "left"
    )


def load_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Load the next delivery without rebuilding reports, and return the outcome of every record received so far.

    Payments and order lines are quarantined until their order arrives. A new warehouse is seeded from
    ``history_dir`` if given, and otherwise starts empty.
    """
    warehouse = Warehouse(spark, out_dir)
    ledger.load(
        Tables(spark, data_dir),
        warehouse,
        Tables(spark, history_dir) if history_dir else None,
    )
    return ledger.get_record_outcomes(warehouse)

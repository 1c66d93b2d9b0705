"""Entry points for scheduled jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.analytics.retention.value import cohort_value
from tillwise.plans.freshness import refresh_stale_tables
from tillwise.plans.named import rebuild_named_tables
from tillwise.plans.refresh import (
    STATIC_TABLES,
    churn_export,
    get_dashboard_exports,
    refresh,
)
from tillwise.plans.reports import publish_reports
from tillwise.sources.namespace import Namespace
from tillwise.sources.schemas import STAR_TABLES
from tillwise.sources.tables import Tables, register_tables
from tillwise.sources.warehouse import Warehouse
from tillwise.warehouse import ledger
from tillwise.warehouse.exports import compute_star_totals
from tillwise.warehouse.publication import (
    MERGED_TABLES,
    publish_star,
    compute_published_totals,
)


def run_all_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the star schema, publish the nine standard reports and return their row and column counts.

    Nothing is written if a table or column is missing, and partially written reports are never visible.
    Rerunning with the same ``out_dir`` resumes with the unfinished reports.
    """
    return publish_reports(Tables(spark, data_dir), Warehouse(spark, out_dir))


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Load the delivery in ``data_dir`` into the warehouse in ``out_dir`` and rebuild customer value.

    Quarantines invalid records, merges dates, customers, orders and order lines, rebuilds the retention and
    value tables, and exports the churn summary. A new warehouse is seeded from ``history_dir``, which
    defaults to ``data_dir``. Returns customer value aggregated by cohort.
    """
    warehouse = Warehouse(spark, out_dir)
    history = Tables(spark, history_dir or data_dir)
    history.require(
        name
        for name in ("dim_date", "fact_orders")
        if not warehouse.table(name).exists()
    )
    refresh(
        Tables(spark, data_dir),
        warehouse,
        history,
        {"order_churn_summary": churn_export},
    )
    return cohort_value(warehouse.table("fact_customer_value_180d").read()).orderBy(
        "cohort_month"
    )


def refresh_star_schema(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    export_dir: str | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Load a delivery into the full star schema and export the dashboard reports to stable paths.

    Runs the same steps as :func:`refresh_warehouse`, and exports acquisition cost and top categories as well as
    churn, each to ``<export_dir>/<report>/<report>.csv``. Spend, channels and products are read from
    ``history_dir``, and a change to them regenerates the exports. Returns control totals for the merged tables by
    month and state.
    """
    warehouse = Warehouse(spark, out_dir, export_dir)
    history = Tables(spark, history_dir or data_dir)
    star = refresh(
        Tables(spark, data_dir),
        warehouse,
        history,
        get_dashboard_exports(history),
        STATIC_TABLES,
    )
    return compute_star_totals(star)


def publish_current_star(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    publish_dir: str | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Publish the star schema as flat Parquet directories, merge the delivery, and republish to the same paths.

    Each table is written to ``<publish_dir>/<table>`` (by default under ``<out_dir>/current``) with only its declared
    columns. Returns control totals of the published files 'before' and 'after' the merge. The 'before' totals are
    persisted, so a resumed run neither publishes nor reports a partially merged star schema.
    """
    delivery = Tables(spark, data_dir)
    history = Tables(spark, history_dir or data_dir)
    warehouse = Warehouse(spark, out_dir)
    label = ledger.compute_delivery_label(delivery)
    existing_tables = [name for name in MERGED_TABLES if warehouse.table(name).exists()]
    history.require(
        (name for name in STAR_TABLES if name not in existing_tables), complete=True
    )
    target_dir = str(publish_dir or f"{warehouse.folder}/current")
    totals = {
        phase: warehouse.table(f"published/{phase}") for phase in ("before", "after")
    }

    def publish(phase: str) -> None:
        publish_star(warehouse, history, target_dir)
        totals[phase].replace(
            compute_published_totals(spark, target_dir).select(
                lit(phase).alias("phase"), "*"
            ),
            label,
        )

    if not totals["before"].has(label):
        publish("before")
    ledger.load(delivery, warehouse, history)
    publish("after")
    return totals["before"].read().union(totals["after"].read())


def run_on_named_tables(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Rebuild the customer tables and reports in the star schema's catalog namespace, and profile their columns.

    Prefer passing ``data_dir`` as ``catalog:<namespace>``. If it is a directory, its tables are first registered in
    ``namespace``, or in a new namespace if none is given.
    """
    return rebuild_named_tables(
        spark, _resolve_star_namespace(spark, data_dir, namespace)
    )


def refresh_named_tables(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Rebuild only the catalog tables whose inputs have changed, and report the changed inputs.

    Uses the same tables and arguments as :func:`run_on_named_tables`.
    """
    return refresh_stale_tables(
        spark, _resolve_star_namespace(spark, data_dir, namespace)
    )


def stale_named_tables(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Report which catalog tables are stale and which inputs changed, without rebuilding anything."""
    return refresh_stale_tables(
        spark, _resolve_star_namespace(spark, data_dir, namespace), rebuild=False
    )


def _resolve_star_namespace(
    spark: SparkSession, data_dir: str, namespace: str | None
) -> str:
    catalog = Namespace.named_by(spark, data_dir)
    if catalog is None:
        Tables(spark, data_dir).require(STAR_TABLES)
        catalog = (
            Namespace(spark, namespace).create() if namespace else Namespace.new(spark)
        )
        register_tables(data_dir, STAR_TABLES, catalog)
    return catalog.name

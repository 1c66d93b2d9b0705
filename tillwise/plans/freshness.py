"""Selective refresh of the catalog tables: only those whose inputs have changed are rebuilt.

Correcting a spend record should not trigger a scan of the event log. Each table is stored with the version of every
input it was built from, which is a fingerprint of that input's files. Comparing versions reads no rows.
"""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.named import RETENTION, VALUE, get_table_builders
from tillwise.session import run_concurrently, create_small_dataframe
from tillwise.sources.namespace import Namespace
from tillwise.sources.outputs import Output
from tillwise.sources.schemas import STAR_TABLES
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse

_SALES_TABLES = ("fact_orders", "dim_date")
_SPEND_TABLES = ("fact_channel_spend", "dim_marketing_channel")
# The star schema tables each catalog table depends on, directly or through the retention table.
INPUTS = {
    "conversion_funnel": ("fact_events",),
    "channel_funnel": ("fact_events", "dim_marketing_channel"),
    "time_to_convert": ("fact_events",),
    "cac_by_channel_month": (*_SALES_TABLES, "dim_users", *_SPEND_TABLES),
    "roas_by_channel": ("fact_orders", *_SPEND_TABLES),
    "aov_trend": _SALES_TABLES,
    "top_category_by_state": ("fact_order_items", "dim_products", "dim_users"),
    "cohort_churn": _SALES_TABLES,
    RETENTION: _SALES_TABLES,
    VALUE: _SALES_TABLES,
}
_RESULT_SCHEMA = (
    "table_name STRING, status STRING, changed_inputs STRING, row_count BIGINT"
)


def refresh_stale_tables(
    spark: SparkSession, namespace: str, rebuild: bool = True
) -> DataFrame:
    """Rebuild stale catalog tables and return each table's ``status``, ``changed_inputs`` and ``row_count``.

    The status is 'current' or 'rebuilt'. With ``rebuild=False``, no table or catalog entry is modified, and outdated
    tables are reported as 'stale' with a null count. All inputs of a never-built table count as changed, as do views
    and inputs without files, which cannot be versioned. An interrupted run resumes with the remaining tables.
    """
    catalog = Namespace(spark, namespace)
    star = Tables(spark, str(catalog))
    star.require(STAR_TABLES)
    warehouse = Warehouse(spark, str(catalog))
    versions = dict(
        zip(
            STAR_TABLES,
            run_concurrently(
                spark, lambda name: _get_table_version(star, catalog, name), STAR_TABLES
            ),
        )
    )
    # Open the inputs after capturing their versions, so a change in between only causes an extra rebuild.
    stages = get_table_builders(Tables(spark, str(catalog)), warehouse)

    def refresh_table(name: str) -> tuple:
        table = warehouse.table(name)
        input_versions = {source: versions[source] for source in INPUTS[name]}
        changed_inputs = ",".join(_find_changed_inputs(table, input_versions)) or None
        if not changed_inputs and catalog.is_own(name):
            return name, "current", None, table.read().count()
        if not rebuild:
            return name, "stale", changed_inputs, None
        builder = next(stage[name] for stage in stages if name in stage)
        return (
            name,
            "rebuilt",
            changed_inputs,
            table.replace(builder(), json.dumps(input_versions)).read().count(),
        )

    return create_small_dataframe(
        spark,
        [
            row
            for stage in stages
            for row in run_concurrently(spark, refresh_table, stage)
        ],
        _RESULT_SCHEMA,
    )


def _get_table_version(star: Tables, catalog: Namespace, name: str) -> str | None:
    is_view = (
        catalog.spark.catalog.getTable(catalog.qualified(name)).tableType == "VIEW"
    )
    return None if is_view or not catalog.paths(name) else star.fingerprint([name])


def _find_changed_inputs(
    table: Output, versions: Mapping[str, str | None]
) -> list[str]:
    label = (table.exists() and table.about()["label"]) or ""
    # Other jobs write the same tables with non-JSON labels.
    stored_versions = json.loads(label) if label.startswith("{") else {}
    return sorted(
        name
        for name, version in versions.items()
        if version is None or version != stored_versions.get(name)
    )

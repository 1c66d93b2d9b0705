"""Customer tables and reports published as catalog tables, for SQL users to query alongside the star schema."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when
from pyspark.sql.types import DecimalType, NumericType

from tillwise.analytics.retention.churn import cohort_churn
from tillwise.analytics.retention.value import customer_value
from tillwise.analytics.sales import load_sales
from tillwise.operators.joins import union_all
from tillwise.plans.reports import STANDARD_REPORTS, get_report_builders
from tillwise.session import run_concurrently, create_small_dataframe
from tillwise.sources.namespace import Namespace
from tillwise.sources.schemas import STAR_TABLES
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse

RETENTION = "fact_customer_retention"
VALUE = "fact_customer_value_180d"
# Maps each catalog table to the report it stores.
NAMED_TABLES = {
    name: name for name in STANDARD_REPORTS if name != "customer_retention"
} | {
    RETENTION: "customer_retention",
    VALUE: "customer_value",
}
_SUM_TYPE = DecimalType(38, 2)


def rebuild_named_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """Create or replace :data:`NAMED_TABLES` in a namespace from its star schema, and profile their columns.

    Nothing is written if an input table or column is missing.
    """
    catalog = Namespace(spark, namespace)
    star = Tables(spark, str(catalog))
    star.require(STAR_TABLES)
    warehouse = Warehouse(spark, str(catalog))
    base_builders, dependent_builders = get_table_builders(star, warehouse)
    builders = base_builders | dependent_builders
    for stage in (base_builders, dependent_builders):
        run_concurrently(
            spark, lambda name: warehouse.table(name).replace(builders[name]()), stage
        )
    return profile_columns({name: catalog.open(name) for name in NAMED_TABLES})


def get_table_builders(
    star: Tables, warehouse: Warehouse
) -> list[dict[str, Callable[[], DataFrame]]]:
    """Return the catalog table builders in two stages. The second reads the retention table built by the first."""
    catalog = warehouse.namespace
    report_builders = get_report_builders(star, warehouse)
    dependent_builders = {
        VALUE: lambda: customer_value(catalog.open(RETENTION), load_sales(star)),
        "cohort_churn": lambda: cohort_churn(catalog.open(RETENTION)),
    }
    base_builders = {
        name: report_builders[report]
        for name, report in NAMED_TABLES.items()
        if name not in dependent_builders
    }
    return [base_builders, dependent_builders]


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row count, null count, exact distinct count and, for numeric columns, sum.

    All columns are unpivoted to string values and aggregated together, so each table is scanned once.
    """
    keys = ["table_name", "column_name"]

    def unpivot_table(table_name: str, df: DataFrame) -> DataFrame:
        column_structs = [
            struct(
                lit(field.name).alias("column_name"),
                col(field.name).cast("string").alias("value"),
                lit(isinstance(field.dataType, NumericType)).alias("is_number"),
            )
            for field in df.schema
        ]
        return df.select(
            lit(table_name).alias("table_name"),
            inline(array(*column_structs)),
            lit(1).alias("rows"),
        )

    spark = next(iter(tables.values())).sparkSession
    placeholder_rows = [
        (table_name, column, 0)
        for table_name, df in tables.items()
        for column in df.columns
    ]
    placeholder_df = create_small_dataframe(
        spark, placeholder_rows, "table_name STRING, column_name STRING, rows INT"
    )
    numeric_value = when(col("is_number"), col("value").cast(_SUM_TYPE))
    return (
        union_all(
            [
                placeholder_df,
                *(unpivot_table(table_name, df) for table_name, df in tables.items()),
            ]
        )
        .groupBy(*keys, "value")
        .agg(F.sum("rows").alias("rows"), F.sum(numeric_value).alias("total"))
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(col("value").isNull(), col("rows"))).alias("null_count"),
            count("value").alias("distinct_count"),
            F.sum("total").alias("column_total"),
        )
    )

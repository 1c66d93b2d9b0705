"""Repair a star schema by deduplicating facts and adding missing dimension members, so report joins drop no rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from tillwise.analytics.sales import select_order_calendar
from tillwise.operators.joins import lookup, union_all
from tillwise.operators.series import explode_range
from tillwise.session import run_concurrently
from tillwise.sources.schemas import FOREIGN_KEYS, STAR_TABLES
from tillwise.sources.scratch import materialize, release
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse

UNKNOWN = "unknown"
DIMENSION_KEYS = {
    "dim_users": "user_key",
    "dim_products": "product_key",
    "dim_marketing_channel": "channel_id",
}
# Identical spend rows can be legitimate, so fact_channel_spend is not deduplicated.
_TABLES_TO_DEDUPLICATE = ("fact_events", "fact_orders", "fact_order_items")
_FACT_ROW_COUNT_COLUMNS = {
    "fact_events": "event_rows",
    "fact_orders": "order_rows",
    "fact_order_items": "line_rows",
    "fact_channel_spend": "spend_rows",
}


class ReferentialIntegrityError(RuntimeError):
    """Raised when a stored fact references a customer, product or channel missing from its dimension table."""


def repair_star(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Store the eight tables in ``repaired`` and each removed copy in ``repaired/removed``. Returns the placeholders.

    A placeholder customer's first order date is midnight of their earliest dated order, and a placeholder channel is
    called 'unknown'. Null keys stay, and so do dates and orders that match nothing.
    """
    tables.require(STAR_TABLES, complete=True)

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return warehouse.table(f"repaired/{name}").replace(df).read()

    def deduplicate_and_write(name: str) -> DataFrame:
        if name not in _TABLES_TO_DEDUPLICATE:
            return write_table(name, tables[name])
        columns = tables[name].columns
        duplicate_counts = materialize(
            tables[name].groupBy(*columns).agg((count("*") - 1).alias("copies"))
        )
        write_table(
            f"removed/{name}",
            explode_range(duplicate_counts, "copies", "copy").select(*columns),
        )
        deduplicated = write_table(name, duplicate_counts.select(*columns))
        release(duplicate_counts)
        return deduplicated

    def write_with_placeholders(name: str) -> DataFrame:
        new_members = placeholders.filter(col("table_name") == name).withColumnRenamed(
            "member_key", DIMENSION_KEYS[name]
        )
        new_members = new_members.withColumns(
            dict.fromkeys(("channel_name", "channel_type"), lit(UNKNOWN))
        )
        return write_table(
            name, union_all([tables[name], new_members]).select(*tables[name].columns)
        )

    fact_and_date_tables = [name for name in STAR_TABLES if name not in DIMENSION_KEYS]
    star = dict(
        zip(
            fact_and_date_tables,
            run_concurrently(tables.spark, deduplicate_and_write, fact_and_date_tables),
        )
    )
    placeholders = write_table(
        "placeholders",
        find_missing_dimension_members(
            star | {name: tables[name] for name in DIMENSION_KEYS}
        ),
    )
    star |= zip(
        DIMENSION_KEYS,
        run_concurrently(tables.spark, write_with_placeholders, DIMENSION_KEYS),
    )
    if (
        missing := find_missing_dimension_members(star)
        .select("table_name", "member_key")
        .first()
    ):
        raise ReferentialIntegrityError(
            f"The repaired {missing.table_name} still lacks {missing.member_key}"
        )
    return placeholders


def find_missing_dimension_members(star: Mapping[str, DataFrame]) -> DataFrame:
    """Return each referenced ``member_key`` missing from dimension ``table_name``, with its row count per fact table.

    Facts are aggregated by key before the dimension join, so hot keys cannot skew it.
    """

    def get_dimension_references(fact: str) -> DataFrame:
        df = (
            lookup(star[fact], select_order_calendar(star["dim_date"]), "date_key")
            if fact == "fact_orders"
            else star[fact]
        )
        members = [
            struct(lit(dimension).alias("table_name"), col(key).alias("member_key"))
            for key, dimension in FOREIGN_KEYS[fact].items()
            if dimension in DIMENSION_KEYS
        ]
        order_date = (
            col("order_date") if fact == "fact_orders" else lit(None).cast("date")
        )
        return df.select(
            inline(array(*members)), lit(fact).alias("fact"), order_date.alias("day")
        )

    existing_members = union_all(
        star[name].select(lit(name).alias("table_name"), col(key).alias("member_key"))
        for name, key in DIMENSION_KEYS.items()
    )
    user_order_date = when(col("table_name") == "dim_users", col("day"))
    return (
        union_all(map(get_dimension_references, _FACT_ROW_COUNT_COLUMNS))
        .dropna(subset=["member_key"])
        .groupBy(*existing_members.columns)
        .agg(
            F.min(user_order_date).cast("timestamp_ntz").alias("first_order_date"),
            *(
                count_if(col("fact") == fact).alias(name)
                for fact, name in _FACT_ROW_COUNT_COLUMNS.items()
            ),
        )
        .join(existing_members, existing_members.columns, "left_anti")
    )

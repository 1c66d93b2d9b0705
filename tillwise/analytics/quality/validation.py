"""Star schema validation: violation counts for the fact tables.

Each fact table is scanned twice: once for all key and amount checks, and once for duplicate rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    sign,
    struct,
    when,
    zeroifnull,
)

from tillwise.operators.joins import union_all
from tillwise.sources.schemas import (
    AMOUNT_COLUMNS,
    FACT_TABLES,
    FOREIGN_KEYS,
    STAR_TABLES,
)
from tillwise.sources.tables import Tables

# Maps each foreign key column to the table it references.
_FOREIGN_KEY_TARGETS = {
    key: target for keys in FOREIGN_KEYS.values() for key, target in keys.items()
}


def validate_star_schema(tables: Tables) -> DataFrame:
    """Count ``violations`` per table, column and rule, including rules with no violations.

    Raises :class:`~tillwise.sources.schemas.SchemaError` up front for a missing table or column, or a type mismatch.
    """
    tables.require(STAR_TABLES, strict=True)
    return union_all(
        [
            _check_values(tables),
            *(_check_duplicates(tables[name], name) for name in FACT_TABLES),
        ]
    )


def _check_values(tables: Tables) -> DataFrame:
    """Count null and orphaned foreign keys, and null and negative amounts.

    Rows from all tables are counted by column and value. This puts a key's fact and referenced-table counts in the
    same row without a join, and partial aggregation reduces hot keys before the shuffle.
    """
    value_counts = (
        union_all(_unpivot_checked_columns(tables[name], name) for name in STAR_TABLES)
        .groupBy("column", "value")
        .agg(*(count_if(col("table") == name).alias(name) for name in STAR_TABLES))
    )
    value, results = col("value"), []
    for name in FACT_TABLES:
        rules = {
            key: {
                "null_key": value.isNull(),
                "unknown_key": value.isNotNull() & (col(target) == 0),
            }
            for key, target in FOREIGN_KEYS[name].items()
        }
        if name in AMOUNT_COLUMNS:
            rules[AMOUNT_COLUMNS[name]] = {
                "null_amount": value.isNull(),
                "negative_amount": value < 0,
            }
        for column, conditions in rules.items():
            row_count = when(col("column") == column, col(name))
            results += [
                _build_check_result(
                    name, column, rule, row_count, when(is_invalid, row_count)
                )
                for rule, is_invalid in conditions.items()
            ]
    return _aggregate_check_results(value_counts, results)


def _unpivot_checked_columns(df: DataFrame, table: str) -> DataFrame:
    """Unpivot the key columns and the sign of the amount column into (table, column, value) rows."""
    values = {key: col(key) for key in df.columns if key in FOREIGN_KEYS.get(table, {})}
    values |= {
        key: col(key) for key, target in _FOREIGN_KEY_TARGETS.items() if target == table
    }
    if amount_column := AMOUNT_COLUMNS.get(table):
        values[amount_column] = sign(amount_column).cast("long")
    structs = (
        struct(lit(name).alias("column"), value.alias("value"))
        for name, value in values.items()
    )
    return df.select(lit(table).alias("table"), inline(array(*structs)))


def _check_duplicates(df: DataFrame, table: str) -> DataFrame:
    """Count exact duplicate rows, excluding the first occurrence of each."""
    row_count = col("count")
    return _aggregate_check_results(
        df.groupBy(*df.columns).count(),
        [_build_check_result(table, "*", "repeated_row", row_count, row_count - 1)],
    )


def _build_check_result(
    table: str, column: str, rule: str, rows_checked: Column, violations: Column
) -> Column:
    return struct(
        lit(table).alias("table_name"),
        lit(column).alias("column_name"),
        lit(rule).alias("rule"),
        zeroifnull(F.sum(rows_checked)).alias("rows_checked"),
        zeroifnull(F.sum(violations)).alias("violations"),
    )


def _aggregate_check_results(df: DataFrame, results: list[Column]) -> DataFrame:
    return df.agg(array(*results).alias("findings")).select(inline("findings"))

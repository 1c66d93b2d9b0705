"""Validate raw records, splitting them into valid rows and rejected rows for quarantine."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from tillwise.functions.parsing import parse_amount, parse_time

# For each raw table, the column that arrives as text and its parser.
TEXT_COLUMNS = {
    "raw_orders": ("purchased_at", parse_time),
    "raw_payments": ("payment_value", parse_amount),
    "raw_order_items": ("price", parse_amount),
}


class ValidationResult(NamedTuple):
    """The valid rows, and the rejected rows with their original values and a ``reason`` column."""

    good: DataFrame
    rejected: DataFrame


def split_by_reason(df: DataFrame, reason: Column) -> ValidationResult:
    """Split ``df`` into valid and rejected rows, rejecting those where ``reason`` is not null."""
    return ValidationResult(
        df.filter(reason.isNull()),
        df.filter(reason.isNotNull()).withColumn("reason", reason),
    )


def get_missing_value_reason(*columns: str) -> Column:
    """Return a rejection reason naming the first null column in ``columns``, or null if there is none."""
    return coalesce(*(when(col(name).isNull(), f"missing_{name}") for name in columns))


def get_parse_error_reason(table: str) -> Column:
    """Return a rejection reason if a raw table's text column is missing or malformed, otherwise null."""
    column, parse = TEXT_COLUMNS[table]
    return coalesce(
        get_missing_value_reason(column),
        when(parse(column).isNull(), f"malformed_{column}"),
    )


def parse_text_column(df: DataFrame, table: str) -> DataFrame:
    """Parse a raw table's text column into a timestamp or an amount."""
    column, parse = TEXT_COLUMNS[table]
    return df.withColumn(column, parse(column))


def to_raw_format(df: DataFrame, table: str) -> DataFrame:
    """Reverse :func:`parse_text_column` so a landed table can be used as raw input. Other tables are unchanged."""
    if table not in TEXT_COLUMNS:
        return df
    column, _ = TEXT_COLUMNS[table]
    return df.withColumn(column, col(column).cast("string"))


def validate_records(df: DataFrame, table: str) -> ValidationResult:
    """Parse a raw table's valid rows and reject the rest, preserving their original text."""
    valid_df, rejected_df = split_by_reason(df, get_parse_error_reason(table))
    return ValidationResult(parse_text_column(valid_df, table), rejected_df)

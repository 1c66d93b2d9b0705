"""Strict parsing of raw input strings. Nothing is trimmed or inferred: malformed values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType, DecimalType, TimestampNTZType

from tillwise.functions.columns import ColumnOrName, as_column
from tillwise.functions.exact import MONEY

# Expected input formats: timestamps as yyyy-MM-dd HH:mm:ss, and amounts like 12, 12.5 or -4.00.
TIME_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
AMOUNT_PATTERN = r"-?[0-9]{1,12}(\.[0-9]{1,2})?"


def parse_time(text: ColumnOrName) -> Column:
    """Parse a valid timezone-naive timestamp formatted exactly as yyyy-MM-dd HH:mm:ss."""
    return _cast_if_matches(text, TIME_PATTERN, TimestampNTZType())


def parse_amount(text: ColumnOrName) -> Column:
    return _cast_if_matches(text, AMOUNT_PATTERN, MONEY)


def parse_number(text: ColumnOrName, number_type: DataType) -> Column:
    """Parse a plain integer or decimal that fits ``number_type`` without rounding."""
    scale = number_type.scale if isinstance(number_type, DecimalType) else 0
    fraction_pattern = rf"(\.[0-9]{{1,{scale}}}0*)?" if scale else ""
    return _cast_if_matches(text, f"-?[0-9]+{fraction_pattern}", number_type)


def _cast_if_matches(text: ColumnOrName, pattern: str, target_type: DataType) -> Column:
    column = as_column(text)
    # Anchor with \z because $ would also accept a trailing newline.
    return when(column.rlike(rf"\A{pattern}\z"), column.try_cast(target_type))

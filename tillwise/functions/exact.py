"""Exact monetary sums and rounded ratios. Division by zero returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, nullif, try_divide
from pyspark.sql.types import DecimalType

from tillwise.functions.columns import ColumnOrName, as_column

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
_OPERAND_TYPE = DecimalType(30, 2)
# The minimum scale Spark retains in decimal division.
_DIVISION_SCALE = 6


def total(amount: ColumnOrName) -> Column:
    """Sum monetary amounts, returning null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL)


def zero_if_null(amount: ColumnOrName) -> Column:
    """Return a monetary total, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def sum_or_zero(amount: ColumnOrName) -> Column:
    return zero_if_null(F.sum(amount))


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2
) -> Column:
    """Divide counts or amounts exactly, rounding half away from zero; null if the denominator is 0.

    Spark's decimal division already rounds, so rounding its result would cause double rounding. Truncating
    the quotient to ``places + 1`` decimal places avoids this and keeps the digit that determines the rounding.
    """
    if not 0 <= places < _DIVISION_SCALE:
        raise ValueError(f"places must be from 0 to {_DIVISION_SCALE - 1}")
    scale_factor = 10 ** (places + 1)
    scaled = as_column(numerator).cast(_OPERAND_TYPE) * scale_factor
    divisor = nullif(as_column(denominator).cast(_OPERAND_TYPE), lit(0))
    truncated = (scaled - scaled % divisor) / divisor / scale_factor
    return F.round(truncated, places).cast(DecimalType(18, places))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return 100 * numerator / denominator as an exact :func:`ratio`."""
    return ratio(as_column(numerator) * 100, denominator)


def mean(amount: ColumnOrName) -> Column:
    """Return an aggregate expression for the mean of the non-null amounts as an exact :func:`ratio`."""
    return ratio(F.sum(amount), count(amount))


def quotient(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )

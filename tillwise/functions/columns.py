"""Helpers for referencing, sorting and comparing columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, struct, xxhash64

ColumnOrName = Column | str

_LEAST_RANGE_BITS, _RANGE_PRECISION_BITS = 20, 8


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def sort_key(*columns: ColumnOrName) -> Column:
    """Build a composite sort key that orders by each column in turn, ascending with nulls first."""
    return struct(
        *(as_column(column).alias(f"part_{i}") for i, column in enumerate(columns))
    )


def nulls_last(value: ColumnOrName) -> tuple[Column, Column]:
    """Return two :func:`sort_key` components that order by ``value`` with nulls last."""
    column = as_column(value)
    return column.isNull(), column


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def null_safe_equal(
    left_alias: str, right_alias: str, columns: Iterable[str]
) -> Column:
    """Build a null-safe equality condition on all ``columns`` of two aliased DataFrames."""
    return all_of(
        col(f"{left_alias}.{name}").eqNullSafe(col(f"{right_alias}.{name}"))
        for name in columns
    )


def fingerprint(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of ``columns``, cast to strings so that INT and BIGINT keys hash identically."""
    return xxhash64(*(col(name).cast("string") for name in columns))


def key_range(key: str) -> Column:
    """Return the lower bound of an integer key's range, used to partition order and customer tables.

    Each range spans at least about a million keys and is wider for larger keys. Recent keys therefore fall into
    a few ranges, and even random keys produce only a few thousand.
    """
    low_bits = (
        f"greatest(length(bin({key})) - {_RANGE_PRECISION_BITS}, {_LEAST_RANGE_BITS})"
    )
    return expr(f"{key} & shiftleft(-1L, {low_bits})")

"""Ordered window functions for groups that are too large for one task.

A standard window sorts each group in a single task, which fails for a guest account, a placeholder
session or a ranking of the whole catalog. :func:`with_window_columns` splits large groups into slices
of consecutive rows, evaluates the window per slice, and carries in one value from the other slices::

    with_window_columns(orders, ["user_key"], ["order_date", "order_id"],
                        next_date=lead("order_date"), spent=running_sum("amount"))

Slice boundaries come from a uniform sample rather than the calendar, so slices stay balanced even if
a group's rows are concentrated in one day. All rows are preserved and results match a standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillwise.functions.columns import (
    ColumnOrName,
    as_column,
    null_safe_equal,
    sort_key,
)
from tillwise.operators.skew import (
    HOT_KEY_SAMPLE_THRESHOLD,
    DuplicateCompactor,
    RowSample,
)

_GROUP = "_group"
_POSITION = "_position"
_CUTS = "_cuts"
_CUT_ROWS = "_cut_rows"
_SLICE = "_slice"
_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowOffset:
    """A lag or lead of one row. At the edge of a slice, the value comes from the boundary row."""

    value: Column
    looks_back: bool

    def over(self, rows: WindowSpec, cross_slice_value: Column) -> Column:
        return call_function(
            "lag" if self.looks_back else "lead", self.value, lit(1), cross_slice_value
        ).over(rows)


@dataclass(frozen=True)
class WindowAggregate:
    """A running aggregate, or an aggregate over the entire group if ``whole`` is set.

    ``aggregate`` is applied within each slice and across slice totals; ``combine`` merges the two results.
    """

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    whole: bool = False

    def over_slices(self, slice_total: str, window: WindowSpec) -> Column:
        return self.aggregate(slice_total).over(
            window.rowsBetween(*(_UNBOUNDED_FRAME if self.whole else _PRECEDING_FRAME))
        )

    def over(self, rows: WindowSpec, cross_slice_value: Column) -> Column:
        slice_value = self.aggregate(self.value).over(
            rows.rowsBetween(*(_UNBOUNDED_FRAME if self.whole else _RUNNING_FRAME))
        )
        return self.combine(cross_slice_value, slice_value)


def lag(value: ColumnOrName) -> WindowOffset:
    """Return the previous row's value, or null for the first row of a group."""
    return WindowOffset(as_column(value), looks_back=True)


def lead(value: ColumnOrName) -> WindowOffset:
    """Return the next row's value, or null for the last row of a group."""
    return WindowOffset(as_column(value), looks_back=False)


def running_sum(value: ColumnOrName) -> WindowAggregate:
    """Return the cumulative sum through the current row, or 0 before the first non-null value."""
    return WindowAggregate(
        as_column(value),
        F.sum,
        lambda prior_sum, slice_sum: zeroifnull(prior_sum) + zeroifnull(slice_sum),
    )


def row_number() -> WindowAggregate:
    """Return the 1-based row number within the group, as a BIGINT."""
    return running_sum(lit(1))


def running_max(value: ColumnOrName) -> WindowAggregate:
    """Return the maximum non-null value through the current row."""
    return WindowAggregate(as_column(value), F.max, greatest)


def group_sum(value: ColumnOrName) -> WindowAggregate:
    """Return the sum over the row's entire group."""
    return WindowAggregate(as_column(value), F.sum, coalesce, whole=True)


def with_window_columns(
    rows: DataFrame | DuplicateCompactor,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **functions: WindowOffset | WindowAggregate,
) -> DataFrame:
    """Add one column per window function, partitioned by ``keys`` and sorted ascending by ``order_by``.

    Null is a valid key and sorts first. With no keys, all rows form one group. Tied rows must be exact
    duplicates. They land in the same slice, so pass a :class:`DuplicateCompactor` for heavily duplicated input.

    ``rows`` is shuffled once. It is also scanned for sampling and for any slice totals, so it
    should be cheap to read and must be deterministic.
    """
    rows, sample = (
        (rows.folded, rows.probe)
        if isinstance(rows, DuplicateCompactor)
        else (rows, RowSample(rows))
    )
    offsets = {
        name: function
        for name, function in functions.items()
        if isinstance(function, WindowOffset)
    }
    aggregates = {
        name: function
        for name, function in functions.items()
        if isinstance(function, WindowAggregate)
    }
    if len({offset.looks_back for offset in offsets.values()}) > 1:
        raise ValueError(
            "A sequence can look at previous or at following rows, but not at both"
        )

    boundaries_df = _find_slice_boundaries(sample, keys, order_by, offsets)
    if boundaries_df is None:
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        return rows.withColumns(
            {
                name: function.over(group_window, lit(None))
                for name, function in functions.items()
            }
        )

    sliced_df = _assign_slices(
        _with_slice_boundaries(rows, keys, boundaries_df),
        order_by,
        offsets,
        sample.size(),
    )
    if aggregates:
        sliced_df = sliced_df.join(
            broadcast(_compute_slice_totals(sliced_df, aggregates)),
            [_GROUP, _SLICE],
            "left",
        )
    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(*order_by)
    window_cols = [
        function.over(slice_window, col(_cross_slice_column_name(name))).alias(name)
        for name, function in functions.items()
    ]
    return sliced_df.select(*rows.columns, *window_cols)


def deduplicate_with_next(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **functions: WindowAggregate,
) -> DataFrame:
    """Deduplicate rows and add the next distinct row's non-key columns as the struct ``next``.

    Duplicates are adjacent after sorting, so dropping them needs no extra shuffle. Additional ``functions``
    still see some of the duplicates, so they must not depend on row counts.
    """
    row_values = struct(*(name for name in rows.columns if name not in keys))
    windowed_df = with_window_columns(
        DuplicateCompactor(rows), keys, order_by, next=lead(row_values), **functions
    )
    return windowed_df.filter(~row_values.eqNullSafe(col("next"))).drop("copies")


def _find_slice_boundaries(
    sample: RowSample,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    offsets: Mapping[str, WindowOffset],
) -> DataFrame | None:
    """Return one row per hot group with its ID and sorted sample rows, or None if no group is hot.

    Groups are sampled in proportion to their size, so all slices are roughly the same size.
    """
    if sample.size() < HOT_KEY_SAMPLE_THRESHOLD:
        return None
    offset_cols = [offset.value.alias(name) for name, offset in offsets.items()]
    hot_groups_df = (
        sample.rows()
        .groupBy(*keys)
        .agg(
            sort_array(
                collect_list(struct(sort_key(*order_by).alias(_POSITION), *offset_cols))
            ).alias(_CUT_ROWS)
        )
        .filter(size(_CUT_ROWS) >= HOT_KEY_SAMPLE_THRESHOLD)
        .withColumns(
            {_CUTS: col(_CUT_ROWS)[_POSITION], _GROUP: monotonically_increasing_id()}
        )
    )
    arrow_table = hot_groups_df.toArrow()
    return (
        hot_groups_df.sparkSession.createDataFrame(arrow_table, hot_groups_df.schema)
        if arrow_table.num_rows
        else None
    )


def _with_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], boundaries_df: DataFrame
) -> DataFrame:
    """Add each row's group ID and slice boundaries (null for small groups). The sample size bounds the broadcast."""
    boundary_cols = [_GROUP, _CUTS, _CUT_ROWS]
    if not keys:
        return rows.withColumn(
            _CUTS, boundaries_df.select(struct(*boundary_cols)).scalar()
        ).select(*rows.columns, f"{_CUTS}.*")
    joined_df = rows.alias("rows").join(
        broadcast(boundaries_df).alias("cuts"),
        null_safe_equal("rows", "cuts", keys),
        "left",
    )
    return joined_df.select("rows.*", *boundary_cols)


def _assign_slices(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    offsets: Mapping[str, WindowOffset],
    max_boundaries: int,
) -> DataFrame:
    """Assign each row a slice by binary search over its group's boundaries, and add cross-slice lag/lead values.

    For lead, a boundary row starts its slice and supplies the previous slice's value. For lag, it ends its slice instead.
    """
    is_lag = any(offset.looks_back for offset in offsets.values())
    rows = rows.withColumns(
        {_POSITION: when(col(_GROUP).isNotNull(), sort_key(*order_by)), _SLICE: lit(0)}
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        is_past_boundary = f"try_element_at({_CUTS}, {_SLICE} + {1 << bit}) {'<' if is_lag else '<='} {_POSITION}"
        rows = rows.withColumn(
            _SLICE, expr(f"{_SLICE} + if({is_past_boundary}, {1 << bit}, 0)")
        )
    boundary_row = get(_CUT_ROWS, col(_SLICE) - int(is_lag))
    return rows.withColumns(
        {_cross_slice_column_name(name): boundary_row[name] for name in offsets}
    ).drop(_CUTS, _CUT_ROWS)


def _compute_slice_totals(
    sliced_df: DataFrame, aggregates: Mapping[str, WindowAggregate]
) -> DataFrame:
    """Compute cross-slice aggregates for each slice of a hot group. Returns at most two rows per boundary."""
    window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    cross_slice_cols = [
        agg.over_slices(name, window).alias(_cross_slice_column_name(name))
        for name, agg in aggregates.items()
    ]
    return (
        sliced_df.filter(col(_GROUP).isNotNull())
        .groupBy(_GROUP, _SLICE)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .select(_GROUP, _SLICE, *cross_slice_cols)
    )


def _cross_slice_column_name(name: str) -> str:
    return f"_outside_{name}"

"""Ordered window functions that stay parallel when one group holds most of the rows.

A standard window processes each group in a single task. Here rows are first range-partitioned into
slices of about equal size, as in a sample sort. The window runs within each slice, and a group that
spans several slices gets its carry values from a table with one summary row per slice.
The range boundaries affect only how the work is distributed, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from stayfold.operators.keyed import lookup
from stayfold.operators.skew import RangeBoundaries, find_range_boundaries

_SLICE = "_slice"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into four steps so that it can be evaluated per slice."""

    within_slice: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across_slices: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value_sql: str) -> SlicedWindowFunction:
    """Build a cumulative sum of ``value_sql`` through the current row, treating nulls as 0."""
    amount = expr(f"coalesce({value_sql}, 0)")
    return SlicedWindowFunction(
        within_slice=lambda window: F.sum(amount).over(
            _unbounded_preceding_frame(window, 0)
        ),
        summary=lambda sort_key: F.sum(amount),
        across_slices=lambda slice_total, window: F.sum(slice_total).over(
            _unbounded_preceding_frame(window, -1)
        ),
        combine=lambda local_sum, carry: local_sum + coalesce(carry, lit(0)),
    )


def last_non_null(column: str) -> SlicedWindowFunction:
    """Build a forward fill: the last non-null value of ``column`` through the current row."""
    return SlicedWindowFunction(
        within_slice=lambda window: last(column, True).over(
            _unbounded_preceding_frame(window, 0)
        ),
        summary=lambda sort_key: max_by(column, when(isnotnull(column), sort_key)),
        across_slices=lambda slice_last, window: last(slice_last, True).over(
            _unbounded_preceding_frame(window, -1)
        ),
        combine=coalesce,
    )


def next_value(column: str) -> SlicedWindowFunction:
    """Build a ``lead`` of ``column``, null in the last row. The column must not contain nulls."""
    return SlicedWindowFunction(
        within_slice=lambda window: lead(column).over(window),
        summary=lambda sort_key: min_by(column, sort_key),
        across_slices=lambda slice_first, window: lead(slice_first).over(window),
        combine=coalesce,
    )


def with_window_columns(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: dict[str, SlicedWindowFunction],
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Add window ``columns``, partitioned by ``group_by`` and sorted by ``order_by`` ascending.

    Unless the input is small, it is first counted and sampled to find the range boundaries. Pass a
    materialized DataFrame, or set ``spread_like`` to a cheaper one whose group and sort columns
    have a similar distribution. Rows that tie on ``order_by`` share a slice.
    """
    boundaries = find_range_boundaries(
        df if spread_like is None else spread_like, group_by, order_by
    )
    if boundaries is None:
        window = Window.partitionBy(*group_by).orderBy(*order_by)
        return df.withColumns(
            {name: func.within_slice(window) for name, func in columns.items()}
        )
    return with_sliced_window_columns(boundaries, df, group_by, order_by, columns)


def with_sliced_window_columns(
    boundaries: RangeBoundaries,
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: dict[str, SlicedWindowFunction],
) -> DataFrame:
    """Add ``columns`` as in ``with_window_columns``, using the given range ``boundaries``."""
    sliced_df = boundaries.with_slice(df, _SLICE)
    window = Window.partitionBy(*group_by, _SLICE).orderBy(*order_by)
    partial_df = sliced_df.withColumns(
        {name: func.within_slice(window) for name, func in columns.items()}
    )
    # Safe to broadcast: one row per slice, plus one per skewed group (fewer than the slices).
    carry_df = broadcast(
        _compute_carry_values(
            sliced_df.filter(boundaries.in_cut_group), group_by, order_by, columns
        )
    )
    combined_columns = {
        name: func.combine(col(name), col(_carry_column_name(name)))
        for name, func in columns.items()
    }
    return (
        lookup(partial_df, carry_df, [*group_by, _SLICE])
        .withColumns(combined_columns)
        .drop(_SLICE, *map(_carry_column_name, columns))
    )


def _compute_carry_values(
    sliced_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: dict[str, SlicedWindowFunction],
) -> DataFrame:
    """Compute the values carried into each slice from the other slices of its group."""
    sort_key = struct(*order_by)
    summaries_df = sliced_df.groupBy(*group_by, _SLICE).agg(
        *(func.summary(sort_key).alias(name) for name, func in columns.items())
    )
    window = Window.partitionBy(*group_by).orderBy(_SLICE)
    return summaries_df.select(
        *group_by,
        _SLICE,
        *(
            func.across_slices(name, window).alias(_carry_column_name(name))
            for name, func in columns.items()
        ),
    )


def _unbounded_preceding_frame(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"

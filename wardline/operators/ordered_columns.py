"""Window column definitions for :class:`~wardline.operators.timeline.Timeline`."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

type ColumnOrName = Column | str


@dataclass(frozen=True)
class OrderedColumn:
    """A window function split into three phases so that a key's slices can be processed in parallel.

    ``summary`` computes a partial aggregate for one slice, given the sort key. ``handover`` combines
    a key's partial aggregates into the carry-over state each slice needs. ``value`` computes a row's
    result from the window over its slice and that state, which is null if nothing is carried over.
    """

    summary: Callable[[Column], Column]
    handover: Callable[[Column, WindowSpec], Column]
    value: Callable[[WindowSpec, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _so_far(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _coalesce_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def position() -> OrderedColumn:
    """Return the 1-based row number within the key."""
    return OrderedColumn(
        summary=lambda _: F.count("*"),
        handover=lambda count, slices: F.sum(count).over(_preceding_frame(slices)),
        value=lambda window, carry: F.row_number().over(window).cast("bigint")
        + _coalesce_zero(carry),
    )


def previous(column: ColumnOrName) -> OrderedColumn:
    """Return the value from the previous row (lag)."""
    return OrderedColumn(
        summary=lambda sort_key: F.max_by(column, sort_key),
        handover=lambda last, slices: F.lag(last).over(slices),
        value=lambda window, carry: F.call_function(
            "lag", column, F.lit(1), carry
        ).over(window),
    )


def following(column: ColumnOrName) -> OrderedColumn:
    """Return the value from the next row (lead)."""
    return OrderedColumn(
        summary=lambda sort_key: F.min_by(column, sort_key),
        handover=lambda first, slices: F.lead(first).over(slices),
        value=lambda window, carry: F.call_function(
            "lead", column, F.lit(1), carry
        ).over(window),
    )


def first_non_null(column: ColumnOrName) -> OrderedColumn:
    """Return the key's first non-null value for every row, including the rows that precede it."""
    return OrderedColumn(
        summary=lambda sort_key: F.min_by(
            column, F.when(F.isnotnull(column), sort_key)
        ),
        handover=lambda first, slices: F.first(first, ignorenulls=True).over(
            _unbounded_frame(slices)
        ),
        value=lambda window, carry: F.coalesce(
            carry, F.first(column, ignorenulls=True).over(_unbounded_frame(window))
        ),
    )


def last_non_null(column: ColumnOrName) -> OrderedColumn:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return OrderedColumn(
        summary=lambda sort_key: F.max_by(
            column, F.when(F.isnotnull(column), sort_key)
        ),
        handover=lambda last, slices: F.last(last, ignorenulls=True).over(
            _preceding_frame(slices)
        ),
        value=lambda window, carry: F.coalesce(
            F.last(column, ignorenulls=True).over(_so_far(window)), carry
        ),
    )


def running_sum(column: ColumnOrName) -> OrderedColumn:
    """Return the cumulative sum including the current row, treating nulls as 0."""
    return OrderedColumn(
        summary=lambda _: F.sum(column),
        handover=lambda total, slices: F.sum(total).over(_preceding_frame(slices)),
        value=lambda window, carry: _coalesce_zero(F.sum(column).over(_so_far(window)))
        + _coalesce_zero(carry),
    )


def running_product(column: ColumnOrName) -> OrderedColumn:
    """Return the cumulative product including the current row."""
    return OrderedColumn(
        summary=lambda _: F.product(column),
        handover=lambda product, slices: F.product(product).over(
            _preceding_frame(slices)
        ),
        value=lambda window, carry: F.product(column).over(_so_far(window))
        * F.coalesce(carry, F.lit(1.0)),
    )


def preceding_max(column: ColumnOrName) -> OrderedColumn:
    """Return the maximum over all preceding rows, excluding the current row."""
    return OrderedColumn(
        summary=lambda _: F.max(column),
        handover=lambda maximum, slices: F.max(maximum).over(_preceding_frame(slices)),
        value=lambda window, carry: F.greatest(
            F.max(column).over(_preceding_frame(window)), carry
        ),
    )


def overall(
    agg_func: Callable[[ColumnOrName], Column], column: ColumnOrName
) -> OrderedColumn:
    """Apply ``F.sum``, ``F.min`` or ``F.max`` over all rows of the key."""
    return OrderedColumn(
        summary=lambda _: agg_func(column),
        handover=lambda partial_agg, slices: agg_func(partial_agg).over(
            _unbounded_frame(slices)
        ),
        value=lambda window, carry: F.coalesce(
            carry, agg_func(column).over(_unbounded_frame(window))
        ),
    )

"""Skew-tolerant window functions that stay parallel when one patient has a large share of all rows.

A standard window sends all rows of a key to one task, and encounter data always has a heavily
skewed key: the placeholder ID for unidentified patients. A :class:`Timeline` range-partitions such
keys into slices at sampled boundaries, evaluates the window per slice, and broadcasts the small
carry-over state each slice needs from the others, such as the number of preceding rows. Results
match the standard window regardless of the boundaries, and the rows are shuffled once::

    Timeline.of(visits, ["visitlink"], ["day"]).with_columns(visit_no=position(), prev_day=previous("day")).rows

Computing the carry-over state takes a second scan of the skewed keys' rows. When window steps are
chained, those rows are materialized once, so the input is scanned no more often than for a single step.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import and_
from typing import Self

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardline.operators.ordered_columns import OrderedColumn
from wardline.operators.slicing import SliceBoundaries, find_slice_boundaries
from wardline.sources.scratch import materialize

SLICE_COLUMN = "_slice"

type Columns = Mapping[str, OrderedColumn]
type Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _ShuffleSpec:
    """Repartition before the first window to keep carry-over state and window inputs out of the shuffle."""

    groups: Sequence[str]

    def __call__(self, df: DataFrame) -> DataFrame:
        return df.repartition(*self.groups)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``, ascending with nulls last."""

    source: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cuts: SliceBoundaries | None = None
    steps: tuple[Columns | Transform, ...] = ()
    is_shuffled: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        spread: str | None = None,
    ) -> Self:
        """Create a timeline from a DataFrame that is cheap to recompute, such as a filtered scan.

        Rows that tie on ``order`` must be interchangeable. ``spread`` names a tiebreaker column for
        such duplicates, so that even a very long run of them can be split. Without keys, all rows
        form one sequence.
        """
        boundaries = find_slice_boundaries(df, keys, order, spread)
        return cls(
            boundaries.assign(df, SLICE_COLUMN) if boundaries else df,
            keys,
            order,
            boundaries,
        )

    @classmethod
    def of_result(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Self:
        """Materialize the result of an aggregation or join, then create a timeline from it."""
        return cls.of(materialize(df), keys, order)

    @cached_property
    def sliced(self) -> DataFrame:
        """The result of all steps, including the slice ID column if any key is split."""
        df = self.source
        pending_windows = (
            sum(isinstance(step, Mapping) for step in self.steps) if self.cuts else 0
        )
        skewed_df = df.filter(self.cuts.is_cut_key) if pending_windows else None
        if pending_windows > 1:
            skewed_df = materialize(skewed_df)
        for step in self.steps:
            if isinstance(step, Mapping):
                step = self._window_step(
                    step, self._handovers(skewed_df, step) if pending_windows else None
                )
                pending_windows = max(pending_windows - 1, 0)
            df = step(df)
            if pending_windows and not isinstance(step, _ShuffleSpec):
                skewed_df = step(skewed_df)
        return df

    @property
    def rows(self) -> DataFrame:
        """The result of all steps, without the slice ID column."""
        return self.sliced.drop(SLICE_COLUMN)

    @property
    def groups(self) -> list[str]:
        """The partitioning columns; grouping by them needs no additional shuffle."""
        return [*self.keys, SLICE_COLUMN] if self.cuts else list(self.keys)

    def transform(self, step: Transform) -> Self:
        """Filter rows or add columns between window steps; key and order columns must be preserved."""
        return replace(self, steps=(*self.steps, step))

    def transform_after_shuffle(self, step: Transform) -> Self:
        """Like :meth:`transform`, but run after the shuffle so that widening rows does not increase shuffle size."""
        return self._after_shuffle(step)

    def with_columns(self, **columns: OrderedColumn) -> Self:
        """Add window columns computed over rows with the same key, all in one pass."""
        return self._after_shuffle(columns)

    def distinct(self) -> Self:
        """Deduplicate on key and order columns, keeping the first row and reusing the window's shuffle and sort."""
        window = self._window()
        matches_previous = [
            F.lag(name).over(window).eqNullSafe(F.col(name)) for name in self.order
        ]
        is_duplicate = reduce(and_, matches_previous, F.row_number().over(window) > 1)
        if self.cuts:
            is_duplicate |= self.cuts.ties_with_cut_before(F.col(SLICE_COLUMN))
        return self._after_shuffle(
            lambda df: df.withColumn("_is_copy", is_duplicate)
            .filter("NOT _is_copy")
            .drop("_is_copy")
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.groups).orderBy(
            *[F.asc_nulls_last(name) for name in self.order]
        )

    def _after_shuffle(self, step: Columns | Transform) -> Self:
        shuffle = (
            () if self.is_shuffled or not self.groups else (_ShuffleSpec(self.groups),)
        )
        return replace(self, steps=(*self.steps, *shuffle, step), is_shuffled=True)

    def _window_step(self, columns: Columns, carry_df: DataFrame | None) -> Transform:
        window = self._window()
        if carry_df is None:
            unsliced_exprs = {
                name: column.value(window, F.lit(None))
                for name, column in columns.items()
            }
            return lambda df: df.withColumns(unsliced_exprs)
        exprs = {
            name: column.value(window, F.col(f"_for_{name}"))
            for name, column in columns.items()
        }
        join_conditions = [
            F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in self.groups
        ]
        temp_columns = [f"_of_{name}" for name in self.groups] + [
            f"_for_{name}" for name in columns
        ]
        return (
            lambda df: df.join(F.broadcast(carry_df), join_conditions, "left")
            .withColumns(exprs)
            .drop(*temp_columns)
        )

    def _handovers(self, skewed_df: DataFrame, columns: Columns) -> DataFrame:
        """Compute carry-over state: one row per slice of a skewed key, at most twice the number of boundaries."""
        partial_aggs = (
            skewed_df.withColumn("_sort_key", self.cuts.sort_key)
            .groupBy(*self.groups)
            .agg(
                *[
                    column.summary(F.col("_sort_key")).alias(f"_for_{name}")
                    for name, column in columns.items()
                ]
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        return partial_aggs.select(
            *[F.col(name).alias(f"_of_{name}") for name in self.groups],
            *[
                column.handover(F.col(f"_for_{name}"), window).alias(f"_for_{name}")
                for name, column in columns.items()
            ],
        )

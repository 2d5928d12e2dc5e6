"""As-of and range joins that avoid a per-patient Cartesian product.

Both sides are unioned into one timeline and processed in a single pass, so the cost scales with the
row count rather than quadratically, even for a patient with millions of visits in a month.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.ordered_columns import last_non_null, running_sum
from wardline.operators.visits import build_visit_timeline


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    left_day: Column,
    direction: Literal["backward", "forward"],
) -> DataFrame:
    """Join each distinct left record to the nearest right record with the same join keys, as struct ``match``.

    Backward takes the latest ``day`` on or before ``left_day``, breaking ties by the largest
    ``record_key``; forward takes the earliest on or after it, breaking ties by the smallest. ``match``
    holds the right side's non-key columns and is null for unmatched records. Null keys never match.
    """
    sign = 1 if direction == "backward" else -1
    tiebreaker = (
        F.col("record_key") if direction == "backward" else F.bitwise_not("record_key")
    )
    candidates = right.dropna(subset=[*join_keys, "day"]).select(
        *join_keys,
        (sign * F.col("day")).alias("_time"),
        F.lit(False).alias("_is_left"),
        tiebreaker.alias("record_key"),
        F.struct(*[name for name in right.columns if name not in join_keys]).alias(
            "_candidate"
        ),
    )
    union_df = left.withColumns(
        {"_time": sign * left_day, "_is_left": F.lit(True)}
    ).unionByName(candidates, allowMissingColumns=True)
    matched_df = (
        build_visit_timeline(union_df, join_keys, ("_time", "_is_left", "record_key"))
        .with_columns(match=last_non_null("_candidate"))
        .distinct()
        .rows.filter("_is_left")
    )
    return matched_df.select(
        *left.columns, F.when(F.isnotnull("_time"), F.col("match")).alias("match")
    )


@dataclass(frozen=True)
class RangeSum:
    """An event value to sum from ``start`` to ``end`` days after an anchor; negative offsets precede it."""

    value: Column
    start: float
    end: float
    includes_end: bool = True

    @property
    def bounds(self) -> tuple[tuple[float, int], tuple[float, int]]:
        """Each bound's day offset, and whether it sorts before (-1) or after (1) that day's events."""
        return (self.start, -1), (self.end, 1 if self.includes_end else -1)


def add_range_sums(
    anchors: DataFrame,
    events: DataFrame,
    specs: Mapping[str, RangeSum],
    count_copies: bool = False,
) -> DataFrame:
    """Add one range sum per spec to each distinct anchor, computed over the same patient's events.

    Both inputs are dated visits; events are deduplicated unless ``count_copies`` is set. Each anchor
    is exploded into one probe row per range bound, which captures the running total of the events at
    that point. A range sum is the difference between the totals at its end and start.
    """
    bounds = sorted({bound for spec in specs.values() for bound in spec.bounds})
    probes = [
        F.struct(
            (F.col("day") + offset).alias("_time"),
            F.lit(side * (index + 1)).alias("_probe"),
        )
        for index, (offset, side) in enumerate(bounds)
    ]
    event_values = events.select(
        *[
            name
            for name in ("visitlink", "source_rank", "record_key", "row_no")
            if name in events.columns
        ],
        F.col("day").alias("_time"),
        F.lit(0).alias("_probe"),
        *[spec.value.alias(f"_value_{name}") for name, spec in specs.items()],
    )
    union_df = anchors.select("*", F.inline(F.array(*probes))).unionByName(
        event_values, allowMissingColumns=True
    )
    timeline = build_visit_timeline(
        union_df, order=("_time", "_probe", "source_rank", "record_key")
    )
    if not count_copies:
        timeline = timeline.distinct()
    running_totals = timeline.with_columns(
        **{name: running_sum(f"_value_{name}") for name in specs}
    )
    probe_totals = running_totals.rows.filter("_probe <> 0")

    def total_at(name: str, bound: tuple[float, int]) -> Column:
        return F.max(F.when(F.abs("_probe") == bounds.index(bound) + 1, F.col(name)))

    return probe_totals.groupBy(*anchors.drop("row_no").columns).agg(
        *[
            (total_at(name, spec.bounds[1]) - total_at(name, spec.bounds[0])).alias(
                name
            )
            for name, spec in specs.items()
        ]
    )

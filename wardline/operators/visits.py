"""Transform encounter records into ordered visit sequences per patient."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.numbers import as_number, as_text, is_number
from wardline.operators.harmonize import tag_source
from wardline.operators.lookups import join_lookup
from wardline.operators.ordered_columns import (
    first_non_null,
    following,
    last_non_null,
    position,
    previous,
    running_sum,
)
from wardline.operators.timeline import Timeline
from wardline.sources.sizes import broadcast_if_small

PATIENT_KEY = ("visitlink",)
# Sort keys for visits. Columns missing from the DataFrame are skipped.
VISIT_ORDER = ("day", "source_rank", "record_key")
PATIENT_PREFIX_DIGITS = 5


def filter_linkable(records: DataFrame) -> DataFrame:
    """Keep records with non-null ``visitlink`` and ``daystoevent``."""
    return records.filter("visitlink IS NOT NULL AND daystoevent IS NOT NULL")


def to_visits(records: DataFrame) -> DataFrame:
    """Return linkable records with a numeric ``day``. Unparseable days become null and sort last."""
    return filter_linkable(records).withColumn("day", as_number(records, "daystoevent"))


def to_dated_visits(records: DataFrame) -> DataFrame:
    """Like :func:`to_visits`, but drop visits whose day cannot be parsed."""
    dated_records = filter_linkable(records).filter(is_number(records, "daystoevent"))
    return dated_records.withColumn("day", F.col("daystoevent").try_cast("double"))


def rank_sources(dfs_by_source: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Tag each care setting's rows with ``source`` and ``source_rank``, the tiebreaker for same-day visits."""
    return [
        tag_source(df, source).withColumn("source_rank", F.lit(rank))
        for rank, (source, df) in enumerate(dfs_by_source.items())
    ]


def join_patients(
    visits: DataFrame, patients: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join visits to a materialized table with one row per ``visitlink``.

    Rows with the placeholder patient ID are distributed across all tasks to avoid skew.
    """
    salt_columns = [
        name
        for name in (*PATIENT_KEY, *VISIT_ORDER, "visit_no", "row_no")
        if name in visits.columns
    ]
    return join_lookup(visits, patients, PATIENT_KEY, salt_columns, how)


def build_visit_timeline(
    visits: DataFrame,
    partition_by: Sequence[str] = PATIENT_KEY,
    order: Sequence[str] = VISIT_ORDER,
) -> Timeline:
    """Order each patient's visits. If present, ``row_no`` allows large groups of duplicates to be split."""
    salt_column = (
        "row_no" if "row_no" in visits.columns and "row_no" not in order else None
    )
    return Timeline.of(
        visits,
        partition_by,
        [name for name in order if name in visits.columns],
        salt_column,
    )


def add_lag_columns(
    timeline: Timeline,
    columns: Sequence[str] = (),
    firsts: Mapping[str, str] | None = None,
) -> Timeline:
    """Add ``visit_no``, ``prev_day``, ``days_between`` and ``prev_<name>`` for each of ``columns``.

    ``firsts`` maps each additional output column to the input column whose first non-null value it holds.
    """
    timeline = timeline.with_columns(
        visit_no=position(),
        **{f"prev_{name}": previous(name) for name in ["day", *columns]},
        **{name: first_non_null(column) for name, column in (firsts or {}).items()},
    )
    return timeline.transform(
        lambda df: df.withColumn("days_between", F.expr("day - prev_day"))
    )


def add_lead_columns(timeline: Timeline, columns: Sequence[str] = ()) -> Timeline:
    """Add ``next_day``, ``days_to_next`` and ``next_<name>`` for each of ``columns``."""
    timeline = timeline.with_columns(
        **{f"next_{name}": following(name) for name in ["day", *columns]}
    )
    return timeline.transform(
        lambda df: df.withColumn("days_to_next", F.expr("next_day - day"))
    )


def add_global_visit_order(visits: DataFrame) -> DataFrame:
    """Add a global ``sort_position`` and a per-patient ``visit_no``, sorting patient IDs lexicographically.

    IDs that share a prefix are contiguous in that order, so rows are numbered within each prefix
    partition and then offset by the total row count of the preceding partitions.
    """
    keyed_visits = visits.withColumn("patient", as_text(visits, "visitlink"))
    keyed_visits = keyed_visits.withColumn(
        "section", F.substring("patient", 1, PATIENT_PREFIX_DIGITS)
    )
    prefix_counts = Timeline.of_result(
        keyed_visits.groupBy("section").count(), [], ["section"]
    )
    offsets = prefix_counts.with_columns(last=running_sum("count")).rows.selectExpr(
        "section", "last - count AS shift"
    )
    numbered = (
        build_visit_timeline(keyed_visits, ["section"], ("patient", *VISIT_ORDER))
        .with_columns(place=position(), prev_patient=previous("patient"))
        .with_columns(
            first_place=last_non_null(
                F.expr("IF(patient <=> prev_patient, NULL, place)")
            )
        )
    )
    return numbered.rows.join(broadcast_if_small(offsets), "section").select(
        *visits.columns,
        F.expr("shift + place AS sort_position"),
        F.expr("place - first_place + 1 AS visit_no"),
    )

"""Visit-level flags: revisits, discharge gaps, transfers, clean periods and index events.

:func:`~wardline.operators.visits.add_lag_columns` adds the previous visit's values to each row in
one pass. The transformations here are projections over its output, so any subset can be chained.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.codes import (
    CLEAN_DAYS,
    DIABETES_PATTERN,
    DIAGNOSIS_COLUMNS,
    REVISIT_DAYS,
    TRANSFER_CODE,
    matches_any_code,
    present_columns,
    within_days,
)
from wardline.functions.numbers import as_number
from wardline.operators.timeline import Timeline
from wardline.operators.visits import add_lag_columns, build_visit_timeline

STABLE_ATTRIBUTES = {"first_age": "age", "first_sex": "female", "first_payer": "pay1"}
TRANSFER_INPUTS = {"dispuniform", "asource", "dshospid"}
# All columns that ``flag_visits`` can add.
FLAG_COLUMNS = (
    *STABLE_ATTRIBUTES,
    *"""
    visit_no prev_day prev_source days_between revisit_30day gap_discharge_to_next_admit is_transfer_out
    is_transfer_in is_potential_transfer condition_flag clean_period is_index_event
    """.split(),
)


@dataclass(frozen=True)
class RevisitRules:
    """Configuration for a revisit study."""

    revisit_days: float = REVISIT_DAYS
    clean_days: float = CLEAN_DAYS
    diagnosis_pattern: str = DIABETES_PATTERN
    diagnosis_columns: Sequence[str] = DIAGNOSIS_COLUMNS


DEFAULT_RULES = RevisitRules()


def flag_revisits(visits: DataFrame, revisit_days: float = REVISIT_DAYS) -> DataFrame:
    """Add ``revisit_30day``. The gap is measured between admissions, and the later visit is flagged."""
    return visits.withColumn(
        "revisit_30day", within_days(F.col("days_between"), revisit_days)
    )


def revisits_only(flagged: DataFrame) -> DataFrame:
    """Filter to visits flagged as revisits."""
    return flagged.filter("revisit_30day = 1")


def revisit_timeline(visits: DataFrame, lag_columns: Sequence[str] = ()) -> Timeline:
    """Order visits and flag revisits, adding ``prev_<name>`` for each column in ``lag_columns``."""
    return add_lag_columns(build_visit_timeline(visits), lag_columns).transform(
        flag_revisits
    )


def revisit_gaps(visits: DataFrame) -> DataFrame:
    """Return only ``days_between`` and ``revisit_30day``, without reading or shuffling same-day tiebreakers."""
    visit_days = visits.select(
        [name for name in ("visitlink", "day", "row_no") if name in visits.columns]
    )
    return revisit_timeline(visit_days).rows.select("days_between", "revisit_30day")


def add_discharge_gap(visits: DataFrame) -> DataFrame:
    """Add the days from the previous discharge to this admission, negative where stays overlap."""
    return visits.withColumn(
        "gap_discharge_to_next_admit",
        F.col("days_between") - as_number(visits, "prev_los"),
    )


def _is_transfer_code(records: DataFrame, column_name: str) -> Column:
    return as_number(records, column_name) == TRANSFER_CODE


def flag_transfer_ends(records: DataFrame) -> DataFrame:
    """Flag transfers to and from another hospital; null where unknown."""
    return records.withColumns(
        {
            "is_transfer_out": _is_transfer_code(records, "dispuniform"),
            "is_transfer_in": _is_transfer_code(records, "asource"),
        }
    )


def flag_transfers(visits: DataFrame) -> DataFrame:
    """Add ``is_potential_transfer``: a transfer out of one hospital and into another on the day of discharge.

    The flag is null when no condition is false but at least one is unknown.
    """
    is_transfer = (
        F.expr(
            "prev_dshospid IS NOT NULL AND dshospid <> prev_dshospid AND is_transfer_in"
        )
        & _is_transfer_code(visits, "prev_dispuniform")
        & (F.col("day") == F.col("prev_day") + as_number(visits, "prev_los"))
    )
    return flag_transfer_ends(visits).withColumn("is_potential_transfer", is_transfer)


def flag_condition(
    records: DataFrame,
    pattern: str = DIABETES_PATTERN,
    columns: Sequence[str] = DIAGNOSIS_COLUMNS,
) -> DataFrame:
    """Add ``condition_flag``: whether any of ``columns`` (by default the primary diagnosis) matches ``pattern``."""
    return records.withColumn(
        "condition_flag", matches_any_code(records, columns, pattern)
    )


def flag_clean_period(visits: DataFrame, clean_days: float = CLEAN_DAYS) -> DataFrame:
    """Add ``clean_period``: no visit of any kind is recorded less than ``clean_days`` before this one."""
    return visits.withColumn(
        "clean_period", F.isnull("prev_day") | (F.col("days_between") >= clean_days)
    )


def flag_index_events(visits: DataFrame) -> DataFrame:
    """Add ``is_index_event``: a visit after a clean period; null for an undated first visit."""
    return visits.withColumn(
        "is_index_event", F.expr("IF(visit_no = 1 AND day IS NULL, NULL, clean_period)")
    )


def flag_visits(timeline: Timeline, rules: RevisitRules = DEFAULT_RULES) -> DataFrame:
    """Add every flag and stable attribute whose input columns are available, in one pass."""
    input_columns = set(timeline.rows.columns)
    has_transfer_inputs = TRANSFER_INPUTS <= input_columns
    lag_columns = (
        ["source", "los", "dshospid", "dispuniform"]
        if has_transfer_inputs
        else ["source", "los"]
    )
    stable_attributes = {
        name: column
        for name, column in STABLE_ATTRIBUTES.items()
        if column in input_columns
    }

    visits = add_lag_columns(
        timeline,
        [name for name in lag_columns if name in input_columns],
        stable_attributes,
    ).rows
    visits = flag_revisits(visits, rules.revisit_days)
    if "los" in input_columns:
        visits = add_discharge_gap(visits)
    if has_transfer_inputs:
        visits = flag_transfers(
            visits
            if "los" in input_columns
            else visits.withColumn("prev_los", F.lit(None))
        )
    if present_columns(visits, rules.diagnosis_columns):
        visits = flag_condition(
            visits, rules.diagnosis_pattern, rules.diagnosis_columns
        )
    visits = flag_index_events(flag_clean_period(visits, rules.clean_days))
    return visits.drop("prev_los", "prev_dshospid", "prev_dispuniform")

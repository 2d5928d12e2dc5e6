"""Build cohorts that span a code system transition, using a separate regex for each code column."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.codes import CLEAN_DAYS, matches_any_code, present_columns
from wardline.operators.lookups import join_lookup
from wardline.operators.ordered_columns import overall, previous
from wardline.operators.timeline import Timeline
from wardline.sources.scratch import materialize

# Patient IDs are only unique within a state.
STATE_PATIENT_KEY = ("visitlink", "state")

# Maps each code column to a regular expression.
type CodePatterns = Mapping[str, str]


@dataclass(frozen=True)
class CohortDefinition:
    """Code patterns that define cohort membership. Codes are case-sensitive; column names are not."""

    diagnoses: CodePatterns
    procedures: CodePatterns
    clean_days: float = CLEAN_DAYS

    def __post_init__(self) -> None:
        if not self.columns:
            raise ValueError(
                "Give a pattern for at least one diagnosis or procedure column."
            )
        for patterns in (self.diagnoses, self.procedures):
            if len(set(map(str.lower, patterns))) < len(patterns):
                raise ValueError(f"A column is named twice in {', '.join(patterns)}.")

    @property
    def columns(self) -> list[str]:
        """The distinct code column names, lowercased."""
        return list(dict.fromkeys(map(str.lower, [*self.diagnoses, *self.procedures])))


def flag_codes(visits: DataFrame, definition: CohortDefinition) -> DataFrame:
    """Add ``condition_flag``, ``proc_flag`` and arrays of the column names that matched.

    Null codes and missing columns never match.
    """

    def get_matching_columns(patterns: CodePatterns) -> Column:
        columns = present_columns(visits, list(patterns))
        names = [
            F.when(matches_any_code(visits, [name], patterns[name]), name.lower())
            for name in columns
        ]
        return F.array_compact(F.array(*names).cast("array<string>"))

    matches = {
        "condition_columns": get_matching_columns(definition.diagnoses),
        "proc_columns": get_matching_columns(definition.procedures),
    }
    flags = {
        "condition_flag": F.size("condition_columns") > 0,
        "proc_flag": F.size("proc_columns") > 0,
    }
    return visits.withColumns(matches).withColumns(flags)


def cohort_visits(flagged_visits: DataFrame) -> DataFrame:
    """Return all visits of patients with a flagged visit. Skewed placeholder IDs are spread across all tasks."""
    members = materialize(
        flagged_visits.filter("condition_flag OR proc_flag")
        .select(*STATE_PATIENT_KEY)
        .distinct()
    )
    salt_columns = present_columns(flagged_visits, ["day", "row_no"])
    return join_lookup(flagged_visits, members, STATE_PATIENT_KEY, salt_columns, "semi")


def cohort_patients(
    flagged_visits: DataFrame, definition: CohortDefinition
) -> DataFrame:
    """Aggregate dated, flagged visits to one row per patient, without deduplicating them.

    ``<column>_visits`` counts the matches in each diagnosis column. ``index_days`` counts days with the
    condition and no visit of any kind in the preceding washout period (``clean_days``). ``prior_visits``
    counts visits before the first ``procedure_day`` and is null if there is no procedure. Visits are
    aggregated by patient and day first, so only the daily rows are sorted.
    """
    match_columns = {
        f"_matches_{index}": name.lower()
        for index, name in enumerate(definition.diagnoses)
    }
    patient_days = flagged_visits.groupBy(*STATE_PATIENT_KEY, "day").agg(
        F.count("*").alias("visits"),
        F.max("condition_flag").alias("has_condition"),
        F.max("proc_flag").alias("has_procedure"),
        *[
            F.count_if(F.array_contains("condition_columns", name)).alias(alias)
            for alias, name in match_columns.items()
        ],
    )
    timeline = Timeline.of_result(
        patient_days, STATE_PATIENT_KEY, ["day"]
    ).with_columns(
        prev_day=previous("day"),
        procedure_day=overall(F.min, F.expr("IF(has_procedure, day, NULL)")),
    )
    meets_washout = F.isnull("prev_day") | (
        F.expr("day - prev_day") >= definition.clean_days
    )
    return timeline.rows.groupBy("state", "visitlink").agg(
        F.sum("visits").alias("visits"),
        *[
            F.sum(alias).alias(f"{name}_visits")
            for alias, name in match_columns.items()
        ],
        F.count_if(F.col("has_condition") & meets_washout).alias("index_days"),
        F.min("procedure_day").alias("procedure_day"),
        F.expr("sum(visits * int(day < procedure_day)) AS prior_visits"),
    )

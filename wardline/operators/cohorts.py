"""Select patient cohorts and their visits by clinical criteria or random sampling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.codes import BYPASS_PATTERN, PROCEDURE_COLUMNS, matches_any_code
from wardline.functions.names import quoted
from wardline.functions.numbers import as_text
from wardline.operators.ordered_columns import overall, position
from wardline.operators.revisits import (
    DEFAULT_RULES,
    STABLE_ATTRIBUTES,
    RevisitRules,
    flag_visits,
)
from wardline.operators.timeline import Timeline
from wardline.operators.visits import VISIT_ORDER, join_patients, build_visit_timeline
from wardline.sources.scratch import materialize

SAMPLE_SEED = 42


@dataclass(frozen=True)
class Procedure:
    """The procedure that defines a cohort, given as a regex and the code columns to search."""

    pattern: str = BYPASS_PATTERN
    columns: Sequence[str] = PROCEDURE_COLUMNS

    def is_in(self, records: DataFrame) -> Column:
        """Return a boolean column indicating whether each record has the procedure."""
        return matches_any_code(records, self.columns, self.pattern)


BYPASS = Procedure()


def distinct_patients(records: DataFrame) -> DataFrame:
    """Return the distinct non-null patient IDs."""
    return records.select("visitlink").filter("visitlink IS NOT NULL").distinct()


def sample_patients(
    records: DataFrame, n_patients: int = 1, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample ``n_patients`` patients uniformly, regardless of how many records each has."""
    sampling_key = F.md5(F.concat(F.lit(str(seed)), as_text(records, "visitlink")))
    return distinct_patients(records).orderBy(sampling_key).limit(n_patients)


def sample_records_by_patient(
    records: DataFrame, n_patients: int = 1, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return all records of ``n_patients`` sampled patients, using a filter that allows predicate pushdown."""
    sampled_ids = [
        row.visitlink for row in sample_patients(records, n_patients, seed).collect()
    ]
    return records.filter(F.col("visitlink").isin(sampled_ids))


def filter_by_patient(records: DataFrame, patient: str | int | None) -> DataFrame:
    """Return all records for a patient ID. The result is empty if the ID is unknown or None."""
    return records.filter(
        as_text(records, "visitlink") == F.lit(patient).cast("string")
    )


def panel_records(
    records: DataFrame, fraction: float, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return all records for a hash-sampled ``fraction`` of patients.

    Sampling depends only on the seed and the patient ID, so the same patients are selected
    across tables and future data loads without a join.
    """
    sampling_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), as_text(records, "visitlink")), 11
    ) / float(1 << 53)
    return records.filter(F.isnotnull("visitlink") & (sampling_key < fraction))


def patient_roster(visits: DataFrame) -> DataFrame:
    """Return each patient's first non-null age, sex, payer and care setting, plus visit day range and count."""
    sort_key = F.struct(F.isnull("day"), *VISIT_ORDER)
    attributes = {**STABLE_ATTRIBUTES, "first_source": "source"}
    return visits.groupBy("visitlink").agg(
        *[
            F.min_by(column, F.when(F.isnotnull(column), sort_key)).alias(name)
            for name, column in attributes.items()
        ],
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").alias("total_visits"),
    )


def flag_procedure(records: DataFrame, procedure: Procedure = BYPASS) -> DataFrame:
    """Add ``proc_flag``, indicating whether the record has the procedure."""
    return records.withColumn("proc_flag", procedure.is_in(records))


def filter_to_cohort(visits: DataFrame, predicate: Column) -> DataFrame:
    """Return all visits of patients with a qualifying visit, materialized so that later steps sort only these rows."""
    cohort = materialize(distinct_patients(visits.filter(predicate)))
    return materialize(
        join_patients(visits, cohort, "semi").select(*map(quoted, visits.columns))
    )


def filter_to_procedure_cohort(
    visits: DataFrame, procedure: Procedure = BYPASS
) -> DataFrame:
    """Apply :func:`filter_to_cohort` to keep the patients who had the procedure."""
    return filter_to_cohort(visits, procedure.is_in(visits))


def _with_procedure(timeline: Timeline, procedure: Procedure) -> Timeline:
    """Add the patient-level ``had_procedure`` flag and first ``procedure_day`` to every visit."""
    return timeline.transform(
        lambda visits: flag_procedure(visits, procedure)
    ).with_columns(
        visit_no=position(),
        had_procedure=overall(F.max, "proc_flag"),
        procedure_day=overall(F.min, F.expr("IF(proc_flag, day, NULL)")),
    )


def procedure_cohort(timeline: Timeline, procedure: Procedure = BYPASS) -> DataFrame:
    """Return all visits of patients who ever had the procedure."""
    return (
        _with_procedure(timeline, procedure)
        .rows.filter("had_procedure")
        .drop("had_procedure", "procedure_day")
    )


def visits_before_procedure(
    visits: DataFrame, procedure: Procedure = BYPASS
) -> DataFrame:
    """Return the visits dated before each patient's first procedure, adding only ``procedure_day``.

    Avoids a sort by joining the visits to each patient's first procedure day.
    """
    procedure_visits = visits.filter(procedure.is_in(visits) & F.isnotnull("day"))
    first_days = materialize(
        procedure_visits.groupBy("visitlink").agg(F.min("day").alias("procedure_day"))
    )
    prior_visits = join_patients(visits, first_days).filter("day < procedure_day")
    return prior_visits.select(*map(quoted, visits.columns), "procedure_day")


def prior_events(visits: DataFrame, procedure: Procedure = BYPASS) -> DataFrame:
    """Add ``visit_no`` to :func:`visits_before_procedure`. Later visits cannot affect it, so they are not sorted."""
    prior_visits = materialize(visits_before_procedure(visits, procedure))
    return build_visit_timeline(prior_visits).with_columns(visit_no=position()).rows


def flagged_prior_events(
    timeline: Timeline,
    procedure: Procedure = BYPASS,
    rules: RevisitRules = DEFAULT_RULES,
) -> DataFrame:
    """Return :func:`prior_events` with all visit flags, computed over each patient's full history."""
    return (
        flag_visits(_with_procedure(timeline, procedure), rules)
        .filter("day < procedure_day")
        .drop("had_procedure")
    )


def diagnoses_before_procedure(
    visits: DataFrame, procedure: Procedure = BYPASS
) -> DataFrame:
    """Aggregate the deduplicated, dated visits before each patient's first procedure by primary diagnosis."""
    visits = filter_to_procedure_cohort(visits, procedure)
    cohort_size = distinct_patients(visits.filter(procedure.is_in(visits))).count()
    cohort = _with_procedure(build_visit_timeline(visits), procedure)
    prior_visits = cohort.transform(
        lambda df: df.filter("day < procedure_day")
    ).distinct()
    return prior_visits.rows.groupBy("dx1").agg(
        F.count("*").alias("visits"),
        F.count_distinct("visitlink").alias("patients"),
        F.try_divide(F.count_distinct("visitlink"), F.lit(cohort_size)).alias(
            "cohort_share"
        ),
        F.avg(F.expr("procedure_day - day")).alias("mean_days_before"),
    )

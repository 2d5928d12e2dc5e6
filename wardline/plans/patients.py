"""Patient-level queries: rosters, utilization, samples and procedure cohorts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.codes import EMERGENCY, INPATIENT, SURGERY
from wardline.operators import cohorts, reports
from wardline.operators.harmonize import stringify, tag_source, union_all
from wardline.operators.revisits import STABLE_ATTRIBUTES, revisit_timeline
from wardline.operators.visits import filter_linkable, build_visit_timeline
from wardline.plans.inputs import (
    COMBINED,
    COMBINED_VISITS_SQL,
    DATED_VISITS_SQL,
    EMERGENCY_ONLY,
    EMERGENCY_VISITS_SQL,
    IS_BYPASS_SQL,
    load_flagged_visits,
    load_visits,
    read_source,
)
from wardline.plans.revisit_tables import select_visit_columns
from wardline.sources.datasets import write_datasets
from wardline.sources.scratch import create_scratch_folder

PANEL_SAMPLE_FRACTION = 0.05

DISTINCT_PATIENTS_SQL = (
    f"WITH {EMERGENCY_VISITS_SQL} SELECT DISTINCT visitlink FROM numbered"
)


def distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct patients with a linkable emergency visit."""
    return cohorts.distinct_patients(
        filter_linkable(read_source(spark, data_dir, EMERGENCY))
    )


SAMPLE_PATIENTS_SQL = (
    f"FROM ({DISTINCT_PATIENTS_SQL}) ORDER BY md5('42' || visitlink) LIMIT 1"
)


def sample_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one emergency patient using a seeded hash."""
    return cohorts.sample_patients(
        filter_linkable(read_source(spark, data_dir, EMERGENCY))
    )


SAMPLE_PATIENT_HISTORY_SQL = f"""WITH {EMERGENCY_VISITS_SQL}
SELECT visitlink, visit_no, data_year::INTEGER AS data_year, file_name, day, days_between, revisit_30day
FROM visits WHERE visitlink = (SELECT arg_min(visitlink, md5('42' || visitlink)) FROM visits)"""


def sample_patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all emergency visits for one patient, sampled using a seeded hash."""
    return _select_histories(
        cohorts.sample_records_by_patient(
            load_visits(spark, data_dir, EMERGENCY_ONLY, "data_year", "file_name")
        )
    )


def _select_histories(visits: DataFrame) -> DataFrame:
    history = reports.patient_history(revisit_timeline(visits).rows)
    return select_visit_columns(history, *history.columns[2:])


PATIENT_UTILIZATION_SQL = f"""WITH {EMERGENCY_VISITS_SQL}
SELECT visitlink, count(DISTINCT [data_year]) AS years_seen, count(*) AS total_visits,
       sum(revisit_30day)::BIGINT AS total_revisits_30d
FROM visits GROUP BY visitlink"""


def patient_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct years, emergency visits and revisits per patient."""
    return reports.patient_utilization(
        load_flagged_visits(spark, data_dir, EMERGENCY_ONLY, "data_year")
    )


TOP_PATIENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY total_visits DESC, visitlink::VARCHAR)::INTEGER AS place, *
FROM ({PATIENT_UTILIZATION_SQL}) QUALIFY place <= 6"""


def top_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six patients by emergency visit count."""
    return reports.top_patients(patient_utilization(spark, data_dir))


PATIENT_HISTORY_SQL = f"""WITH {EMERGENCY_VISITS_SQL}
SELECT visitlink, visit_no, data_year::INTEGER AS data_year, file_name, day, days_between, revisit_30day FROM visits
WHERE visitlink IN (SELECT visitlink FROM visits GROUP BY visitlink
       ORDER BY count(*) DESC, visitlink::VARCHAR LIMIT 6)"""


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all emergency visits of the top six patients by visit count, for case review."""
    visits = load_visits(spark, data_dir, EMERGENCY_ONLY, "data_year", "file_name")
    top_patients_df = reports.top_patients(
        visits.groupBy("visitlink").agg(F.count("*").alias("total_visits"))
    )
    top_patient_visits = visits.filter(
        visits.visitlink.isin([row.visitlink for row in top_patients_df.collect()])
    )
    return select_visit_columns(
        revisit_timeline(top_patient_visits).rows,
        "data_year",
        "file_name",
        "day",
        "days_between",
        "revisit_30day",
    )


PATIENT_ROSTER_SQL = f"""WITH {COMBINED_VISITS_SQL}
SELECT visitlink, first_age, first_sex, first_payer, arg_min(source, visit_no) AS first_source,
       min(day) AS first_day, max(day) AS last_day, count(*) AS total_visits
FROM numbered JOIN firsts USING (visitlink) GROUP BY ALL"""


def patient_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per patient with their earliest non-null attributes and first and last visit days."""
    roster = cohorts.patient_roster(
        load_visits(spark, data_dir, COMBINED, *STABLE_ATTRIBUTES.values())
    )
    return stringify(roster, list(STABLE_ATTRIBUTES))


PROCEDURE_FLAG_SQL = (
    f"SELECT record_key, pr1, {IS_BYPASS_SQL} AS proc_flag FROM inpatient_stays"
)


def procedure_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stays whose primary procedure is a bypass graft."""
    return cohorts.flag_procedure(
        read_source(spark, data_dir, INPATIENT).select("record_key", "pr1")
    )


PROCEDURE_COHORT_SQL = f"""WITH {COMBINED_VISITS_SQL}
SELECT visitlink, visit_no, source, record_key, day, pr1, {IS_BYPASS_SQL} AS proc_flag
FROM numbered WHERE visitlink IN (SELECT visitlink FROM numbered WHERE {IS_BYPASS_SQL})"""


def procedure_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all visits for patients with at least one bypass graft."""
    visits = cohorts.filter_to_procedure_cohort(
        load_visits(spark, data_dir, COMBINED, "pr1")
    )
    cohort = cohorts.procedure_cohort(build_visit_timeline(visits))
    return select_visit_columns(
        cohort, "source", "record_key", "day", "pr1", "proc_flag"
    )


PRIOR_EVENTS_SQL = f"""WITH {COMBINED_VISITS_SQL},
anchors AS (SELECT visitlink, min(day) AS procedure_day FROM numbered WHERE {IS_BYPASS_SQL} GROUP BY visitlink)
SELECT visitlink, visit_no, source, record_key, day, dx1, procedure_day
FROM numbered JOIN anchors USING (visitlink) WHERE day < procedure_day"""


def prior_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits preceding each patient's first bypass graft."""
    prior_visits = cohorts.prior_events(
        load_visits(spark, data_dir, COMBINED, "pr1", "dx1")
    )
    return select_visit_columns(
        prior_visits, "source", "record_key", "day", "dx1", "procedure_day"
    )


PRE_PROCEDURE_DIAGNOSES_SQL = f"""WITH {DATED_VISITS_SQL},
visits AS (FROM dated WHERE source <> 'SASD'),
anchors AS (SELECT visitlink, min(day) AS anchor FROM visits WHERE {IS_BYPASS_SQL} GROUP BY visitlink)
SELECT dx1, count(*) AS visits, count(DISTINCT visitlink) AS patients,
       count(DISTINCT visitlink) / (SELECT count(*) FROM anchors) AS cohort_share, avg(anchor - day) AS mean_days_before
FROM visits JOIN anchors USING (visitlink) WHERE day < anchor GROUP BY dx1"""


def pre_procedure_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits before a patient's first bypass graft by primary diagnosis, with mean days to the graft."""
    return cohorts.diagnoses_before_procedure(
        load_visits(spark, data_dir, COMBINED, "pr1", "dx1", dated=True)
    )


def patient_panel_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write full histories for a deterministic 5% patient sample and count rows per patient and care setting."""
    count_columns = {
        EMERGENCY: "emergency_rows",
        INPATIENT: "inpatient_rows",
        SURGERY: "surgery_rows",
    }
    panel_dfs = {
        source: cohorts.panel_records(
            read_source(spark, data_dir, source), PANEL_SAMPLE_FRACTION
        )
        for source in count_columns
    }
    written_dfs = write_datasets(
        spark, panel_dfs, create_scratch_folder(spark, "panel")
    )
    unioned_df = union_all(
        [
            tag_source(records.select("visitlink"), source)
            for source, records in written_dfs.items()
        ]
    )
    return unioned_df.groupBy("visitlink").agg(
        *[
            F.count_if(F.col("source") == source).alias(name)
            for source, name in count_columns.items()
        ]
    )

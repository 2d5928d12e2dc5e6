"""Data quality checks run on encounter records before analysis."""

from pyspark.sql import DataFrame, SparkSession

from wardline.jobs.audits import audit_linkage
from wardline.operators import drift, quality
from wardline.plans.inputs import (
    ALL_SETTINGS,
    DATED_VISITS_SQL,
    EMERGENCY_ONLY,
    RECORDS_SQL,
    load_visits,
    read_source,
)
from wardline.sources.scratch import create_scratch_folder
from wardline.sources.tables import SOURCE_TABLES

LINKAGE_AUDIT_SQL = f"""WITH {RECORDS_SQL}
SELECT source, file_name, count(*) AS n_rows, count(*) FILTER (visitlink IS NULL) AS no_patient,
       count(visitlink) FILTER (daystoevent IS NULL) AS no_day,
       count(visitlink) FILTER (daystoevent IS NOT NULL AND day IS NULL) AS unreadable_day,
       count(visitlink) FILTER (day IS NOT NULL) AS usable, count(*) - count(DISTINCT record_key) AS repeated_rows,
       count(*) FILTER (data_year <> file_year) AS other_year
FROM records GROUP BY ALL"""


def linkage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records that cannot be linked to a patient timeline, by dataset and reason."""
    dfs_by_source = {
        source: read_source(spark, data_dir, source) for source in ALL_SETTINGS
    }
    return audit_linkage(dfs_by_source, create_scratch_folder(spark, "unlinkable"))


DUPLICATE_VISITS_SQL = f"""WITH {RECORDS_SQL}
SELECT visitlink, day, dshospid, dx1, count(*) AS n_rows, count(DISTINCT record_key) AS n_records,
       min(record_key) AS first_record_key
FROM records WHERE source = 'SEDD' AND visitlink IS NOT NULL AND day IS NOT NULL AND dshospid IS NOT NULL
GROUP BY ALL HAVING n_rows > 1"""


def duplicate_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate emergency visits, which would be miscounted as same-day revisits."""
    return quality.duplicate_visits(
        load_visits(spark, data_dir, EMERGENCY_ONLY, "dshospid", "dx1", dated=True)
    )


PATIENT_ATTRIBUTE_CONFLICTS_SQL = f"""WITH {DATED_VISITS_SQL}
SELECT visitlink, count(*) AS visits, count(DISTINCT female)::INTEGER AS n_sexes,
       count(DISTINCT race)::INTEGER AS n_races,
       max(365 * age - day) FILTER (age >= 0) - min(365 * age - day) FILTER (age >= 0) AS age_spread_days
FROM dated GROUP BY visitlink HAVING n_sexes > 1 OR n_races > 1 OR age_spread_days > 730"""


def patient_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient IDs with inconsistent sex, race or age across visits, which suggests a linkage error."""
    visits_df = load_visits(
        spark, data_dir, ALL_SETTINGS, "female", "race", "age", dated=True
    )
    return quality.attribute_conflicts(visits_df.drop("row_no", "source").distinct())


VISITS_AFTER_DEATH_SQL = f"""WITH {DATED_VISITS_SQL},
deaths AS (SELECT visitlink, min(day + if(los > 0, los, 0)) AS death_day FROM dated WHERE dispuniform = 20 GROUP BY ALL)
SELECT source, record_key, visitlink, day, day - death_day AS days_after_death
FROM dated JOIN deaths USING (visitlink) WHERE day > death_day"""


def visits_after_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits after a patient's recorded death, which suggest a linkage error or a miscoded disposition."""
    return quality.visits_after_death(
        load_visits(spark, data_dir, ALL_SETTINGS, "dispuniform", "los", dated=True)
    )


_CELLS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, dataset AS file_name, variable, value
    FROM (SELECT file_name AS dataset, COLUMNS(lambda name: name NOT IN (
              'record_key', 'file_name', 'visitlink', 'daystoevent', 'data_year', 'mrn', 'service_codes', 'totchg'
          ))::VARCHAR FROM {table})
    UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE dataset)))"""
    for source, table in SOURCE_TABLES.items()
)
VALUE_DRIFT_REPORT_SQL = f"""WITH cells AS ({_CELLS_SQL}),
shares AS (
    SELECT *, count(*) / sum(count(*)) OVER (PARTITION BY source, file_name, variable) AS share
    FROM cells GROUP BY source, file_name, variable, value),
datasets AS (
    SELECT *, lag(file_name) OVER (PARTITION BY source ORDER BY file_name) AS previous_file
    FROM (SELECT DISTINCT source, file_name FROM cells))
SELECT this.source, this.file_name, this.variable, previous_file, count(this.value) AS n_distinct,
       sum(if(this.value IS NULL, this.share, 0)) AS null_share,
       sum(if(this.value IS NOT NULL AND prior.share IS NULL, this.share, 0)) FILTER (previous_file IS NOT NULL)
           AS unseen_share,
       1 - sum(least(this.share, coalesce(prior.share, 0))) FILTER (previous_file IS NOT NULL) AS distance
FROM shares this JOIN datasets USING (source, file_name)
LEFT JOIN shares prior ON prior.source = this.source AND prior.file_name = previous_file
    AND prior.variable = this.variable AND prior.value IS NOT DISTINCT FROM this.value
GROUP BY ALL"""


def value_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each variable's null rate, plus new codes and distribution drift since the source's previous dataset."""
    return drift.value_drift(
        {source: read_source(spark, data_dir, source) for source in ALL_SETTINGS}
    )

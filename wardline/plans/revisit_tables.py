"""Queries that return one row per visit, with its position in the patient's timeline and its flags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.codes import EMERGENCY, INPATIENT
from wardline.jobs.revisit_reports import write_stored_table_reports
from wardline.jobs.revisit_table import build_revisit_table
from wardline.operators import revisits
from wardline.operators.harmonize import stack_by_name, stringify
from wardline.operators.visits import (
    add_lag_columns,
    add_global_visit_order,
    build_visit_timeline,
)
from wardline.plans.inputs import (
    COMBINED,
    COMBINED_VISITS_SQL,
    EMERGENCY_ONLY,
    EMERGENCY_VISITS_SQL,
    INPATIENT_ONLY,
    INPATIENT_VISITS_SQL,
    IS_BYPASS_SQL,
    IS_DIABETES_SQL,
    load_flagged_visits,
    load_visits,
    read_source,
    get_source_paths,
)
from wardline.sources.csv_files import export_csv, read_export
from wardline.sources.scratch import create_scratch_folder

FLAG_COLUMNS = (
    "days_between",
    "revisit_30day",
    *revisits.STABLE_ATTRIBUTES,
    "gap_discharge_to_next_admit",
    "is_potential_transfer",
    "condition_flag",
    "clean_period",
    "is_index_event",
)
VISIT_REPORTS = ("prior_events", "drawn_patient", "named_patient")
HISTORY_SEED = 7

_FLAGGED_SQL = f"""
flagged AS (
    SELECT *, days_between - prev_los AS gap_discharge_to_next_admit,
           prev_dshospid IS NOT NULL AND dshospid <> prev_dshospid AND day = prev_day + prev_los
               AND asource = 2 AND prev_dispuniform = 2 AS is_potential_transfer,
           {IS_DIABETES_SQL} AS condition_flag, prev_day IS NULL OR days_between >= 180 AS clean_period,
           CASE WHEN visit_no > 1 OR day IS NOT NULL THEN clean_period END AS is_index_event
    FROM visits JOIN firsts USING (visitlink))"""


def select_visit_columns(visits_df: DataFrame, *exprs: str) -> DataFrame:
    """Select the key columns (patient ID and visit number), followed by the given expressions."""
    return visits_df.selectExpr(
        "bigint(visitlink) AS visitlink", "int(visit_no) AS visit_no", *exprs
    )


def _build_revisit_table(
    spark: SparkSession, data_dir: str, sources: tuple[str, ...]
) -> DataFrame:
    flagged_df = build_revisit_table(
        spark,
        get_source_paths(data_dir, sources),
        create_scratch_folder(spark, "revisit-table"),
    )
    return flagged_df.withColumn("record_key", flagged_df.record_key.cast("bigint"))


EMERGENCY_REVISIT_TABLE_SQL = f"""WITH {EMERGENCY_VISITS_SQL}, {_FLAGGED_SQL}
SELECT visitlink, visit_no, record_key, day, {", ".join(FLAG_COLUMNS)} FROM flagged"""


def emergency_revisit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the emergency revisit table and return its key and flag columns."""
    return select_visit_columns(
        _build_revisit_table(spark, data_dir, EMERGENCY_ONLY),
        "record_key",
        "day",
        *FLAG_COLUMNS,
    )


INPATIENT_REVISIT_TABLE_SQL = f"""WITH {INPATIENT_VISITS_SQL}, {_FLAGGED_SQL}
SELECT visitlink, visit_no, record_key, day, {", ".join(FLAG_COLUMNS)} FROM flagged"""


def inpatient_revisit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inpatient revisit table and return its key and flag columns."""
    return select_visit_columns(
        _build_revisit_table(spark, data_dir, INPATIENT_ONLY),
        "record_key",
        "day",
        *FLAG_COLUMNS,
    )


COMBINED_REVISIT_TABLE_SQL = f"""WITH {COMBINED_VISITS_SQL}, {_FLAGGED_SQL}
SELECT visitlink, visit_no, source, record_key, day, prev_source, {", ".join(FLAG_COLUMNS)} FROM flagged"""


def combined_revisit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the combined inpatient and emergency revisit table and return its flags and care setting transitions."""
    return select_visit_columns(
        _build_revisit_table(spark, data_dir, COMBINED),
        "source",
        "record_key",
        "day",
        "prev_source",
        *FLAG_COLUMNS,
    )


STORED_TABLE_REPORTS_SQL = f"""WITH {EMERGENCY_VISITS_SQL}, {_FLAGGED_SQL},
procedures AS (SELECT visitlink, min(day) AS procedure_day FROM flagged WHERE {IS_BYPASS_SQL} GROUP BY visitlink),
reported AS (
    SELECT 'prior_events' AS report, * FROM flagged JOIN procedures USING (visitlink) WHERE day < procedure_day
    UNION ALL BY NAME SELECT 'drawn_patient' AS report, * FROM flagged
    WHERE visitlink = (SELECT arg_min(visitlink, md5('{HISTORY_SEED}' || visitlink)) FROM flagged)
    UNION ALL BY NAME SELECT 'named_patient' AS report, * FROM flagged
    WHERE visitlink = (SELECT min(visitlink) FROM flagged))
SELECT report, visitlink, visit_no::BIGINT AS visit_no, record_key, day, {", ".join(FLAG_COLUMNS)}, procedure_day
FROM reported"""


def stored_table_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the emergency revisit table and return prior events and two patient histories derived solely from it."""
    table_dir = create_scratch_folder(spark, "revisit-table")
    output_dir = create_scratch_folder(spark, "reports")
    flagged_df = build_revisit_table(
        spark, get_source_paths(data_dir, EMERGENCY_ONLY), table_dir
    )
    (min_patient_id,) = flagged_df.selectExpr("min(bigint(visitlink))").first()
    report_dfs = write_stored_table_reports(
        spark, table_dir, output_dir, seed=HISTORY_SEED, patient=min_patient_id
    )
    visits_df = stack_by_name(
        [
            report_dfs[report].withColumn("report", F.lit(report))
            for report in VISIT_REPORTS
        ]
    )
    key_exprs = [
        "report",
        "bigint(visitlink) AS visitlink",
        "visit_no",
        "bigint(record_key) AS record_key",
    ]
    return visits_df.selectExpr(*key_exprs, "day", *FLAG_COLUMNS, "procedure_day")


TIMELINE_ORDER_SQL = f"""WITH {COMBINED_VISITS_SQL}
SELECT row_number() OVER (ORDER BY visitlink::VARCHAR, visit_no) AS sort_position,
       visitlink, visit_no, source, record_key, day
FROM numbered"""


def timeline_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a global row number to inpatient and emergency visits, ordered by patient and day."""
    numbered_df = add_global_visit_order(load_visits(spark, data_dir, COMBINED))
    return numbered_df.selectExpr(
        "sort_position",
        "visitlink",
        "int(visit_no) AS visit_no",
        "source",
        "record_key",
        "day",
    )


REVISIT_FLAGS_SQL = f"""WITH {COMBINED_VISITS_SQL}
SELECT visitlink, visit_no, source, record_key, day, prev_day, prev_source, days_between, revisit_30day FROM visits"""


def revisit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit with the days since the previous visit and its 30-day revisit flag."""
    flagged_df = load_flagged_visits(spark, data_dir, COMBINED, previous=["source"])
    return select_visit_columns(
        flagged_df,
        "source",
        "record_key",
        "day",
        "prev_day",
        "prev_source",
        "days_between",
        "revisit_30day",
    )


REVISITS_ONLY_SQL = f"""WITH {COMBINED_VISITS_SQL}
SELECT visitlink, visit_no, source, record_key, days_between FROM visits WHERE revisit_30day = 1"""


def revisits_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter inpatient and emergency visits to 30-day revisits."""
    revisits_df = revisits.revisits_only(load_flagged_visits(spark, data_dir, COMBINED))
    return select_visit_columns(revisits_df, "source", "record_key", "days_between")


STABLE_ATTRIBUTES_SQL = f"""WITH {EMERGENCY_VISITS_SQL}
SELECT visitlink, visit_no, record_key, first_age, first_sex, first_payer FROM numbered JOIN firsts USING (visitlink)"""


def stable_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the patient's first non-null age, sex and payer to each emergency visit."""
    visits_df = load_visits(
        spark, data_dir, EMERGENCY_ONLY, *revisits.STABLE_ATTRIBUTES.values()
    )
    enriched_df = add_lag_columns(
        build_visit_timeline(visits_df), firsts=revisits.STABLE_ATTRIBUTES
    ).rows
    return select_visit_columns(
        stringify(enriched_df, list(revisits.STABLE_ATTRIBUTES)),
        "record_key",
        *revisits.STABLE_ATTRIBUTES,
    )


DISCHARGE_GAP_SQL = f"""WITH {INPATIENT_VISITS_SQL}, {_FLAGGED_SQL}
SELECT visitlink, visit_no, record_key, days_between, gap_discharge_to_next_admit FROM flagged"""


def discharge_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between each inpatient admission and the patient's previous discharge."""
    stays_df = revisits.add_discharge_gap(
        load_flagged_visits(spark, data_dir, INPATIENT_ONLY, "los", previous=["los"])
    )
    return select_visit_columns(
        stays_df, "record_key", "days_between", "gap_discharge_to_next_admit"
    )


TRANSFER_FLAGS_SQL = """
SELECT record_key, dispuniform = 2 AS is_transfer_out, asource = 2 AS is_transfer_in FROM inpatient_stays"""


def transfer_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag inpatient stays coded as a transfer to or from another hospital."""
    stays_df = revisits.flag_transfer_ends(read_source(spark, data_dir, INPATIENT))
    return stays_df.select("record_key", "is_transfer_out", "is_transfer_in")


POTENTIAL_TRANSFERS_SQL = f"""WITH {INPATIENT_VISITS_SQL}, {_FLAGGED_SQL}
SELECT visitlink, visit_no, record_key, prev_dshospid, dshospid, is_potential_transfer FROM flagged"""


def potential_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag inpatient stays that are potential transfers from the previous stay at another hospital."""
    lag_columns = ["los", "dshospid", "dispuniform"]
    stays_df = load_flagged_visits(
        spark, data_dir, INPATIENT_ONLY, "asource", *lag_columns, previous=lag_columns
    )
    return select_visit_columns(
        revisits.flag_transfers(stays_df),
        "record_key",
        "prev_dshospid",
        "dshospid",
        "is_potential_transfer",
    )


DIAGNOSIS_FLAG_SQL = (
    f"SELECT record_key, dx1, {IS_DIABETES_SQL} AS condition_flag FROM emergency_visits"
)


def diagnosis_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag emergency records with a primary diagnosis of diabetes."""
    return revisits.flag_condition(
        read_source(spark, data_dir, EMERGENCY).select("record_key", "dx1")
    )


CLEAN_PERIOD_SQL = f"""WITH {EMERGENCY_VISITS_SQL}, {_FLAGGED_SQL}
SELECT visitlink, visit_no, record_key, prev_day, clean_period FROM flagged"""


def clean_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag emergency visits preceded by a 180-day clean period with no emergency visits."""
    visits_df = revisits.flag_clean_period(
        load_flagged_visits(spark, data_dir, EMERGENCY_ONLY)
    )
    return select_visit_columns(visits_df, "record_key", "prev_day", "clean_period")


INDEX_EVENTS_SQL = f"""WITH {COMBINED_VISITS_SQL}, {_FLAGGED_SQL}
SELECT visitlink, visit_no, source, record_key, condition_flag, is_index_event FROM flagged"""


def index_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index event (start of follow-up) and diabetes flags for each inpatient or emergency visit."""
    visits_df = revisits.flag_visits(
        build_visit_timeline(load_visits(spark, data_dir, COMBINED, "dx1"))
    )
    return select_visit_columns(
        visits_df, "source", "record_key", "condition_flag", "is_index_event"
    )


REVISIT_EXTRACT_CSV_SQL = f"""WITH {EMERGENCY_VISITS_SQL}
SELECT visitlink, visit_no, record_key, days_between, nullif(zip, 'NA') AS zip, nullif(dx1, 'NA') AS dx1,
       nullif(service_codes, 'NA') AS service_codes
FROM visits WHERE revisit_30day = 1"""


def revisit_extract_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all emergency revisits as CSV for downstream tools, and read the export back."""
    code_columns = ("zip", "dx1", "service_codes")
    revisits_df = revisits.revisits_only(
        load_flagged_visits(spark, data_dir, EMERGENCY_ONLY, *code_columns)
    )
    extract_df = select_visit_columns(
        revisits_df, "record_key", "days_between", *code_columns
    )
    path = create_scratch_folder(spark, "revisit-extract")
    export_csv(extract_df, path)
    return read_export(spark, path, extract_df.schema)

"""Queries that stream all available data from a table and return the stream's stored output."""

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.codes import INPATIENT
from wardline.jobs.flag_upkeep import open_gap_table
from wardline.jobs.record_updates import RECORD_KEY
from wardline.plans.follow_up import SETTINGS_SQL
from wardline.plans.inputs import NUMERIC_PATTERN_SQL, read_source
from wardline.plans.raw_files import STATE_VALUES_SQL, load_state_layouts
from wardline.plans.upkeep import WINNING_MESSAGES_SQL
from wardline.sources.keyed_table import KeyedTable
from wardline.sources.scratch import create_scratch_folder
from wardline.sources.tables import (
    EMERGENCY_SCHEMA,
    INPATIENT_SCHEMA,
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    stream_table,
    with_row_no,
)
from wardline.streaming import ingest, monitors

STREAM_STATE_INGEST_SQL = f"""WITH {STATE_VALUES_SQL}
SELECT dataset, line_no, first(value ORDER BY position) FILTER (upper(column_name) = 'KEY') AS record_key,
       first(value ORDER BY position) FILTER (upper(column_name) = 'VISITLINK') AS visitlink,
       first(value ORDER BY position) FILTER (upper(column_name) = 'DAYSTOEVENT') AS daystoevent,
       first(value ORDER BY position) FILTER (upper(column_name) = 'AGE') AS age,
       first(value ORDER BY position) FILTER (upper(column_name) = 'DISPUNIFORM') AS dispuniform
FROM state_values GROUP BY ALL"""


def stream_state_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a stream of raw state file lines into records."""
    folder = create_scratch_folder(spark, "stream")
    lines = stream_table(spark, data_dir, "state_file_lines", LINE_SCHEMA)
    for query in ingest.start_ingest_stream(
        lines, load_state_layouts(spark, data_dir), folder
    ):
        query.awaitTermination()
    records = ingest.read_converted_records(
        spark, folder, ["key", "visitlink", "daystoevent", "age", "dispuniform"]
    )
    return records.withColumnRenamed("key", "record_key")


STREAM_REVISIT_FLAGS_SQL = f"""WITH {SETTINGS_SQL}
SELECT record_key, visitlink, day, day - lag(day) OVER (PARTITION BY visitlink
       ORDER BY day, record_key) AS days_between,
       coalesce(days_between <= 30, false)::INTEGER AS revisit_30day
FROM emergencies"""


def stream_revisit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update revisit flags, handling late and out-of-order emergency records."""
    table = open_gap_table(spark, create_scratch_folder(spark, "stream"))
    records = with_row_no(
        stream_table(spark, data_dir, "emergency_visits", EMERGENCY_SCHEMA)
    )
    monitors.start_revisit_flags_stream(records, table).awaitTermination()
    return table.read()


STREAM_AVG_AGE_SQL = "SELECT race, female, count(*) AS stays, avg(age) AS avg_age FROM inpatient_stays GROUP BY ALL"


def stream_avg_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute mean age by race and sex as inpatient datasets arrive."""
    table = KeyedTable(
        spark, create_scratch_folder(spark, "stream"), ("race", "female")
    )
    stays = stream_table(spark, data_dir, "inpatient_stays", INPATIENT_SCHEMA)
    monitors.start_mean_age_stream(stays, table).awaitTermination()
    return table.read()


STREAM_LATEST_RECORDS_SQL = f"""WITH {WINNING_MESSAGES_SQL}
SELECT record_key, update_id, sent_at, is_void, visitlink, daystoevent, dx1, totchg FROM winners"""


def stream_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each corrected emergency record, handling late and duplicate messages."""
    table = KeyedTable(spark, create_scratch_folder(spark, "stream"), RECORD_KEY)
    messages = stream_table(spark, data_dir, "emergency_updates", MESSAGE_SCHEMA)
    monitors.start_latest_records_stream(messages, table).awaitTermination()
    return table.read().select(
        "record_key",
        "update_id",
        "sent_at",
        "is_void",
        "visitlink",
        "daystoevent",
        "dx1",
        "totchg",
    )


STREAM_DAILY_INTAKE_SQL = f"""
SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_date, dshospid, count(*) AS messages,
       count(*) FILTER (is_void) AS voids,
       count(*) FILTER (
           NOT is_void AND (visitlink IS NULL OR regexp_full_match(daystoevent, {NUMERIC_PATTERN_SQL}) IS NOT TRUE))
       AS unlinkable
FROM (SELECT DISTINCT * FROM emergency_updates) GROUP BY ALL"""


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, voids and unlinkable records per day and hospital, including late-arriving messages."""
    table = KeyedTable(
        spark, create_scratch_folder(spark, "stream"), monitors.INTAKE_KEY
    )
    messages = stream_table(spark, data_dir, "emergency_updates", MESSAGE_SCHEMA)
    monitors.start_daily_intake_stream(messages, table).awaitTermination()
    return table.read()


STREAM_POST_DISCHARGE_ALERTS_SQL = f"""WITH {SETTINGS_SQL}
SELECT visit.record_key, visitlink, stay.record_key AS stay_key, stay.dshospid AS discharging_hospital,
       visit.day - (stay.day + stay.los) AS days_since_discharge
FROM emergencies visit JOIN stays stay USING (visitlink) WHERE stay.los >= 0 AND days_since_discharge BETWEEN 1 AND 30
QUALIFY row_number() OVER (PARTITION BY visit.record_key ORDER BY days_since_discharge, stay.record_key DESC) = 1"""


def stream_post_discharge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming emergency visit within 30 days after a discharge."""
    table = KeyedTable(spark, create_scratch_folder(spark, "stream"), RECORD_KEY)
    records = with_row_no(
        stream_table(spark, data_dir, "emergency_visits", EMERGENCY_SCHEMA)
    )
    monitors.start_post_discharge_alerts_stream(
        records, read_source(spark, data_dir, INPATIENT), table
    ).awaitTermination()
    return table.read()

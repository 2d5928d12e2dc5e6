"""Validate streaming queries against batch SQL, with out-of-order input and restarts."""

from collections.abc import Callable
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql, assert_same_rows, connect
from wardline.jobs.flag_upkeep import open_gap_table
from wardline.jobs.record_updates import RECORD_KEY
from wardline.plans import streams
from wardline.plans.raw_files import STATE_VALUES_SQL, load_state_layouts
from wardline.session import session_settings
from wardline.sources import scratch, tables
from wardline.sources.keyed_table import KeyedTable
from wardline.streaming import ingest, monitors


@pytest.fixture
def feed(spark, made_up_tables, tmp_path) -> Callable:
    """Stream a table in two micro-batches, simulating a crash between the first write and its checkpoint commit."""

    def run_stream(table_name: str, schema: str, start_query: Callable) -> None:
        source_table = pq.read_table(tables.table_path(made_up_tables, table_name))
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        for batch_id in range(2):
            for commit_file in list(tmp_path.glob("out/**/commits/*")):
                commit_file.unlink()
            pq.write_table(
                source_table.take(list(range(batch_id, len(source_table), 2))),
                input_dir / f"{batch_id}.parquet",
            )
            queries = start_query(
                tables.stream_files(spark, str(input_dir), schema, files_per_batch=1)
            )
            for query in queries if isinstance(queries, list) else [queries]:
                query.awaitTermination()
                assert [progress.batchId for progress in query.recentProgress] == list(
                    range(batch_id + 1)
                )

    return run_stream


def test_lines_are_converted_or_quarantined(spark, made_up_tables, feed, tmp_path):
    layouts = load_state_layouts(spark, made_up_tables)
    output_dir = str(tmp_path / "out")
    feed(
        "state_file_lines",
        tables.LINE_SCHEMA,
        lambda lines_df: ingest.start_ingest_stream(lines_df, layouts, output_dir),
    )
    records = spark.read.parquet(f"{output_dir}/records").collect()
    stored_values = [
        (row.dataset, row.line_no, value)
        for row in records
        for value in row.variables
        if value is not None
    ]
    reference_sql = f"WITH {STATE_VALUES_SQL} SELECT dataset, line_no, value FROM state_values WHERE value IS NOT NULL"
    assert_same_rows(
        stored_values, connect(made_up_tables).sql(reference_sql).fetchall()
    )
    converted_df = ingest.read_converted_records(
        spark, output_dir, ["KEY", "visitlink", "daystoevent", "age", "dispuniform"]
    )
    assert_matches_sql(
        converted_df.withColumnRenamed("KEY", "record_key"),
        streams.STREAM_STATE_INGEST_SQL,
        made_up_tables,
    )
    quarantine_counts_df = (
        spark.read.parquet(f"{output_dir}/set_aside").groupBy("dataset").count()
    )
    assert dict(quarantine_counts_df.collect()) == {
        "XT_SASD_2016_CORE": 3,
        "XV_SID_2015_CORE": 4,
    }


def test_late_records_update_revisit_flags(spark, made_up_tables, feed, tmp_path):
    table = open_gap_table(spark, str(tmp_path / "out"))
    feed(
        "emergency_visits",
        tables.EMERGENCY_SCHEMA,
        lambda records_df: monitors.start_revisit_flags_stream(records_df, table),
    )
    assert_matches_sql(table.read(), streams.STREAM_REVISIT_FLAGS_SQL, made_up_tables)


def test_storage_stays_bounded_over_ten_batches(spark, tmp_path, monkeypatch):
    (tmp_path / "inbox").mkdir()
    for i in range(10):
        record = {"record_key": [i], "visitlink": [7], "daystoevent": [str(20 * i)]}
        pq.write_table(pa.table(record), tmp_path / "inbox" / f"{i}.parquet")
    table = replace(open_gap_table(spark, str(tmp_path / "out")), max_change_sets=2)
    # Isolate scratch storage, since other applications may be writing to the session's shared folder.
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "working"))
    records_df = tables.stream_files(
        spark, str(tmp_path / "inbox"), tables.EMERGENCY_SCHEMA, files_per_batch=1
    )
    monitors.start_revisit_flags_stream(records_df, table).awaitTermination()
    assert sorted(row.revisit_30day for row in table.read().collect()) == [0] + [1] * 9
    assert list((tmp_path / "working").iterdir()) == []
    assert len(list((tmp_path / "out").glob("0*"))) <= 6


def test_mean_age_aggregates_across_batches(spark, made_up_tables, feed, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "out"), ["race", "female"])
    feed(
        "inpatient_stays",
        tables.INPATIENT_SCHEMA,
        lambda stays_df: monitors.start_mean_age_stream(stays_df, table),
    )
    assert_matches_sql(table.read(), streams.STREAM_AVG_AGE_SQL, made_up_tables)


def test_stale_message_does_not_overwrite_newer_record(
    spark, made_up_tables, feed, tmp_path
):
    table = KeyedTable(spark, str(tmp_path / "out"), RECORD_KEY)
    feed(
        "emergency_updates",
        tables.MESSAGE_SCHEMA,
        lambda messages_df: monitors.start_latest_records_stream(messages_df, table),
    )
    latest_df = table.read().select(
        "record_key",
        "update_id",
        "sent_at",
        "is_void",
        "visitlink",
        "daystoevent",
        "dx1",
        "totchg",
    )
    assert_matches_sql(latest_df, streams.STREAM_LATEST_RECORDS_SQL, made_up_tables)


def test_daily_intake_deduplicates_messages_and_counts_by_utc_date(
    spark, made_up_tables, feed, tmp_path
):
    table = KeyedTable(spark, str(tmp_path / "out"), monitors.INTAKE_KEY)
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        feed(
            "emergency_updates",
            tables.MESSAGE_SCHEMA,
            lambda messages_df: monitors.start_daily_intake_stream(messages_df, table),
        )
    assert_matches_sql(table.read(), streams.STREAM_DAILY_INTAKE_SQL, made_up_tables)


def test_post_discharge_alerts_are_not_duplicated(
    spark, made_up_tables, feed, tmp_path, shuffled_lookups
):
    table = KeyedTable(spark, str(tmp_path / "out"), RECORD_KEY)
    stays_df = tables.read_table(spark, made_up_tables, "inpatient_stays")
    feed(
        "emergency_visits",
        tables.EMERGENCY_SCHEMA,
        lambda records_df: monitors.start_post_discharge_alerts_stream(
            records_df, stays_df, table
        ),
    )
    assert_matches_sql(
        table.read(), streams.STREAM_POST_DISCHARGE_ALERTS_SQL, made_up_tables
    )
    rows_written = sum(
        pq.read_metadata(part_file).num_rows
        for part_file in Path(table.folder).glob("0*/**/*.parquet")
    )
    assert rows_written == table.read().count()

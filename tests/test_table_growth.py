"""Incremental updates to a stored revisit table: resulting rows and shuffle volume."""

import json
import uuid
from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.comparison import assert_same_rows
from wardline.jobs import flag_upkeep
from wardline.operators import lookups
from wardline.session import session_settings
from wardline.sources.keyed_table import COMMIT_MARKER, PARTITION_COLUMN, KeyedTable
from wardline.sources.scratch import materialize
from wardline.sources.sizes import create_metadata_df

VISIT_SCHEMA = "file_name STRING, record_key BIGINT, visitlink BIGINT, day DOUBLE, pay1 INT, zip STRING"


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], None]) -> int:
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )


def test_incremental_load_shuffles_only_affected_patients_once(
    spark, shuffled_lookups, tmp_path
):
    def create_visits(year: int, num_patients: int) -> DataFrame:
        # One visit per patient, padded with a synthetic 6,400-byte note that the shuffle cannot compress.
        note_expr = f"array_join(transform(sequence(1, 100), n -> sha2(concat_ws('/', {year}, id, n), 256)), '') AS note"
        visit_exprs = [
            f"'{year}' AS file_name",
            f"{year}000 + id AS record_key",
            "id AS visitlink",
            f"{year}D AS day",
        ]
        return materialize(
            spark.range(0, num_patients, 1, 1).selectExpr(*visit_exprs, note_expr)
        )

    table = flag_upkeep.open_flag_table(spark, str(tmp_path))
    first_batch = create_visits(2015, 200)
    second_batch = create_visits(2016, 50)
    assert measure_shuffle_bytes(
        spark, lambda: flag_upkeep.add_datasets(table, first_batch)
    ) == pytest.approx(200 * 6400, rel=0.2)
    assert measure_shuffle_bytes(
        spark, lambda: flag_upkeep.add_datasets(table, second_batch)
    ) == pytest.approx(100 * 6400, rel=0.2)
    assert_same_rows(
        table.read().collect(),
        flag_upkeep.compute_all_flags(first_batch.union(second_batch)).collect(),
    )


def test_sliced_patient_history_preserves_visit_order(spark, slicing, tmp_path):
    visits = spark.range(0, 300, 1, 1).selectExpr(
        "'2015' AS file_name", "7 AS visitlink", "double(id) AS day"
    )
    table = flag_upkeep.open_flag_table(spark, str(tmp_path))
    flag_upkeep.add_datasets(table, visits)
    expected = [(float(day), day + 1, 1.0 if day else None) for day in range(300)]
    assert_same_rows(
        table.read().select("day", "visit_no", "days_between").collect(), expected
    )


def test_late_and_deleted_records_rewrite_only_changed_rows(
    spark, monkeypatch, tmp_path
):
    # A filter this small returns false positives for most patients with no new visit.
    monkeypatch.setattr(lookups, "FILTER_WORDS", 1)
    existing_rows = [
        ("2015", 1, 1, 10.0, None, "a"),
        ("2015", 2, 1, 90.0, None, "b"),
        ("2015", 3, 2, 5.0, 1, "c"),
    ]
    existing_rows += [
        ("2015", 4, 2, None, 1, "d"),
        *[("2015", key, key, 1.0, 1, None) for key in range(100, 150)],
    ]
    new_patient_rows = [("2016", key, key, 400.0, 2, None) for key in range(200, 300)]
    late_rows = [("2016", 5, 1, 70.0, 3, "e"), ("2016", 6, 2, 20.0, 4, "f")]
    corrected_rows = [("2016", 6, 2, 20.0, 4, "g")]
    table = flag_upkeep.open_flag_table(spark, str(tmp_path))
    flag_upkeep.add_datasets(
        table, create_metadata_df(spark, existing_rows, VISIT_SCHEMA)
    )
    for version, batch, expected_count in (
        (2, late_rows + new_patient_rows, 105),
        (3, corrected_rows + new_patient_rows, 4),
    ):
        flag_upkeep.add_datasets(table, create_metadata_df(spark, batch, VISIT_SCHEMA))
        expected_df = flag_upkeep.compute_all_flags(
            create_metadata_df(spark, existing_rows + batch, VISIT_SCHEMA)
        )
        assert_same_rows(table.read().collect(), expected_df.collect())
        assert (
            pq.read_table(tmp_path / f"{version:08d}-changes").num_rows
            == expected_count
        )


def test_split_by_key_membership_preserves_all_rows_and_matches(spark):
    df = spark.range(0, 1000, 1, 2).selectExpr("id", "nullif(id % 100, 3) AS key")
    candidates_df, unmatched_df = lookups.split_by_key_membership(
        df, df.filter("id < 10"), ["key"]
    )
    assert_same_rows(candidates_df.collect(), df.filter("id % 100 < 10").collect())
    assert_same_rows(unmatched_df.collect(), df.filter("id % 100 >= 10").collect())


def test_clustered_input_writes_one_file_per_partition(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.enabled": "false"},
    ):
        table.replace(
            spark.range(0, 400, 1, 4).selectExpr("string(id) AS id").repartition("id"),
            clustered=True,
        )
    assert (table.read().count(), len(table.read().inputFiles())) == (400, 8)


def test_upsert_preserves_partitioning_when_commit_marker_omits_hash(spark, tmp_path):
    df = spark.range(0, 100, 1, 1).selectExpr("id", "'old' AS value")
    snapshot_dir = tmp_path / "00000001-snapshot"
    df.selectExpr(
        "*", f"pmod(xxhash64(id), 8) AS {PARTITION_COLUMN}"
    ).write.partitionBy(PARTITION_COLUMN).parquet(str(snapshot_dir))
    marker = {
        "schema": df.schema.jsonValue(),
        "parts": 8,
        "snapshots": {snapshot_dir.name: [*range(8)]},
        "changes": [],
    }
    (snapshot_dir / COMMIT_MARKER).write_text(json.dumps(marker))
    table = KeyedTable(spark, str(tmp_path), ["id"], max_change_sets=1)
    table.upsert(spark.range(0, 2, 1, 1).selectExpr("id", "'new' AS value"))
    assert_same_rows(
        table.read().collect(),
        [(key, "new" if key < 2 else "old") for key in range(100)],
    )

"""Tests for batch job outputs and rerun behavior."""

import shutil
from hashlib import md5
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from wardline.cli import main
from wardline.jobs import audits, flag_upkeep, record_updates
from wardline.jobs.dataset_scans import read_harmonized, read_visits
from wardline.jobs.revisit_table import build_revisit_table
from wardline.operators.revisits import RevisitRules
from wardline.plans.inputs import EMERGENCY_ONLY, load_visits
from wardline.plans.raw_files import load_state_layouts
from wardline.plans.upkeep import EMERGENCY_UPDATES_MERGE_SQL
from wardline.sources.datasets import list_datasets
from wardline.sources.keyed_table import KeyedTable
from wardline.sources.sizes import create_metadata_df
from wardline.sources.tables import read_table


@pytest.fixture
def yearly_datasets(tmp_path) -> str:
    """Write synthetic yearly datasets with schema drift in column casing, types and presence."""
    columns_by_year = {
        2013: {
            "VisitLink": [7],
            "DaysToEvent": [90],
            "AGE": [1],
            "RACE": [1],
            "FEMALE": [0],
        },
        2014: {
            "KEY": [10, 9],
            "VisitLink": [7.0, 7.0],
            "DaysToEvent": [100, 100],
            "AGE": [50, 40],
            "RACE": [1, 1],
            "FEMALE": [0, None],
        },
        2015: {
            "KEY": ["11"],
            "VISITLINK": [7],
            "DaysToEvent": ["130"],
            "AGE": [60],
            "RACE": [1],
            "FEMALE": [0],
            "PR1": [3611],
        },
    }
    (tmp_path / "SEDD").mkdir()
    for year, columns in columns_by_year.items():
        pq.write_table(
            pa.table(columns), tmp_path / "SEDD" / f"XJ_SEDD_{year}_CORE.parquet"
        )
    return str(tmp_path / "SEDD")


def test_cli_writes_revisit_table_and_chart_tables(spark, yearly_datasets, tmp_path):
    table_path = str(tmp_path / "table")
    charts_dir = tmp_path / "charts"
    assert (
        main(
            [
                "revisit-table",
                "--emergency",
                yearly_datasets,
                "--years",
                "2014",
                "2015",
                "--output",
                table_path,
            ]
        )
        == 0
    )
    columns = [
        "visit_no",
        "record_key",
        "visitlink",
        "file_name",
        "prev_source",
        "revisit_30day",
        "first_age",
        "pr1",
    ]
    expected = [
        (1, "9", "7", "XJ_SEDD_2014_CORE.parquet", None, 0, "40", None),
        (2, "10", "7", "XJ_SEDD_2014_CORE.parquet", "SEDD", 1, "40", None),
        (3, "11", "7", "XJ_SEDD_2015_CORE.parquet", "SEDD", 1, "40", "3611"),
    ]
    assert_same_rows(spark.read.parquet(table_path).select(columns).collect(), expected)

    assert main(["chart-tables", table_path, "--output", str(charts_dir)]) == 0
    assert {path.name for path in charts_dir.iterdir()} == {
        "kaplan_meier",
        "gap_histogram",
        "source_transitions",
        "yearly_revisits",
    }


def test_harmonized_table_keeps_all_columns_as_strings(spark, yearly_datasets):
    harmonized_df = read_harmonized(
        spark, {"SEDD": list_datasets(spark, yearly_datasets)}
    )
    expected_columns = (
        "visitlink daystoevent age race female file_name record_key pr1 source".split()
    )
    assert harmonized_df.dtypes == [(name, "string") for name in expected_columns]
    assert [row.visitlink for row in harmonized_df.collect()] == ["7"] * 4


def test_revisit_analysis_writes_one_directory_per_report(
    spark, yearly_datasets, tmp_path
):
    assert (
        main(
            [
                "revisit-analysis",
                "--emergency",
                yearly_datasets,
                "--output",
                str(tmp_path / "reports"),
            ]
        )
        == 0
    )
    reports = {
        path.name: spark.read.parquet(str(path)).collect()
        for path in (tmp_path / "reports").iterdir()
    }
    assert reports["revisit_summary"] == [(4, 3, 75.0)]
    assert reports["patient_utilization"] == [("7", 3, 4, 3)]
    assert reports["cross_year_flows"] == [(2014, 2015, 1)]
    assert sorted(row.day for row in reports["sample_patient_history"]) == [
        90,
        100,
        100,
        130,
    ]


def test_stored_table_reports_select_patient_by_id_or_seed(spark, tmp_path):
    records = {
        "VisitLink": [*range(20), 3],
        "DaysToEvent": [5] * 20 + [9],
        "I10_DX1": ["E119"] + [None] * 20,
    }
    pq.write_table(pa.table(records), tmp_path / "XJ_SEDD_2016_CORE.parquet")
    table_path = str(tmp_path / "table")
    reports_dir = tmp_path / "reports"
    main(
        [
            "add-datasets",
            "--emergency",
            str(tmp_path),
            "--diagnosis-pattern",
            "^E11",
            "--output",
            table_path,
        ]
    )
    assert (
        flag_upkeep.open_flag_table(spark, table_path)
        .read()
        .filter("condition_flag")
        .first()
        .visitlink
        == "0"
    )

    def run_history_report(*cli_args: str) -> list[str]:
        assert (
            main(
                [
                    "revisit-analysis",
                    "--table",
                    table_path,
                    *cli_args,
                    "--output",
                    str(reports_dir),
                ]
            )
            == 0
        )
        return pq.read_table(reports_dir / "sample_patient_history")[
            "visitlink"
        ].to_pylist()

    assert run_history_report("--patient", "3") == ["3", "3"]
    assert run_history_report("--seed", "1")[0] == min(
        map(str, range(20)),
        key=lambda patient_id: md5(f"1{patient_id}".encode()).digest(),
    )
    assert spark.read.parquet(str(reports_dir / "revisit_summary")).collect() == [
        (21, 1, 4.76)
    ]


def test_prior_events_include_flags(spark, yearly_datasets, tmp_path):
    command = [
        "prior-events",
        "--emergency",
        yearly_datasets,
        "--output",
        str(tmp_path / "prior"),
    ]
    assert main([*command, "--revisit-days", "5"]) == 0
    prior_df = spark.read.parquet(str(tmp_path / "prior")).select(
        "day", "days_between", "revisit_30day", "is_index_event"
    )
    assert_same_rows(
        prior_df.collect(),
        [(90.0, None, 0, True), (100.0, 10.0, 0, False), (100.0, 0.0, 1, False)],
    )
    assert (
        main([*command, "--procedure-columns", "AGE", "--procedure-pattern", "^50"])
        == 0
    )
    assert pq.read_table(tmp_path / "prior")["day"].to_pylist() == [90]


def test_mean_age_exports_match_and_skip_unpublished_datasets(
    spark, yearly_datasets, tmp_path
):
    def read_lines(export_dir: Path) -> set[str]:
        return {
            line
            for part_file in export_dir.glob("part-*")
            for line in part_file.read_text().splitlines()
        }

    main(["mean-age", yearly_datasets, "--publish", "--output", str(tmp_path / "ages")])
    shutil.copy(
        f"{yearly_datasets}/XJ_SEDD_2013_CORE.parquet",
        f"{yearly_datasets}/XJ_SEDD_2012_CORE.parquet",
    )
    main(["mean-age", yearly_datasets, "--output", str(tmp_path / "ages")])
    assert len(list((tmp_path / "ages").iterdir())) == 6
    for source_type in ("table", "files"):
        assert read_lines(
            tmp_path / "ages" / f"XJ_SEDD_2014_CORE_{source_type}.csv"
        ) == {
            "race,female,avg_age",
            "1,0,50.0",
            "1,NA,40.0",
        }


@pytest.mark.parametrize(
    "arguments",
    [[], ["ingest-state", "XT", "2016"], ["revisit-table", "--output", "nowhere"]],
)
def test_cli_rejects_incomplete_commands(spark, arguments):
    with pytest.raises(SystemExit):
        main(arguments)


def test_audits_quarantine_invalid_rows_with_reason(spark, made_up_tables, tmp_path):
    lines_df = read_table(spark, made_up_tables, "state_file_lines").filter(
        "file_name = 'XT_SID_2015_CORE.asc'"
    )
    audits.audit_raw_lines(
        lines_df, load_state_layouts(spark, made_up_tables), str(tmp_path / "lines")
    )
    expected_errors = [
        (5, "blank"),
        (6, "long"),
        (7, "repeated"),
        (8, "blank"),
        (9, "short"),
        (10, "short"),
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "lines"))
        .select("line_no", "reason")
        .collect(),
        expected_errors,
    )

    counts_df = audits.audit_linkage(
        {"SEDD": read_table(spark, made_up_tables, "emergency_visits")},
        str(tmp_path / "rows"),
    )
    rejected_counts_df = (
        spark.read.parquet(str(tmp_path / "rows")).groupBy("reason").count()
    )
    reasons = ("no_patient", "no_day", "unreadable_day")
    assert_same_rows(
        rejected_counts_df.collect(),
        zip(reasons, counts_df.groupBy().sum(*reasons).first()),
    )


def test_raw_line_audit_scans_input_twice(spark, made_up_tables, tmp_path):
    lines_df = read_table(spark, made_up_tables, "state_file_lines")
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = lines_df.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        lines_df.schema,
    )
    audits.audit_raw_lines(
        instrumented_df, load_state_layouts(spark, made_up_tables), str(tmp_path)
    ).collect()
    assert rows_read.value == 2 * lines_df.count()


def test_merge_handles_late_and_duplicate_messages(spark, made_up_tables, tmp_path):
    records_df, messages_df = (
        read_table(spark, made_up_tables, name)
        for name in ("emergency_visits", "emergency_updates")
    )
    table = KeyedTable(spark, str(tmp_path), record_updates.RECORD_KEY)
    record_updates.initialize_records(table, records_df)
    for batch_filter in ("update_id >= 60", "update_id < 70", "update_id < 20"):
        record_updates.merge_messages(table, messages_df.filter(batch_filter))
    merged_df = record_updates.read_active_records(table)
    assert set(records_df.columns) < set(merged_df.columns)
    actual_df = merged_df.select(
        "record_key",
        "file_name",
        "visitlink",
        "daystoevent",
        "pay1",
        "dx1",
        "los",
        "totchg",
        "update_id",
    )
    assert_matches_sql(actual_df, EMERGENCY_UPDATES_MERGE_SQL, made_up_tables)


def test_add_datasets_replaces_previous_version_and_is_idempotent(
    spark, made_up_tables, tmp_path
):
    visits_df = load_visits(
        spark, made_up_tables, EMERGENCY_ONLY, "file_name", "pay1", "los"
    )
    earlier_df = visits_df.filter("file_name NOT LIKE '%2016%'")
    latest_df = visits_df.filter("file_name LIKE '%2016%'")
    corrected_df = latest_df.filter("record_key > 200")
    table = flag_upkeep.open_flag_table(spark, str(tmp_path))
    for batch_df in (visits_df, corrected_df, corrected_df):
        flag_upkeep.add_datasets(table, batch_df)
    assert_same_rows(
        table.read().collect(),
        flag_upkeep.compute_all_flags(earlier_df.union(corrected_df)).collect(),
    )
    assert pq.read_table(tmp_path / "00000003-changes").num_rows == 0


FIRST_YEAR = {
    "KEY": [9, 10, 11],
    "VisitLink": [7, 7, 8],
    "DaysToEvent": [100, 140, 5],
    "PAY1": [1, 2, 3],
}
NEXT_YEAR = {
    "KEY": [100, 101],
    "VisitLink": [7, 9],
    "DaysToEvent": [100, 1],
    "PAY1": [4, 5],
}
SCHEMA_DRIFT_CASES = {
    "changed type": NEXT_YEAR | {"VisitLink": [7.0, 9.0], "DaysToEvent": ["95", "x"]},
    "lost column": {
        name: values for name, values in NEXT_YEAR.items() if name != "PAY1"
    },
    "new column": NEXT_YEAR | {"ZIP": ["00501", None]},
    "new flag": NEXT_YEAR | {"I10_DX1": ["E119", "I10"]},
}


@pytest.mark.parametrize("drift", SCHEMA_DRIFT_CASES)
def test_incremental_load_with_schema_drift_matches_full_rebuild(
    spark, tmp_path, drift
):
    paths = [str(tmp_path / f"XJ_SEDD_{year}_CORE.parquet") for year in (2015, 2016)]
    table = flag_upkeep.open_flag_table(spark, str(tmp_path / "table"))
    rules = RevisitRules(40, 50, "^E11")
    for path, columns in zip(paths, (FIRST_YEAR, SCHEMA_DRIFT_CASES[drift])):
        pq.write_table(pa.table(columns), path)
        flag_upkeep.add_datasets(table, read_visits(spark, {"SEDD": [path]}), rules)
    rebuilt_df = build_revisit_table(
        spark, {"SEDD": paths}, str(tmp_path / "rebuilt"), rules=rules
    )
    assert_same_rows(
        table.read().select(rebuilt_df.columns).collect(), rebuilt_df.collect()
    )


def test_apply_corrections_matches_full_recompute(spark, shuffled_lookups, tmp_path):
    visits = [(1, 7, 0), (2, 7, 20), (3, 7, 45), (4, 8, 10), (5, 8, 30), (6, 9, 1)]
    table = flag_upkeep.open_gap_table(spark, str(tmp_path))
    visits = create_metadata_df(
        spark, visits, "record_key BIGINT, visitlink BIGINT, day DOUBLE"
    )
    table.replace(flag_upkeep.compute_gap_flags(visits))
    corrections = [
        (2, False, 9, "31"),
        (4, True, None, None),
        (77, True, None, None),
        (8, False, 8, "61"),
    ]
    schema = "record_key BIGINT, is_void BOOLEAN, visitlink BIGINT, daystoevent STRING"
    flag_upkeep.apply_corrections(table, create_metadata_df(spark, corrections, schema))
    refreshed_rows = [
        (1, 7, 0.0, None, 0),
        (3, 7, 45.0, 45.0, 0),
        (5, 8, 30.0, None, 0),
        (8, 8, 61.0, 31.0, 0),
    ]
    assert_same_rows(
        table.read().collect(),
        [*refreshed_rows, (6, 9, 1.0, None, 0), (2, 9, 31.0, 30.0, 1)],
    )

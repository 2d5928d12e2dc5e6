"""Tests for the ingestion jobs, using synthetic raw files."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows
from tests.made_up_tables import (
    NATIONAL_FILES,
    NATIONAL_SPECS,
    NOTICE,
    STATE_FILES,
    STATE_SPECS,
    write_text_files,
)
from wardline.functions.missing import MISSING_VALUE_CODES
from wardline.jobs.national_ingest import ingest_national
from wardline.jobs.revisit_reports import report_raw_revisits
from wardline.jobs.state_ingest import (
    StateArchive,
    StateFormat,
    convert_state_files,
    ingest_state,
)
from wardline.plans import raw_files


@pytest.fixture
def state_folders(tmp_path):
    raw_dir = write_text_files(tmp_path / "raw", STATE_FILES)
    spec_dir = write_text_files(tmp_path / "specs", STATE_SPECS)
    return raw_dir, spec_dir, str(tmp_path / "out")


@pytest.fixture
def national_folders(tmp_path):
    raw_dir = write_text_files(tmp_path / "raw", NATIONAL_FILES)
    spec_dir = write_text_files(tmp_path / "specs", NATIONAL_SPECS)
    return raw_dir, spec_dir, str(tmp_path / "out")


def get_file_mtimes(path: str) -> dict[str, int]:
    return {file.name: file.stat().st_mtime_ns for file in Path(path).iterdir()}


def test_state_ingest_creates_typed_datasets_and_tables(spark, state_folders, caplog):
    converted, missing = ingest_state(spark, "xt", "2015, 2019", "sid", *state_folders)
    assert converted.path.endswith("/XT/SID/XT_SID_2015_CORE.parquet")
    assert missing.status == "failed" and "XT_SID_2019_CORE" in caplog.text
    df = spark.table("xt_sid_2015_core")
    assert [data_type for _, data_type in df.dtypes] == ["bigint"] * 4 + [
        "string",
        "double",
    ]
    expected = [
        (1, 60, 100, 1500, "25000", 0.0),
        *[(2, None, 100, 1530, "0389", 0.0)] * 2,
        (3, -7, 42, None, "V700", 1.5),
        (4, 45, 42, 16, None, None),
        (7, 60, 100, 1500, None, None),
    ]
    assert_same_rows(df.collect(), expected)

    custom_format = StateFormat(
        missing_values=["-7", "n'a"], column_types={"AGE": "string"}
    )
    ingest_state(spark, "XT", [2015], "SID", *state_folders, file_format=custom_format)
    age_counts_df = spark.table("xt_sid_2015_core").groupBy("AGE").count()
    assert dict(age_counts_df.collect()) == {"60": 2, "45": 1, "-99": 2, None: 1}


def test_state_ingest_writes_nothing_without_usable_spec(spark, state_folders):
    (conversion,) = ingest_state(spark, "XT", "2016", "SASD", *state_folders)
    assert (conversion.status, conversion.error) == ("failed", "no usable spec")
    assert not list(Path(state_folders[2]).rglob("*.parquet"))


@pytest.mark.parametrize(
    "arguments",
    [
        ("", "2016", "SID"),
        ("XT", " ", "SID"),
        ("XT", "../16", "SID"),
        ("XT", "2016", "NIS"),
    ],
)
def test_state_ingest_rejects_invalid_arguments(spark, state_folders, arguments):
    with pytest.raises(ValueError):
        ingest_state(spark, *arguments, *state_folders)


def test_interrupted_conversion_resumes_from_incomplete_dataset(spark, state_folders):
    raw_dir, spec_dir, output_dir = state_folders
    completed, interrupted = datasets = ["XU_SID_2015_CORE", "XT_SID_2015_CORE"]

    class InterruptingArchive(StateArchive):
        def write(self, df, path):
            super().write(df.limit(3), path)
            if interrupted in path:
                raise InterruptedError

    # Drop the table first: other tests register the same name, and an interrupted run keeps existing tables by design.
    spark.sql(f"DROP TABLE IF EXISTS {interrupted}")
    archive = StateArchive(spark, output_dir)
    with pytest.raises(InterruptedError):
        convert_state_files(
            raw_dir,
            spec_dir,
            InterruptingArchive(spark, output_dir),
            datasets,
            resume=True,
        )
    assert archive.entry(interrupted)[
        "status"
    ] == "writing" and not spark.catalog.tableExists(interrupted)

    mtimes_before = get_file_mtimes(archive.path(completed))
    spark.sql(f"DROP TABLE {completed}")
    convert_state_files(raw_dir, spec_dir, archive, datasets, resume=True)
    assert get_file_mtimes(archive.path(completed)) == mtimes_before
    assert (spark.table(completed).count(), spark.table(interrupted).count()) == (2, 6)

    write_text_files(Path(raw_dir), {f"{completed}.asc": [*NOTICE, " 100 1510"]})
    convert_state_files(raw_dir, spec_dir, archive, datasets, resume=True)
    assert spark.table(completed).count() == 1


def test_patients_link_despite_schema_drift_but_not_across_states(spark, state_folders):
    expected = [
        ("XT_SID_2015_CORE", 5, 2, 3, 1),
        ("XT_SEDD_2015q4_CORE", 3, 2, 2, 2),
        ("XU_SID_2015_CORE", 2, 1, 1, 0),
    ]
    assert_same_rows(report_raw_revisits(spark, *state_folders).collect(), expected)


def test_national_csv_parsing_matches_stdlib(spark, national_folders, caplog):
    (conversion,) = ingest_national(spark, "2016", "neds", *national_folders)
    output_table = pq.read_table(conversion.path)
    records = [
        next(csv.reader([line])) + [""]
        for line in NATIONAL_FILES["NEDS_2016_CORE.csv"]
        if line
    ]
    expected = [
        [
            None if field.strip() in ["", *MISSING_VALUE_CODES] else field.strip()
            for field in row[:4]
        ]
        for row in records
    ]
    assert output_table.column_names == ["a", "a.2", "a.1", "A"]
    assert_same_rows([row.values() for row in output_table.to_pylist()], expected)
    assert "has 5 columns but its spec has 4" in caplog.text


def test_national_column_names_can_follow_element_name_order(spark, national_folders):
    (conversion,) = ingest_national(
        spark, "2009", "NIS", *national_folders, ordering="name"
    )
    expected_columns = [
        "Âge (years)",
        "Weight, to nation",
        "Hospital",
        "Payer",
        "Stratum",
    ]
    assert pq.read_table(conversion.path).column_names == expected_columns


def test_national_column_names_default_to_element_number_order(
    spark, national_folders, caplog
):
    (conversion,) = ingest_national(spark, "2009", "NIS", *national_folders)
    assert conversion.path.endswith("NIS_2009_CORE.parquet")
    assert pq.read_table(conversion.path).column_names == [
        "Stratum",
        "Hospital",
        "Weight, to nation",
        "Payer",
        "Âge (years)",
    ]
    assert "differently by name and by number" in caplog.text


def test_national_ingest_reports_files_without_usable_spec(spark, national_folders):
    conversions = ingest_national(spark, "2017 2018,2019", "NASS", *national_folders)
    assert [conversion.error for conversion in conversions] == [
        "no usable spec",
        "no usable spec",
        "no data file",
    ]
    assert not Path(national_folders[2]).exists()
    with pytest.raises(ValueError, match="NEDS, NASS, NIS"):
        ingest_national(spark, "2016", "SID", *national_folders)


def test_layout_catalogs_log_unusable_specs(spark, made_up_tables, caplog):
    raw_files.state_layout_catalog(spark, made_up_tables)
    raw_files.layout_column_names(spark, made_up_tables)
    assert [
        record.getMessage() for record in caplog.records if record.levelname == "ERROR"
    ] == [
        "Spec XT_SASD_2016_CORE.loc is unusable: its legend lacks ['Ending column of variable in ASCII file'].",
        "The spec of NASS_2017_CORE is unusable: it has neither element names nor labels.",
    ]

"""Validate cohorts, stored-table reports, value drift and cost tiers against hand-computed results on synthetic data."""

from hashlib import md5
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows
from tests.made_up_tables import make_state_spec, write_text_files
from wardline.cli import main
from wardline.operators.code_cohorts import CohortDefinition
from wardline.operators.cohorts import BYPASS
from wardline.operators.costs import cost_persistence
from wardline.sources.sizes import create_metadata_df


def read_parquet_rows(path: Path, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(path, columns=list(columns) or None).to_pylist()
    ]


def write_raw_datasets(base_dir: Path, datasets: dict[str, list[tuple]]) -> list[str]:
    """Write each dataset (header, then records) as a fixed-width file and spec; return the directory CLI arguments."""
    specs, raw_files = {}, {}
    for dataset, (header, *records) in datasets.items():
        specs[f"{dataset}.loc"] = make_state_spec(
            [(name, 8 * i + 1, 8 * i + 8) for i, name in enumerate(header)]
        )
        raw_files[f"{dataset}.asc"] = [
            "",
            "",
            *["".join(f"{value:>8}" for value in record) for record in records],
        ]
    return [
        "--raw",
        write_text_files(base_dir / "raw", raw_files),
        "--specs",
        write_text_files(base_dir / "specs", specs),
    ]


def test_cohort_spans_icd9_to_icd10_transition(
    spark, shuffled_lookups, tmp_path, caplog
):
    datasets = {
        "XJ_SID_2015q1q3_CORE": [
            ("VisitLink", "DaysToEvent", "DX1", "PR1"),
            *[(7, 0, "25000", "")] * 2,
            (7, 100, "0389", ""),
            (8, 5, "K219", "3611"),
            (9, "x", "25000", ""),
        ],
        "XJ_SEDD_2016_CORE": [
            ("VISITLINK", "DaysToEvent", "i10_dx1", "I10_PR1"),
            ("7.0", 279, "K219", ""),
            ("7.0", 459, "K219", "0BH1"),
            ("7.0", 459, "25000", ""),
            ("9.0", 10, "k219", "3611"),
        ],
        "XK_SID_2016_CORE": [("VisitLink", "DaysToEvent", "I10_DX1"), (7, 1, "K5")],
        "XJ_SASD_2016_CORE": [("VisitLink", "DaysToEvent", "I10_DX1"), (9, 1, "K5")],
    }
    pattern_args = "--diagnosis DX1 ^250 --diagnosis I10_DX1 ^K --procedure PR1 ^36.1 --procedure I10_PR1 ^0B".split()
    output_args = [
        "--converted",
        str(tmp_path / "converted"),
        "--output",
        str(tmp_path / "cohort"),
    ]
    assert (
        main(
            [
                "cohort",
                *write_raw_datasets(tmp_path, datasets),
                *output_args,
                *pattern_args,
            ]
        )
        == 0
    )

    expected_patients = [
        ("XJ", "7", 6, 2, 2, 2, 459.0, 4),
        ("XJ", "8", 1, 0, 0, 0, 5.0, 0),
        ("XK", "7", 1, 0, 1, 1, None, None),
    ]
    assert_same_rows(read_parquet_rows(tmp_path / "cohort/patients"), expected_patients)
    expected_flags = [
        *[(True, False)] * 4,
        (True, True),
        (False, True),
        *[(False, False)] * 2,
    ]
    assert_same_rows(
        read_parquet_rows(tmp_path / "cohort/visits", "condition_flag", "proc_flag"),
        expected_flags,
    )
    assert read_parquet_rows(tmp_path / "cohort/blind_spots") == [
        ("XK_SID_2016_CORE", "procedure")
    ]
    assert (
        "XK_SID_2016_CORE has none of the procedure columns PR1, I10_PR1" in caplog.text
    )

    input_args = ["--raw", str(tmp_path / "raw"), "--specs", str(tmp_path / "specs")]
    assert (
        main(
            [
                "cohort",
                *input_args,
                *output_args,
                "--diagnosis",
                "dx1",
                "^0389",
                "--clean-days",
                "100",
            ]
        )
        == 0
    )
    assert read_parquet_rows(tmp_path / "cohort/patients") == [
        ("XJ", "7", 6, 1, 1, None, None)
    ]


@pytest.mark.parametrize("diagnoses", [{}, {"DX1": "^250", "dx1": "^E11"}])
def test_cohort_definition_requires_one_pattern_per_column(diagnoses):
    with pytest.raises(ValueError):
        CohortDefinition(diagnoses, {})


def test_codes_stored_as_doubles_match_as_digit_strings(spark):
    records_df = create_metadata_df(
        spark, [(36110000.0,), (361.0,), (None,)], "PR1 DOUBLE"
    )
    assert records_df.filter(BYPASS.is_in(records_df)).collect() == [(36110000.0,)]


def test_table_reports_use_stored_flags_without_modifying_table(spark, tmp_path):
    records = {
        "VisitLink": [7, 7, 7, 7, 8, 8, 9],
        "DaysToEvent": ["10", "20", "22", "x", "1", "x", "3"],
        "AGE": [None, None, 61, None, 30, 30, 5],
        "PR1": [None, " 3611", "36.12", None, None, "3611", "99"],
    }
    pq.write_table(pa.table(records), tmp_path / "XJ_SEDD_2016_CORE.parquet")
    table_path = tmp_path / "table"
    reports_dir = tmp_path / "reports"
    main(
        [
            "revisit-table",
            "--emergency",
            str(tmp_path),
            "--revisit-days",
            "5",
            "--output",
            str(table_path),
        ]
    )
    original_files = {file: file.read_bytes() for file in table_path.iterdir()}

    assert (
        main(
            [
                "table-reports",
                str(table_path),
                "--patient",
                "8",
                "--seed",
                "3",
                "--output",
                str(reports_dir),
            ]
        )
        == 0
    )
    assert len(list(reports_dir.iterdir())) == 6
    assert pq.read_table(reports_dir / "prior_events").column_names == [
        *pq.read_table(table_path).column_names,
        "procedure_day",
    ]
    prior_events = read_parquet_rows(
        reports_dir / "prior_events",
        "visitlink",
        "day",
        "revisit_30day",
        "first_age",
        "procedure_day",
    )
    assert_same_rows(
        prior_events, [("7", 10.0, 0, "61", 22.0), ("7", 20.0, 0, "61", 22.0)]
    )
    assert read_parquet_rows(reports_dir / "revisit_summary") == [(7, 1, 14.29)]
    history = read_parquet_rows(
        reports_dir / "named_patient", "visitlink", "visit_no", "data_year", "file_name"
    )
    assert history == [
        ("8", visit_no, 2016, "XJ_SEDD_2016_CORE.parquet") for visit_no in (1, 2)
    ]
    sampled_patient_id = min(
        "789", key=lambda patient_id: md5(f"3{patient_id}".encode()).digest()
    )
    assert set(read_parquet_rows(reports_dir / "drawn_patient", "visitlink")) == {
        (sampled_patient_id,)
    }

    assert (
        main(
            [
                "table-reports",
                str(table_path),
                "--procedure-pattern",
                "^ 36",
                "--output",
                str(reports_dir),
            ]
        )
        == 0
    )
    assert read_parquet_rows(reports_dir / "prior_events", "day") == [(10.0,)]
    assert read_parquet_rows(reports_dir / "named_patient") == []
    with pytest.raises(SystemExit):
        main(["table-reports", str(table_path), "--output", str(table_path)])
    assert {file: file.read_bytes() for file in table_path.iterdir()} == original_files


def test_value_drift_detects_missing_and_recoded_variables_but_ignores_type_changes(
    spark, shuffled_lookups, tmp_path
):
    columns_by_period = {
        "2015q4": {
            "KEY": [1, 2, 3, 4],
            "RACE": [1, 1, 2, 2],
            "DX1": ["250", "250", "", None],
            "ASOURCE": [1] * 4,
        },
        "2016": {"KEY": [5, 6], "RACE": [1.0, 2.0], "DX1": ["250", "250 "]},
    }
    for period, columns in columns_by_period.items():
        pq.write_table(pa.table(columns), tmp_path / f"XJ_SASD_{period}_CORE.parquet")
    assert (
        main(
            [
                "value-drift",
                "--surgery",
                str(tmp_path),
                "--output",
                str(tmp_path / "drift"),
            ]
        )
        == 0
    )
    first_file, second_file = (
        f"XJ_SASD_{period}_CORE.parquet" for period in columns_by_period
    )
    expected = [
        ("SASD", first_file, "race", None, 2, 0.0, None, None),
        ("SASD", first_file, "dx1", None, 2, 0.25, None, None),
        ("SASD", first_file, "asource", None, 1, 0.0, None, None),
        ("SASD", second_file, "race", first_file, 2, 0.0, 0.0, 0.0),
        ("SASD", second_file, "dx1", first_file, 2, 0.0, 0.5, 0.5),
        ("SASD", second_file, "asource", first_file, 0, 1.0, 0.0, 1.0),
    ]
    assert_same_rows(read_parquet_rows(tmp_path / "drift"), expected)


def test_cost_tiers_include_ties_and_look_ahead_exactly_one_year(
    spark, shuffled_lookups
):
    records = [
        *[("SID", 1, 1, "2014", 30.0)] * 2,
        ("SEDD", 1, 1, "2014", 10.001),
        ("SID", 2, 2, "2014", 40.0),
        ("SID", 3, 3, "2014", 15.0),
        ("SID", 4, 4, "2014", 5.0),
        ("SID", 5, 5, "2014", -9.0),
        ("SID", 6, None, "2014", 99.0),
        ("SID", 7, 1, "2015q1q3", 50.0),
        ("SID", 8, 1, "2015q4", 25.0),
        ("SID", 9, 2, "2015q4", 25.0),
        ("SID", 10, 3, "2017", 1.0),
        ("SID", 11, 3, "undated", 99.0),
    ]
    schema = "source STRING, record_key BIGINT, visitlink BIGINT, file_name STRING, totchg DOUBLE"
    expected = [
        (2014, 25, 4, 40.0, 2, 0.8, 2, 1),
        (2014, 51, 4, 15.0, 3, 0.95, 2, 2),
        (2015, 25, 2, 75.0, 1, 0.75, None, None),
        (2015, 51, 2, 25.0, 2, 1.0, None, None),
        *[(2017, percent, 1, 1.0, 1, 1.0, None, None) for percent in (25, 51)],
    ]
    assert_same_rows(
        cost_persistence(
            create_metadata_df(spark, records, schema), [25, 51]
        ).collect(),
        expected,
    )

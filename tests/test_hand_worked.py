"""Query tests on small synthetic inputs with hand-calculated expected results."""

import json
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tests.comparison import assert_same_rows
from wardline.models import covariates, hazard, segments
from wardline.models.convergence import ConvergenceWarning
from wardline.models.stay_length import predict_latest_year
from wardline.operators.revisits import flag_visits
from wardline.operators.visits import build_visit_timeline
from wardline.plans import follow_up, raw_files, reports
from wardline.sources.sizes import create_metadata_df
from wardline.sources.tables import (
    EMERGENCY_SCHEMA,
    INPATIENT_SCHEMA,
    read_table,
    table_path,
)

SCHEMAS = {
    "inpatient_stays": INPATIENT_SCHEMA,
    "emergency_visits": EMERGENCY_SCHEMA,
    "surgery_visits": EMERGENCY_SCHEMA,
}


@pytest.fixture
def write(spark, tmp_path):
    """Create empty tables and return a writer that numbers record keys from 1 and leaves unlisted columns null."""

    def write_table(table: str, columns: str, rows: list[tuple]) -> str:
        records = [
            dict(zip(columns.split(), row), record_key=key)
            for key, row in enumerate(rows, 1)
        ]
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(tmp_path, table)
        )
        return str(tmp_path)

    for name in SCHEMAS:
        write_table(name, "", [])
    return write_table


def test_readmission_window_is_1_to_30_days_after_discharge(spark, write):
    discharged_on_day_12 = [
        (patient, 10, 2, hospital, 1, 0) for patient, hospital in enumerate("ABCD")
    ]
    subsequent_stays = [
        (patient, 12 + days, None, "B", 1, 0)
        for patient, days in enumerate([0, 1, 30, 31])
    ]
    non_index_stays = [
        (7, 10, 2, "A", 2, 0),
        (8, 10, 2, "A", 1, 1),
        (9, 10, -1, "A", 1, 0),
        (1, 20, None, "A", 1, 0),
    ]
    columns = "visitlink daystoevent los dshospid dispuniform died"
    data_dir = write(
        "inpatient_stays",
        columns,
        discharged_on_day_12 + subsequent_stays + non_index_stays,
    )
    expected = [
        ("A", 1, 0, 0, 0.0),
        ("B", 1, 1, 1, 1.0),
        ("C", 1, 1, 0, 1.0),
        ("D", 1, 0, 0, 0.0),
    ]
    assert_same_rows(follow_up.readmission_rates(spark, data_dir).collect(), expected)


def test_emergency_visit_matches_admission_within_0_to_7_days(spark, write):
    columns = "visitlink daystoevent dshospid"
    write(
        "inpatient_stays",
        columns,
        [(1, 20, "A"), (1, 20, "B"), (1, 21, "B"), (2, 13, "A")],
    )
    visits = [
        (1, "12", "A"),
        (1, "13", "B"),
        (1, "20", "A"),
        (1, "21", None),
        (1, "22", "A"),
    ]
    data_dir = write("emergency_visits", columns, visits)
    expected = [(2, 1, 1, 7.0, False), (3, 1, 1, 0.0, True), (4, 1, 3, 0.0, None)]
    expected += [(1, 1, None, None, None), (5, 1, None, None, None)]
    assert_same_rows(
        follow_up.emergency_to_admission(spark, data_dir).collect(), expected
    )


def test_prior_year_lookback_includes_day_365_and_excludes_same_day(spark, write):
    stays = [(1, 34, 9), (1, 35, 4), (1, 100, -2), (1, 399, 30), (1, 400, 1)]
    visits = [(1, "34"), (1, "35"), (1, "400"), (1, "400"), (2, "400")]
    write("inpatient_stays", "visitlink daystoevent los", stays)
    data_dir = write("emergency_visits", "visitlink daystoevent", visits)
    expected = [
        (1, 1, 0, 0, 0.0),
        (2, 1, 1, 1, 9.0),
        (3, 1, 1, 3, 34.0),
        (4, 1, 1, 3, 34.0),
        (5, 2, 0, 0, 0.0),
    ]
    assert_same_rows(
        follow_up.prior_year_utilization(spark, data_dir).collect(), expected
    )


def test_log_rank_statistic(spark, write):
    gaps = [(5, "2501"), (5, "2502"), (10, "2500"), (10, "401"), (40, None)]
    visits = [(patient, "0", code) for patient, (_, code) in enumerate(gaps)]
    visits += [(patient, str(gap), None) for patient, (gap, _) in enumerate(gaps)]
    data_dir = write("emergency_visits", "visitlink daystoevent dx1", visits)
    # Day 5: 2 revisits among 5 patients at risk (3 exposed). Day 10: 2 revisits among 3 at risk (1 exposed).
    expected_events = 2 * 3 / 5 + 2 * 1 / 3
    variance = 2 * (3 / 5) * (2 / 5) * (3 / 4) + 2 * (1 / 3) * (2 / 3) * (1 / 2)
    expected_row = (
        3,
        2,
        3,
        expected_events,
        variance,
        (3 - expected_events) ** 2 / variance,
    )
    assert_same_rows(
        reports.logrank_by_condition(spark, data_dir).collect(), [expected_row]
    )


def test_expected_revisits_are_case_mix_adjusted(spark, write):
    younger = [
        (1, "0", 30, "A"),
        (1, "30", 39, "A"),
        (2, "0", 35, "B"),
        (2, "31", 35, None),
    ]
    older = [(3, "0", 70, "B"), (3, "1", 70, "A")]
    data_dir = write(
        "emergency_visits",
        "visitlink daystoevent age dshospid",
        [*younger, *older, (4, "0", None, "C")],
    )
    # The revisit rate is 1/4 in the younger age group and 1/2 in the older one.
    expected = [("A", 3, 1, 1.0, 1.0), ("B", 2, 1, 0.75, 4 / 3), ("C", 1, 0, 0.0, None)]
    assert_same_rows(
        reports.hospital_standardized_ratio(spark, data_dir).collect(), expected
    )


def test_weighted_totals_and_standard_errors(spark, small_tables, tmp_path):
    specs = pq.read_table(table_path(small_tables, "national_spec_lines"))
    pq.write_table(specs, table_path(tmp_path, "national_spec_lines"))
    names = ["STRATUM", "HOSPID", "PAY1", "DISCWT", "AGE"]
    layouts = {}
    for element in (
        raw_files.national_layout_catalog(spark, str(tmp_path))
        .orderBy("element_no")
        .collect()
    ):
        layouts.setdefault(element.dataset, {}).setdefault(
            element.element_name, element.element_no
        )
    dataset = min(name for name, layout in layouts.items() if set(names) <= set(layout))

    def to_csv_line(record: str) -> str:
        fields = dict(zip(map(layouts[dataset].get, names), record.split()))
        return ",".join(
            fields.get(element_no, "") for element_no in range(1, max(fields) + 1)
        )

    records = [
        "s a 1 2 10",
        "s a 1 6 50",
        "s b 1 2 -9",
        "s b 2 3 20",
        "t c 1 10 40",
        "s d 1 0 99",
        "s -9 1 5 99",
    ]
    lines = {
        "file_name": [f"{dataset}.csv"] * 7,
        "line_no": list(range(1, 8)),
        "line_text": list(map(to_csv_line, records)),
    }
    pq.write_table(pa.table(lines), table_path(tmp_path, "national_file_lines"))
    # Weighted hospital totals in stratum s are 8 and 2 for payer 1, 0 and 3 for payer 2. Stratum t has one hospital.
    expected = [
        (dataset, "1", 4, 20.0, 720 / 18, math.sqrt(2 * 18)),
        (dataset, "2", 1, 3.0, 20.0, math.sqrt(2 * 4.5)),
    ]
    assert_same_rows(
        raw_files.national_weighted_estimates(spark, str(tmp_path)).collect(), expected
    )


def test_transfers_are_flagged_without_length_of_stay_column(spark):
    schema = "visitlink INT, day DOUBLE, dshospid STRING, dispuniform INT, asource INT"
    visits_df = create_metadata_df(
        spark, [(1, 5, "A", 2, 1), (1, 6, "B", 1, 2)], schema
    )
    flagged_df = flag_visits(build_visit_timeline(visits_df)).select(
        "is_transfer_out", "is_transfer_in", "is_potential_transfer"
    )
    assert_same_rows(flagged_df.collect(), [(True, False, False), (False, True, None)])


def test_segmentation_isolates_outlier_and_reports_means_and_sizes(spark, tmp_path):
    utilization_df = create_metadata_df(
        spark, [(0,)] * 30 + [(1,)] * 10 + [(10**9,)], "visits BIGINT"
    )
    segmented_df = segments.segment_patients(
        utilization_df, ["visits"], str(tmp_path), segments=2
    )
    assert set(segmented_df.collect()) == {(0, 0), (1, 0), (10**9, 1)}
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).collect(),
        [(0, 40, math.log(2) / 4), (1, 1, math.log1p(1e9))],
    )


def test_error_metrics_match_written_predictions(spark, write, tmp_path):
    stays = [
        ("XA_SID_2015_CORE", 3),
        ("XA_SID_2015_CORE", 3),
        ("XA_SID_2016_CORE", 1),
        ("XA_SID_2016_CORE", 7),
    ]
    stays = read_table(
        spark, write("inpatient_stays", "file_name los", stays), "inpatient_stays"
    )
    assert np.allclose(
        [
            row.predicted_los
            for row in predict_latest_year(stays, f"{tmp_path}/out").collect()
        ],
        [3, 3],
    )
    expected_metrics = {
        "mean_squared_log_error": math.log(2) ** 2,
        "mean_absolute_error_days": 3,
    }
    assert json.loads((tmp_path / "out" / "quality.json").read_text()) == pytest.approx(
        expected_metrics
    )


def test_models_emit_convergence_warning_at_max_iterations(
    spark, monkeypatch, tmp_path
):
    train_df = spark.range(0, 40, 1, 1).selectExpr(
        "id", "id * 7 % 11 + id AS time", "1 AS event", "int(id * 7 % 30 < id) AS label"
    )
    fit_by_module = {
        hazard: lambda: hazard.fit_cox(train_df, ["id"]),
        covariates: lambda: covariates.fit_logistic(
            train_df.selectExpr("*", "1 AS weight"), ["id"]
        ),
        segments: lambda: segments.segment_patients(train_df, ["id"], str(tmp_path)),
    }
    for module, fit in fit_by_module.items():
        monkeypatch.setattr(module, "MAX_ITERATIONS", 1)
        with pytest.warns(ConvergenceWarning):
            fit()

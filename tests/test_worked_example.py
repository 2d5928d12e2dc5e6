"""Tests on fourteen synthetic records with hand-calculated expected results.

The records cover the 30- and 180-day thresholds, same-day visits, overlapping stays and missing values.
"""

import pytest

from tests.comparison import assert_same_rows
from wardline.jobs.revisit_table import build_dataset_timeline
from wardline.operators import cohorts, flows, reports
from wardline.operators.revisits import RevisitRules, flag_visits
from wardline.operators.survival import kaplan_meier
from wardline.operators.visits import to_visits, build_visit_timeline
from wardline.sources.sizes import create_metadata_df

COLUMNS = "record_key visitlink daystoevent source data_year age female pay1 los dshospid dispuniform asource dx1 pr1"
RECORDS = """
    1  A 100 SEDD 2015 -  1 - 0  H1 2 1 25000 -
    2  A 100 SID  2015 60 1 3 5  H2 1 2 4111  -
    3  A 130 SID  2016 60 1 1 4  H2 1 1 41401 3611
    4  A 161 SEDD 2016 61 1 1 0  H1 1 1 -     -
    5  A 341 SID  2016 61 1 1 2  H2 1 1 25002 3611
    6  B 200 SID  2015 45 0 2 10 H1 2 1 486   -
    7  B 205 SEDD 2016 45 0 2 3  H3 - 1 486   -
    8  B 208 SID  2016 45 0 2 -  H1 1 2 486   3610
    9  B 387 SEDD 2016 46 0 2 0  H1 1 1 V700  -
    10 C 50  SID  2015 -  - - 1  H1 1 1 0389  3601
    11 C x   SEDD -    -  - - 0  H1 1 1 7802  -
    12 D x   SEDD 2016 30 0 4 0  H3 1 1 7802  -
    13 - 10  SEDD 2015 20 1 1 0  H1 1 1 486   -
    14 E -   SEDD 2015 70 0 1 0  H1 1 1 486   -
"""
FLAG_COLUMNS = """record_key days_between prev_source revisit_30day first_age first_sex first_payer
    gap_discharge_to_next_admit is_potential_transfer condition_flag clean_period is_index_event"""
EXPECTED_FLAGS = """
    1  -     -    0 60 1 3 -     False True  True  True
    2  0.0   SEDD 1 60 1 3 0.0   True  False False False
    3  30.0  SID  1 60 1 3 25.0  False False False False
    4  31.0  SID  0 60 1 3 27.0  False False False False
    5  180.0 SEDD 0 60 1 3 180.0 False True  True  True
    6  -     -    0 45 0 2 -     False False True  True
    7  5.0   SID  1 45 0 2 -5.0  False False False False
    8  3.0   SEDD 1 45 0 2 0.0   -     False False False
    9  179.0 SID  0 45 0 2 -     False False False False
    10 -     -    0 -  - - -     False False True  True
    11 -     SID  0 -  - - -     False False -     -
    12 -     -    0 30 0 4 -     False False True  -
"""


def parse_text_table(table: str) -> list[list[str | None]]:
    return [
        [None if cell == "-" else cell for cell in line.split()]
        for line in table.strip().splitlines()
    ]


@pytest.fixture(scope="module")
def visits(spark):
    return to_visits(
        create_metadata_df(
            spark,
            parse_text_table(RECORDS),
            ", ".join(f"{name} STRING" for name in COLUMNS.split()),
        )
    )


@pytest.fixture(scope="module")
def flagged(spark, visits):
    flagged_df = flag_visits(build_dataset_timeline(visits))
    return create_metadata_df(spark, flagged_df.collect(), flagged_df.schema)


def test_flags(flagged):
    actual = [
        [None if value is None else str(value) for value in row]
        for row in flagged[FLAG_COLUMNS.split()].collect()
    ]
    assert_same_rows(actual, parse_text_table(EXPECTED_FLAGS))


def test_custom_revisit_rules(visits):
    flagged_df = flag_visits(
        build_dataset_timeline(visits),
        RevisitRules(revisit_days=3, clean_days=31, diagnosis_pattern="^41"),
    )
    totals = flagged_df.selectExpr(
        "sum(revisit_30day)", "count_if(clean_period)", "count_if(condition_flag)"
    )
    assert tuple(totals.first()) == (2, 7, 2)


def test_transfer_flags_are_omitted_when_input_column_is_missing(visits):
    columns = flag_visits(build_dataset_timeline(visits.drop("asource"))).columns
    assert "gap_discharge_to_next_admit" in columns
    assert not {"is_transfer_in", "is_transfer_out", "is_potential_transfer"} & set(
        columns
    )


def test_summary_and_utilization(flagged):
    assert tuple(reports.revisit_summary(flagged).first()) == (12, 4, 33.33)
    utilization = [("A", 2, 5, 2), ("B", 2, 4, 2), ("C", 2, 2, 0), ("D", 1, 1, 0)]
    assert_same_rows(reports.patient_utilization(flagged).collect(), utilization)


def test_revisit_percentage_rounds_half_to_even(spark):
    df = spark.range(32).selectExpr("int(id = 0) AS revisit_30day")
    assert reports.revisit_summary(df).first().percent_revisit == 3.12


def test_procedure_cohort_and_prior_events(visits):
    assert {
        row.visitlink
        for row in cohorts.procedure_cohort(build_dataset_timeline(visits)).collect()
    } == {"A", "C"}
    prior_events = cohorts.prior_events(visits).select("record_key", "procedure_day")
    assert_same_rows(prior_events.collect(), [("1", 130.0), ("2", 130.0)])


def test_flows(flagged):
    timeline = build_visit_timeline(
        flagged.withColumnRenamed("data_year", "file_year"), order=["visit_no"]
    )
    assert_same_rows(flows.cross_year_flows(timeline).collect(), [("2015", "2016", 1)])
    strata = [
        ("Previous", "SEDD", 2),
        ("Previous", "SID", 2),
        ("Current", "SEDD", 1),
        ("Current", "SID", 3),
    ]
    assert_same_rows(
        flows.transition_strata(flows.source_transitions(flagged)).collect(), strata
    )


def test_histogram_keeps_empty_bins(flagged):
    bins = [
        (float(edge), edge + 2.0, int(edge in (-1, 1, 3, 29)))
        for edge in range(-1, 31, 2)
    ]
    assert_same_rows(reports.gap_histogram(flagged).collect(), bins)


def test_first_bin_includes_lower_bound(flagged):
    assert_same_rows(
        reports.gap_histogram(flagged.filter("visitlink = 'B'")).collect(),
        [(3.0, 5.0, 2)],
    )


def test_survival_curve(flagged):
    curve = [
        (0, 7, 1, 0, 0.857143, 0.132260, 0.633447, 1),
        (3, 6, 1, 0, 0.714286, 0.170747, 0.447091, 1),
        (5, 5, 1, 0, 0.571429, 0.187044, 0.300844, 1),
        (30, 4, 1, 0, 0.428571, 0.187044, 0.182192, 1),
        (31, 3, 0, 1, 0.428571, 0.187044, 0.182192, 1),
        (179, 2, 0, 1, 0.428571, 0.187044, 0.182192, 1),
        (180, 1, 0, 1, 0.428571, 0.187044, 0.182192, 1),
    ]
    assert sorted(map(tuple, kaplan_meier(flagged).collect())) == [
        pytest.approx(row, abs=1e-6) for row in curve
    ]


def test_confidence_interval_is_null_at_zero_survival(flagged):
    last_row = max(kaplan_meier(flagged.filter("revisit_30day = 1")).collect())
    assert tuple(last_row) == (30, 1, 1, 0, 0, None, None, None)

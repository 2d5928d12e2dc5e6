"""Tests comparing sketch, sampling and resampling estimates with exact results."""

import numpy as np
import pytest

from tests.comparison import connect
from wardline.models.bootstrap import bootstrap_revisit_rates
from wardline.operators.cohorts import panel_records
from wardline.plans import models, patients
from wardline.plans.inputs import (
    EMERGENCY_ONLY,
    EMERGENCY_VISITS_SQL,
    RECORDS_SQL,
    load_flagged_visits,
)


def test_panel_samples_full_histories_for_about_five_percent_of_patients(
    spark, medium_tables
):
    population = connect(medium_tables).sql(f"""WITH {RECORDS_SQL}
        SELECT visitlink, count_if(source = 'SEDD'), count_if(source = 'SID'), count_if(source = 'SASD')
        FROM records WHERE visitlink IS NOT NULL GROUP BY ALL""").fetchall()
    panel = patients.patient_panel_sample(spark, medium_tables).collect()
    assert set(panel) < set(population)
    assert abs(len(panel) - 0.05 * len(population)) < 5 * np.sqrt(
        0.0475 * len(population)
    )


def test_sampling_depends_only_on_seed_and_patient_id(spark):
    def sample_patient_ids(count: int, data_type: str, seed: int) -> set[int]:
        records_df = spark.range(count).selectExpr(f"{data_type}(id) AS visitlink")
        return {
            int(row.visitlink)
            for row in panel_records(records_df, 0.2, seed).collect()
            if row.visitlink < 300
        }

    assert (
        sample_patient_ids(300, "bigint", seed=1)
        == sample_patient_ids(900, "double", seed=1)
        != sample_patient_ids(300, "bigint", seed=2)
    )


def test_bootstrap_standard_errors_match_cluster_formula_and_are_deterministic(
    spark, medium_tables
):
    expected = connect(medium_tables).sql(
        f"""WITH {EMERGENCY_VISITS_SQL},
        patients AS (SELECT pay1, count(*) AS v, sum(revisit_30day) AS r FROM visits GROUP BY pay1, visitlink),
        rated AS (SELECT *, sum(r) OVER (PARTITION BY pay1) / sum(v) OVER (PARTITION BY pay1) AS rate FROM patients)
        SELECT pay1, sum(v), rate, sqrt(sum(pow(r - rate * v, 2))) / sum(v), count(*) FROM rated GROUP BY ALL"""
    )
    actual = {
        row.pay1: row
        for row in models.revisit_rate_bootstrap(spark, medium_tables).collect()
    }
    for payer, visits, rate, std_err, n_patients in expected.fetchall():
        assert (actual[payer].visits, actual[payer].revisit_rate) == (
            visits,
            pytest.approx(rate),
        )
        assert n_patients < 100 or actual[payer].std_err == pytest.approx(
            std_err, rel=0.3
        )
    repartitioned_df = load_flagged_visits(
        spark, medium_tables, EMERGENCY_ONLY, "pay1"
    ).repartition(5)
    assert {
        row.pay1: row
        for row in bootstrap_revisit_rates(repartitioned_df, "pay1").collect()
    } == actual

"""Validate models against NumPy reference fits, ground truth and held-out data."""

import json

import numpy as np
import pandas as pd
import pytest

from tests.comparison import connect
from wardline.models import hospital_effects, matching, risk, stay_length
from wardline.models.covariates import COVARIATES
from wardline.plans import models
from wardline.plans.follow_up import READMISSION_RATES_SQL, SETTINGS_SQL
from wardline.plans.inputs import (
    COMBINED,
    COMBINED_VISITS_SQL,
    EMERGENCY_ONLY,
    IS_BYPASS_SQL,
    IS_DIABETES_SQL,
    RECORDS_SQL,
    load_visits,
)
from wardline.sources.sizes import create_metadata_df
from wardline.sources.tables import read_table


def load_complete_visits(data_dir: str) -> pd.DataFrame:
    visits = connect(data_dir).sql(f"""WITH {COMBINED_VISITS_SQL}
        SELECT day, lead(day) OVER (PARTITION BY visitlink ORDER BY visit_no) - day AS gap, age / 10 AS age10,
               female = 1 AS female, pay1 = 2 AS payer2, source = 'SID' AS inpatient, {IS_DIABETES_SQL} AS condition
        FROM visits""")
    visits_pdf = pd.DataFrame(
        visits.fetchall(), columns=["day", "gap", *COVARIATES], dtype=float
    )
    return visits_pdf.dropna(subset=["day", *COVARIATES])


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    return (scores.rank()[labels == 1].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(labels) - n_positive)
    )


def log_loss(labels: pd.Series, probs) -> float:
    return -np.mean(labels * np.log(probs) + (1 - labels) * np.log(1 - probs))


def test_odds_ratios_match_row_level_logistic_fit(spark, small_tables):
    visits_pdf = load_complete_visits(small_tables)
    design = np.c_[np.ones(len(visits_pdf)), visits_pdf[list(COVARIATES)]]
    labels = (visits_pdf.gap <= 30).to_numpy()
    coefficients = np.zeros(6)
    for _ in range(15):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        coefficients += np.linalg.solve(
            (design.T * probs * (1 - probs)) @ design, design.T @ (labels - probs)
        )
    estimates = models.revisit_odds_model(spark, small_tables).collect()
    assert [row.odds_ratio for row in estimates] == pytest.approx(
        np.exp(coefficients), rel=1e-4
    )
    assert {row.n_visits for row in estimates} == {len(visits_pdf)}


def test_hazard_ratios_match_row_level_cox_fit(spark, small_tables):
    gaps_pdf = load_complete_visits(small_tables).dropna()
    design = gaps_pdf[list(COVARIATES)].to_numpy()
    times = gaps_pdf.gap.to_numpy()
    coefficients = np.zeros(5)
    for _ in range(10):
        gradient = design[times <= 30].sum(axis=0)
        information = np.zeros((5, 5))
        for event_time, n_events in zip(
            *np.unique(times[times <= 30], return_counts=True)
        ):
            at_risk = design[times >= event_time]
            weights = np.exp(at_risk @ coefficients)
            gradient -= n_events * np.average(at_risk, axis=0, weights=weights)
            information += n_events * np.cov(at_risk.T, aweights=weights, ddof=0)
        coefficients += np.linalg.solve(information, gradient)
    estimates = models.revisit_hazard_model(spark, small_tables).collect()
    assert [row.hazard_ratio for row in estimates] == pytest.approx(
        np.exp(coefficients), rel=1e-4
    )
    assert {row.n_events for row in estimates} == {(times <= 30).sum()}


def test_risk_scores_beat_both_baselines_on_held_out_year(
    spark, medium_tables, tmp_path
):
    ground_truth = connect(medium_tables).sql(
        f"""WITH {SETTINGS_SQL}
        SELECT record_key, file_year, coalesce(lead(day) OVER course - day <= 30, false)::INTEGER,
               coalesce(day - lag(day) OVER course <= 30, false)::INTEGER
        FROM emergencies WINDOW course AS (PARTITION BY visitlink ORDER BY day, record_key)"""
    )
    ground_truth = pd.DataFrame(
        ground_truth.fetchall(), columns=["record_key", "year", "label", "was_revisit"]
    )
    visits_df = load_visits(
        spark,
        medium_tables,
        EMERGENCY_ONLY,
        "file_name",
        *models.COVARIATE_COLUMNS,
        dated=True,
    )
    scored_pdf = (
        risk.score_latest_year(visits_df, str(tmp_path))
        .toPandas()
        .merge(ground_truth, on=["record_key", "label"])
    )

    assert len(scored_pdf) == (ground_truth.year == 2016).sum() and set(
        scored_pdf.year
    ) == {2016}
    metrics = {
        "log_loss": log_loss(scored_pdf.label, scored_pdf.risk),
        "area_under_roc": area_under_roc(scored_pdf.label, scored_pdf.risk),
    }
    assert metrics["log_loss"] < log_loss(
        scored_pdf.label, ground_truth.label[ground_truth.year < 2016].mean()
    )
    assert metrics["area_under_roc"] > area_under_roc(
        scored_pdf.label, scored_pdf.was_revisit
    )
    assert json.loads((tmp_path / "quality.json").read_text()) == pytest.approx(metrics)


def test_risk_features_do_not_leak_future_visits(spark, made_up_tables):
    visits_df = load_visits(
        spark,
        made_up_tables,
        EMERGENCY_ONLY,
        "file_name",
        *models.COVARIATE_COLUMNS,
        dated=True,
    )
    cutoff_features_df = risk.risk_features(visits_df.where("day <= 61")).drop("label")
    assert set(cutoff_features_df.collect()) < set(
        risk.risk_features(visits_df).drop("label").collect()
    )


def test_stay_length_model_beats_mean_baseline_on_held_out_year(spark, medium_tables):
    ((train_mean, n_stays),) = connect(medium_tables).sql(f"""WITH {RECORDS_SQL}
        SELECT avg(ln(1 + los)) FILTER (file_year < 2016), count_if(file_year = 2016)
        FROM records WHERE source = 'SID' AND los >= 0""").fetchall()
    log_stays_pdf = np.log1p(models.stay_length_model(spark, medium_tables).toPandas())
    assert len(log_stays_pdf) == n_stays
    assert np.mean(
        (log_stays_pdf.los - log_stays_pdf.predicted_los) ** 2
    ) < 0.9 * np.mean((log_stays_pdf.los - train_mean) ** 2)


def test_stay_length_model_handles_unseen_codes(spark, made_up_tables):
    model = stay_length.train_stay_model(
        read_table(spark, made_up_tables, "inpatient_stays").where("los >= 0")
    )
    stays_df = create_metadata_df(
        spark,
        [(None, None, None), (1e6, "never seen", "")],
        "age DOUBLE, dx1 STRING, pr1 STRING",
    )
    assert all(
        0 <= row.predicted_los < 40
        for row in stay_length.predict_stay_length(stays_df, model).collect()
    )


def test_kmeans_segments_converge_with_low_inertia(spark, medium_tables):
    utilization = connect(medium_tables).sql(
        f"""WITH {RECORDS_SQL}
        SELECT visitlink, count_if(source = 'SEDD'), count_if(source = 'SID'), count_if(source = 'SASD')
        FROM (SELECT DISTINCT visitlink, source, record_key FROM records WHERE visitlink IS NOT NULL) GROUP BY ALL"""
    )
    rows = models.patient_segments(spark, medium_tables).collect()
    assert sorted(row[:4] for row in rows) == sorted(utilization.fetchall())
    points = np.log1p([row[1:4] for row in rows])
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).all()
    assert ((points - centroids[segments]) ** 2).sum() < 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_propensity_matching_selects_similar_controls_without_replacement(
    spark, medium_tables
):
    treated_outcomes = connect(medium_tables).sql(f"""WITH {SETTINGS_SQL},
        anchors AS (SELECT visitlink, min(day) AS anchor FROM acute WHERE {IS_BYPASS_SQL} GROUP BY ALL)
        SELECT visitlink, count_if(day - anchor BETWEEN 1 AND 365) FROM anchors JOIN acute USING (visitlink)
        GROUP BY ALL""")
    follow_up_counts = dict(treated_outcomes.fetchall())
    pairs_df = matching.match_patients(
        matching.study_patients(
            load_visits(
                spark, medium_tables, COMBINED, "pr1", *models.COVARIATE_COLUMNS
            )
        )
    )
    pairs_df = spark.createDataFrame(pairs_df.toArrow())
    rows = matching.pair_outcomes(pairs_df).collect()
    control_ids = [
        row.control_visitlink for row in rows if row.control_visitlink is not None
    ]

    assert all(row.visits_365d == follow_up_counts[row.visitlink] for row in rows)
    assert len(set(control_ids)) == len(control_ids) > 0.7 * len(
        follow_up_counts
    ) and not set(control_ids) & set(follow_up_counts)
    assert (
        max(
            abs(row.propensity - row.control_propensity)
            for row in rows
            if row.control_visitlink
        )
        < 0.05
    )
    balance = matching.compare_pairs(pairs_df).where("role = 'confounder'").collect()
    assert len(balance) == len(matching.CONFOUNDERS)
    assert all(abs(row.standardized_difference or 0) < 0.25 for row in balance)


def test_hospital_model_recovers_simulated_effects_and_shrinks_small_hospital_estimates(
    spark,
):
    rng = np.random.default_rng(3)
    true_effects = rng.normal(0, 0.4, 120)
    hospital_sizes = np.repeat([1000, 5], 60)
    hospital_ids = np.repeat(np.arange(120), hospital_sizes)
    ages = rng.integers(20, 50, len(hospital_ids)) + 40 * (hospital_ids % 2)
    probs = 1 / (1 + np.exp(1.7 - 0.3 * (ages // 10 - 5) - true_effects[hospital_ids]))
    stays = pd.DataFrame(
        {
            "dshospid": hospital_ids,
            "age": ages,
            "readmitted": rng.random(len(hospital_ids)) < probs,
        }
    )
    stays = spark.createDataFrame(stays.assign(female=1, pay1=1, dx1="486", los=2))
    rates_pdf = (
        hospital_effects.standardized_readmission_rates(stays)
        .toPandas()
        .sort_values("dshospid")
    )
    large_hospitals_pdf = rates_pdf[:60]
    small_hospitals_pdf = rates_pdf[60:]

    assert rates_pdf.between_sd.max() == pytest.approx(
        true_effects[:60].std(), rel=0.15
    )
    assert (
        np.corrcoef(large_hospitals_pdf.standardized_rate, true_effects[:60])[0, 1]
        > 0.9
    )
    assert np.corrcoef(large_hospitals_pdf.observed_rate, true_effects[:60])[0, 1] < 0.9
    assert (
        small_hospitals_pdf.standardized_rate.std()
        < 0.3 * small_hospitals_pdf.observed_rate.std()
    )
    assert (
        np.mean(
            np.abs(rates_pdf.effect - true_effects) < 1.96 * rates_pdf.effect_std_err
        )
        > 0.88
    )


def test_hospital_rates_use_reference_readmission_counts(spark, made_up_tables):
    expected_counts = [
        row[:3]
        for row in connect(made_up_tables).sql(READMISSION_RATES_SQL).fetchall()
        if row[0] is not None
    ]
    rates = models.hospital_random_effects(spark, made_up_tables).collect()
    assert sorted(row[:3] for row in rates) == sorted(expected_counts)
    assert all(
        0 < row.ci_lower <= row.standardized_rate <= row.ci_upper <= 1 for row in rates
    )

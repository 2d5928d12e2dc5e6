"""Proportional-hazards regression (Cox, 1972) with Breslow's handling of tied times."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.codes import REVISIT_DAYS, within_days
from wardline.models.convergence import warn_unconverged
from wardline.models.covariates import (
    COVARIATES,
    linear_predictor_sql,
    ratio,
    with_covariates,
)
from wardline.operators.ordered_columns import running_sum
from wardline.operators.timeline import Timeline
from wardline.operators.visits import add_lag_columns, build_visit_timeline
from wardline.sources.scratch import materialize
from wardline.sources.sizes import create_metadata_df

MAX_ITERATIONS = 30
# Newton's method converges quadratically, so the error after the final step is roughly this value squared.
STEP_TOLERANCE = 1e-3


@dataclass(frozen=True)
class _PartialLikelihood:
    log_value: float
    gradient: np.ndarray
    information: np.ndarray


def revisit_hazards(visits: DataFrame, revisit_days: float = REVISIT_DAYS) -> DataFrame:
    """Estimate revisit hazard ratios for the covariates of the previous visit."""
    intervals = add_lag_columns(
        build_visit_timeline(with_covariates(visits)), COVARIATES
    ).rows.select(
        # Censored intervals all exceed the last event time, so their exact length does not matter.
        F.when(F.col("days_between") > revisit_days, revisit_days + 1)
        .otherwise(F.col("days_between"))
        .alias("time"),
        within_days(F.col("days_between"), revisit_days).alias("event"),
        *[F.col(f"prev_{term}").alias(term) for term in COVARIATES],
    )
    return fit_cox(intervals.dropna(), COVARIATES)


def fit_cox(df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Fit a Cox model to ``time``, a 0/1 ``event`` and the term columns, returning ``term, hazard_ratio, n_events``.

    The input is scanned once and aggregated to counts per time and covariate pattern. Each Newton
    step is one aggregation of those counts that returns a single row.
    """
    patterns = materialize(
        df.groupBy("time", *terms).agg(
            F.count("*").alias("n"), F.sum("event").alias("events")
        )
    )
    n_events = patterns.agg(F.sum("events")).first()[0] or 0
    hazard_ratios = (
        [ratio(value) for value in _maximise_partial_likelihood(patterns, terms)]
        if n_events
        else [None] * len(terms)
    )
    result_rows = [(term, value, n_events) for term, value in zip(terms, hazard_ratios)]
    return create_metadata_df(
        df.sparkSession,
        result_rows,
        "term STRING, hazard_ratio DOUBLE, n_events BIGINT",
    )


def _maximise_partial_likelihood(
    patterns: DataFrame, terms: Sequence[str]
) -> np.ndarray:
    coefficients = np.zeros(len(terms))
    step = np.zeros(len(terms))
    best_log_likelihood = -np.inf
    for _ in range(MAX_ITERATIONS):
        likelihood = _evaluate_partial_likelihood(patterns, terms, coefficients + step)
        if (
            np.isfinite(likelihood.log_value)
            and likelihood.log_value >= best_log_likelihood
        ):
            coefficients = coefficients + step
            best_log_likelihood = likelihood.log_value
            step = np.linalg.lstsq(
                likelihood.information, likelihood.gradient, rcond=1e-12
            )[0]
        else:
            step = step / 2
        if np.abs(step).max() < STEP_TOLERANCE:
            break
    else:
        warn_unconverged("The hazard model", MAX_ITERATIONS)
    return coefficients + step


def _evaluate_partial_likelihood(
    patterns: DataFrame, terms: Sequence[str], coefficients: np.ndarray
) -> _PartialLikelihood:
    pairs = list(combinations_with_replacement(terms, 2))
    moments = (
        {"risk": "1"}
        | {f"risk_{a}": a for a in terms}
        | {f"risk_{a}_{b}": f"{a} * {b}" for a, b in pairs}
    )
    linear_predictor = linear_predictor_sql(dict(zip(terms, coefficients)))
    totals_by_time = (
        patterns.selectExpr(
            "*", "-time AS latest_first", f"{linear_predictor} AS score"
        )
        .groupBy("latest_first")
        .agg(
            F.sum("events").alias("events"),
            *[
                F.expr(f"sum(events * {name}) AS observed_{name}")
                for name in ("score", *terms)
            ],
            *[
                F.expr(f"sum(n * exp(score) * {factor}) AS own_{name}")
                for name, factor in moments.items()
            ],
        )
    )
    risk_sets = Timeline.of_result(totals_by_time, [], ["latest_first"]).with_columns(
        **{name: running_sum(f"own_{name}") for name in moments}
    )
    totals = (
        risk_sets.rows.filter("events > 0")
        .withColumn("risk", F.expr("IF(risk > 0, risk, double('NaN'))"))
        .selectExpr(
            "sum(observed_score - events * ln(risk))",
            *[f"sum(observed_{a} - events * risk_{a} / risk)" for a in terms],
            *[
                f"sum(events * (risk_{a}_{b} - risk_{a} / risk * risk_{b}) / risk)"
                for a, b in pairs
            ],
        )
        .first()
    )
    upper = np.zeros((len(terms), len(terms)))
    upper[np.triu_indices(len(terms))] = totals[1 + len(terms) :]
    return _PartialLikelihood(
        totals[0], np.array(totals[1 : 1 + len(terms)]), upper + np.triu(upper, 1).T
    )

"""Risk-standardized readmission rates from a logistic model with a random intercept per hospital.

The model is fitted by penalised quasi-likelihood (Breslow and Clayton, 1993). Hospital effects
stay in a DataFrame; each step eliminates them from the Newton equations, so only a system with one
equation per case-mix term is collected to the driver.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.codes import DIABETES_PATTERN
from wardline.models.convergence import warn_unconverged
from wardline.models.covariates import linear_predictor_sql
from wardline.operators.survival import Z_95
from wardline.sources.scratch import materialize

# Case-mix covariates of a stay. Missing values map to a default level so that no stay is dropped.
CASE_MIX = {
    "age_decades": "IF(age BETWEEN 0 AND 125, floor(age / 10) - 5, 0)",
    "is_female": "int(female <=> 1)",
    "payer2": "int(pay1 <=> 2)",
    "condition": f"int((dx1 RLIKE '{DIABETES_PATTERN}') <=> true)",
    "stay_band": "floor(log2(1 + least(los, 63)))",
}
MAX_ITERATIONS = 40
TOLERANCE = 1e-3
# Initial between-hospital variance, and the lower bound that represents no variation between hospitals.
INITIAL_VARIANCE = 0.05
MIN_VARIANCE = 1e-8


def standardized_readmission_rates(index_stays: DataFrame) -> DataFrame:
    """Return each hospital's readmission rate standardized to an average case mix, with a 95% confidence interval.

    The rate is the overall rate times ``predicted / expected``: the model's estimated readmissions
    for the hospital's own stays with and without its ``effect``. Effects of small hospitals are
    shrunk toward 0 by an amount that depends on ``between_sd``, the between-hospital standard deviation.
    """
    patterns = materialize(
        index_stays.filter("dshospid IS NOT NULL")
        .selectExpr(
            "dshospid",
            "readmitted",
            "1 AS base",
            *[f"{term} AS {name}" for name, term in CASE_MIX.items()],
        )
        .groupBy("dshospid", "base", *CASE_MIX)
        .agg(F.count("*").alias("n"), F.count_if("readmitted").alias("events"))
    )
    n_stays, n_events = patterns.selectExpr(
        "coalesce(sum(n), 0)", "coalesce(sum(events), 0)"
    ).first()
    initial_intercept = math.log((n_events + 0.5) / (n_stays - n_events + 0.5))
    coefficients, effects, variance = fit_random_intercepts(
        patterns, ["base", *CASE_MIX], initial_intercept
    )

    def readmissions_sql(offset: str) -> str:
        return f"sum(n / (1 + exp(-({linear_predictor_sql(coefficients)} + {offset}))))"

    def rate_sql(offset: str) -> str:
        return f"least({n_events / max(n_stays, 1)!r}D * {readmissions_sql(offset)} / {readmissions_sql('0')}, 1)"

    agg_exprs = [
        "sum(n) AS index_stays",
        "sum(events) AS readmitted",
        "sum(events) / sum(n) AS observed_rate",
        f"{readmissions_sql('effect')} AS predicted",
        f"{readmissions_sql('0')} AS expected",
        "max(effect) AS effect",
        "max(effect_std_err) AS effect_std_err",
        f"{math.sqrt(variance)!r}D AS between_sd",
        f"{rate_sql('effect')} AS standardized_rate",
        f"{rate_sql(f'effect - {Z_95}D * effect_std_err')} AS ci_lower",
        f"{rate_sql(f'effect + {Z_95}D * effect_std_err')} AS ci_upper",
    ]
    return (
        patterns.join(effects, "dshospid")
        .groupBy("dshospid")
        .agg(*[F.expr(expr) for expr in agg_exprs])
    )


def fit_random_intercepts(
    patterns: DataFrame, terms: Sequence[str], initial_intercept: float
) -> tuple[dict[str, float], DataFrame, float]:
    """Return fitted coefficients, a ``dshospid, effect, effect_std_err`` DataFrame, and the random-effect variance.

    Each row of ``patterns`` counts ``events`` among ``n`` stays. The first term must be a column of
    ones, whose coefficient starts at ``initial_intercept``.
    """
    coefficients = np.array([initial_intercept] + [0.0] * (len(terms) - 1))
    variance = INITIAL_VARIANCE
    effects = patterns.selectExpr(
        "dshospid", "0D AS effect", "0D AS effect_std_err"
    ).distinct()
    for _ in range(MAX_ITERATIONS):
        derivatives = materialize(
            _aggregate_hospital_derivatives(
                patterns.join(effects, "dshospid"), terms, coefficients
            )
        )
        step, next_variance, max_effect_step = _newton_step(
            derivatives, len(terms), variance
        )
        step_adjustment = linear_predictor_sql(
            {f"info_0_{index}": value for index, value in enumerate(step)}
        )
        precision = f"(info_0_0 + {1 / next_variance!r}D)"
        effects = derivatives.selectExpr(
            "dshospid",
            f"(info_0_0 * effect + score_0 - ({step_adjustment})) / {precision} AS effect",
            f"1 / sqrt({precision}) AS effect_std_err",
        )
        max_change = max(
            np.abs(step).max(),
            max_effect_step,
            abs(math.sqrt(next_variance) - math.sqrt(variance)),
        )
        coefficients = coefficients + step
        variance = next_variance
        if max_change < TOLERANCE:
            break
    else:
        warn_unconverged("The hospital model", MAX_ITERATIONS)
    return dict(zip(terms, coefficients)), effects, variance


def _aggregate_hospital_derivatives(
    patterns: DataFrame, terms: Sequence[str], coefficients: np.ndarray
) -> DataFrame:
    """Compute each hospital's contribution to the log-likelihood gradient and information matrix."""
    logit = linear_predictor_sql(dict(zip(terms, coefficients)))
    score_exprs = [
        f"sum((events - n * p) * {term}) AS score_{index}"
        for index, term in enumerate(terms)
    ]
    information_exprs = [
        f"sum(n * p * (1 - p) * {terms[a]} * {terms[b]}) AS info_{a}_{b}"
        for a, b in combinations_with_replacement(range(len(terms)), 2)
    ]
    fitted = patterns.selectExpr("*", f"1 / (1 + exp(-({logit} + effect))) AS p")
    return fitted.groupBy("dshospid", "effect").agg(
        *[F.expr(expr) for expr in score_exprs + information_exprs]
    )


def _newton_step(
    derivatives: DataFrame, n_terms: int, variance: float
) -> tuple[np.ndarray, float, float]:
    """Return the coefficient step, the updated variance, and the largest absolute step of any hospital effect."""
    penalised = derivatives.selectExpr(
        "*",
        f"info_0_0 + {1 / variance!r}D AS curvature",
        f"score_0 - effect / {variance!r}D AS slope",
        "info_0_0 * effect + score_0 AS evidence",
    )
    totals = penalised.selectExpr(
        # One Fisher scoring step for the variance, with hospitals weighted by their precision.
        "try_divide(sum((pow(evidence, 2) - info_0_0) / pow(curvature, 2)), sum(pow(info_0_0 / curvature, 2)))",
        "max(abs(slope / curvature))",
        *[f"sum(score_{a} - info_0_{a} * slope / curvature)" for a in range(n_terms)],
        *[
            f"sum(info_{a}_{b} - info_0_{a} * info_0_{b} / curvature)"
            for a, b in combinations_with_replacement(range(n_terms), 2)
        ],
    ).first()
    next_variance, max_effect_step, *sums = (value or 0.0 for value in totals)
    upper = np.zeros((n_terms, n_terms))
    upper[np.triu_indices(n_terms)] = sums[n_terms:]
    step = np.linalg.lstsq(upper + np.triu(upper, 1).T, sums[:n_terms], rcond=1e-10)[0]
    return (
        step / max(1.0, np.abs(step).max()),
        max(next_variance, MIN_VARIANCE),
        max_effect_step,
    )

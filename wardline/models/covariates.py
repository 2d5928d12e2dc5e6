"""Visit covariates shared by the explanatory models, and logistic regression helpers."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.codes import DIABETES_PATTERN, INPATIENT, matches_code
from wardline.models.convergence import warn_unconverged
from wardline.sources.scratch import truncate_lineage

COVARIATES = ("age10", "female", "payer2", "inpatient", "condition")
MAX_ITERATIONS = 200


def with_covariates(
    visits: DataFrame, diagnosis_pattern: str = DIABETES_PATTERN
) -> DataFrame:
    """Add age in decades and four indicator columns. Unknown age, sex or payer gives a null covariate."""
    return visits.withColumns(
        {
            "age10": F.expr("age / 10"),
            "female": F.expr("int(female = 1)"),
            "payer2": F.expr("int(pay1 = 2)"),
            "inpatient": F.expr(f"int(source = '{INPATIENT}')"),
            "condition": matches_code("dx1", diagnosis_pattern).cast("int"),
        }
    )


def count_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct combination of ``columns`` with its row count as ``weight``.

    The weighted likelihood equals the likelihood over the original rows, so a fit scans the input
    only once, regardless of the number of iterations.
    """
    return truncate_lineage(df.groupBy(*columns).agg(F.count("*").alias("weight")))


def fit_logistic(patterns: DataFrame, terms: Sequence[str]) -> dict[str, float]:
    """Return maximum-likelihood coefficients for ``intercept`` and each term, given weighted rows with a ``label``."""
    features = VectorAssembler(inputCols=list(terms), outputCol="features").transform(
        patterns
    )
    model = LogisticRegression(
        weightCol="weight", tol=1e-12, maxIter=MAX_ITERATIONS
    ).fit(features)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        warn_unconverged("The logistic regression", MAX_ITERATIONS)
    return {
        "intercept": model.intercept,
        **dict(zip(terms, model.coefficients.toArray().tolist())),
    }


def linear_predictor_sql(coefficients: Mapping[str, float]) -> str:
    """Build SQL for the sum of each column times its coefficient, plus the ``intercept`` if present."""
    return " + ".join(
        f"double('{float(value)!r}')" + ("" if term == "intercept" else f" * {term}")
        for term, value in coefficients.items()
    )


def ratio(coefficient: float) -> float:
    """Convert a coefficient to an odds or hazard ratio, which may be infinite if the fit has no finite optimum."""
    with np.errstate(over="ignore"):
        return float(np.exp(coefficient))

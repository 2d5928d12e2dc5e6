"""Estimate revisit odds ratios for visit-level covariates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.codes import REVISIT_DAYS, within_days
from wardline.models.covariates import (
    COVARIATES,
    count_patterns,
    fit_logistic,
    ratio,
    with_covariates,
)
from wardline.operators.visits import add_lead_columns, build_visit_timeline
from wardline.sources.sizes import create_metadata_df


def revisit_odds(visits: DataFrame, revisit_days: float = REVISIT_DAYS) -> DataFrame:
    """Return odds ratios from an unpenalised logistic regression on visits with non-null day and covariates."""
    labelled = (
        with_covariates(add_lead_columns(build_visit_timeline(visits)).rows)
        .withColumn("label", within_days(F.col("days_to_next"), revisit_days))
        .dropna(subset=["day", *COVARIATES])
    )
    patterns = count_patterns(labelled, [*COVARIATES, "label"])
    n_visits = patterns.agg(F.sum("weight")).first()[0] or 0
    coefficients = fit_logistic(patterns, COVARIATES) if n_visits else {}
    terms = [
        (term, ratio(coefficients[term]) if n_visits else None, n_visits)
        for term in ("intercept", *COVARIATES)
    ]
    return create_metadata_df(
        visits.sparkSession, terms, "term STRING, odds_ratio DOUBLE, n_visits BIGINT"
    )

"""Predict revisit risk from the current visit and the patient's visit history."""

import json
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.codes import DIABETES_PATTERN, REVISIT_DAYS, within_days
from wardline.models.covariates import count_patterns
from wardline.operators.harmonize import with_file_year
from wardline.operators.ordered_columns import (
    following,
    overall,
    position,
    previous,
    running_sum,
)
from wardline.operators.timeline import Timeline
from wardline.operators.visits import build_visit_timeline
from wardline.operators.years import is_file_year, latest_file_year
from wardline.sources.datasets import write_dataset
from wardline.sources.filesystem import write_text_file
from wardline.sources.scratch import materialize

log = logging.getLogger(__name__)

# All features are binned or categorical, so the training rows aggregate into a limited number of patterns.
FEATURES = {
    "gap_band": f"ceil(log2((day - prev_day + 1) / {REVISIT_DAYS + 1}))",
    "history_band": "ceil(log2(least(visit_no, 128)))",
    "pace_band": "greatest(floor(1.5 * log2((day - first_day + 180) / visit_no)), 3)",
    "age_band": "floor(age / 20)",
    "payer": "pay1",
    "has_condition": f"dx1 RLIKE '{DIABETES_PATTERN}'",
}
# L2 penalty equivalent to a normal prior with variance 1 on each coefficient. Stabilizes estimates for rare bins.
PRIOR_PRECISION = 1.0


def risk_features(visits: DataFrame) -> DataFrame:
    """Return ``record_key, file_year, label`` and the feature columns for each deduplicated, dated visit."""
    history = (
        build_visit_timeline(with_file_year(visits))
        .distinct()
        .with_columns(
            visit_no=position(),
            prev_day=previous("day"),
            first_day=overall(F.min, "day"),
            next_day=following("day"),
        )
        .rows.withColumn("label", within_days(F.expr("next_day - day")))
    )
    feature_exprs = [
        f"coalesce(string({expr}), 'unknown') AS {name}"
        for name, expr in FEATURES.items()
    ]
    return history.selectExpr("record_key", "file_year", "label", *feature_exprs)


def train_risk_model(features: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on the binned features. Return None if there are no training rows."""
    patterns = count_patterns(features, [*FEATURES, "label"])
    n_visits = patterns.agg(F.sum("weight")).first()[0]
    if not n_visits:
        return None
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=1 << 13
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_PRECISION / n_visits,
        standardization=False,
        tol=1e-5,
    )
    return Pipeline(stages=[hasher, regression]).fit(patterns)


def evaluate_risk_scores(scores: DataFrame) -> dict[str, float | None]:
    """Compute mean log loss and exact ROC AUC from the ``label`` and ``risk`` columns."""
    label_counts = scores.groupBy("risk").agg(
        F.expr("double(sum(label)) AS hits"), F.expr("double(sum(1 - label)) AS misses")
    )
    ranked = (
        Timeline.of_result(label_counts, [], ["risk"])
        .with_columns(misses_so_far=running_sum("misses"))
        .rows
    )
    loss = "-hits * ln(greatest(risk, 1E-15)) - misses * ln(greatest(1 - risk, 1E-15))"
    metrics = ranked.selectExpr(
        f"sum({loss}) / sum(hits + misses) AS log_loss",
        "try_divide(sum(hits * (misses_so_far - misses / 2)), sum(hits) * sum(misses)) AS area_under_roc",
    )
    return metrics.first().asDict()


def score_latest_year(visits: DataFrame, output_dir: str) -> DataFrame:
    """Train on earlier years and score the latest year with the saved model.

    Writes ``model``, ``scores`` and ``quality.json``. Risk defaults to 0.5 if there is no training data.
    """
    spark = visits.sparkSession
    is_latest_year = is_file_year(latest_file_year(visits))
    features = materialize(risk_features(visits))
    model = train_risk_model(features.filter(~is_latest_year))
    if model:
        model.write().overwrite().save(f"{output_dir}/model")
        predictions = PipelineModel.load(f"{output_dir}/model").transform(
            features.filter(is_latest_year)
        )
        scored = predictions.withColumn("risk", vector_to_array("probability")[1])
    else:
        log.warning("There are no earlier years to train on.")
        scored = features.filter(is_latest_year).withColumn("risk", F.lit(0.5))
    scores = write_dataset(
        scored.select("record_key", "label", "risk"), f"{output_dir}/scores"
    )
    metrics = evaluate_risk_scores(scores)
    write_text_file(spark, f"{output_dir}/quality.json", json.dumps(metrics))
    log.info("Revisit risk on the scored year: %s", metrics)
    return scores

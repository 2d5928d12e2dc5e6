"""Predict length of stay as a benchmark for identifying unusually long stays.

The model is additive on the ln(1 + days) scale. Factors are fitted sequentially on the residuals
of earlier factors. Each level's effect is its mean residual, shrunk toward 0 for levels with few stays.
Codes unseen in training therefore fall back to their category, and unseen categories to the overall mean.
"""

import json
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.harmonize import union_all, with_file_year
from wardline.operators.years import is_file_year, latest_file_year
from wardline.sources.datasets import write_dataset
from wardline.sources.filesystem import write_text_file
from wardline.sources.scratch import materialize
from wardline.sources.sizes import create_metadata_df

log = logging.getLogger(__name__)

# To avoid target leakage, no factor requires knowing the outcome of the stay.
FACTORS = {
    "age_decade": "floor(age / 10)",
    "diagnosis_category": "left(upper(trim(dx1)), 3)",
    "diagnosis": "replace(upper(trim(dx1)), '.')",
    "procedure": "replace(upper(trim(pr1)), '.')",
}
OVERALL = "overall"
# Shrinkage strength: the number of zero-effect pseudo-observations added to each level.
PRIOR_STAYS = 10


def _with_levels(stays: DataFrame) -> DataFrame:
    return stays.withColumns(
        {
            name: F.expr(f"coalesce(string({expr}), '')")
            for name, expr in FACTORS.items()
        }
    )


def train_stay_model(stays: DataFrame) -> DataFrame:
    """Fit the model and return ``factor, level, effect`` rows. Scans the stays once, grouping by level combination."""
    totals = materialize(
        _with_levels(stays)
        .groupBy(*FACTORS)
        .agg(F.count("*").alias("n"), F.sum(F.log1p("los")).alias("unexplained"))
    )
    mean = totals.selectExpr("coalesce(sum(unexplained) / sum(n), 0)").first()[0]
    totals = totals.withColumn("unexplained", F.col("unexplained") - F.col("n") * mean)
    effect_dfs = [
        create_metadata_df(
            stays.sparkSession,
            [(OVERALL, "", mean)],
            "factor STRING, level STRING, effect DOUBLE",
        )
    ]
    shrunk_mean = F.expr(f"sum(unexplained) / (sum(n) + {PRIOR_STAYS}) AS effect")
    for factor in FACTORS:
        effects = materialize(totals.groupBy(factor).agg(shrunk_mean))
        totals = (
            totals.join(effects, factor)
            .withColumn("unexplained", F.expr("unexplained - n * effect"))
            .drop("effect")
        )
        effect_dfs.append(
            effects.select(
                F.lit(factor).alias("factor"), F.col(factor).alias("level"), "effect"
            )
        )
    return union_all(effect_dfs)


def predict_stay_length(stays: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_los``, which is always finite and non-negative."""
    features = _with_levels(stays)
    log_los = F.lit(model.filter(F.col("factor") == OVERALL).first().effect)
    for factor in FACTORS:
        effects = model.filter(F.col("factor") == factor).selectExpr(
            f"level AS {factor}", f"effect AS {factor}_effect"
        )
        features = features.join(effects, factor, "left")
        log_los += F.expr(f"coalesce({factor}_effect, 0)")
    return features.select(
        *stays.columns, F.greatest(F.expm1(log_los), F.lit(0.0)).alias("predicted_los")
    )


def predict_latest_year(stays: DataFrame, output_dir: str) -> DataFrame:
    """Train on earlier years and predict the latest year with the saved model.

    Writes ``model``, ``predictions`` and ``quality.json``.
    """
    valid_stays = with_file_year(stays.filter("los >= 0"))
    is_latest_year = is_file_year(latest_file_year(valid_stays))
    model = write_dataset(
        train_stay_model(valid_stays.filter(~is_latest_year)), f"{output_dir}/model"
    )
    scored = predict_stay_length(valid_stays.filter(is_latest_year), model).select(
        "record_key", "los", "predicted_los"
    )
    predictions = write_dataset(scored, f"{output_dir}/predictions")
    errors = predictions.selectExpr(
        "avg(pow(log1p(los) - log1p(predicted_los), 2)) AS mean_squared_log_error",
        "avg(abs(los - predicted_los)) AS mean_absolute_error_days",
    )
    metrics = errors.first().asDict()
    write_text_file(
        stays.sparkSession, f"{output_dir}/quality.json", json.dumps(metrics)
    )
    log.info("Length of stay on the predicted year: %s", metrics)
    return predictions

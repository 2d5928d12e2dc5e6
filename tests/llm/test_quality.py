"""Test the additive model's shape functions and interactions, and the quality classifier's holdout accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import corpus, edge_case_rows, generate_text, table
from wardline.llm.additive_model import Boosting, fit_additive_model
from wardline.llm.quality import (
    drop_low_quality,
    measure,
    quality_score,
    train_quality_model,
)
from wardline.llm.queries import is_held_out, quality_scores
from wardline.sources.tables import read_table

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def evaluate_on_holdout(features, labels, boosting):
    model = fit_additive_model(features[:3000], labels[:3000].astype(float), boosting)
    return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:]), model


def test_main_effect_learns_non_monotonic_shape():
    features = np.random.default_rng(1).normal(size=(4000, 3)) * [1, 1, 0]
    assert (
        evaluate_on_holdout(features, abs(features[:, 1]) < 0.7, Boosting(pairs=0))[0]
        > 0.98
    )


def test_learning_interaction_requires_pairwise_term():
    features = np.random.default_rng(2).normal(size=(4000, 4))
    labels = features[:, 1] * features[:, 3] > 0
    assert evaluate_on_holdout(features, labels, Boosting(pairs=0))[0] < 0.6
    accuracy, model = evaluate_on_holdout(features, labels, Boosting(pairs=1))
    assert accuracy > 0.9 and model.terms[-1].features == (1, 3)


def test_text_features_match_hand_computed_values():
    features = measure(b"Go go go!\n\nOk.\nOk.")
    assert (features.capital_share, features.exclamation_share) == pytest.approx(
        (3 / 18, 1 / 18)
    )
    assert (features.distinct_word_share, features.stutter_share) == pytest.approx(
        (4 / 5, 1 / 5)
    )
    assert (
        features.repeated_line_share,
        features.finished_line_share,
    ) == pytest.approx((1 / 3, 2 / 3))
    assert not any(measure(b""))


def test_drops_low_quality_documents_and_scores_edge_cases(spark):
    # Simulate low-quality text with uppercase words and exclamation marks.
    rows = [
        (
            seed,
            (
                generate_text(seed, 40)
                if seed % 2
                else generate_text(seed, 40).upper().replace(" ", "!! ")
            ),
        )
        for seed in range(80)
    ]
    labels = [(seed, seed % 2) for seed in range(60)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (777, 0),
        (901, 0),
        (905, 1),
    ]
    documents = corpus(spark, rows + edge_case_rows())
    model = train_quality_model(
        documents, table(spark, labels, LABEL_SCHEMA), max_rows=50
    )
    scores = documents.select("text", quality_score(model).alias("score")).collect()
    assert len(scores) == len(rows + edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert len({row.score for row in scores if not row.text}) == 1
    filtered_df = drop_low_quality(documents, model)
    assert filtered_df.dtypes == documents.dtypes
    assert {
        row.doc_id for row in filtered_df.filter("doc_id BETWEEN 0 AND 99").collect()
    } == set(range(1, 80, 2))


@pytest.mark.parametrize("rows", [[], [(1, "text")]])
def test_keeps_all_rows_when_labels_are_empty(spark, rows):
    model = train_quality_model(corpus(spark, rows), table(spark, [], LABEL_SCHEMA))
    assert drop_low_quality(corpus(spark, rows), model).count() == len(rows)


def test_quality_scores_are_accurate_on_holdout_without_label_leakage(
    spark, medium_tables, tmp_path
):
    labels = read_table(spark, medium_tables, "labels")
    scores = quality_scores(spark, medium_tables)
    holdout_rows = scores.filter("held_out").join(labels, "doc_id").collect()
    assert (
        len(holdout_rows) > 50
        and np.mean([row.predicted == row.quality for row in holdout_rows]) >= 0.95
    )

    flipped_df = labels.withColumn(
        "quality",
        F.when(is_held_out(), 1 - F.col("quality")).otherwise(F.col("quality")),
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    documents = read_table(spark, medium_tables, "documents").select("doc_id", "text")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == sorted(
        scores.collect()
    )

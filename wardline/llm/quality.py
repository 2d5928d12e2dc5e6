"""Text quality classification using an additive model over language-independent features."""

import math
import operator
import string
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.additive_model import AdditiveModel, Boosting, fit_additive_model
from wardline.llm.arrays import flatten_lists, split_lists
from wardline.llm.documents import utf8_bytes
from wardline.sources.scratch import materialize
from wardline.sources.sizes import broadcast_if_small

MAX_TRAINING_ROWS = 50_000
THRESHOLD = 0.3

# ASCII character classes whose relative frequencies are used as features.
PROSE_MARKS = b".,;:'\"()-"
EXCLAMATIONS = b"!?"
SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"
CHAR_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    PROSE_MARKS,
    EXCLAMATIONS,
    SYMBOLS,
)
CHAR_CLASS_MASKS = np.array(
    [[byte in chars for byte in range(256)] for chars in CHAR_CLASSES], np.float64
)
SENTENCE_ENDS = (b".", b"?", b'"', "。".encode())


class TextFeatures(NamedTuple):
    """Model input features for one text. Model terms index the features in field order."""

    capital_share: float
    digit_share: float
    prose_mark_share: float
    exclamation_share: float
    symbol_share: float
    byte_entropy: float
    log_words: float
    mean_word_bytes: float
    distinct_word_share: float
    top_word_share: float
    stutter_share: float
    words_per_line: float
    repeated_line_share: float
    finished_line_share: float


def measure(text: bytes) -> TextFeatures:
    """Extract features from the full text. All features are 0 for empty text."""
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    return TextFeatures(
        *(CHAR_CLASS_MASKS @ byte_freqs),
        byte_entropy=-(nonzero_freqs @ np.log2(nonzero_freqs)),
        log_words=math.log1p(len(words)),
        mean_word_bytes=len(text) / n_words,
        distinct_word_share=len(word_counts) / n_words,
        top_word_share=(max(word_counts.values(), default=1) - 1) / n_words,
        stutter_share=sum(map(operator.eq, words, words[1:])) / n_words,
        words_per_line=len(words) / n_lines,
        repeated_line_share=(len(lines) - len(set(lines))) / n_lines,
        finished_line_share=sum(line.endswith(SENTENCE_ENDS) for line in lines)
        / n_lines,
    )


def _extract_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([measure(text.as_py()) for text in texts], np.float64).reshape(
        -1, len(TextFeatures._fields)
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: Boosting = Boosting(),
) -> AdditiveModel:
    """Train a model to predict ``quality`` (1 good, 0 junk) from text, joining ``labels`` on ``doc_id``.

    Sampling is deterministic: it takes the ``max_rows`` labelled documents with the lowest id hashes.
    Features are extracted on the executors, so only a small vector per row is collected for fitting.

    Null labels and labels with no matching document are ignored. Multiple labels for an id are
    averaged, and duplicate rows count once. With no labels, the model scores everything 0.5.
    """

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return split_lists(
            _extract_feature_matrix(texts).ravel(),
            np.full(len(texts), len(TextFeatures._fields)),
        )

    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("label"))
        .dropna()
    )
    doc_labels = doc_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "semi"
    )
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = broadcast_if_small(
        materialize(doc_labels.orderBy(*sample_order).limit(max_rows))
    )
    texts = documents.select("doc_id", utf8_bytes().alias("text")).join(
        sampled_labels, "doc_id"
    )
    features = texts.select(
        "doc_id", "label", extract_features("text").alias("measures")
    ).distinct()
    sample = features.orderBy(*sample_order, "measures").limit(max_rows).toArrow()
    feature_matrix = flatten_lists(sample["measures"])[0].reshape(
        -1, len(TextFeatures._fields)
    )
    return fit_additive_model(
        feature_matrix, sample["label"].to_numpy().clip(0, 1), boosting
    )


def quality_score(model: AdditiveModel, text_col: str = "text") -> Column:
    """Return the probability that a text is high quality, based on its full content alone. Null is scored as empty."""

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_extract_feature_matrix(texts)))

    return score_texts(utf8_bytes(text_col))


def drop_low_quality(
    documents: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving all columns. Rows are scored independently."""
    return documents.filter(quality_score(model) >= threshold)

"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.sources.sizes import create_metadata_df

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    row row_no c0 doc_key block shard segment doc_no n_words fingerprint component count names mentions kind
    replacements matches category score label position token_ids decoded kept digest payload others
""".split()


def table(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with up to two partitions and extra columns to expose name collisions."""
    df = create_metadata_df(spark, rows, schema).coalesce(2)
    extra_columns = [
        name
        for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
        if name not in df.columns
    ]
    return df.select(
        "*", *(F.lit(f"extra {name}").alias(name) for name in extra_columns)
    )


def corpus(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    """Create a test DataFrame from ``(doc_id, text)`` rows using ``table``."""
    return table(spark, rows, "doc_id BIGINT, text STRING")


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )
    return (
        " ".join(
            word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
        )
        + "."
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, duplicate rows and IDs, and null and extreme IDs."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n "),
        (904, generate_text(904, 40_000)),
        (905, generate_text(905, 30)),
        (905, generate_text(905, 30)),
        (906, generate_text(906, 30)),
        (906, generate_text(907, 30)),
        (None, generate_text(908, 30)),
        (None, None),
        (-(2**62), "İstanbul ΣΊΣΥΦΟΣ 漢字 🙂 a\x00b c d"),
    ]

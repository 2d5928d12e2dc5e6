"""From raw documents to training tokens: filter, deduplicate, decontaminate, pseudonymize and encode.

Each stage consumes the full output of the previous stage. All but the last preserve the input
columns, including extra columns of any name. Texts are never truncated, and empty input produces
empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.decontamination import drop_contaminated
from wardline.llm.documents import unwrap_rows, wrap_rows
from wardline.llm.pii_surrogates import replace_personal_data
from wardline.llm.quality import drop_low_quality
from wardline.llm.queries import (
    fit_quality_on_train_split,
    surrogate_key,
    tokenize_and_verify,
)
from wardline.llm.simhash import drop_near_duplicates
from wardline.session import create_session
from wardline.sources.scratch import COMPRESSION, create_scratch_folder, scratch_scope
from wardline.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Each row is scored on its text alone, with null treated as empty. Rows scoring exactly at the
    threshold are kept. If there are no labels, all rows are kept.
    """
    return drop_low_quality(docs, fit_quality_on_train_split(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash group.

    Null IDs sort last, and ties are broken by a hash of the text. Duplicate rows are kept only once.
    Null and blank texts form a single group.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Each row is checked on its own text, regardless of ID. Rows with null or empty text are kept.
    If the benchmark contains no words, all rows are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` for modified texts.

    All rows are kept, including duplicates and rows with null IDs. Null and empty texts are unchanged.
    """
    updated_columns = {
        name: F.col(name)
        for name in map(str.lower, docs.columns)
        if name in ("text", "n_chars")
    }
    pseudonymized_df = replace_personal_data(
        wrap_rows(docs, *updated_columns.values()), surrogate_key(spark)
    )
    if "n_chars" in updated_columns:
        text_length = F.length("text").cast(docs.select("n_chars").schema[0].dataType)
        updated_columns["n_chars"] = F.when(
            F.size("replacements") > 0, text_length
        ).otherwise(F.col("n_chars"))
    return unwrap_rows(pseudonymized_df, docs, **updated_columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts, then decode the token IDs to compute a round-trip verification digest.

    Returns one row per input row, even for null or duplicate document IDs. Null or empty text has no tokens.
    """
    return tokenize_and_verify(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_surrogates", pseudonymize),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Each result is written as Parquet to the shared scratch folder and read back for the next
    stage. A stage's own scratch tables are removed as soon as its result is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{scratch_dir}/{name}", compression=COMPRESSION)
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline on a folder of tables and write each remaining document's tokens to a new folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder that holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output")
    args = parser.parse_args()
    run(create_session(), args.data_dir).write.parquet(
        args.output, compression=COMPRESSION
    )


if __name__ == "__main__":
    main()

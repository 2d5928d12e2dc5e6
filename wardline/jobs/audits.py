"""Data quality audits that return counts and log warnings or quarantine invalid records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.fixed_width import NOTICE_LINES, with_dataset
from wardline.operators.harmonize import stack_by_name, tag_source, union_all
from wardline.operators.lookups import join_lookup
from wardline.operators.national_files import reconcile_widths, warn_of_width_mismatch
from wardline.operators.quality import linkage_counts, with_linkage_class
from wardline.sources.datasets import write_dataset
from wardline.sources.scratch import materialize
from wardline.sources.sizes import collect_metadata


def audit_linkage(
    dfs_by_source: Mapping[str, DataFrame], rejects_dir: str
) -> DataFrame:
    """Count timeline linkage failures by dataset and cause, and write the rejected records with their ``reason``."""
    classified_dfs = [
        with_linkage_class(tag_source(df, source))
        for source, df in dfs_by_source.items()
    ]
    write_dataset(
        stack_by_name([df.filter("reason <> 'usable'") for df in classified_dfs]),
        rejects_dir,
    )
    return union_all([linkage_counts(df) for df in classified_dfs])


def audit_csv_widths(file_lines: DataFrame, column_names: DataFrame) -> DataFrame:
    """Compare each national file's column count with its spec and log a warning for each mismatch."""
    widths = materialize(reconcile_widths(file_lines, column_names))
    for row in collect_metadata(widths.filter("mismatch")):
        warn_of_width_mismatch(row.file_name, row.csv_width, row.spec_width)
    return widths


def audit_raw_lines(
    file_lines: DataFrame, layouts: DataFrame, rejects_dir: str
) -> DataFrame:
    """Count each state file's blank, short, long and duplicate lines, and write them with their ``reason``.

    A line may have two reasons. Duplicates are detected by grouping on SHA-256 digests instead of the full text.
    """
    hashed_lines = file_lines.withColumn(
        "digest",
        F.expr(
            f"IF(line_no > {NOTICE_LINES} AND trim(line_text) <> '', unhex(sha2(line_text, 256)), NULL)"
        ),
    )
    digest_counts = hashed_lines.groupBy("file_name", "digest").agg(
        F.count("digest").alias("n"), F.min("line_no").alias("first_line")
    )
    # Aggregate all non-duplicate lines into a single row per file.
    line_counts = materialize(
        digest_counts.groupBy(
            "file_name", F.expr("IF(n > 1, digest, NULL) AS digest")
        ).agg(F.sum("n").alias("n"), F.min("first_line").alias("first_line"))
    )
    duplicates_df = line_counts.filter("digest IS NOT NULL").drop("n")
    record_lengths = layouts.groupBy("dataset").agg(
        F.max("end_col").alias("record_length")
    )
    record_counts = line_counts.groupBy("file_name").agg(F.sum("n").alias("n_records"))
    file_stats = materialize(
        with_dataset(record_counts)
        .join(record_lengths, "dataset", "left")
        .drop("dataset")
    )

    reasons_sql = """array(
        CASE WHEN digest IS NULL THEN 'blank'
             WHEN length(line_text) < record_length THEN 'short'
             WHEN length(line_text) > record_length THEN 'long' END,
        IF(line_no > first_line, 'repeated', NULL))"""
    joined_df = join_lookup(
        hashed_lines.filter(F.col("line_no") > NOTICE_LINES),
        duplicates_df,
        ["file_name", "digest"],
        ["line_no"],
    )
    invalid_df = (
        join_lookup(joined_df, file_stats, ["file_name"], ["line_no"], "inner")
        .selectExpr(
            "file_name", "line_no", f"explode({reasons_sql}) AS reason", "line_text"
        )
        .filter("reason IS NOT NULL")
    )
    rejects_df = write_dataset(invalid_df, rejects_dir)
    reject_counts = (
        rejects_df.groupBy("file_name")
        .pivot("reason", ["blank", "short", "long", "repeated"])
        .count()
    )
    return file_stats.join(reject_counts, "file_name", "left").selectExpr(
        "file_name",
        "record_length",
        "coalesce(blank, 0) AS blank_lines",
        "n_records",
        "IF(record_length IS NULL, NULL, coalesce(short, 0)) AS short_records",
        "IF(record_length IS NULL, NULL, coalesce(long, 0)) AS long_records",
        "coalesce(repeated, 0) AS repeated_records",
    )

"""Readers for raw layout specs and data files.

A data file is either a single splittable text file or a folder of part files ordered by name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.sources.filesystem import list_folder
from wardline.sources.tables import LINE_SCHEMA

# The low 33 bits of monotonically_increasing_id hold the row index within a partition.
ROW_INDEX_MASK = (1 << 33) - 1


def read_spec_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read spec files as ``file_name, line_no, line_text``. Each has one line per variable and is read whole."""
    if not paths:
        return spark.createDataFrame([], LINE_SCHEMA)
    lines = spark.read.text(list(paths), wholetext=True).select(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.posexplode(F.split("value", r"\r\n|\r|\n")).alias("index", "line_text"),
    )
    return lines.select(
        "file_name", (F.col("index") + 1).cast("bigint").alias("line_no"), "line_text"
    )


def list_file_parts(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of a data file's non-empty part files, sorted by name."""
    return [entry.path for entry in list_folder(spark, path) if entry.size]


def read_data_lines(spark: SparkSession, path: str, skip: int = 0) -> DataFrame:
    """Read a data file's lines as ``line_text``, skipping the first ``skip`` lines.

    Leading part files with fewer lines than remain to be skipped are omitted. The remaining lines
    to skip are at the start of the next file's split at offset 0, which comes first in its partition.
    They can therefore be filtered during the scan, without a shuffle or global row numbering.
    """
    first_part, *remaining_parts = list_file_parts(spark, path) or [path]
    while (
        skip
        and remaining_parts
        and (line_count := len(spark.read.text(first_part).head(skip))) < skip
    ):
        skip, (first_part, *remaining_parts) = skip - line_count, remaining_parts
    row_in_partition = F.monotonically_increasing_id().bitwiseAND(ROW_INDEX_MASK)
    is_skipped = (row_in_partition < skip) & (F.col("_metadata.file_block_start") == 0)
    lines = spark.read.text(first_part).filter(~is_skipped).select("value")
    if remaining_parts:
        lines = lines.union(spark.read.text(remaining_parts))
    return lines.toDF("line_text")


def read_first_record(spark: SparkSession, path: str) -> str | None:
    """Return the first non-blank line of a data file, or None if there is none."""
    for part in list_file_parts(spark, path):
        line = spark.read.text(part).filter("trim(value) <> ''").first()
        if line:
            return line.value
    return None

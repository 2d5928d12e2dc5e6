"""Read headerless CSV source files and export results as CSV for downstream tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardline.functions.csv_fields import field_values, split_raw_fields
from wardline.functions.missing import MISSING_VALUES
from wardline.functions.names import quoted
from wardline.sources.filesystem import check_replaceable

EXPORT_OPTIONS = {
    "header": True,
    "nullValue": "NA",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_headerless_csv(
    spark: SparkSession,
    path: str,
    column_names: Sequence[str],
    missing_values: Sequence[str] = MISSING_VALUES,
) -> DataFrame:
    """Read a headerless CSV into the named columns as trimmed strings, converting missing values to null.

    Short records are padded with nulls, and extra trailing fields are dropped. Spark's built-in CSV
    reader is not used because it parses the opening quote of a truncated line as a value.
    """
    fields_df = (
        spark.read.text(path)
        .filter("trim(value) <> ''")
        .select(split_raw_fields("value").alias("fields"))
    )
    values_df = fields_df.select(field_values("fields", missing_values).alias("texts"))
    return values_df.selectExpr(
        *[
            f"get(texts, {index}) AS {quoted(name)}"
            for index, name in enumerate(column_names)
        ]
    )


def export_csv(rows: DataFrame, path: str) -> None:
    """Write a CSV with a header and NA for null, overwriting any previous export. Whitespace is not trimmed."""
    check_replaceable(rows.sparkSession, path)
    rows.write.mode("overwrite").options(**EXPORT_OPTIONS).csv(path)


def read_export(
    spark: SparkSession, paths: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read CSV exports. All values round-trip except the literal string NA, which is read as null."""
    return (
        spark.read.schema(schema).options(**EXPORT_OPTIONS, multiLine=True).csv(paths)
    )

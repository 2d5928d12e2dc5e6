"""Parse fixed-width state files into typed columns using a layout catalog."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from wardline.functions.missing import (
    MISSING_VALUES,
    is_missing_sql,
    missing_to_null_sql,
)
from wardline.functions.names import quoted, strip_suffix
from wardline.sources.sizes import broadcast_if_small

DATA_SUFFIX = ".asc"
# Number of notice lines at the start of every data file.
NOTICE_LINES = 2

# A leading zero indicates a code, and more than 18 digits could overflow a bigint.
PLAIN_NUMBER = r"\A-?+(?:0|[1-9]\d{0,17}+)(?:\.\d++)?+\z"

RANGES_TYPE = "ARRAY<STRUCT<start_col: INT, end_col: INT>>"
# Character indexing scans from the start of the line; ASCII lines can be indexed directly by byte offset.
_RANGE = "variable.start_col, variable.end_col - variable.start_col + 1"
BYTE_SUBSTRING_SQL = f"trim(string(substring(binary(line_text), {_RANGE})))"
CHAR_SUBSTRING_SQL = f"trim(substring(line_text, {_RANGE}))"


def with_dataset(file_lines: DataFrame) -> DataFrame:
    """Add a ``dataset`` column derived from the file name."""
    return file_lines.withColumn("dataset", strip_suffix("file_name", DATA_SUFFIX))


def record_lines(file_lines: DataFrame, notice_lines: int = NOTICE_LINES) -> DataFrame:
    """Drop notice and blank lines, and add the ``dataset`` column."""
    return with_dataset(
        file_lines.filter(f"line_no > {notice_lines} AND trim(line_text) <> ''")
    )


def _with_encoding(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "is_ascii", F.expr("length(line_text) <=> octet_length(line_text)")
    )


def join_layout(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join records to their dataset's layout rows for parsing.

    ``is_ascii`` is part of the join key so that it is evaluated once per line, not once per joined row.
    """
    layouts_by_encoding = layouts.withColumn(
        "is_ascii", F.expr("explode(array(true, false))")
    )
    return _with_encoding(records).join(
        broadcast_if_small(layouts_by_encoding), ["dataset", "is_ascii"]
    )


def layout_arrays(layouts: DataFrame) -> DataFrame:
    """Collect each dataset's variables into a ``layout`` array sorted by position."""
    variable = F.struct("position", "column_name", "start_col", "end_col")
    return layouts.groupBy("dataset").agg(
        F.sort_array(F.collect_list(variable)).alias("layout")
    )


def extract_layout_fields(missing_values: Sequence[str] = MISSING_VALUES) -> Column:
    """Extract the ``layout`` variables from ``line_text`` as a string array, with missing values as null."""
    raw_values_sql = f"IF(is_ascii, transform(layout, variable -> {BYTE_SUBSTRING_SQL}), transform(layout, variable -> {CHAR_SUBSTRING_SQL}))"
    return F.expr(
        f"transform({raw_values_sql}, text -> {missing_to_null_sql('text', missing_values)})"
    )


def parse_records(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Replace ``line_text`` with a ``field_values`` array, dropping records that have no layout."""
    joined = join_layout(records, layout_arrays(layouts))
    return joined.withColumn("field_values", extract_layout_fields()).drop(
        "line_text", "is_ascii", "layout"
    )


def _explode_raw_values(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return one row per record and variable. The result feeds aggregations and is never materialized."""
    variables = layouts.selectExpr(
        "dataset", "position", "(start_col, end_col) AS variable"
    )
    raw_value_sql = f"IF(is_ascii, {BYTE_SUBSTRING_SQL}, {CHAR_SUBSTRING_SQL}) AS text"
    return join_layout(records, variables).selectExpr(
        "dataset", "position", raw_value_sql
    )


def infer_column_types(
    records: DataFrame,
    layouts: DataFrame,
    missing_values: Sequence[str] = MISSING_VALUES,
) -> DataFrame:
    """Return the layout rows of non-empty datasets, each with a ``data_type`` that fits all of its values."""
    value_kind = (
        F.when(F.expr(is_missing_sql("text", missing_values)), None)
        .when(~F.col("text").rlike(PLAIN_NUMBER), "other")
        .when(F.col("text").contains("."), "decimal")
        .otherwise("whole")
    )
    counts = (
        _explode_raw_values(records, layouts)
        .withColumn("kind", value_kind)
        .groupBy("dataset", "position")
        .agg(
            F.count("kind").alias("n_values"),
            F.expr("count_if(kind = 'whole') AS n_whole"),
            F.expr("count_if(kind = 'decimal') AS n_decimal"),
        )
    )
    data_type_sql = """CASE WHEN n_values = 0 OR n_whole + n_decimal < n_values THEN 'string'
                        WHEN n_decimal > 0 THEN 'double' ELSE 'bigint' END"""
    return counts.join(layouts, ["dataset", "position"]).withColumn(
        "data_type", F.expr(data_type_sql)
    )


def count_missing_codes(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the count and share of records per variable and missing-value code, including "blank"."""
    code_sql = f"CASE WHEN text = '' THEN 'blank' WHEN {is_missing_sql('text')} THEN text END AS code"
    counts = (
        _explode_raw_values(records, layouts)
        .groupBy("dataset", "position", F.expr(code_sql))
        .agg(F.count("*").alias("n"))
    )
    # Window partitions are small: one row per code, plus one for all non-missing values.
    share = F.col("n") / F.sum("n").over(Window.partitionBy("dataset", "position"))
    missing_counts = counts.withColumn("share", share).filter("code IS NOT NULL")
    return missing_counts.join(layouts, ["dataset", "position"]).select(
        "dataset", "column_name", "code", "n", "share"
    )


def typed_records(
    records: DataFrame,
    layout: Sequence[Row],
    data_types: Mapping[str, str],
    missing_values: Sequence[str] = MISSING_VALUES,
) -> DataFrame:
    """Parse one dataset's records into typed columns; columns not in ``data_types`` default to string."""
    ranges_json = json.dumps(
        [{"start_col": row.start_col, "end_col": row.end_col} for row in layout]
    )
    parsed = (
        _with_encoding(records)
        .withColumn("layout", F.from_json(F.lit(ranges_json), RANGES_TYPE))
        .select(extract_layout_fields(missing_values).alias("texts"))
    )
    return parsed.selectExpr(
        *[
            f"try_cast(texts[{index}] AS {data_types.get(row.column_name, 'string')}) AS {quoted(row.column_name)}"
            for index, row in enumerate(layout)
        ]
    )


def schema_drift(typed_layouts: DataFrame) -> DataFrame:
    """Summarize schema drift per source and variable: datasets that lack it, spellings, types and widths."""
    columns = typed_layouts.selectExpr(
        "*",
        "split_part(dataset, '_', 2) AS source",
        "upper(column_name) AS variable",
        "end_col - start_col + 1 AS width",
    ).withColumn(
        "all_datasets", F.collect_set("dataset").over(Window.partitionBy("source"))
    )
    return columns.groupBy("source", "variable").agg(
        F.size(F.collect_set("dataset")).alias("n_datasets"),
        F.sort_array(
            F.array_except(F.first("all_datasets"), F.collect_set("dataset"))
        ).alias("missing_from"),
        F.sort_array(F.collect_set("column_name")).alias("spellings"),
        F.sort_array(F.collect_set("data_type")).alias("data_types"),
        F.min("width").alias("min_width"),
        F.max("width").alias("max_width"),
    )

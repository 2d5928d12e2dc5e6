"""Align and union DataFrames whose schemas drift across years and care settings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from wardline.functions.names import file_year, quoted
from wardline.functions.numbers import as_number, as_text_sql


def stringify(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast the given columns (all by default) to strings in a format independent of their original type."""
    target_columns = set(df.columns if columns is None else columns)
    return df.selectExpr(
        *[
            (
                f"{as_text_sql(field)} AS {quoted(field.name)}"
                if field.name in target_columns
                else quoted(field.name)
            )
            for field in df.schema
        ]
    )


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given columns to double; unparseable values become null."""
    return df.withColumns({name: as_number(df, name) for name in columns})


def tag_source(records: DataFrame, source: str) -> DataFrame:
    """Add a ``source`` column identifying the care setting."""
    return records.withColumn("source", F.lit(source))


def with_file_year(records: DataFrame) -> DataFrame:
    """Add ``file_year``, the year of the dataset that a record was filed in."""
    return records.withColumn("file_year", file_year())


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns. A balanced tree keeps planning fast for hundreds of inputs."""
    if not dfs:
        raise ValueError("There is no table to stack.")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def stack_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Name matching is case-insensitive. Columns with conflicting types are cast to string.
    """
    return _align_and_union(dfs, _fields_by_name(dfs))


def union_common_columns(dfs: Sequence[DataFrame]) -> DataFrame:
    """Like :func:`stack_by_name`, but keep only columns common to all inputs, in the first input's order."""
    common_fields = {
        name: fields
        for name, fields in _fields_by_name(dfs).items()
        if len(fields) == len(dfs)
    }
    return _align_and_union(dfs, common_fields)


def _fields_by_name(dfs: Sequence[DataFrame]) -> dict[str, dict[int, StructField]]:
    """Map each lowercase column name to its schema fields, keyed by DataFrame index."""
    column_fields = {}
    for index, df in enumerate(dfs):
        for field in df.schema:
            column_fields.setdefault(field.name.lower(), {})[index] = field
    return column_fields


def _align_and_union(
    dfs: Sequence[DataFrame], column_fields: dict[str, dict[int, StructField]]
) -> DataFrame:
    def build_select_expr(fields: dict[int, StructField], index: int) -> str:
        first_field = next(iter(fields.values()))
        has_type_conflict = any(
            field.dataType != first_field.dataType for field in fields.values()
        )
        if index not in fields:
            return f"NULL AS {quoted(first_field.name)}"
        return f"{as_text_sql(fields[index]) if has_type_conflict else quoted(fields[index].name)} AS {quoted(first_field.name)}"

    projections = [
        [build_select_expr(fields, index) for fields in column_fields.values()]
        for index in range(len(dfs))
    ]
    return union_all(
        [df.selectExpr(*projection) for df, projection in zip(dfs, projections)]
    )

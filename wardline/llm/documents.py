"""Helpers for corpus DataFrames, which have an integer ``doc_id`` column and a ``text`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.names import quoted


def utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def document_key() -> Column:
    """Build a non-null key from ``doc_id`` and a hash of ``text``.

    The key distinguishes documents with null or duplicate ids. Exact duplicates share a key.
    """
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.hex(F.xxhash64(utf8_bytes()))
    ).alias("doc_key")


def wrap_rows(documents: DataFrame, *temp_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with ``temp_columns``."""
    fields = [
        F.col(quoted(name)).alias(f"c{i}") for i, name in enumerate(documents.columns)
    ]
    return documents.select(F.struct(*fields).alias("row"), *temp_columns)


def unwrap_rows(
    wrapped_df: DataFrame, original_df: DataFrame, **result_columns: Column
) -> DataFrame:
    """Undo ``wrap_rows``. Each result column replaces the column of the same name, or is appended."""
    columns = [
        result_columns.pop(name.lower(), F.col(f"row.c{i}")).alias(name)
        for i, name in enumerate(original_df.columns)
    ]
    return wrapped_df.select(
        *columns, *(column.alias(name) for name, column in result_columns.items())
    )

"""Helpers for separating the latest year's records, for model testing and incremental loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.names import file_year


def latest_file_year(records: DataFrame) -> int | None:
    """Return the latest year found in the records' file names."""
    return records.select("file_name").distinct().agg(F.max(file_year())).first()[0]


def is_file_year(year: int | None) -> Column:
    """Return a predicate for ``file_year == year`` that is false if either side is null."""
    return F.coalesce(F.col("file_year") == F.lit(year), F.lit(False))

"""Quote column names and parse metadata from file and dataset names."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

YEAR_PATTERN = "[0-9]{4}"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Names may contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def file_year(file_name_col: str = "file_name") -> Column:
    """Extract the year (first four consecutive digits) from a file name column, or null if absent."""
    return F.regexp_extract(file_name_col, f"({YEAR_PATTERN})", 1).try_cast("int")


def parse_year(name: str) -> int | None:
    """Parse the first four consecutive digits as a year, e.g. 2015 for ``XA_SID_2015q4_CORE``."""
    match = re.search(YEAR_PATTERN, name)
    return int(match.group()) if match else None


def parse_state_and_source(dataset: str) -> tuple[str, str]:
    """Parse the state and source from the first two underscore-delimited tokens of a state dataset name."""
    state, source, *_ = [*dataset.split("_"), ""]
    return state or "UNKNOWN", source or "UNKNOWN"


def strip_suffix(column: str, suffix: str) -> Column:
    """Remove the suffix, if present, from a file name column."""
    return F.regexp_replace(column, re.escape(suffix) + r"\z", "")

"""Parse CSV lines with an unknown number of fields, which ``from_csv`` does not support."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.missing import MISSING_VALUES, missing_to_null_sql

# Quantifiers are possessive so that long fields need no backtracking stack.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD_AFTER_COMMA = rf',((?:"{QUOTED_TEXT}"?+)?+[^,]*+)'
QUOTED_FIELD = rf'\A"({QUOTED_TEXT})"?+'


def split_raw_fields(line_col: str) -> Column:
    """Split a CSV line into raw fields, preserving quotes and spaces."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line_col), F.lit(FIELD_AFTER_COMMA), 1
    )
    return F.when(F.col(line_col).contains('"'), quote_aware_fields).otherwise(
        F.split(line_col, ",")
    )


def _unquote_sql(field: str) -> str:
    """Build a SQL expression that unquotes and trims a raw field."""
    unquoted_sql = (
        f"""replace(regexp_replace({field}, r'{QUOTED_FIELD}', '$1'), '""', '"')"""
    )
    return f"""trim(IF(startswith({field}, '"'), {unquoted_sql}, {field}))"""


def field_values(fields: str, missing_values: Sequence[str] = MISSING_VALUES) -> Column:
    """Unquote and trim an array of raw fields, replacing missing values with null."""
    unquoted_sql = f"transform({fields}, field -> {_unquote_sql('field')})"
    return F.expr(
        f"transform({unquoted_sql}, content -> {missing_to_null_sql('content', missing_values)})"
    )

"""Missing values in raw discharge files."""

from collections.abc import Sequence

# Sentinel codes for missing, invalid, unavailable or inconsistent values.
MISSING_VALUE_CODES = """
    -5 -6 -8 -9 -66 -88 -99 -666 -888 -999 -6666 -8888 -9999
    -99999999 -666666666 -888888888 -999999999
    -66.6666666 -88.8888888 -99.9999999
""".split()
MISSING_VALUES = ("", *MISSING_VALUE_CODES)


def is_missing_sql(value: str, missing_values: Sequence[str] = MISSING_VALUES) -> str:
    """Build a SQL predicate that checks whether a trimmed string is a missing-value sentinel.

    Codes are compared as strings, so similar values such as "-7" and "-9.0" are not treated as missing.
    """
    literals = ", ".join(
        "'" + sentinel.replace("\\", "\\\\").replace("'", "\\'") + "'"
        for sentinel in missing_values
    )
    return f"{value} IN ({literals})" if literals else "false"


def missing_to_null_sql(
    value: str, missing_values: Sequence[str] = MISSING_VALUES
) -> str:
    """Build a SQL expression that replaces missing-value sentinels with null. Expects a trimmed string."""
    return f"IF({is_missing_sql(value, missing_values)}, NULL, {value})"

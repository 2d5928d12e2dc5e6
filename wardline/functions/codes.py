"""Clinical codes and default analysis thresholds."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.numbers import as_text

# Care settings of the state datasets.
INPATIENT = "SID"
EMERGENCY = "SEDD"
SURGERY = "SASD"

# Maximum days since the previous visit for a visit to count as a revisit.
REVISIT_DAYS = 30
# Minimum days without a visit to qualify as a clean (washout) period.
CLEAN_DAYS = 180
# Disposition and admission source code for an inter-hospital transfer.
TRANSFER_CODE = 2
# Disposition code for a patient who died.
DIED_CODE = 20
# Primary diagnosis of diabetes.
DIABETES_PATTERN = "^250"
# Primary procedure of a bypass graft. The dot matches any character.
BYPASS_PATTERN = "^36.1"
# Primary code columns, before and after the 2015 transition to ICD-10.
DIAGNOSIS_COLUMNS = ("dx1", "i10_dx1")
PROCEDURE_COLUMNS = ("pr1", "i10_pr1")


def matches_code(code: Column | str, pattern: str) -> Column:
    """Return whether a code matches a regex in DOTALL mode. Null codes evaluate to false."""
    return F.coalesce(F.rlike(code, F.lit(f"(?s){pattern}")), F.lit(False))


def present_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the requested columns that exist in the DataFrame, ignoring case."""
    existing_columns = {name.lower() for name in df.columns}
    return [name for name in columns if name.lower() in existing_columns]


def matches_any_code(df: DataFrame, columns: Sequence[str], pattern: str) -> Column:
    """Return whether any of the columns matches the pattern as a string. At least one column must exist."""
    requested_columns = {name.lower() for name in columns}
    codes = [
        as_text(df, name) for name in df.columns if name.lower() in requested_columns
    ]
    if not codes:
        raise ValueError(
            f"The records have none of the code columns {', '.join(columns)}."
        )
    return reduce(or_, [matches_code(code, pattern) for code in codes])


def within_days(gap: Column, max_days: float = REVISIT_DAYS) -> Column:
    """Return 1 if the gap is non-null and at most ``max_days``, otherwise 0."""
    return F.when(gap <= max_days, 1).otherwise(0)

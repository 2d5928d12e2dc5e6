"""Conversions between numbers and strings that preserve codes and identifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
)

from wardline.functions.names import quoted

# Spark's built-in cast is too lenient for coded data: it parses "1203F" and "12D" as numbers.
NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"

# Enough optional decimal places to format the smallest double.
PLAIN_DECIMAL_FORMAT = "concat('0.', repeat('#', 340))"


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, allowing surrounding spaces. Invalid input becomes null."""
    return F.when(text.rlike(NUMBER_PATTERN), text.cast("double"))


def is_number(df: DataFrame, column_name: str) -> Column:
    """Return whether a value is non-null and, for string columns, parses as a number."""
    column = F.col(quoted(column_name))
    if isinstance(df.schema[column_name].dataType, StringType):
        return column.isNotNull() & column.rlike(NUMBER_PATTERN)
    return column.isNotNull()


def as_number(df: DataFrame, column_name: str) -> Column:
    """Cast a column of any type to double. Unparseable strings become null."""
    column = F.col(quoted(column_name))
    if isinstance(df.schema[column_name].dataType, StringType):
        return parse_number(column)
    return column.cast("double")


def as_text_sql(field: StructField, struct: str | None = None) -> str:
    """Build SQL that formats a column or ``struct`` field without scientific notation or trailing decimal zeros.

    This keeps patient IDs and codes consistent across years, whether stored as integers or
    doubles: 2.0 becomes "2" and 1.25E7 becomes "12500000".
    """
    name = f"{struct}.{quoted(field.name)}" if struct else quoted(field.name)
    match field.dataType:
        case StringType():
            return name
        case BooleanType():
            return f"upper(string({name}))"
        case DecimalType():
            return f"format_number({name}, {PLAIN_DECIMAL_FORMAT})"
        case FloatType():
            return f"format_number(double(string({name})), {PLAIN_DECIMAL_FORMAT})"
        case DoubleType():
            is_safe_integer = f"{name} = rint({name}) AND abs({name}) < 9E15"
            return f"IF({is_safe_integer}, string(bigint({name})), format_number({name}, {PLAIN_DECIMAL_FORMAT}))"
    return f"string({name})"


def as_text(df: DataFrame, column_name: str) -> Column:
    """Format a column as a string; see :func:`as_text_sql`."""
    return F.expr(as_text_sql(df.schema[column_name]))

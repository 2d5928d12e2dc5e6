"""Argument validation, result types and output profiling shared by state and national ingestion."""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardline.operators.profiles import count_values, profile_columns
from wardline.session import WIDE_RECORD_SETTINGS, run_concurrently, session_settings
from wardline.sources.datasets import CASE_SENSITIVE
from wardline.sources.scratch import materialize
from wardline.sources.sizes import create_metadata_df

log = logging.getLogger(__name__)

DONE = "done"
FAILED = "failed"
WRITING = "writing"
NO_FILE = "no data file"
NO_SPEC = "no usable spec"

# Column names may differ only by case.
CONVERSION_SETTINGS = WIDE_RECORD_SETTINGS | CASE_SENSITIVE


@dataclass(frozen=True)
class Conversion:
    """The result of converting one dataset."""

    dataset: str
    status: str
    path: str | None = None
    error: str | None = None


def failed(dataset: str, error: str) -> Conversion:
    """Log the error and return a failed conversion result."""
    log.error("Cannot convert %s: %s.", dataset, error)
    return Conversion(dataset, FAILED, error=error)


def parse_periods(periods: str | Sequence[str | int]) -> list[str]:
    """Parse and deduplicate periods from a list or a string such as "2015q1q3, 2015q4 2016"."""
    text = periods if isinstance(periods, str) else " ".join(map(str, periods or []))
    tokens = list(dict.fromkeys(text.replace(",", " ").split()))
    if not tokens or not all(
        re.fullmatch(r"\d{4}[A-Za-z0-9]*", token) for token in tokens
    ):
        raise ValueError(
            f"Give one or more periods such as 2016 or 2015q4, not {periods!r}."
        )
    return tokens


def parse_source(source: str, allowed: Sequence[str]) -> str:
    """Normalize a source name to uppercase and validate it against ``allowed``."""
    name = (source or "").strip().upper()
    if name not in allowed:
        raise ValueError(
            f"The source must be one of {', '.join(allowed)}, not {source!r}."
        )
    return name


def require_arguments(**arguments: str | None) -> None:
    """Raise ``ValueError`` if any argument is missing or blank."""
    missing = [
        name for name, value in arguments.items() if not str(value or "").strip()
    ]
    if missing:
        raise ValueError(f"Missing: {', '.join(missing)}.")


def profile_conversions(
    spark: SparkSession, conversions: Sequence[Conversion]
) -> DataFrame:
    """Profile each written dataset, one row per column; see :func:`~wardline.operators.profiles.profile_columns`."""
    return _describe_written(spark, conversions, profile_columns)


def count_conversions(
    spark: SparkSession, conversions: Sequence[Conversion]
) -> DataFrame:
    """Return each dataset's status and, if it was written, its column, row and non-null value counts."""
    status_rows = [(result.dataset, result.status) for result in conversions]
    status_df = create_metadata_df(spark, status_rows, "dataset STRING, status STRING")
    return status_df.join(
        _describe_written(spark, conversions, count_values), "dataset", "left"
    )


def _describe_written(
    spark: SparkSession,
    conversions: Sequence[Conversion],
    describe: Callable[[SparkSession, Mapping[str, DataFrame]], DataFrame],
) -> DataFrame:
    """Evaluate ``describe`` eagerly, since some datasets are only readable under the conversion settings."""
    paths = {
        result.dataset: result.path for result in conversions if result.status == DONE
    }
    with session_settings(spark, CONVERSION_SETTINGS):
        written_dfs = run_concurrently(
            spark, lambda path: spark.read.parquet(path), paths.values()
        )
        return materialize(describe(spark, dict(zip(paths, written_dfs))))

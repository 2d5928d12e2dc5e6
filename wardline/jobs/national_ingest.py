"""Convert headerless national sample CSV files to Parquet datasets with all columns as strings."""

import logging
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Row, SparkSession

from wardline.functions.csv_fields import FIELD_AFTER_COMMA
from wardline.functions.missing import MISSING_VALUES
from wardline.jobs.conversions import (
    CONVERSION_SETTINGS,
    DONE,
    NO_FILE,
    NO_SPEC,
    Conversion,
    failed,
    parse_periods,
    parse_source,
    require_arguments,
)
from wardline.operators.layouts import (
    ORDERINGS,
    national_column_names,
    national_elements,
)
from wardline.operators.national_files import warn_of_width_mismatch
from wardline.session import run_concurrently, session_settings
from wardline.sources.csv_files import read_headerless_csv
from wardline.sources.datasets import DATASET_SUFFIX, publish_dataset
from wardline.sources.filesystem import base_name, find_by_suffix
from wardline.sources.sizes import collect_metadata
from wardline.sources.text_files import read_first_record, read_spec_lines

log = logging.getLogger(__name__)

NATIONAL_SOURCES = ("NEDS", "NASS", "NIS")
# Field n of a record maps to element n of its spec.
DEFAULT_ORDERING = "number"
# File names end in Core.csv through 2009 and in CORE.csv afterwards.
DATA_FILE_PATTERN = re.compile(r"([^_]+_[^_]+)_(?:CORE|Core)\.csv")


def ingest_national(
    spark: SparkSession,
    periods: str | Sequence[str],
    source: str,
    raw_dir: str,
    spec_dir: str,
    output_dir: str,
    ordering: str = DEFAULT_ORDERING,
    missing_values: Sequence[str] = MISSING_VALUES,
) -> list[Conversion]:
    """Convert the given periods of one national sample; see :func:`convert_national_files`."""
    require_arguments(raw_dir=raw_dir, spec_dir=spec_dir, output_dir=output_dir)
    source = parse_source(source, NATIONAL_SOURCES)
    datasets = [f"{source}_{period}_CORE" for period in parse_periods(periods)]
    return convert_national_files(
        spark, raw_dir, spec_dir, output_dir, datasets, ordering, missing_values
    )


def convert_national_files(
    spark: SparkSession,
    raw_dir: str,
    spec_dir: str,
    output_dir: str,
    datasets: Sequence[str] | None = None,
    ordering: str = DEFAULT_ORDERING,
    missing_values: Sequence[str] = MISSING_VALUES,
) -> list[Conversion]:
    """Convert each national file under ``raw_dir``, or only the named datasets.

    Column names come from the spec's labels, sorted by element number or, with ``ordering="name"``,
    by element name. A warning is logged if the two orderings differ. Files with no usable spec or
    no records are reported as failed without stopping the other conversions.
    """
    if ordering not in ORDERINGS:
        raise ValueError(f"The ordering must be one of {ORDERINGS}, not {ordering!r}.")
    matches = (
        (DATA_FILE_PATTERN.fullmatch(entry.name), entry.path)
        for entry in find_by_suffix(spark, raw_dir, ".csv")
    )
    raw_files = {f"{match[1]}_CORE": path for match, path in matches if match}
    columns = _read_columns(spark, spec_dir)

    def convert(dataset: str) -> Conversion:
        if dataset not in raw_files:
            return failed(dataset, NO_FILE)
        if (dataset, ordering) not in columns:
            return failed(dataset, NO_SPEC)
        if (
            len(
                {
                    tuple(row.element_no for row in columns[dataset, order])
                    for order in ORDERINGS
                }
            )
            > 1
        ):
            log.warning(
                "%s orders its elements differently by name and by number; using %s.",
                dataset,
                ordering,
            )
        column_names = _fit_to_width(
            spark,
            raw_files[dataset],
            [row.column_name for row in columns[dataset, ordering]],
        )
        if not column_names:
            return failed(dataset, "no records")
        path = f"{output_dir.rstrip('/')}/{dataset}{DATASET_SUFFIX}"
        publish_dataset(
            read_headerless_csv(
                spark, raw_files[dataset], column_names, missing_values
            ),
            path,
        )
        log.info("Published %s.", path)
        return Conversion(dataset, DONE, path)

    with session_settings(spark, CONVERSION_SETTINGS):
        return run_concurrently(
            spark, convert, sorted(raw_files) if datasets is None else datasets
        )


def _read_columns(
    spark: SparkSession, spec_dir: str
) -> dict[tuple[str, str], list[Row]]:
    spec_lines = read_spec_lines(
        spark, [entry.path for entry in find_by_suffix(spark, spec_dir, ".TXT")]
    )
    columns = defaultdict(list)
    for row in sorted(
        collect_metadata(national_column_names(national_elements(spec_lines)))
    ):
        columns[row.dataset, row.ordering].append(row)
    return dict(columns)


def _fit_to_width(
    spark: SparkSession, raw_path: str, column_names: list[str]
) -> list[str]:
    """Truncate ``column_names`` to the number of fields in the file's first record."""
    line = read_first_record(spark, raw_path)
    if line is None:
        return []
    field_count = len(re.findall(FIELD_AFTER_COMMA, "," + line))
    if field_count != len(column_names):
        warn_of_width_mismatch(base_name(raw_path), field_count, len(column_names))
    return column_names[:field_count]

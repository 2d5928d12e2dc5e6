"""Build variable catalogs from layout spec lines (``file_name, line_no, line_text``).

A spec is itself a fixed-width file. Its header contains a legend giving the character range of each
field in the body, and each body line describes one variable.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.names import strip_suffix
from wardline.sources.sizes import collect_metadata

log = logging.getLogger(__name__)

# State specs: header length, legend line pattern and required labels.
STATE_SPEC_SUFFIX = ".loc"
STATE_HEADING_LINES = 20
STATE_LEGEND_LINE = r"\A *(\d+)- *(\d+) +(.*)"
STATE_LABELS = {
    "column_name": "Variable name",
    "start_col": "Starting column of variable in ASCII file",
    "end_col": "Ending column of variable in ASCII file",
}

# National specs: as above, but a legend entry may give a single position instead of a range.
NATIONAL_SPEC_NAME = r"\AFileSpecifications_([^_]+_[^_]+)_Core\.TXT\z"
NATIONAL_HEADING_LINES = 18
NATIONAL_LEGEND_LINE = r"\A *(\d+)(?: *- *(\d+))? +(.*)"
NATIONAL_LABELS = {
    "element_no": "Data element number",
    "element_name": "Data element name",
    "element_label": "Data element label",
    "decimal_places": "Decimal places",
}
ORDERINGS = ("name", "number")


def _parse_legends(
    spec_lines: DataFrame,
    header_lines: int,
    legend_pattern: str,
    labels: Mapping[str, str],
) -> DataFrame:
    """Return one row per spec with each label's character range, or null if the legend lacks the label."""
    raw_start, raw_end, label = (
        F.regexp_extract("line_text", legend_pattern, group) for group in (1, 2, 3)
    )
    start = F.greatest(raw_start.try_cast("int"), F.lit(1))
    end = F.coalesce(raw_end.try_cast("int"), raw_start.try_cast("int"))
    entries = spec_lines.filter(F.col("line_no") <= header_lines).select(
        "file_name",
        "line_no",
        F.trim(label).alias("label"),
        F.struct(start.alias("start"), (end - start + 1).alias("width")).alias("span"),
    )
    return entries.groupBy("file_name").agg(
        *[
            F.expr(f"min_by(span, IF(label = '{text}', line_no, NULL)) AS {name}")
            for name, text in labels.items()
        ]
    )


def _parse_spec_fields(
    spec_lines: DataFrame,
    header_lines: int,
    legend_pattern: str,
    labels: Mapping[str, str],
) -> DataFrame:
    """Parse non-blank body lines into one trimmed string column per label; empty values become null."""
    body = spec_lines.filter(f"line_no > {header_lines} AND trim(line_text) <> ''")
    return body.join(
        _parse_legends(spec_lines, header_lines, legend_pattern, labels),
        "file_name",
        "left",
    ).selectExpr(
        "file_name",
        "line_no",
        *[
            f"nullif(trim(substring(line_text, {name}.start, {name}.width)), '') AS {name}"
            for name in labels
        ],
    )


def _parse_unsigned_int(name: str) -> Column:
    return F.when(F.col(name).rlike(r"\A\d+\z"), F.col(name).try_cast("int")).alias(
        name
    )


def with_unique_names(columns: DataFrame, layout_key: Sequence[str]) -> DataFrame:
    """Append the lowest unused suffix to each duplicate ``column_name``: a, a, a.1 become a, a.2, a.1.

    Names generated from different base names cannot collide, so only the original names need to be avoided.
    """
    name_window = Window.partitionBy(*layout_key, "column_name").orderBy("position")
    suffixed_name = F.when(F.col("column_name").rlike(r"\.\d+\z"), F.col("column_name"))
    numbered = columns.withColumn(
        "_taken", F.collect_set(suffixed_name).over(Window.partitionBy(*layout_key))
    ).withColumn("_repeat", F.row_number().over(name_window) - 1)
    candidates_sql = "transform(sequence(1, _repeat + size(_taken)), suffix -> concat(column_name, '.', suffix))"
    unique_name_sql = f"IF(_repeat = 0, column_name, element_at(array_except({candidates_sql}, _taken), _repeat))"
    return numbered.withColumn("column_name", F.expr(unique_name_sql)).drop(
        "_taken", "_repeat"
    )


def state_layouts(
    spec_lines: DataFrame, header_lines: int = STATE_HEADING_LINES
) -> DataFrame:
    """Return ``dataset, position, column_name, start_col, end_col`` for each variable in the state specs."""
    variables = (
        _parse_spec_fields(spec_lines, header_lines, STATE_LEGEND_LINE, STATE_LABELS)
        .select(
            strip_suffix("file_name", STATE_SPEC_SUFFIX).alias("dataset"),
            "line_no",
            "column_name",
            _parse_unsigned_int("start_col"),
            _parse_unsigned_int("end_col"),
        )
        .filter("column_name IS NOT NULL AND 1 <= start_col AND start_col <= end_col")
    )
    position = F.row_number().over(Window.partitionBy("dataset").orderBy("line_no"))
    numbered = variables.select(
        "dataset", position.alias("position"), "column_name", "start_col", "end_col"
    )
    return with_unique_names(numbered, ["dataset"])


def report_unusable_state_specs(spec_lines: DataFrame) -> dict[str, list[str]]:
    """Log an error for each state spec whose legend lacks required labels, and return those labels by file."""
    legends = _parse_legends(
        spec_lines, STATE_HEADING_LINES, STATE_LEGEND_LINE, STATE_LABELS
    )
    invalid_specs = collect_metadata(
        legends.filter(" OR ".join(f"{name} IS NULL" for name in STATE_LABELS))
    )
    missing_labels = {
        row.file_name: [
            text for name, text in STATE_LABELS.items() if row[name] is None
        ]
        for row in invalid_specs
    }
    for file_name, labels in sorted(missing_labels.items()):
        log.error("Spec %s is unusable: its legend lacks %s.", file_name, labels)
    return missing_labels


def national_elements(
    spec_lines: DataFrame, header_lines: int = NATIONAL_HEADING_LINES
) -> DataFrame:
    """Return the number, name, label and decimal places of each data element in the national specs."""
    specs = spec_lines.filter(F.col("file_name").rlike(NATIONAL_SPEC_NAME))
    return _parse_spec_fields(
        specs, header_lines, NATIONAL_LEGEND_LINE, NATIONAL_LABELS
    ).select(
        F.regexp_replace("file_name", NATIONAL_SPEC_NAME, "$1_CORE").alias("dataset"),
        "line_no",
        _parse_unsigned_int("element_no"),
        "element_name",
        "element_label",
        _parse_unsigned_int("decimal_places"),
    )


def _is_described() -> Column:
    return F.bool_or(
        F.expr(
            "element_no IS NOT NULL AND coalesce(element_name, element_label) IS NOT NULL"
        )
    )


def national_column_names(elements: DataFrame) -> DataFrame:
    """Return unique column names per dataset in two orderings: by element name and by element number.

    Each column is named after its element label, falling back to the element number.
    """
    valid_elements = (
        elements.filter("element_no IS NOT NULL")
        .withColumn("is_described", _is_described().over(Window.partitionBy("dataset")))
        .filter("is_described")
        .withColumn("ordering", F.explode(F.lit(list(ORDERINGS))))
    )
    position_window = Window.partitionBy("dataset", "ordering").orderBy(
        F.expr("IF(ordering = 'name', element_name, NULL)").asc_nulls_last(),
        F.expr("IF(ordering = 'number', element_no, NULL)"),
        "line_no",
    )
    column_names = valid_elements.select(
        "dataset",
        "ordering",
        F.row_number().over(position_window).alias("position"),
        "element_no",
        F.expr("coalesce(element_label, string(element_no)) AS column_name"),
    )
    return with_unique_names(column_names, ["dataset", "ordering"])


def report_unusable_national_specs(elements: DataFrame) -> list[str]:
    """Log an error for each national spec with neither names nor labels, and return their datasets."""
    specs = elements.groupBy("dataset").agg(_is_described().alias("is_described"))
    datasets = sorted(
        row.dataset for row in collect_metadata(specs.filter("NOT is_described"))
    )
    for dataset in datasets:
        log.error(
            "The spec of %s is unusable: it has neither element names nor labels.",
            dataset,
        )
    return datasets

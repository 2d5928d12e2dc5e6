"""Process headerless national sample CSV files, read as ``file_name, line_no, line_text`` rows."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.csv_fields import field_values, split_raw_fields
from wardline.operators.harmonize import coerce_numeric
from wardline.sources.sizes import broadcast_if_small

log = logging.getLogger(__name__)

DATA_FILE_NAME = r"\A([^_]+_[^_]+)_(?:CORE|Core)\.csv\z"

# Data elements for the sample design and the analysis variables.
DESIGN_ELEMENTS = {
    "weight": "DISCWT",
    "hospital": "HOSPID",
    "stratum": "STRATUM",
    "pay1": "PAY1",
    "age": "AGE",
}


def _split_records(file_lines: DataFrame) -> DataFrame:
    records = file_lines.filter("trim(line_text) <> ''")
    return records.select(
        "file_name", "line_no", split_raw_fields("line_text").alias("fields")
    )


def _with_dataset(df: DataFrame) -> DataFrame:
    dataset = F.when(
        F.col("file_name").rlike(DATA_FILE_NAME),
        F.regexp_replace("file_name", DATA_FILE_NAME, "$1_CORE"),
    )
    return df.withColumn("dataset", dataset)


def csv_records(file_lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into a variable-length ``field_values`` array."""
    return _split_records(file_lines).select(
        "file_name", "line_no", field_values("fields").alias("field_values")
    )


def warn_of_width_mismatch(file_name: str, csv_width: int, spec_width: int) -> None:
    """Log a warning that a file's column count does not match its spec."""
    retained_width = min(csv_width, spec_width)
    log.warning(
        "%s has %d columns but its spec has %d; keeping %d.",
        file_name,
        csv_width,
        spec_width,
        retained_width,
    )


def reconcile_widths(file_lines: DataFrame, column_names: DataFrame) -> DataFrame:
    """Compare the column count of each file's first record to its spec, and count records that differ from the first."""
    width_counts = (
        _split_records(file_lines)
        .groupBy("file_name", F.size("fields").alias("width"))
        .agg(F.count("*").alias("n"), F.min("line_no").alias("first_line"))
    )
    # Window partitions are small: each file has one row per distinct width.
    file_stats = (
        width_counts.withColumn(
            "csv_width",
            F.min_by("width", "first_line").over(Window.partitionBy("file_name")),
        )
        .groupBy("file_name", "csv_width")
        .agg(
            F.sum("n").alias("n_records"),
            F.expr("sum(IF(width < csv_width, n, 0)) AS short_records"),
            F.expr("sum(IF(width > csv_width, n, 0)) AS long_records"),
        )
    )
    spec_widths = column_names.groupBy("dataset").agg(
        F.max("position").alias("spec_width")
    )
    return (
        _with_dataset(file_stats)
        .join(spec_widths, "dataset", "left")
        .selectExpr(
            "file_name",
            "csv_width",
            "spec_width",
            "IF(spec_width > csv_width, csv_width, spec_width) AS kept_columns",
            "csv_width <> spec_width AS mismatch",
            "n_records",
            "short_records",
            "long_records",
        )
    )


def sampled_records(file_lines: DataFrame, elements: DataFrame) -> DataFrame:
    """Extract ``dataset`` and the design elements per record; elements missing from the spec or record are null."""
    positions = elements.groupBy("dataset").agg(
        *[
            F.expr(f"min(IF(element_name = '{element}', element_no, NULL)) AS {name}")
            for name, element in DESIGN_ELEMENTS.items()
        ]
    )
    records = _with_dataset(_split_records(file_lines)).join(
        broadcast_if_small(positions), "dataset"
    )
    fields_sql = ", ".join(f"get(fields, {name} - 1)" for name in DESIGN_ELEMENTS)
    design_values = records.select(
        "dataset", field_values(f"array({fields_sql})").alias("texts")
    ).selectExpr(
        "dataset",
        *[f"texts[{index}] AS {name}" for index, name in enumerate(DESIGN_ELEMENTS)],
    )
    return coerce_numeric(design_values, ["weight", "age"])


def weighted_estimates(records: DataFrame, group_col: str = "pay1") -> DataFrame:
    """Estimate national visit totals and mean age per dataset and group from weighted sample records.

    Only records with a positive weight, a hospital and a stratum are included. The standard error assumes
    a stratified sample of hospitals, where a hospital with no records in a group contributes a total of 0.
    """
    # Filter after aggregating so that Spark does not re-split each line for every predicate.
    hospital_totals = (
        records.withColumn("weight", F.expr("IF(weight > 0, weight, NULL)"))
        .groupBy("dataset", "stratum", "hospital", group_col)
        .agg(
            F.expr("count(weight, hospital, stratum) AS records"),
            F.sum("weight").alias("weighted_visits"),
            F.expr("sum(weight * age) AS weighted_age"),
            F.expr("sum(IF(age IS NULL, NULL, weight)) AS weight_with_age"),
        )
        .filter("records > 0")
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("records", "weighted_visits", "weighted_age", "weight_with_age")
    ]
    # Window partitions are small: each stratum has one row per hospital and group.
    stratum_window = Window.partitionBy("dataset", "stratum")
    stratum_totals = (
        hospital_totals.withColumn(
            "hospital_no", F.dense_rank().over(stratum_window.orderBy("hospital"))
        )
        .withColumn("hospitals", F.max("hospital_no").over(stratum_window))
        .groupBy("dataset", "stratum", "hospitals", group_col)
        .agg(
            *sum_exprs,
            F.count("*").alias("present"),
            F.var_pop("weighted_visits").alias("spread"),
        )
    )
    sum_squares_sql = (
        "present * spread + pow(weighted_visits, 2) * (1 / present - 1 / hospitals)"
    )
    group_totals = stratum_totals.groupBy("dataset", group_col).agg(
        *sum_exprs,
        F.expr(
            f"sqrt(sum(IF(hospitals > 1, hospitals / (hospitals - 1) * ({sum_squares_sql}), 0))) AS std_err"
        ),
    )
    return group_totals.selectExpr(
        "dataset",
        group_col,
        "records",
        "weighted_visits",
        "weighted_age / weight_with_age AS mean_age",
        "std_err",
    )

"""Build a table of flagged visits from converted datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wardline.jobs.dataset_scans import DatasetsBySource, read_visits
from wardline.operators.cohorts import (
    BYPASS,
    Procedure,
    flagged_prior_events,
    filter_to_procedure_cohort,
)
from wardline.operators.harmonize import stringify
from wardline.operators.revisits import (
    DEFAULT_RULES,
    STABLE_ATTRIBUTES,
    RevisitRules,
    flag_visits,
)
from wardline.operators.timeline import Timeline
from wardline.operators.visits import build_visit_timeline
from wardline.session import WIDE_RECORD_SETTINGS, session_settings
from wardline.sources.datasets import YearRange, write_dataset

SORT_HELPER_COLUMNS = ("source_rank", "record_no", "row_no")


def build_dataset_timeline(visits: DataFrame) -> Timeline:
    """Order visits by day and care setting, breaking ties by numeric record key or, if absent, by file order."""
    if "record_key" not in visits.columns:
        return build_visit_timeline(
            visits, order=("day", "source_rank", "file_name", "row_no")
        )
    if isinstance(visits.schema["record_key"].dataType, StringType):
        with_numeric_key = visits.withColumn(
            "record_no", F.col("record_key").try_cast("decimal(38, 0)")
        )
        return build_visit_timeline(
            with_numeric_key,
            order=("day", "source_rank", "record_no", "record_key", "row_no"),
        )
    return build_visit_timeline(
        visits, order=("day", "source_rank", "record_key", "row_no")
    )


def flag_datasets(
    spark: SparkSession,
    datasets: DatasetsBySource,
    years: YearRange | None = None,
    rules: RevisitRules = DEFAULT_RULES,
) -> DataFrame:
    """Return a lazy DataFrame of visits with every flag whose input columns are available."""
    return flag_visits(
        build_dataset_timeline(read_visits(spark, datasets, years)), rules
    ).drop(*SORT_HELPER_COLUMNS)


def build_revisit_table(
    spark: SparkSession,
    datasets: DatasetsBySource,
    output_dir: str,
    years: YearRange | None = None,
    rules: RevisitRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the flagged visits, overwriting any existing output, and return the written table.

    Input columns are stored as strings, so the table's schema does not depend on the selected years.
    The cast is deferred until after the shuffle to keep the shuffled data compact.
    """
    visits = read_visits(spark, datasets, years)
    flagged = flag_visits(build_dataset_timeline(visits), rules).drop(
        *SORT_HELPER_COLUMNS
    )
    return _write_as_text(
        flagged, [*visits.drop("day").columns, *STABLE_ATTRIBUTES], output_dir
    )


def write_prior_events(
    spark: SparkSession,
    datasets: DatasetsBySource,
    output_dir: str,
    years: YearRange | None = None,
    procedure: Procedure = BYPASS,
    rules: RevisitRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the flagged visits that precede each patient's first target procedure."""
    visits = filter_to_procedure_cohort(read_visits(spark, datasets, years), procedure)
    prior_events = flagged_prior_events(
        build_dataset_timeline(visits), procedure, rules
    ).drop(*SORT_HELPER_COLUMNS)
    return _write_as_text(
        prior_events, [*visits.drop("day").columns, *STABLE_ATTRIBUTES], output_dir
    )


def _write_as_text(
    visits: DataFrame, columns: Sequence[str], output_dir: str
) -> DataFrame:
    with session_settings(visits.sparkSession, WIDE_RECORD_SETTINGS):
        return write_dataset(stringify(visits, columns), output_dir)

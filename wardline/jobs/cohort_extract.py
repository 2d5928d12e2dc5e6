"""Extract a cohort's visits and patients from raw state files or converted datasets."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.codes import present_columns
from wardline.jobs.conversions import DONE, require_arguments
from wardline.jobs.dataset_scans import read_linkable_datasets, union_linkable_datasets
from wardline.jobs.state_ingest import StateArchive, convert_state_files
from wardline.operators.code_cohorts import (
    CohortDefinition,
    cohort_patients,
    cohort_visits,
    flag_codes,
)
from wardline.operators.visits import to_dated_visits
from wardline.sources.datasets import write_dataset, write_datasets
from wardline.sources.sizes import create_metadata_df

log = logging.getLogger(__name__)


def extract_raw_cohort(
    spark: SparkSession,
    raw_dir: str,
    spec_dir: str,
    archive_dir: str,
    output_dir: str,
    definition: CohortDefinition,
) -> dict[str, DataFrame]:
    """Convert new or changed raw state files into ``archive_dir``, then run :func:`extract_cohort`."""
    require_arguments(
        raw_dir=raw_dir,
        spec_dir=spec_dir,
        archive_dir=archive_dir,
        output_dir=output_dir,
    )
    conversions = convert_state_files(
        raw_dir, spec_dir, StateArchive(spark, archive_dir), resume=True
    )
    return extract_cohort(
        spark,
        [result.path for result in conversions if result.status == DONE],
        output_dir,
        definition,
    )


def extract_cohort(
    spark: SparkSession,
    paths: Sequence[str],
    output_dir: str,
    definition: CohortDefinition,
) -> dict[str, DataFrame]:
    """Extract a cohort from dated inpatient and emergency visits, linking patients within each state.

    Overwrites three tables, each in a directory of the same name, and returns the written tables:
    ``visits`` (all cohort visits with their codes and flags), ``patients``, and ``blind_spots``
    (datasets missing all diagnosis columns or all procedure columns).
    """
    datasets = read_linkable_datasets(spark, paths)
    missing_columns_report = _report_missing_columns(spark, datasets, definition)
    dated_visits = to_dated_visits(
        union_linkable_datasets(spark, datasets, ["record_key", *definition.columns])
    )
    selected_visits = cohort_visits(flag_codes(dated_visits, definition)).drop(
        "source_rank", "row_no"
    )
    visits = write_dataset(selected_visits, f"{output_dir}/visits")
    reports = {
        "patients": cohort_patients(visits, definition),
        "blind_spots": missing_columns_report,
    }
    return {"visits": visits, **write_datasets(spark, reports, output_dir)}


def _report_missing_columns(
    spark: SparkSession, datasets: Mapping[str, DataFrame], definition: CohortDefinition
) -> DataFrame:
    missing = []
    for dataset, records in datasets.items():
        for code_type, patterns in (
            ("diagnosis", definition.diagnoses),
            ("procedure", definition.procedures),
        ):
            if patterns and not present_columns(records, list(patterns)):
                log.warning(
                    "%s has none of the %s columns %s.",
                    dataset,
                    code_type,
                    ", ".join(patterns),
                )
                missing.append((dataset, code_type))
    return create_metadata_df(spark, missing, "dataset STRING, lacks STRING")

"""Generate reports from a table of flagged visits."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.names import file_year
from wardline.jobs.conversions import DONE
from wardline.jobs.dataset_scans import (
    DatasetsBySource,
    read_linkable_datasets,
    union_linkable_datasets,
)
from wardline.jobs.flag_upkeep import open_flag_table
from wardline.jobs.revisit_table import flag_datasets
from wardline.jobs.state_ingest import StateArchive, convert_state_files
from wardline.operators import cohorts, flows, reports
from wardline.operators.harmonize import with_file_year
from wardline.operators.revisits import (
    DEFAULT_RULES,
    RevisitRules,
    flag_revisits,
    revisits_only,
)
from wardline.operators.survival import kaplan_meier
from wardline.operators.visits import to_visits, add_lag_columns, build_visit_timeline
from wardline.sources.datasets import YearRange, write_datasets
from wardline.sources.filesystem import qualify_path
from wardline.sources.scratch import materialize

log = logging.getLogger(__name__)

CHART_INPUT_COLUMNS = (
    "source",
    "prev_source",
    "days_between",
    "revisit_30day",
    "hosp_nis",
    "dx1",
    "file_name",
)


def run_revisit_analysis(
    spark: SparkSession,
    datasets: DatasetsBySource,
    output_dir: str,
    years: YearRange | None = None,
    rules: RevisitRules = DEFAULT_RULES,
    seed: int = cohorts.SAMPLE_SEED,
) -> dict[str, DataFrame]:
    """Flag the datasets' visits and pass them to :func:`write_revisit_reports`."""
    return write_revisit_reports(
        flag_datasets(spark, datasets, years, rules), output_dir, seed
    )


def write_revisit_reports(
    flagged: DataFrame,
    output_dir: str,
    seed: int = cohorts.SAMPLE_SEED,
    patient: str | None = None,
) -> dict[str, DataFrame]:
    """Write the summary, patient history, utilization and cross-year flow reports for a revisit table.

    The history covers ``patient`` if given, otherwise one patient sampled with ``seed``. Each report is
    written to a directory of the same name, and the written reports are returned. If there is no
    ``data_year`` column, the year is parsed from the file name.
    """
    flagged = materialize(_with_data_year(flagged).select(*reports.HISTORY_COLUMNS))
    if patient is None:
        history = cohorts.sample_records_by_patient(flagged, seed=seed)
    else:
        history = cohorts.filter_by_patient(flagged, patient)
    tables = {
        **_build_summaries(flagged),
        "sample_patient_history": reports.patient_history(history),
    }
    return write_datasets(flagged.sparkSession, tables, output_dir)


def read_revisit_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read flagged visits from either an incrementally updated keyed table or a plain Parquet dataset."""
    keyed_table = open_flag_table(spark, table_dir)
    return keyed_table.read() if keyed_table.exists() else spark.read.parquet(table_dir)


def write_stored_table_reports(
    spark: SparkSession,
    table_dir: str,
    output_dir: str,
    procedure: cohorts.Procedure = cohorts.BYPASS,
    seed: int = cohorts.SAMPLE_SEED,
    patient: str | int | None = None,
) -> dict[str, DataFrame]:
    """Write and return six reports using only a stored revisit table, each in a directory of the same name.

    Besides the summary, utilization and cross-year flows, three reports contain full table rows:
    ``prior_events`` (visits before a patient's first ``procedure``), ``drawn_patient`` (the history of a
    patient sampled with ``seed``) and ``named_patient`` (the history of ``patient``, empty if omitted).
    Flags are not recomputed, so they reflect full patient histories and the rules used to build the table.
    """
    stored = read_revisit_table(spark, table_dir)
    flagged = _with_data_year(stored)
    tables = {
        **_build_summaries(flagged),
        "prior_events": cohorts.visits_before_procedure(stored, procedure),
        "drawn_patient": cohorts.sample_records_by_patient(flagged, seed=seed).orderBy(
            "visit_no"
        ),
        "named_patient": cohorts.filter_by_patient(flagged, patient).orderBy(
            "visit_no"
        ),
    }
    for name in tables:
        if f"{qualify_path(spark, output_dir)}/{name}/".startswith(
            f"{qualify_path(spark, table_dir)}/"
        ):
            raise ValueError(
                f"Will not write {name} into the table {table_dir} that it is made from."
            )
    return write_datasets(spark, tables, output_dir)


def _with_data_year(flagged: DataFrame) -> DataFrame:
    return (
        flagged
        if "data_year" in flagged.columns
        else flagged.withColumn("data_year", file_year())
    )


def _build_summaries(flagged: DataFrame) -> dict[str, DataFrame]:
    revisits = with_file_year(revisits_only(flagged)).select(
        "visitlink", "visit_no", "file_year", "revisit_30day"
    )
    return {
        "revisit_summary": reports.revisit_summary(flagged),
        "patient_utilization": reports.patient_utilization(flagged),
        "cross_year_flows": flows.cross_year_flows(
            build_visit_timeline(revisits, order=["visit_no"])
        ),
    }


def write_chart_tables(flagged: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write each revisit chart's data to a directory named after the chart, and return the written tables.

    The hospital, diagnosis and year tables are skipped if their required column is missing.
    """
    flagged = materialize(
        flagged.select(
            [name for name in CHART_INPUT_COLUMNS if name in flagged.columns]
        )
    )
    charts = {
        "kaplan_meier": ("days_between", kaplan_meier),
        "gap_histogram": ("days_between", reports.gap_histogram),
        "source_transitions": ("prev_source", flows.source_transitions),
        "hospital_revisit_rate": (
            "hosp_nis",
            lambda df: reports.revisit_rates(df, "hosp_nis"),
        ),
        "diagnosis_revisit_ranking": (
            "dx1",
            lambda df: reports.rank_diagnoses(reports.diagnosis_rates(df)),
        ),
        "yearly_revisits": ("file_name", reports.yearly_revisits),
    }
    tables = {}
    for name, (required_column, build_report) in charts.items():
        if required_column in flagged.columns:
            tables[name] = build_report(flagged)
        else:
            log.warning(
                "Skipping %s: the visits have no column %s.", name, required_column
            )
    return write_datasets(flagged.sparkSession, tables, output_dir)


def report_raw_revisits(
    spark: SparkSession, raw_dir: str, spec_dir: str, output_dir: str
) -> DataFrame:
    """Convert all raw state files into ``output_dir``, then count revisits in the converted datasets."""
    conversions = convert_state_files(
        raw_dir, spec_dir, StateArchive(spark, output_dir)
    )
    return count_revisits_per_dataset(
        spark,
        [conversion.path for conversion in conversions if conversion.status == DONE],
    )


def count_revisits_per_dataset(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Count visits, patients and revisits per inpatient or emergency dataset, linking patients within each state."""
    records = union_linkable_datasets(spark, read_linkable_datasets(spark, paths))
    timeline = build_visit_timeline(
        to_visits(records), ("visitlink", "state"), ("day", "source_rank", "dataset")
    )
    return (
        flag_revisits(add_lag_columns(timeline, ["dataset"]).rows)
        .groupBy("dataset")
        .agg(
            F.count("*").alias("total_visits"),
            F.count_distinct("visitlink").alias("patients"),
            F.expr("count_if(revisit_30day = 1) AS total_revisits_30d"),
            F.expr(
                "count_if(revisit_30day = 1 AND prev_dataset <> dataset) AS cross_dataset_revisits"
            ),
        )
    )

"""Convert hospital encounter files and analyse revisits."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wardline.functions.codes import EMERGENCY, INPATIENT, SURGERY
from wardline.jobs.age_export import export_mean_ages, register_tables
from wardline.jobs.cohort_extract import extract_raw_cohort
from wardline.jobs.conversions import FAILED, Conversion
from wardline.jobs.dataset_scans import read_datasets, read_visits
from wardline.jobs.flag_upkeep import add_datasets, open_flag_table
from wardline.jobs.national_ingest import (
    DEFAULT_ORDERING,
    NATIONAL_SOURCES,
    ingest_national,
)
from wardline.jobs.revisit_reports import (
    read_revisit_table,
    write_stored_table_reports,
    write_chart_tables,
    write_revisit_reports,
)
from wardline.jobs.revisit_table import (
    build_revisit_table,
    flag_datasets,
    write_prior_events,
)
from wardline.jobs.state_ingest import STATE_SOURCES, ingest_state
from wardline.operators.code_cohorts import CohortDefinition
from wardline.operators.cohorts import BYPASS, SAMPLE_SEED, Procedure
from wardline.operators.drift import EXCLUDED_COLUMNS, value_drift
from wardline.operators.layouts import ORDERINGS
from wardline.operators.revisits import DEFAULT_RULES, RevisitRules
from wardline.plans.catalog import discover_queries
from wardline.session import create_session
from wardline.sources.csv_files import export_csv
from wardline.sources.datasets import list_datasets, write_dataset


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit status 1 if any dataset conversion failed."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wardline").setLevel(logging.INFO)
    try:
        conversions = options.run(create_session(options.master), options) or []
    except ValueError as error:
        parser.error(str(error))
    return int(any(conversion.status == FAILED for conversion in conversions))


def _ingest_state(spark: SparkSession, options: argparse.Namespace) -> list[Conversion]:
    """Convert fixed-width state files into Parquet datasets and SQL tables."""
    directories = options.raw, options.specs, options.output
    return ingest_state(
        spark,
        options.state,
        options.periods,
        options.source,
        *directories,
        resume=options.resume
    )


def _ingest_national(
    spark: SparkSession, options: argparse.Namespace
) -> list[Conversion]:
    """Convert headerless national CSV files into Parquet datasets."""
    directories = options.raw, options.specs, options.output
    return ingest_national(
        spark, options.periods, options.source, *directories, ordering=options.ordering
    )


def _export_mean_ages(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export mean age by race and sex for each dataset of a folder."""
    if options.publish:
        register_tables(spark, options.folder)
    export_mean_ages(spark, options.folder, options.output)


def _build_revisit_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the table of flagged visits."""
    build_revisit_table(
        spark,
        _list_datasets_by_source(spark, options),
        options.output,
        options.years,
        _build_revisit_rules(options),
    )


def _add_datasets(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add datasets to an updatable table of flagged visits, or start it with them."""
    visits = read_visits(spark, _list_datasets_by_source(spark, options), options.years)
    add_datasets(
        open_flag_table(spark, options.output), visits, _build_revisit_rules(options)
    )


def _run_revisit_analysis(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the revisit summary, a patient's history, utilization and cross-year flows."""
    if not options.table:
        flagged_df = flag_datasets(
            spark,
            _list_datasets_by_source(spark, options),
            options.years,
            _build_revisit_rules(options),
        )
    elif (
        options.inpatient
        or options.emergency
        or options.years
        or _build_revisit_rules(options) != DEFAULT_RULES
    ):
        raise ValueError(
            "A stored table is already flagged: give --table without datasets, years or rules."
        )
    else:
        flagged_df = read_revisit_table(spark, options.table)
    write_revisit_reports(flagged_df, options.output, options.seed, options.patient)[
        "revisit_summary"
    ].show()


def _write_prior_events(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the flagged visits that precede a patient's first target procedure."""
    procedure = Procedure(options.procedure_pattern, options.procedure_columns)
    write_prior_events(
        spark,
        _list_datasets_by_source(spark, options),
        options.output,
        options.years,
        procedure,
        _build_revisit_rules(options),
    )


def _write_table_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the summaries, prior events and patient histories of a stored table of flagged visits."""
    procedure = Procedure(options.procedure_pattern, options.procedure_columns)
    write_stored_table_reports(
        spark, options.table, options.output, procedure, options.seed, options.patient
    )


def _extract_cohort(spark: SparkSession, options: argparse.Namespace) -> None:
    """Convert raw state files, and write the visits and patients of a cohort with a pattern per code column."""
    patterns = _parse_code_patterns(options.diagnosis), _parse_code_patterns(
        options.procedure
    )
    definition = CohortDefinition(*patterns, options.clean_days)
    extract_raw_cohort(
        spark, options.raw, options.specs, options.converted, options.output, definition
    )


def _write_value_drift(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write how each variable's values changed from one dataset to the next."""
    dfs_by_source = {
        source: read_datasets(spark, paths)
        for source, paths in _list_datasets_by_source(spark, options).items()
    }
    write_dataset(
        value_drift(dfs_by_source, [*EXCLUDED_COLUMNS, *options.ignore]), options.output
    )


def _write_chart_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the tables behind the revisit charts, from a table of flagged visits."""
    write_chart_tables(read_revisit_table(spark, options.table), options.output)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    result = discover_queries()[options.name](spark, options.data_dir)
    if not options.output:
        result.show(truncate=False)
    elif options.csv:
        export_csv(result, options.output)
    else:
        write_dataset(result, options.output)


def _list_datasets_by_source(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, list[str]]:
    source_dirs = {
        INPATIENT: options.inpatient,
        EMERGENCY: options.emergency,
        SURGERY: getattr(options, "surgery", None),
    }
    if not any(source_dirs.values()):
        raise ValueError("Give --inpatient, --emergency or both.")
    return {
        source: list_datasets(spark, path, options.years)
        for source, path in source_dirs.items()
        if path
    }


def _parse_code_patterns(pairs: Sequence[Sequence[str]]) -> dict[str, str]:
    patterns = dict(pairs)
    if len(patterns) < len(pairs):
        raise ValueError("Give each code column once; join several patterns with |.")
    return patterns


def _build_revisit_rules(options: argparse.Namespace) -> RevisitRules:
    return RevisitRules(
        options.revisit_days,
        options.clean_days,
        options.diagnosis_pattern,
        options.diagnosis_columns,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardline", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    output_args, ingest_args, dataset_args, rule_args, procedure_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    output_args.add_argument("--output", required=True, help="folder to write to")
    ingest_args.add_argument(
        "--raw", required=True, help="folder that holds the data files"
    )
    ingest_args.add_argument(
        "--specs", required=True, help="folder that holds their layout specs"
    )
    dataset_args.add_argument("--inpatient", help="folder of inpatient datasets")
    dataset_args.add_argument("--emergency", help="folder of emergency datasets")
    dataset_args.add_argument(
        "--years", nargs=2, type=int, metavar=("FIRST", "LAST"), help="default: all"
    )
    rule_args.add_argument(
        "--revisit-days", type=float, default=DEFAULT_RULES.revisit_days
    )
    rule_args.add_argument("--clean-days", type=float, default=DEFAULT_RULES.clean_days)
    rule_args.add_argument(
        "--diagnosis-pattern", default=DEFAULT_RULES.diagnosis_pattern
    )
    rule_args.add_argument(
        "--diagnosis-columns", nargs="+", default=DEFAULT_RULES.diagnosis_columns
    )
    procedure_args.add_argument("--procedure-pattern", default=BYPASS.pattern)
    procedure_args.add_argument(
        "--procedure-columns", nargs="+", default=BYPASS.columns
    )

    state_parser = add_command("ingest-state", _ingest_state, ingest_args, output_args)
    state_parser.add_argument("state")
    state_parser.add_argument("periods", help='such as "2015q1q3,2015q4,2016"')
    state_parser.add_argument("source", type=str.upper, choices=STATE_SOURCES)
    state_parser.add_argument(
        "--resume", action="store_true", help="leave finished datasets untouched"
    )

    national_parser = add_command(
        "ingest-national", _ingest_national, ingest_args, output_args
    )
    national_parser.add_argument("periods", help='such as "2015q1q3,2015q4,2016"')
    national_parser.add_argument("source", type=str.upper, choices=NATIONAL_SOURCES)
    national_parser.add_argument(
        "--ordering",
        choices=ORDERINGS,
        default=DEFAULT_ORDERING,
        help="order of the labels",
    )

    mean_age_parser = add_command("mean-age", _export_mean_ages, output_args)
    mean_age_parser.add_argument("folder")
    mean_age_parser.add_argument(
        "--publish",
        action="store_true",
        help="first publish a SQL table for each dataset",
    )

    add_command(
        "revisit-table", _build_revisit_table, dataset_args, rule_args, output_args
    )
    add_command("add-datasets", _add_datasets, dataset_args, rule_args, output_args)
    add_command("chart-tables", _write_chart_tables, output_args).add_argument("table")

    analysis_parser = add_command(
        "revisit-analysis", _run_revisit_analysis, dataset_args, rule_args, output_args
    )
    analysis_parser.add_argument(
        "--table", help="stored table of flagged visits, in place of datasets"
    )
    analysis_parser.add_argument(
        "--patient",
        help="number of the patient whose history is written; default: drawn by lot",
    )
    analysis_parser.add_argument(
        "--seed", type=int, default=SAMPLE_SEED, help="seed of that draw"
    )

    add_command(
        "prior-events",
        _write_prior_events,
        dataset_args,
        rule_args,
        procedure_args,
        output_args,
    )

    reports_parser = add_command(
        "table-reports", _write_table_reports, procedure_args, output_args
    )
    reports_parser.add_argument("table")
    reports_parser.add_argument(
        "--seed",
        type=int,
        default=SAMPLE_SEED,
        help="seed by which one patient's history is drawn",
    )
    reports_parser.add_argument(
        "--patient", help="number of a further patient whose history is written"
    )

    cohort_parser = add_command("cohort", _extract_cohort, ingest_args, output_args)
    cohort_parser.add_argument(
        "--converted",
        required=True,
        help="folder for the converted datasets; finished ones are kept",
    )
    cohort_parser.add_argument(
        "--clean-days", type=float, default=DEFAULT_RULES.clean_days
    )
    for flag in ("--diagnosis", "--procedure"):
        cohort_parser.add_argument(
            flag, nargs=2, action="append", default=[], metavar=("COLUMN", "PATTERN")
        )

    drift_parser = add_command(
        "value-drift", _write_value_drift, dataset_args, output_args
    )
    drift_parser.add_argument("--surgery", help="folder of day-surgery datasets")
    drift_parser.add_argument(
        "--ignore",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="further columns to leave out",
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="folder to write to; default: show the first rows"
    )
    query_parser.add_argument(
        "--csv", action="store_true", help="write CSV instead of Parquet"
    )
    return parser

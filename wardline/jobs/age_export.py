"""Export mean age by race and sex for each registered dataset, from both its SQL table and Parquet files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.names import quoted
from wardline.operators.reports import mean_age
from wardline.session import run_concurrently
from wardline.sources.csv_files import export_csv
from wardline.sources.datasets import (
    dataset_name,
    list_datasets,
    publish_table,
    table_name,
)

log = logging.getLogger(__name__)


def register_tables(spark: SparkSession, input_dir: str) -> None:
    """Register a SQL table for each dataset in a directory."""
    paths = list_datasets(spark, input_dir)
    run_concurrently(
        spark,
        lambda path: publish_table(spark, table_name(dataset_name(path)), path),
        paths,
    )


def query_mean_age(spark: SparkSession, table: str) -> DataFrame:
    """Query a registered SQL table for mean age by race and sex."""
    statement = (
        "SELECT race, female, avg(age) AS avg_age FROM IDENTIFIER(:table) GROUP BY ALL"
    )
    return spark.sql(statement, {"table": quoted(table)})


def export_mean_ages(
    spark: SparkSession, input_dir: str, output_dir: str
) -> dict[str, dict[str, str]]:
    """Export mean ages from each dataset's SQL table and Parquet files, skipping datasets without a table.

    Returns the "table" and "files" export paths for each dataset. Compare the two exports to check that
    a table still matches its files.
    """
    paths = {}
    for path in list_datasets(spark, input_dir):
        if spark.catalog.tableExists(quoted(table_name(dataset_name(path)))):
            paths[dataset_name(path)] = path
        else:
            log.warning("Skipping %s: it has no SQL table.", path)
    export_paths = {
        name: {
            source: f"{output_dir}/{name}_{source}.csv" for source in ("table", "files")
        }
        for name in paths
    }

    def export(task: tuple[str, str]) -> None:
        name, source = task
        if source == "table":
            mean_age_df = query_mean_age(spark, table_name(name))
        else:
            mean_age_df = mean_age(spark.read.parquet(paths[name]))
        export_csv(mean_age_df, export_paths[name][source])

    run_concurrently(
        spark,
        export,
        [
            (name, source)
            for name, sources in export_paths.items()
            for source in sources
        ],
    )
    return export_paths

"""Read multiple converted datasets as one DataFrame, handling schema drift."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.codes import EMERGENCY, INPATIENT
from wardline.functions.names import (
    file_year,
    quoted,
    parse_state_and_source,
    parse_year,
)
from wardline.operators.harmonize import stack_by_name, union_common_columns, stringify
from wardline.operators.visits import to_visits, rank_sources
from wardline.session import run_concurrently
from wardline.sources.datasets import (
    YearRange,
    dataset_file_name,
    dataset_name,
    list_datasets,
    read_dataset,
)
from wardline.sources.sizes import create_metadata_df

# Dataset paths keyed by care setting. Key order breaks ties between same-day visits.
type DatasetsBySource = Mapping[str, Sequence[str]]

LINKED_SOURCES = (INPATIENT, EMERGENCY)
PROVENANCE_SCHEMA = (
    "dataset STRING, state STRING, source STRING, source_rank INT, row_no BIGINT"
)


def read_datasets(
    spark: SparkSession, paths: Sequence[str], years: YearRange | None = None
) -> DataFrame:
    """Union datasets by column name, keeping all columns. Datasets outside ``years`` are pruned before reading."""

    def may_match_years(path: str) -> bool:
        year = parse_year(dataset_file_name(path))
        return years is None or year is None or years[0] <= year <= years[1]

    selected_paths = [path for path in paths if may_match_years(path)]
    if not selected_paths:
        raise ValueError(f"None of the {len(paths)} datasets is of the years {years}.")
    records = stack_by_name(
        run_concurrently(spark, lambda path: read_dataset(spark, path), selected_paths)
    )
    return records.filter(file_year().between(*years)) if years else records


def count_datasets(spark: SparkSession, input_dir: str, years: YearRange) -> DataFrame:
    """Return the row count, patient count and load order of each dataset in ``input_dir`` within ``years``."""
    paths = list_datasets(spark, input_dir, years)
    file_names = [dataset_file_name(path) for path in paths]
    metadata = [
        (name, parse_year(name), order)
        for order, name in enumerate(file_names, start=1)
    ]
    records = (
        read_datasets(spark, paths)
        if paths
        else create_metadata_df(spark, [], "file_name STRING, visitlink BIGINT")
    )
    counts = records.groupBy("file_name").agg(
        F.count("*").alias("n_rows"), F.count_distinct("visitlink").alias("patients")
    )
    return create_metadata_df(
        spark, metadata, "file_name STRING, file_year INT, load_order INT"
    ).join(counts, "file_name")


def read_harmonized(
    spark: SparkSession, datasets: DatasetsBySource, years: YearRange | None = None
) -> DataFrame:
    """Union all datasets with every column cast to string, including ``source`` and ``file_name``."""
    dfs_by_source = {
        source: read_datasets(spark, paths, years) for source, paths in datasets.items()
    }
    return stringify(
        stack_by_name(rank_sources(dfs_by_source)).drop("source_rank", "row_no")
    )


def read_visits(
    spark: SparkSession, datasets: DatasetsBySource, years: YearRange | None = None
) -> DataFrame:
    """Read linkable visits from one or more care settings, keeping only the columns common to all settings."""
    dfs_by_source = {
        source: read_datasets(spark, paths, years) for source, paths in datasets.items()
    }
    return union_common_columns(
        [to_visits(records) for records in rank_sources(dfs_by_source)]
    )


def read_linkable_datasets(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, DataFrame]:
    """Read the inpatient and emergency state datasets in ``paths``, keyed by dataset name."""
    paths_by_name = {
        dataset_name(path): path
        for path in paths
        if parse_state_and_source(dataset_name(path))[1] in LINKED_SOURCES
    }
    return dict(
        zip(
            paths_by_name,
            run_concurrently(
                spark, lambda path: read_dataset(spark, path), paths_by_name.values()
            ),
        )
    )


def union_linkable_datasets(
    spark: SparkSession, datasets: Mapping[str, DataFrame], columns: Sequence[str] = ()
) -> DataFrame:
    """Union datasets with provenance columns, plus patient, day and ``columns`` as strings (null if missing)."""
    string_columns = list(dict.fromkeys(["visitlink", "daystoevent", *columns]))

    def select_with_provenance(dataset: str, records: DataFrame) -> DataFrame:
        state, source = parse_state_and_source(dataset)
        provenance = {
            "dataset": dataset,
            "state": state,
            "source": source,
            "source_rank": LINKED_SOURCES.index(source),
        }
        available_columns = [
            quoted(name) for name in string_columns if name in records.columns
        ]
        return records.select(
            *[F.lit(value).alias(name) for name, value in provenance.items()],
            "row_no",
            *available_columns,
        )

    empty_df = create_metadata_df(
        spark,
        [],
        ", ".join(
            [PROVENANCE_SCHEMA, *[f"{quoted(name)} STRING" for name in string_columns]]
        ),
    )
    return stack_by_name(
        [
            empty_df,
            *[
                select_with_provenance(dataset, records)
                for dataset, records in datasets.items()
            ],
        ]
    )

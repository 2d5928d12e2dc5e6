"""Read and write Parquet datasets, one per source and period, and register them as external tables."""

import re
import uuid
from collections.abc import Callable, Mapping
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardline.functions.names import quoted, parse_year
from wardline.session import UNSORTED_WRITE_SETTINGS, run_concurrently, session_settings
from wardline.sources.filesystem import (
    base_name,
    check_replaceable,
    exists,
    qualify_path,
    list_folder,
    get_fs_and_path,
    move,
    write_text_file,
)
from wardline.sources.scratch import materialize

DATASET_SUFFIX = ".parquet"
PARTITION_PREFIX = "file_name="
CASE_SENSITIVE = {"spark.sql.caseSensitive": "true"}

# Maps raw column names to the names used in the analyses.
ANALYSIS_NAMES = {"key": "record_key", "year": "data_year"}

type YearRange = tuple[int, int]


def write_dataset(rows: DataFrame, path: str) -> DataFrame:
    """Write a dataset, overwriting any previous version, and return a DataFrame that reads it back."""
    check_replaceable(rows.sparkSession, path)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish_dataset(
    rows: DataFrame,
    path: str,
    write_fn: Callable[[DataFrame, str], object] = write_dataset,
) -> None:
    """Write a dataset to a staging folder, then move it to ``path`` once it is complete.

    A failed write leaves the previous version intact. On success, that version is moved to the
    sibling ``_superseded`` folder for a retention policy to clean up.
    """
    spark = rows.sparkSession
    check_replaceable(spark, path)
    path = qualify_path(spark, path)
    version = f"{base_name(path)}-{uuid.uuid4().hex}"
    staging_path = _sibling_path(path, f"_staging/{version}")
    write_fn(rows, staging_path)
    # Folder moves are not atomic on object stores, so listings skip the dataset while this marker exists.
    write_text_file(spark, _move_marker_path(path), version)
    if exists(spark, path):
        move(spark, path, _sibling_path(path, f"_superseded/{version}"))
    move(spark, staging_path, path)
    fs, marker_path = get_fs_and_path(spark, _move_marker_path(path))
    fs.delete(marker_path, False)


def _sibling_path(path: str, name: str) -> str:
    return f"{path.rpartition('/')[0]}/{name}"


def _move_marker_path(path: str) -> str:
    return _sibling_path(path, f"_staging/{base_name(path)}.moving")


def write_datasets(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write each table to a subfolder named after it, and return DataFrames that read them back."""
    written_dfs = run_concurrently(
        spark, lambda name: write_dataset(tables[name], f"{folder}/{name}"), tables
    )
    return dict(zip(tables, written_dfs))


def write_datasets_by_file_name(df: DataFrame, folder: str) -> None:
    """Write one dataset per ``file_name`` in a single pass, overwriting only the partitions present in ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with session_settings(df.sparkSession, UNSORTED_WRITE_SETTINGS):
        writer.partitionBy("file_name").parquet(folder)


def dataset_file_name(path: str) -> str:
    """The file name of the dataset at a path, such as ``XA_SID_2016_CORE.parquet``."""
    name = base_name(path)
    return (
        unquote(name.removeprefix(PARTITION_PREFIX))
        if name.startswith(PARTITION_PREFIX)
        else name
    )


def dataset_name(path: str) -> str:
    """Return the dataset name for a path, such as ``XA_SID_2016_CORE``."""
    return dataset_file_name(path).removesuffix(DATASET_SUFFIX)


def list_datasets(
    spark: SparkSession, folder: str, years: YearRange | None = None
) -> list[str]:
    """List the paths of complete datasets, filtered and sorted by the year in their names. No data is read."""
    datasets = []
    for entry in list_folder(spark, folder):
        file_name = dataset_file_name(entry.path)
        year = parse_year(file_name)
        is_dataset = entry.name.endswith(DATASET_SUFFIX) or entry.name.startswith(
            PARTITION_PREFIX
        )
        in_year_range = years is None or (
            year is not None and years[0] <= year <= years[1]
        )
        in_progress_markers = (
            [f"{entry.path}/_temporary", _move_marker_path(entry.path)]
            if entry.is_folder
            else []
        )
        if (
            is_dataset
            and in_year_range
            and not any(exists(spark, marker) for marker in in_progress_markers)
        ):
            datasets.append((year is None, year, file_name, entry.path))
    return [path for *_, path in sorted(datasets)]


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset with lowercase analysis column names, adding ``file_name`` and a per-file ``row_no``.

    A dataset that combines several source files keeps its existing ``file_name`` column. If column
    names differ only in case, the first column is kept.
    """
    try:
        df = _normalize_column_names(spark.read.parquet(path))
    except AnalysisException as error:
        if error.getCondition() != "COLUMN_ALREADY_EXISTS":
            raise
        with session_settings(spark, CASE_SENSITIVE):
            df = materialize(_normalize_column_names(spark.read.parquet(path)))
    if "file_name" in df.columns:
        return df
    return df.withColumn("file_name", F.lit(dataset_file_name(path)))


def _normalize_column_names(df: DataFrame) -> DataFrame:
    source_columns = {}
    for name in df.columns:
        source_columns.setdefault(
            ANALYSIS_NAMES.get(name.lower(), name.lower()), quoted(name)
        )
    source_columns["row_no"] = "_metadata.row_index"
    return df.selectExpr(
        *[
            f"{source_column} AS {quoted(name)}"
            for name, source_column in source_columns.items()
        ]
    )


def table_name(dataset: str) -> str:
    """Return the SQL table name for a dataset in the session's current database."""
    return re.sub(
        r"[^a-z0-9_]", lambda match: f"_{ord(match.group()):x}_", dataset.lower()
    )


def unpublish_table(spark: SparkSession, table: str) -> None:
    """Drop a published table from the catalog without deleting the underlying dataset."""
    spark.sql(f"DROP TABLE IF EXISTS {quoted(table)}")


def publish_table(
    spark: SparkSession, table: str, path: str, schema: StructType | None = None
) -> None:
    """Register a dataset as an external table, replacing any existing table. No data is copied."""
    unpublish_table(spark, table)
    # The catalog would resolve a relative path against its warehouse directory.
    spark.catalog.createTable(
        quoted(table), path=qualify_path(spark, path), source="parquet", schema=schema
    )

"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wardline.session import session_settings, shuffle_partitions
from wardline.sources.filesystem import get_fs_and_path

# Shuffle files are not reused after a scratch table is written, so delete them to free disk space.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
COMPRESSION = "zstd"

_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="wardline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named folder that is deleted when its ``scratch_scope`` or the application exits."""
    path = f"{shared_folder(spark)}/wardline-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    if (scratch_paths := _scope.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scratch_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch folders this thread creates in a ``with`` block and delete them on exit."""
    scratch_paths: list[str] = []
    token = _scope.set(scratch_paths)
    try:
        yield
    finally:
        _scope.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, truncating its lineage.

    Downstream steps benefit from column pruning, and Spark has accurate size statistics when
    choosing between a broadcast join and a shuffle join whose skewed partitions it can split.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark, "step")
    with session_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        df.write.mode("append").parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)


def bucket_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, capped at the maximum number of buckets per table."""
    return min(
        shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize a DataFrame bucketed by ``key``, so that joins and aggregations on that key avoid a shuffle.

    Each task writes one file per bucket it has rows for, so each input partition should contain few keys.
    """
    spark = df.sparkSession
    table_name = f"wardline_step_{uuid.uuid4().hex}"
    with session_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        writer = df.write.bucketBy(bucket_count(spark), key)
        writer.saveAsTable(
            table_name,
            "parquet",
            path=create_scratch_folder(spark, "step"),
            compression=COMPRESSION,
        )
    bucketed_df = spark.table(table_name)
    # The catalog entry was only needed for bucketing. The files remain, and the resolved DataFrame still reads them.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Take a reliable checkpoint to stop the query plan from growing across iterations."""
    shared_folder(df.sparkSession)
    return df.checkpoint()

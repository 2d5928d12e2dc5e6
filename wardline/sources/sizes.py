"""Size checks that guard collect and broadcast operations."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

MAX_METADATA_ROWS = 1_000_000
# Maximum on-disk size of a lookup table that can be broadcast.
MAX_BROADCAST_SETTING = "spark.wardline.broadcast.maxBytes"
MAX_BROADCAST_BYTES = 8 * 1024 * 1024


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total on-disk size of a DataFrame's inputs without running a job.

    Inputs of unknown size are treated as very large.
    """
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )


def collect_metadata(df: DataFrame, limit: int = MAX_METADATA_ROWS) -> list[Row]:
    """Collect file or column metadata to the driver, raising ValueError if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} rows of {df.columns}.")
    return rows


def create_metadata_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of file or column metadata, using Arrow so that Spark knows its size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a lookup table's total input size is within the broadcast threshold."""
    return estimate_input_bytes(df) <= int(
        df.sparkSession.conf.get(MAX_BROADCAST_SETTING, str(MAX_BROADCAST_BYTES))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if its inputs are within the broadcast threshold.

    Larger tables fall back to a shuffle join, where Spark splits skewed partitions.
    """
    return F.broadcast(df) if is_broadcastable(df) else df

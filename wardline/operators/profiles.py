"""Column profiling for validating converted datasets against their source."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from wardline.functions.names import quoted
from wardline.operators.harmonize import union_all
from wardline.sources.sizes import create_metadata_df

COLUMN_SCHEMA = (
    "column_no INT, dataset STRING, position INT, column_name STRING, data_type STRING"
)
COUNT_SCHEMA = "dataset STRING, n_columns INT, n_rows BIGINT, n_values BIGINT"


def _unpivot_dataset(df: DataFrame, column_offset: int) -> DataFrame:
    # Adding 0 normalizes -0.0 to 0.0 so that equal numbers cast to the same string.
    value_exprs = [
        f"string({quoted(field.name)}{' + 0' if isinstance(field.dataType, DoubleType) else ''})"
        for field in df.schema
    ]
    exploded_df = df.selectExpr(
        f"posexplode(array({', '.join(value_exprs)})) AS (index, value)"
    )
    return exploded_df.selectExpr(f"index + {column_offset} AS column_no", "value")


def profile_columns(
    spark: SparkSession, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute null and distinct counts, numeric sums and string min/max per column of each non-empty dataset.

    Value counts are pre-aggregated before the shuffle, and each column's values are distributed across all tasks.
    """
    column_metadata = []
    unpivoted_dfs = [create_metadata_df(spark, [], "column_no INT, value STRING")]
    for name, df in datasets.items():
        unpivoted_dfs.append(_unpivot_dataset(df, len(column_metadata)))
        for position, field in enumerate(df.schema, start=1):
            column_metadata.append(
                (
                    len(column_metadata),
                    name,
                    position,
                    field.name,
                    field.dataType.simpleString(),
                )
            )
    value_counts = (
        union_all(unpivoted_dfs)
        .groupBy("column_no", "value")
        .agg(F.count("*").alias("n"))
    )
    integer_sum = F.expr(
        "sum(IF(data_type = 'bigint', CAST(value AS DECIMAL(19, 0)) * n, NULL))"
    )
    double_sum = F.expr(
        "sum(IF(data_type IN ('bigint', 'string'), NULL, try_cast(value AS DOUBLE) * n))"
    )
    return (
        value_counts.join(
            create_metadata_df(spark, column_metadata, COLUMN_SCHEMA), "column_no"
        )
        .groupBy("dataset", "position", "column_name", "data_type")
        .agg(
            F.sum("n").alias("n_rows"),
            F.expr("sum(IF(value IS NULL, n, 0)) AS n_null"),
            F.count("value").alias("n_distinct"),
            F.coalesce(integer_sum.cast("double"), double_sum).alias("value_sum"),
            F.expr("min(IF(data_type = 'string', value, NULL)) AS min_value"),
            F.expr("max(IF(data_type = 'string', value, NULL)) AS max_value"),
        )
    )


def count_values(spark: SparkSession, datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count the columns, rows and non-null values in each dataset."""
    count_dfs = [
        df.agg(
            F.lit(name).alias("dataset"),
            F.lit(len(df.columns)).alias("n_columns"),
            F.count("*").alias("n_rows"),
            F.expr(
                f"aggregate(array({_counts_sql(df)}), 0L, (total, n) -> total + n) AS n_values"
            ),
        )
        for name, df in datasets.items()
    ]
    return union_all([create_metadata_df(spark, [], COUNT_SCHEMA), *count_dfs])


def _counts_sql(df: DataFrame) -> str:
    return ", ".join(f"count({quoted(name)})" for name in df.columns)

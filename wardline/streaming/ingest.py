"""Streaming ingestion of fixed-width state data files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from wardline.functions.names import quoted
from wardline.operators.fixed_width import (
    RANGES_TYPE,
    extract_layout_fields,
    join_layout,
    record_lines,
    with_dataset,
)
from wardline.operators.layouts import with_unique_names
from wardline.sources.sizes import (
    broadcast_if_small,
    collect_metadata,
    create_metadata_df,
)
from wardline.streaming.runner import start

# Repartition the input in chunks of this many lines so that a single file can use all cores.
LINES_PER_RUN = 2048


def start_ingest_stream(
    file_lines: DataFrame,
    layouts: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Append records to ``output_dir/records``, partitioned by dataset, and lines without a layout to ``set_aside``.

    The ``variables`` struct has a string field for every variable across all layouts, so all datasets
    share one table and readers benefit from column pruning. Field names are uppercased because their
    casing varies between years.
    """
    variable_names, aligned_layouts = _align_layouts(layouts)
    partitioned_lines = record_lines(file_lines).repartition(
        "dataset", F.expr(f"line_no DIV {LINES_PER_RUN}")
    )
    fields_sql = ", ".join(
        f"texts[{index}] AS {quoted(name)}" for index, name in enumerate(variable_names)
    )
    parsed_df = join_layout(partitioned_lines, aligned_layouts).select(
        "dataset", "line_no", extract_layout_fields().alias("texts")
    )
    tables = {
        "records": parsed_df.selectExpr(
            "dataset", "line_no", f"struct({fields_sql}) AS variables"
        ),
        "set_aside": with_dataset(file_lines).join(
            broadcast_if_small(aligned_layouts), "dataset", "left_anti"
        ),
    }

    def start_append_query(name: str) -> StreamingQuery:
        path = f"{output_dir}/{name}"
        checkpoint_dir = f"{output_dir}/_checkpoints/{name}"
        writer = (
            tables[name]
            .writeStream.format("parquet")
            .partitionBy("dataset")
            .option("path", path)
        )
        return start(file_lines.sparkSession, writer, checkpoint_dir, trigger_interval)

    return [start_append_query(name) for name in tables]


def _align_layouts(layouts: DataFrame) -> tuple[list[str], DataFrame]:
    """Return all variable names and each dataset's column ranges in that order, with null for missing variables."""
    normalized_layouts = with_unique_names(
        layouts.withColumn("column_name", F.upper("column_name")), ["dataset"]
    )
    ranges_by_dataset = {}
    for variable in collect_metadata(normalized_layouts):
        ranges_by_dataset.setdefault(variable.dataset, {})[variable.column_name] = (
            variable.start_col,
            variable.end_col,
        )
    variable_names = sorted({"KEY"}.union(*ranges_by_dataset.values()))
    aligned_rows = [
        (dataset, [ranges.get(name) for name in variable_names])
        for dataset, ranges in ranges_by_dataset.items()
    ]
    return variable_names, create_metadata_df(
        layouts.sparkSession, aligned_rows, f"dataset STRING, layout {RANGES_TYPE}"
    )


def read_converted_records(
    spark: SparkSession, output_dir: str, variables: Sequence[str]
) -> DataFrame:
    """Read ``dataset``, ``line_no`` and the given variables (null if not in a layout) from all committed batches."""
    variables_schema = StructType(
        [StructField(name.upper(), StringType()) for name in variables]
    )
    schema = (
        StructType()
        .add("dataset", "string")
        .add("line_no", "long")
        .add("variables", variables_schema)
    )
    records = spark.read.schema(schema).parquet(f"{output_dir}/records")
    return records.select("dataset", "line_no", "variables.*").toDF(
        "dataset", "line_no", *variables
    )

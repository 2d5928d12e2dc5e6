"""Batch and streaming readers for the Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.codes import EMERGENCY, INPATIENT, SURGERY

SOURCE_TABLES = {
    INPATIENT: "inpatient_stays",
    EMERGENCY: "emergency_visits",
    SURGERY: "surgery_visits",
}

LINE_SCHEMA = "file_name STRING, line_no BIGINT, line_text STRING"
EMERGENCY_SCHEMA = """
    record_key BIGINT, file_name STRING, visitlink BIGINT, daystoevent STRING, data_year INT, amonth INT,
    aweekend INT, age INT, female INT, race INT, pay1 INT, zip STRING, los INT, dshospid STRING,
    hosp_nis STRING, mrn STRING, dispuniform INT, asource INT, dx1 STRING, dx2 STRING, dx3 STRING,
    pr1 STRING, service_codes STRING, totchg DOUBLE
"""
INPATIENT_SCHEMA = """
    record_key BIGINT, file_name STRING, visitlink BIGINT, daystoevent DOUBLE, data_year DOUBLE, amonth DOUBLE,
    age DOUBLE, female DOUBLE, race DOUBLE, pay1 DOUBLE, zip STRING, dshospid STRING, hosp_nis STRING,
    mrn STRING, asource DOUBLE, dispuniform DOUBLE, died DOUBLE, los DOUBLE, dx1 STRING, dx2 STRING,
    dx3 STRING, dx4 STRING, dx5 STRING, dx6 STRING, pr1 STRING, pr2 STRING, totchg DOUBLE
"""
MESSAGE_SCHEMA = (
    f"update_id BIGINT, sent_at TIMESTAMP, is_void BOOLEAN, {EMERGENCY_SCHEMA}"
)

BATCH_BYTES_PER_CORE = 512 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a folder of them."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def with_row_no(df: DataFrame) -> DataFrame:
    """Add each row's index within its Parquet file, which distinguishes duplicates and is stable across reads."""
    return df.withColumn("row_no", F.col("_metadata.row_index"))


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder, sizing micro-batches by ``files_per_batch`` or cluster parallelism."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Read a table as a stream. The braces make the path a glob, which can also match a single file."""
    return stream_files(spark, table_path(data_dir, "{" + name + "}"), schema)

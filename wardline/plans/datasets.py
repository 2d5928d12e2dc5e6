"""Queries that write, read, union and clean converted datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.codes import EMERGENCY, INPATIENT, SURGERY
from wardline.jobs import age_export
from wardline.jobs.dataset_scans import count_datasets
from wardline.operators import harmonize
from wardline.operators.reports import mean_age
from wardline.operators.visits import filter_linkable
from wardline.plans.inputs import (
    ALL_SETTINGS,
    COMBINED,
    FILE_YEAR_SQL,
    RECORDS_SQL,
    load_records,
    read_source,
)
from wardline.sources import datasets
from wardline.sources.csv_files import export_csv, read_export
from wardline.sources.scratch import create_scratch_folder
from wardline.sources.sizes import create_metadata_df
from wardline.sources.tables import SOURCE_TABLES, table_path

SCANNED_YEARS = (2013, 2015)

PARQUET_SCAN_SQL = "FROM inpatient_stays"


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazily read the inpatient stays without transforming them."""
    return read_source(spark, data_dir, INPATIENT)


SURGERY_VISITS_SQL = "FROM surgery_visits"


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ambulatory surgery records as a Parquet dataset and read them back."""
    return datasets.write_dataset(
        read_source(spark, data_dir, SURGERY), create_scratch_folder(spark, "dataset")
    )


def table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ambulatory surgery records as the SQL table ``published_surgery_visits`` and read it."""
    path = create_scratch_folder(spark, "table")
    written_df = datasets.write_dataset(read_source(spark, data_dir, SURGERY), path)
    datasets.publish_table(spark, "published_surgery_visits", path, written_df.schema)
    return spark.table("published_surgery_visits")


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ambulatory surgery records as CSV and read them back."""
    surgeries = read_source(spark, data_dir, SURGERY)
    path = create_scratch_folder(spark, "export")
    export_csv(surgeries, path)
    return read_export(spark, path, surgeries.schema)


PERIOD_RANGE_SCAN_SQL = f"""
SELECT file_name, {FILE_YEAR_SQL} AS file_year,
       row_number() OVER (ORDER BY file_year, file_name)::INTEGER AS load_order,
       count(*) AS n_rows, count(DISTINCT visitlink) AS patients
FROM emergency_visits WHERE file_year BETWEEN 2013 AND 2015 GROUP BY file_name"""


def period_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one dataset per emergency file, then count rows and patients in those named for 2013 to 2015."""
    folder = create_scratch_folder(spark, "datasets")
    datasets.write_datasets_by_file_name(
        read_source(spark, data_dir, EMERGENCY), folder
    )
    return count_datasets(spark, folder, SCANNED_YEARS)


_TEXT_TABLES_SQL = r"""
stays AS (
    SELECT COLUMNS('^(file_name|zip|dshospid|hosp_nis|mrn|dx.|pr.)$'),
           regexp_replace(
               COLUMNS(* EXCLUDE (file_name, zip, dshospid, hosp_nis, mrn, dx1, dx2, dx3, dx4, dx5, dx6, pr1,
                      pr2))::VARCHAR,
               '\.0$', ''),
           'SID' AS source
    FROM inpatient_stays),
outpatient AS (
    SELECT COLUMNS(* EXCLUDE totchg)::VARCHAR, regexp_replace(totchg::VARCHAR, '\.0$', '') AS totchg
    FROM (SELECT *, 'SEDD' AS source FROM emergency_visits
          UNION ALL BY NAME SELECT *, 'SASD' AS source FROM surgery_visits)),
stacked AS (FROM stays UNION ALL BY NAME FROM outpatient)"""
_STAY_COLUMNS_SQL = """record_key, file_name, visitlink, daystoevent, data_year, amonth, age, female, race, pay1, zip,
    dshospid, hosp_nis, mrn, asource, dispuniform, died, los, dx1, dx2, dx3, dx4, dx5, dx6, pr1, pr2, totchg"""

STRINGIFY_COLUMNS_SQL = f"WITH {_TEXT_TABLES_SQL} SELECT {_STAY_COLUMNS_SQL} FROM stays"


def stringify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all inpatient columns to strings, formatting doubles such as 2.0 as "2"."""
    return harmonize.stringify(read_source(spark, data_dir, INPATIENT))


def _load_string_tables(
    spark: SparkSession, data_dir: str, sources: tuple[str, ...]
) -> list[DataFrame]:
    tables = {
        source: harmonize.stringify(read_source(spark, data_dir, source))
        for source in sources
    }
    return [harmonize.tag_source(table, source) for source, table in tables.items()]


UNION_BY_NAME_SQL = f"WITH {_TEXT_TABLES_SQL} SELECT {_STAY_COLUMNS_SQL}, aweekend, service_codes, source FROM stacked"


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all three care settings by column name, keeping every column as a string."""
    unioned_df = harmonize.stack_by_name(
        _load_string_tables(spark, data_dir, ALL_SETTINGS)
    )
    return unioned_df.select(*unioned_df.drop("source").columns, "source")


UNION_SHARED_COLUMNS_SQL = f"""WITH {_TEXT_TABLES_SQL}
SELECT * EXCLUDE (died, dx4, dx5, dx6, pr2)
FROM (SELECT {_STAY_COLUMNS_SQL}, source FROM stacked WHERE source <> 'SASD')"""


def union_shared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union inpatient and emergency records on their common columns, cast to strings."""
    return harmonize.union_common_columns(
        _load_string_tables(spark, data_dir, COMBINED)
    )


TAG_PROVENANCE_SQL = (
    f"WITH {RECORDS_SQL} SELECT source, file_name, record_key FROM records"
)


def tag_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's care setting and source file."""
    records = load_records(spark, data_dir, ALL_SETTINGS, "file_name", "record_key")
    return records.select("source", "file_name", "record_key")


YEAR_FROM_FILE_SQL = f"SELECT record_key, file_name, data_year, {FILE_YEAR_SQL} AS file_year FROM emergency_visits"


def year_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each emergency record's discharge year and the year parsed from its file name."""
    records = read_source(spark, data_dir, EMERGENCY).select(
        "record_key", "file_name", "data_year"
    )
    return harmonize.with_file_year(records)


LINKABLE_VISITS_SQL = (
    "FROM emergency_visits WHERE visitlink IS NOT NULL AND daystoevent IS NOT NULL"
)


def linkable_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emergency records with non-null ``visitlink`` and ``daystoevent``."""
    return filter_linkable(read_source(spark, data_dir, EMERGENCY))


COERCE_NUMERIC_SQL = f"WITH {RECORDS_SQL} SELECT record_key, day AS daystoevent, los FROM records WHERE source = 'SEDD'"


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each emergency record's day and length of stay to numbers. Unparseable values become null."""
    records = read_source(spark, data_dir, EMERGENCY).select(
        "record_key", "daystoevent", "los"
    )
    return harmonize.coerce_numeric(records, ["daystoevent", "los"])


MEAN_AGE_SQL = (
    "SELECT race, female, avg(age) AS avg_age FROM inpatient_stays GROUP BY ALL"
)


def avg_age_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean inpatient age by race and sex using SQL on the ``published_inpatient_stays`` table."""
    datasets.publish_table(
        spark,
        "published_inpatient_stays",
        table_path(data_dir, SOURCE_TABLES[INPATIENT]),
    )
    return age_export.query_mean_age(spark, "published_inpatient_stays")


def avg_age_dataframe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean inpatient age by race and sex directly from the Parquet files."""
    return mean_age(read_source(spark, data_dir, INPATIENT))


DATASET_AGE_EXPORT_SQL = r"""
SELECT regexp_replace(file_name, '\.parquet$', '') AS dataset, race, female, avg(age) AS avg_age
FROM inpatient_stays GROUP BY ALL"""


def dataset_age_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each inpatient dataset, export its mean ages as CSV, and read the exports back."""
    folder = create_scratch_folder(spark, "age-export")
    datasets.write_datasets_by_file_name(
        read_source(spark, data_dir, INPATIENT), f"{folder}/datasets"
    )
    age_export.register_tables(spark, f"{folder}/datasets")
    exports = age_export.export_mean_ages(
        spark, f"{folder}/datasets", f"{folder}/results"
    )
    schema = "race DOUBLE, female DOUBLE, avg_age DOUBLE"
    tables = [
        read_export(spark, paths["table"], schema).select(
            F.lit(name).alias("dataset"), "*"
        )
        for name, paths in exports.items()
    ]
    return harmonize.union_all(
        [create_metadata_df(spark, [], f"dataset STRING, {schema}"), *tables]
    )

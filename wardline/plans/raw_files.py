"""Queries that parse and audit layout specs and raw state and national files."""

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.missing import MISSING_VALUES
from wardline.jobs.audits import audit_csv_widths, audit_raw_lines
from wardline.operators import fixed_width, layouts, national_files
from wardline.plans.inputs import NUMERIC_PATTERN_SQL
from wardline.sources.scratch import create_scratch_folder
from wardline.sources.sizes import collect_metadata, create_metadata_df
from wardline.sources.tables import read_table

MISSING_VALUES_SQL = "(" + ", ".join(f"'{code}'" for code in MISSING_VALUES) + ")"


def load_state_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the state layout catalog, materialized once for reuse across joins."""
    catalog_df = layouts.state_layouts(read_table(spark, data_dir, "state_spec_lines"))
    return create_metadata_df(spark, collect_metadata(catalog_df), catalog_df.schema)


def _read_state_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return fixed_width.record_lines(read_table(spark, data_dir, "state_file_lines"))


def _read_national_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "national_file_lines")


STATE_LAYOUT_SQL = r"""
state_legend AS (
    SELECT file_name, trim(part.label, ' ') AS label, part.first::INTEGER AS first, part.last::INTEGER AS last
    FROM (SELECT *, regexp_extract(line_text, '^ *(\d+)- *(\d+) +(.*)', ['first', 'last', 'label']) AS part
          FROM state_spec_lines WHERE line_no <= 20)
    WHERE part.first <> ''
    QUALIFY row_number() OVER (PARTITION BY file_name, trim(part.label, ' ') ORDER BY line_no) = 1),
state_fields AS (
    SELECT regexp_replace(file_name, '\.loc$', '') AS dataset, line_no,
           max(field) FILTER (label = 'Variable name') AS name,
           max(number) FILTER (label = 'Starting column of variable in ASCII file') AS start_col,
           max(number) FILTER (label = 'Ending column of variable in ASCII file') AS end_col
    FROM (SELECT *, trim(line_text[first:last], ' ') AS field,
                 CASE WHEN regexp_full_match(field, '\d+') THEN try_cast(field AS INTEGER) END AS number
          FROM state_spec_lines JOIN state_legend USING (file_name) WHERE line_no > 20)
    GROUP BY file_name, line_no),
state_variables AS (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY line_no)::INTEGER AS position,
           row_number() OVER (PARTITION BY dataset, name ORDER BY line_no) - 1 AS repeats,
           list(name) OVER (PARTITION BY dataset) AS taken
    FROM state_fields WHERE name <> '' AND start_col BETWEEN 1 AND end_col),
layout AS (
    SELECT dataset, position,
           coalesce([name || '.' || k FOR k IN range(1, len(taken) + 1) IF name || '.' || k NOT IN taken][repeats],
                  name)
           AS column_name, start_col, end_col
    FROM state_variables)"""

STATE_VALUES_SQL = rf"""{STATE_LAYOUT_SQL},
state_lines AS (SELECT *, regexp_replace(file_name, '\.asc$', '') AS dataset FROM state_file_lines),
state_values AS (
    SELECT dataset, line_no, position, column_name, trim(line_text[start_col:end_col], ' ') AS written,
           CASE WHEN written NOT IN {MISSING_VALUES_SQL} THEN written END AS value
    FROM state_lines JOIN layout USING (dataset) WHERE line_no > 2 AND trim(line_text, ' ') <> ''),
column_types AS (
    SELECT dataset, column_name, count(value) AS n_values,
           count(*) FILTER (regexp_full_match(value, '-?(0|[1-9]\d{{0,17}})')) AS n_whole,
           count(*) FILTER (regexp_full_match(value, '-?(0|[1-9]\d{{0,17}})\.\d+')) AS n_decimal,
           CASE WHEN n_values = 0 THEN 'string' WHEN n_whole = n_values THEN 'bigint'
                WHEN n_whole + n_decimal = n_values THEN 'double' ELSE 'string' END AS data_type
    FROM state_values GROUP BY dataset, column_name)"""

STATE_LAYOUT_CATALOG_SQL = f"WITH {STATE_LAYOUT_SQL} FROM layout"


def state_layout_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variable in the state specs with its character range, logging any unusable specs."""
    spec_lines_df = read_table(spark, data_dir, "state_spec_lines")
    layouts.report_unusable_state_specs(spec_lines_df)
    return layouts.state_layouts(spec_lines_df)


FIXED_WIDTH_SCAN_SQL = f"""WITH {STATE_VALUES_SQL}
SELECT dataset, line_no, list(value ORDER BY position) AS field_values FROM state_values GROUP BY ALL"""


def fixed_width_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each fixed-width state record into an array of strings."""
    records_df = fixed_width.parse_records(
        _read_state_records(spark, data_dir), load_state_layouts(spark, data_dir)
    )
    return records_df.select("dataset", "line_no", "field_values")


def _infer_state_layout_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return fixed_width.infer_column_types(
        _read_state_records(spark, data_dir), load_state_layouts(spark, data_dir)
    )


INFER_COLUMN_TYPES_SQL = f"""WITH {STATE_VALUES_SQL}
SELECT dataset, column_name, data_type, n_values, n_whole, n_decimal FROM column_types"""


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each state column from all of its values."""
    column_types_df = _infer_state_layout_types(spark, data_dir)
    return column_types_df.select(
        "dataset", "column_name", "data_type", "n_values", "n_whole", "n_decimal"
    )


NULL_SENTINELS_SQL = f"""WITH {STATE_VALUES_SQL},
sizes AS (SELECT dataset, count(DISTINCT line_no) AS records FROM state_values GROUP BY dataset)
SELECT dataset, column_name, if(written = '', 'blank', written) AS code, count(*) AS n, count(*) / max(records) AS share
FROM state_values JOIN sizes USING (dataset) WHERE value IS NULL GROUP BY ALL"""


def null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sentinel values converted to null, by dataset and variable."""
    return fixed_width.count_missing_codes(
        _read_state_records(spark, data_dir), load_state_layouts(spark, data_dir)
    )


SCHEMA_DRIFT_REPORT_SQL = f"""WITH {STATE_VALUES_SQL},
described AS (
    SELECT *, split_part(dataset, '_', 2) AS source, end_col - start_col + 1 AS width
    FROM column_types JOIN layout USING (dataset, column_name)),
sources AS (SELECT source, list(DISTINCT dataset) AS expected FROM described GROUP BY source),
variables AS (
    SELECT source, upper(column_name) AS variable, list(DISTINCT dataset) AS present,
           list_sort(list(DISTINCT column_name)) AS spellings, list_sort(list(DISTINCT data_type)) AS data_types,
           min(width) AS min_width, max(width) AS max_width
    FROM described GROUP BY ALL)
SELECT source, variable, len(present)::INTEGER AS n_datasets,
       list_sort([name FOR name IN expected IF name NOT IN present]) AS missing_from,
       spellings, data_types, min_width, max_width
FROM variables JOIN sources USING (source)"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift (added, dropped and changed columns) across the datasets of each state source."""
    return fixed_width.schema_drift(_infer_state_layout_types(spark, data_dir))


RAW_LINE_AUDIT_SQL = f"""WITH {STATE_VALUES_SQL},
measured AS (
    SELECT *, CASE WHEN line_no > 2 AND trim(line_text, ' ') <> '' THEN line_text END AS record
    FROM state_lines LEFT JOIN (SELECT dataset, max(end_col) AS record_length FROM layout GROUP BY ALL) USING (dataset))
SELECT file_name, record_length, count(*) FILTER (line_no > 2 AND record IS NULL) AS blank_lines,
       count(record) AS n_records,
       if(record_length IS NULL, NULL, count(*) FILTER (length(record) < record_length)) AS short_records,
       if(record_length IS NULL, NULL, count(*) FILTER (length(record) > record_length)) AS long_records,
       count(record) - count(DISTINCT record) AS repeated_records
FROM measured GROUP BY file_name, record_length"""


def raw_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, truncated, overlong and duplicate lines in each state file."""
    lines_df = read_table(spark, data_dir, "state_file_lines")
    return audit_raw_lines(
        lines_df,
        load_state_layouts(spark, data_dir),
        create_scratch_folder(spark, "faulty-lines"),
    )


NATIONAL_LAYOUT_SQL = r"""
national_legend AS (
    SELECT file_name, trim(part.label, ' ') AS label, part.first::INTEGER AS first,
           coalesce(nullif(part.last, ''), part.first)::INTEGER AS last
    FROM (SELECT *, regexp_extract(line_text, '^ *(\d+)(?: *- *(\d+))? +(.*)', ['first', 'last', 'label']) AS part
          FROM national_spec_lines WHERE line_no <= 18)
    WHERE part.first <> ''
    QUALIFY row_number() OVER (PARTITION BY file_name, trim(part.label, ' ') ORDER BY line_no) = 1),
elements AS (
    SELECT split_part(file_name, '_', 2) || '_' || split_part(file_name, '_', 3) || '_CORE' AS dataset, line_no,
           max(number) FILTER (label = 'Data element number') AS element_no,
           max(field) FILTER (label = 'Data element name') AS element_name,
           max(field) FILTER (label = 'Data element label') AS element_label,
           max(number) FILTER (label = 'Decimal places') AS decimal_places
    FROM (SELECT *, nullif(trim(line_text[first:last], ' '), '') AS field,
                 CASE WHEN regexp_full_match(field, '\d+') THEN try_cast(field AS INTEGER) END AS number
          FROM national_spec_lines LEFT JOIN national_legend USING (file_name)
          WHERE line_no > 18 AND trim(line_text, ' ') <> ''
            AND regexp_full_match(file_name, 'FileSpecifications_[^_]+_[^_]+_Core\.TXT'))
    GROUP BY file_name, line_no),
ordered_elements AS (
    SELECT dataset, ordering, element_no, coalesce(element_label, element_no::VARCHAR) AS name,
           if(ordering = 'name',
              row_number() OVER (PARTITION BY dataset, ordering ORDER BY element_name NULLS LAST, line_no),
              row_number() OVER (PARTITION BY dataset, ordering ORDER BY element_no, line_no))::INTEGER AS position
    FROM (SELECT *, unnest(['name', 'number']) AS ordering FROM elements WHERE element_no IS NOT NULL)
    QUALIFY count(coalesce(element_name, element_label)) OVER (PARTITION BY dataset) > 0),
column_names AS (
    SELECT dataset, ordering, position, element_no,
           coalesce([name || '.' || k FOR k IN range(1, len(taken) + 1) IF name || '.' || k NOT IN taken][repeats],
                  name)
           AS column_name
    FROM (SELECT *, row_number() OVER (PARTITION BY dataset, ordering, name ORDER BY position) - 1 AS repeats,
                 list(name) OVER (PARTITION BY dataset, ordering) AS taken
          FROM ordered_elements))"""

CSV_RECORDS_SQL = rf"""
csv_records AS (
    SELECT file_name, line_no, regexp_replace(file_name, '_(CORE|Core)\.csv$', '_CORE') AS dataset,
           [trim(if(starts_with(field, '"'),
                    replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), field), ' ')
            FOR field IN regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)] AS contents,
           [if(content IN {MISSING_VALUES_SQL}, NULL, content) FOR content IN contents] AS field_values
    FROM national_file_lines WHERE trim(line_text, ' ') <> '')"""

NATIONAL_LAYOUT_CATALOG_SQL = f"WITH {NATIONAL_LAYOUT_SQL} FROM elements"


def national_layout_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all data elements defined in the national specs."""
    return layouts.national_elements(read_table(spark, data_dir, "national_spec_lines"))


LAYOUT_COLUMN_NAMES_SQL = f"WITH {NATIONAL_LAYOUT_SQL} FROM column_names"


def layout_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unique column names per national dataset, in both name and number order, logging any unusable specs."""
    elements_df = national_layout_catalog(spark, data_dir)
    layouts.report_unusable_national_specs(elements_df)
    return layouts.national_column_names(elements_df)


HEADERLESS_CSV_SCAN_SQL = (
    f"WITH {CSV_RECORDS_SQL} SELECT file_name, line_no, field_values FROM csv_records"
)


def headerless_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each national CSV record into an array of strings."""
    return national_files.csv_records(_read_national_lines(spark, data_dir))


CSV_WIDTH_RECONCILE_SQL = f"""WITH {NATIONAL_LAYOUT_SQL}, {CSV_RECORDS_SQL},
widths AS (
    SELECT *, len(field_values) AS width,
           first(len(field_values)) OVER (PARTITION BY file_name ORDER BY line_no)::INTEGER AS csv_width
    FROM csv_records),
specs AS (SELECT dataset, count(*)::INTEGER AS spec_width FROM column_names WHERE ordering = 'name' GROUP BY ALL)
SELECT file_name, csv_width, spec_width, if(spec_width IS NULL, NULL, least(csv_width, spec_width)) AS kept_columns,
       csv_width <> spec_width AS mismatch, count(*) AS n_records,
       count(*) FILTER (width < csv_width) AS short_records, count(*) FILTER (width > csv_width) AS long_records
FROM widths LEFT JOIN specs USING (dataset) GROUP BY ALL"""


def csv_width_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each national file's column count with its spec, and warn on every mismatch."""
    column_names_df = layouts.national_column_names(
        national_layout_catalog(spark, data_dir)
    )
    return audit_csv_widths(_read_national_lines(spark, data_dir), column_names_df)


NATIONAL_WEIGHTED_ESTIMATES_SQL = f"""WITH {NATIONAL_LAYOUT_SQL}, {CSV_RECORDS_SQL},
places AS (
    SELECT dataset, map_from_entries(list((element_name, element_no))) AS place
    FROM (SELECT dataset, element_name, min(element_no) AS element_no FROM elements
          WHERE element_name IS NOT NULL GROUP BY ALL)
    GROUP BY dataset),
fields AS (
    SELECT dataset, field_values[place['HOSPID']] AS hospital, field_values[place['STRATUM']] AS stratum,
           field_values[place['PAY1']] AS pay1, field_values[place['DISCWT']] AS weight_text,
           field_values[place['AGE']] AS age_text,
           CASE WHEN regexp_full_match(weight_text, {NUMERIC_PATTERN_SQL}) THEN weight_text::DOUBLE END AS weight,
           CASE WHEN regexp_full_match(age_text, {NUMERIC_PATTERN_SQL}) THEN age_text::DOUBLE END AS age
    FROM csv_records JOIN places USING (dataset)),
used AS (FROM fields WHERE weight > 0 AND hospital IS NOT NULL AND stratum IS NOT NULL),
payers AS (
    SELECT dataset, pay1, count(*) AS records, sum(weight) AS weighted_visits,
           sum(weight * age) / sum(weight) FILTER (age IS NOT NULL) AS mean_age
    FROM used GROUP BY ALL),
hospitals AS (
    SELECT payers.*, stratum, hospital, sum(if(used.pay1 IS NOT DISTINCT FROM payers.pay1, weight, 0)) AS total
    FROM payers JOIN used USING (dataset) GROUP BY ALL),
strata AS (
    SELECT * EXCLUDE (hospital, total), coalesce(count(*) * var_samp(total), 0) AS part FROM hospitals GROUP BY ALL)
SELECT dataset, pay1, records, weighted_visits, mean_age, sqrt(sum(part)) AS std_err FROM strata GROUP BY ALL"""


def national_weighted_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate national visit totals (with design-based standard errors) and mean age by payer."""
    records_df = national_files.sampled_records(
        _read_national_lines(spark, data_dir), national_layout_catalog(spark, data_dir)
    )
    return national_files.weighted_estimates(records_df)

"""Shared input loaders for the queries, and their equivalent SQL common table expressions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.codes import EMERGENCY, INPATIENT, SURGERY
from wardline.operators.harmonize import union_all
from wardline.operators.revisits import revisit_timeline
from wardline.operators.visits import to_dated_visits, to_visits, rank_sources
from wardline.sources.tables import SOURCE_TABLES, read_table, table_path, with_row_no

# Care setting combinations. Tuple order breaks ties between same-day visits.
EMERGENCY_ONLY = (EMERGENCY,)
INPATIENT_ONLY = (INPATIENT,)
COMBINED = (INPATIENT, EMERGENCY)
ALL_SETTINGS = (INPATIENT, EMERGENCY, SURGERY)


def _union_sources(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return union_all(
        rank_sources(
            {
                source: transform(read_source(spark, data_dir, source))
                for source in sources
            }
        )
    )


def read_source(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read all records for one care setting without transforming them."""
    return read_table(spark, data_dir, SOURCE_TABLES[source])


def get_source_paths(data_dir: str, sources: Sequence[str]) -> dict[str, list[str]]:
    """Map each care setting to its table paths, in the format the jobs expect."""
    return {source: [table_path(data_dir, SOURCE_TABLES[source])] for source in sources}


def load_records(
    spark: SparkSession, data_dir: str, sources: Sequence[str], *columns: str
) -> DataFrame:
    """Load ``columns`` from the given care settings and union the records, tagged with ``source``."""
    return _union_sources(
        spark, data_dir, sources, lambda records: records.select(*columns)
    )


def load_visits(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[str],
    *columns: str,
    dated: bool = False,
) -> DataFrame:
    """Load linkable visits from the given care settings, with their sort keys and ``columns``.

    If ``dated`` is true, drop visits whose day cannot be parsed.
    """

    def prepare_visits(records: DataFrame) -> DataFrame:
        visits = to_dated_visits(records) if dated else to_visits(records)
        return with_row_no(visits).select(
            "visitlink", "day", "record_key", "row_no", *columns
        )

    return _union_sources(spark, data_dir, sources, prepare_visits)


def load_flagged_visits(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[str],
    *columns: str,
    previous: Sequence[str] = (),
) -> DataFrame:
    """Load visits with ``days_between``, the revisit flag, and ``prev_<name>`` for each column in ``previous``."""
    return revisit_timeline(
        load_visits(spark, data_dir, sources, *columns), previous
    ).rows


NUMERIC_PATTERN_SQL = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"
FILE_YEAR_SQL = "try_cast(regexp_extract(file_name, '[0-9]{4}') AS INTEGER)"
IS_DIABETES_SQL = "coalesce(starts_with(dx1, '250'), false)"
IS_BYPASS_SQL = "coalesce(pr1 LIKE '36_1%', false)"

RECORDS_SQL = f"""
records AS (
    SELECT *, {FILE_YEAR_SQL} AS file_year,
           CASE WHEN regexp_full_match(daystoevent, {NUMERIC_PATTERN_SQL}) THEN trim(daystoevent)::DOUBLE END AS day
    FROM (SELECT *, 'SID' AS source FROM inpatient_stays
          UNION ALL BY NAME SELECT *, 'SEDD' AS source FROM emergency_visits
          UNION ALL BY NAME SELECT *, 'SASD' AS source FROM surgery_visits))"""

DATED_VISITS_SQL = f"""{RECORDS_SQL},
dated AS (SELECT DISTINCT * FROM records WHERE visitlink IS NOT NULL AND day IS NOT NULL)"""

_SEQUENCE_SQL = """
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY visitlink ORDER BY day NULLS LAST, source <> 'SID', record_key)::INTEGER
              AS visit_no
    FROM chosen WHERE visitlink IS NOT NULL AND daystoevent IS NOT NULL),
visits AS (
    SELECT this.*, prior.day AS prev_day, prior.source AS prev_source, prior.los AS prev_los, prior.dx1 AS prev_dx1,
           prior.dshospid AS prev_dshospid, prior.dispuniform AS prev_dispuniform, prior.file_year AS prev_file_year,
           this.day - prior.day AS days_between, coalesce(this.day - prior.day <= 30, false)::INTEGER AS revisit_30day
    FROM numbered this
    LEFT JOIN numbered prior ON prior.visitlink = this.visitlink AND prior.visit_no = this.visit_no - 1),
firsts AS (
    SELECT visitlink, arg_min(age, visit_no)::BIGINT::VARCHAR AS first_age,
           arg_min(female, visit_no)::BIGINT::VARCHAR AS first_sex,
           arg_min(pay1, visit_no)::BIGINT::VARCHAR AS first_payer
    FROM numbered GROUP BY visitlink)"""

EMERGENCY_VISITS_SQL = (
    f"{RECORDS_SQL}, chosen AS (FROM records WHERE source = 'SEDD'), {_SEQUENCE_SQL}"
)
INPATIENT_VISITS_SQL = (
    f"{RECORDS_SQL}, chosen AS (FROM records WHERE source = 'SID'), {_SEQUENCE_SQL}"
)
COMBINED_VISITS_SQL = (
    f"{RECORDS_SQL}, chosen AS (FROM records WHERE source <> 'SASD'), {_SEQUENCE_SQL}"
)

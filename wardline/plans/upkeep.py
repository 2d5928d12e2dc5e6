"""Queries that perform an initial table load and then apply an incremental update."""

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.codes import EMERGENCY
from wardline.functions.names import parse_year
from wardline.jobs import flag_upkeep, record_updates
from wardline.jobs.dataset_scans import read_visits
from wardline.plans.inputs import (
    EMERGENCY_ONLY,
    EMERGENCY_VISITS_SQL,
    NUMERIC_PATTERN_SQL,
    load_visits,
    read_source,
)
from wardline.plans.revisit_tables import select_visit_columns
from wardline.sources.datasets import (
    dataset_file_name,
    list_datasets,
    write_datasets_by_file_name,
)
from wardline.sources.keyed_table import KeyedTable
from wardline.sources.scratch import create_scratch_folder
from wardline.sources.tables import SOURCE_TABLES, read_table, table_path

WINNING_MESSAGES_SQL = """
winners AS (
    FROM emergency_updates
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY sent_at DESC, update_id DESC) = 1)"""

_MERGED_SQL = f"""{WINNING_MESSAGES_SQL},
stored AS (SELECT DISTINCT * FROM emergency_visits),
merged AS (FROM stored ANTI JOIN winners USING (record_key) UNION ALL BY NAME FROM winners WHERE NOT is_void)"""

EMERGENCY_UPDATES_MERGE_SQL = f"""WITH {_MERGED_SQL}
SELECT record_key, file_name, visitlink, daystoevent, pay1, dx1, los, totchg, update_id FROM merged"""


def emergency_updates_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the emergency records into a table, then merge in late, corrected and voided records."""
    table = KeyedTable(
        spark, create_scratch_folder(spark, "records"), record_updates.RECORD_KEY
    )
    record_updates.initialize_records(table, read_source(spark, data_dir, EMERGENCY))
    record_updates.merge_messages(
        table, read_table(spark, data_dir, "emergency_updates")
    )
    return record_updates.read_active_records(table).select(
        "record_key",
        "file_name",
        "visitlink",
        "daystoevent",
        "pay1",
        "dx1",
        "los",
        "totchg",
        "update_id",
    )


REVISIT_TABLE_REFRESH_SQL = f"""WITH {_MERGED_SQL},
gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY is_new, visitlink ORDER BY day, record_key) AS gap,
           coalesce(gap <= 30, false)::INTEGER AS flag
    FROM (SELECT is_new, record_key, visitlink, try_cast(trim(daystoevent) AS DOUBLE) AS day
          FROM (SELECT *, false AS is_new FROM stored UNION ALL BY NAME SELECT *, true AS is_new FROM merged)
          WHERE visitlink IS NOT NULL AND regexp_full_match(daystoevent, {NUMERIC_PATTERN_SQL})))
SELECT record_key,
       CASE WHEN was.flag IS NULL THEN 'added' WHEN now.flag IS NULL THEN 'removed' ELSE 'changed' END AS change,
       was.gap AS old_gap, now.gap AS new_gap, was.flag AS old_flag, now.flag AS new_flag
FROM (FROM gaps WHERE NOT is_new) was FULL JOIN (FROM gaps WHERE is_new) now USING (record_key)
WHERE was.visitlink IS DISTINCT FROM now.visitlink OR was.gap IS DISTINCT FROM now.gap"""


def revisit_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revisit flags, apply the corrections, and return the visits whose patient or gap changed."""
    table = flag_upkeep.open_gap_table(spark, create_scratch_folder(spark, "flags"))
    table.replace(
        flag_upkeep.compute_gap_flags(
            load_visits(spark, data_dir, EMERGENCY_ONLY, dated=True)
        ),
        clustered=True,
    )
    corrections = record_updates.get_latest_messages(
        read_table(spark, data_dir, "emergency_updates")
    )
    return flag_upkeep.apply_corrections(table, corrections)


REVISIT_TABLE_ADD_YEAR_SQL = f"""WITH {EMERGENCY_VISITS_SQL}
SELECT visitlink, visit_no, record_key, days_between, revisit_30day, first_payer
FROM visits JOIN firsts USING (visitlink)"""


def revisit_table_add_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full revisit table from prior years' emergency datasets, then incrementally add the latest year."""
    folder = create_scratch_folder(spark, "datasets")
    write_datasets_by_file_name(read_source(spark, data_dir, EMERGENCY), folder)
    paths = list_datasets(spark, folder) or [
        table_path(data_dir, SOURCE_TABLES[EMERGENCY])
    ]
    year_by_path = {path: parse_year(dataset_file_name(path)) or 0 for path in paths}
    latest_paths = [
        path for path in paths if year_by_path[path] == max(year_by_path.values())
    ]
    table = flag_upkeep.open_flag_table(spark, create_scratch_folder(spark, "flags"))
    for batch_paths in filter(
        None, ([path for path in paths if path not in latest_paths], latest_paths)
    ):
        flag_upkeep.add_datasets(table, read_visits(spark, {EMERGENCY: batch_paths}))
    return select_visit_columns(
        table.read(),
        "bigint(record_key) AS record_key",
        "days_between",
        "revisit_30day",
        "first_payer",
    )

"""Incrementally update stored tables of flagged visits.

Inserting, updating or deleting a visit only affects the flags on that patient's visits. Flags are
therefore recomputed only for affected patients, and only changed rows are written.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.names import quoted
from wardline.jobs.revisit_table import build_dataset_timeline
from wardline.operators.harmonize import stack_by_name, stringify
from wardline.operators.lookups import split_by_key_membership
from wardline.operators.revisits import (
    DEFAULT_RULES,
    FLAG_COLUMNS,
    RevisitRules,
    flag_revisits,
    flag_visits,
)
from wardline.operators.visits import (
    PATIENT_KEY,
    to_dated_visits,
    join_patients,
    add_lag_columns,
    build_visit_timeline,
)
from wardline.session import WIDE_RECORD_SETTINGS, session_settings
from wardline.sources.keyed_table import DELETED_COLUMN, KeyedTable
from wardline.sources.scratch import materialize
from wardline.sources.sizes import collect_metadata
from wardline.sources.tables import with_row_no

GAP_INPUT_COLUMNS = ("record_key", "visitlink", "day")
# Visit sort keys, stored as numeric types.
ORDER_COLUMNS = ("day", "source_rank", "row_no")
# Temporary struct column that holds a stored visit's previous flags during recomputation.
STORED_FLAGS = "_stored_flags"


def open_flag_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Open a table of :func:`compute_all_flags` results, clustered by patient."""
    return KeyedTable(
        spark, table_dir, ("visitlink", "visit_no"), cluster_by=PATIENT_KEY
    )


def open_gap_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Open a table of :func:`compute_gap_flags` results, clustered by patient."""
    return KeyedTable(
        spark, table_dir, ("visitlink", "record_key"), cluster_by=PATIENT_KEY
    )


def _text_columns(visits: DataFrame) -> list[str]:
    return [
        name for name in visits.columns if name not in (*ORDER_COLUMNS, STORED_FLAGS)
    ]


def compute_all_flags(
    visits: DataFrame, rules: RevisitRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the full revisit table, casting input columns to strings and retaining the sort keys."""
    timeline = build_dataset_timeline(
        stringify(visits, [*PATIENT_KEY, "record_key", "file_name"])
    )
    timeline = timeline.transform_after_shuffle(
        lambda df: stringify(df, _text_columns(visits))
    )
    return flag_visits(timeline, rules).drop("record_no")


def add_datasets(
    table: KeyedTable, visits: DataFrame, rules: RevisitRules = DEFAULT_RULES
) -> None:
    """Upsert visits from new datasets into a table from :func:`open_flag_table`, creating it if needed.

    The result matches a full rebuild with the same ``rules``, even if columns are added, dropped
    or change type. Existing rows from the same files are replaced, so the load is idempotent.
    A late-arriving record can renumber a patient's visits or change their first payer, so flags
    are recomputed over each affected patient's full history.
    """
    with session_settings(table.spark, WIDE_RECORD_SETTINGS):
        if table.exists():
            _upsert_visits(table, stringify(visits, _text_columns(visits)), rules)
        else:
            table.replace(compute_all_flags(visits, rules), clustered=True)


def _upsert_visits(
    table: KeyedTable, new_visits: DataFrame, rules: RevisitRules
) -> None:
    """Upsert visits, shuffling histories once to recompute flags and then skipping rows with unchanged flags."""
    stored = table.read()
    flag_columns = [name for name in stored.columns if name in FLAG_COLUMNS]
    file_names = [
        row.file_name
        for row in collect_metadata(new_visits.select("file_name").distinct())
    ]
    is_replaced = F.col("file_name").isin(file_names)

    def merge_and_flag(existing: DataFrame) -> DataFrame:
        return compute_all_flags(
            stack_by_name(
                [existing.filter(~is_replaced).drop(*FLAG_COLUMNS), new_visits]
            ),
            rules,
        )

    affected_patients = materialize(
        new_visits.select(*PATIENT_KEY)
        .union(stored.filter(is_replaced).select(*PATIENT_KEY))
        .distinct()
    )
    # False positives from the filter are harmless: those patients' flags recompute to the same values.
    histories, _ = split_by_key_membership(
        table.read(near=affected_patients), affected_patients, PATIENT_KEY
    )
    histories = materialize(histories)
    flagged = merge_and_flag(
        histories.withColumn(STORED_FLAGS, F.struct(*flag_columns))
    )
    new_columns = [
        name for name in flagged.columns if name not in (*stored.columns, STORED_FLAGS)
    ]
    if set(new_columns) & set(FLAG_COLUMNS):
        # The new input columns enable a new flag, which must be backfilled for all patients.
        table.replace(merge_and_flag(stored), clustered=True)
        return
    changed = materialize(
        flagged.filter(~F.col(STORED_FLAGS).eqNullSafe(F.struct(*flag_columns)))
    )
    outdated = changed.filter(F.isnotnull(STORED_FLAGS)).withColumns(
        {name: F.col(STORED_FLAGS)[name] for name in flag_columns}
    )
    before = outdated.drop(STORED_FLAGS).unionByName(
        histories.filter(is_replaced), allowMissingColumns=True
    )
    after, inserts = split_by_key_membership(
        changed.drop(STORED_FLAGS), before, table.key
    )
    changes = _changes(_diff_rows(before, after, table.key), table.key)
    table.apply(changes.unionByName(inserts.withColumn(DELETED_COLUMN, F.lit(False))))


def compute_gap_flags(visits: DataFrame) -> DataFrame:
    """Compute the gap in days and the revisit flag for each distinct dated visit."""
    flagged = flag_revisits(
        add_lag_columns(build_visit_timeline(visits)).distinct().rows
    )
    return flagged.select(*GAP_INPUT_COLUMNS, "days_between", "revisit_30day")


def add_records(table: KeyedTable, records: DataFrame) -> None:
    """Idempotently add records to a table from :func:`open_gap_table`, creating it if needed."""
    visits = to_dated_visits(records)
    if table.exists():
        table.apply(_changes(_compute_gap_changes(table, visits), table.key))
    else:
        table.replace(compute_gap_flags(visits), clustered=True)


def apply_corrections(table: KeyedTable, corrections: DataFrame) -> DataFrame:
    """Apply each record's latest version or tombstone to a table from :func:`open_gap_table`.

    Returns the visits that were added or removed, or whose patient or gap changed.
    """
    corrections = materialize(
        corrections.select("record_key", "is_void", "visitlink", "daystoevent")
    )
    replacements = to_dated_visits(corrections.filter("NOT is_void"))
    diff = materialize(_compute_gap_changes(table, replacements, withdrawn=corrections))
    table.apply(_changes(diff, table.key))
    changed = diff.filter(
        "NOT (old.visitlink <=> new.visitlink AND old.days_between <=> new.days_between)"
    )
    return changed.selectExpr(
        "record_key",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        "old.days_between AS old_gap",
        "new.days_between AS new_gap",
        "old.revisit_30day AS old_flag",
        "new.revisit_30day AS new_flag",
    )


def _compute_gap_changes(
    table: KeyedTable, new_visits: DataFrame, withdrawn: DataFrame | None = None
) -> DataFrame:
    """Compute the row diff from deleting the ``withdrawn`` record keys and then adding ``new_visits``.

    A gap depends only on the previous visit, so a patient's history before the earliest change is
    reduced to its last day. This avoids re-sorting a long history for a few recent records.
    """
    changed = new_visits = new_visits.select(*GAP_INPUT_COLUMNS)
    if withdrawn is not None:
        # Tombstones have no patient key, so finding their records requires a full table scan.
        changed = new_visits.union(
            table.read()
            .join(withdrawn, "record_key", "left_semi")
            .select(*GAP_INPUT_COLUMNS)
        )
    earliest_changes = materialize(
        changed.groupBy("visitlink").agg(F.min("day").alias("changed_from"))
    )
    stored = table.read(near=earliest_changes)
    affected_row = F.when(
        F.expr("day >= changed_from"), F.struct(*stored.columns)
    ).alias("affected")
    grouped = join_patients(stored, earliest_changes).groupBy("visitlink", affected_row)
    history = materialize(grouped.agg(F.max("day").alias("day")))

    retained_visits = history.select("affected.record_key", "visitlink", "day")
    if withdrawn is not None:
        retained_visits = retained_visits.join(withdrawn, "record_key", "left_anti")
    after = compute_gap_flags(
        with_row_no(materialize(retained_visits.union(new_visits)))
    ).filter("record_key IS NOT NULL")
    return _diff_rows(
        history.filter("affected IS NOT NULL").select("affected.*"),
        after,
        ["record_key"],
    )


def _diff_rows(
    before: DataFrame, after: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the key of each row that differs, with its ``old`` and ``new`` values as structs."""
    row_struct = F.struct(*map(quoted, after.columns))
    old = before.select(*key_columns, row_struct.alias("old"))
    new = after.select(*key_columns, row_struct.alias("new"))
    return old.join(new, list(key_columns), "full").filter("old IS DISTINCT FROM new")


def _changes(diff: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Convert a diff to upserts and deletes. A visit reassigned to another patient changes key, so it emits both."""
    same_key = " AND ".join(f"old.{name} <=> new.{name}" for name in key_columns)
    delete_expr = f"(IF({same_key}, NULL, old) AS content, true AS {DELETED_COLUMN})"
    changes = diff.selectExpr(
        f"inline(array({delete_expr}, (new AS content, false AS {DELETED_COLUMN})))"
    )
    return changes.filter("content IS NOT NULL").select("content.*", DELETED_COLUMN)

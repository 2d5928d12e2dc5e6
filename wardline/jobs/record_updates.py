"""Apply change data capture (CDC) messages that insert, update or delete stored records.

The table is keyed by ``record_key``. Each row stores the ID and timestamp of the message that wrote it,
and deleted records remain as tombstones (``is_void``), so out-of-order and duplicate messages are safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.sources.keyed_table import KeyedTable

RECORD_KEY = ("record_key",)


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each record by ``sent_at``, breaking ties by highest ``update_id``."""
    latest_message = F.max_by(
        F.struct(*messages.columns), F.struct("sent_at", "update_id")
    )
    return (
        messages.groupBy("record_key")
        .agg(latest_message.alias("winner"))
        .select("winner.*")
    )


def initialize_records(table: KeyedTable, records: DataFrame) -> None:
    """Initialize the table with deduplicated records, assuming rows that share a key are exact duplicates."""
    metadata_defaults = [
        "bigint(NULL) AS update_id",
        "timestamp(NULL) AS sent_at",
        "false AS is_void",
    ]
    table.replace(records.distinct().selectExpr(*metadata_defaults, "*"))


def merge_messages(table: KeyedTable, messages: DataFrame) -> None:
    """Upsert messages that are newer than the stored version, writing only those rows."""
    updates = get_latest_messages(messages)
    if table.exists():
        applied = table.read(near=messages).filter("update_id IS NOT NULL")
        is_stale = F.expr(
            "old.record_key = new.record_key AND (old.sent_at, old.update_id) >= (new.sent_at, new.update_id)"
        )
        updates = updates.alias("new").join(applied.alias("old"), is_stale, "left_anti")
    table.upsert(updates)


def read_active_records(table: KeyedTable) -> DataFrame:
    """Read non-deleted records, each with the ``update_id`` that last modified it."""
    return table.read().filter("NOT is_void").drop("is_void", "sent_at")

"""Tables updated incrementally from record or message streams, regardless of arrival order and batching.

Each function starts a streaming query that writes to a :class:`KeyedTable` and stores its checkpoint
in the table directory. Calling the function again with the same table resumes the query.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline.functions.codes import REVISIT_DAYS
from wardline.functions.numbers import is_number
from wardline.jobs.flag_upkeep import add_records
from wardline.jobs.record_updates import merge_messages
from wardline.operators.follow_up import discharges, visits_after_discharge
from wardline.operators.visits import to_dated_visits, join_patients
from wardline.sources.keyed_table import KeyedTable
from wardline.sources.scratch import materialize
from wardline.streaming.runner import start_foreach_batch

LINK_COLUMNS = ("record_key", "visitlink", "daystoevent", "row_no")
INTAKE_KEY = ("sent_date", "dshospid")


def _checkpoint_path(table: KeyedTable) -> str:
    return f"{table.folder}/_checkpoint"


def _select_link_columns(records: DataFrame) -> DataFrame:
    """Prune columns on the stream itself, since each micro-batch reads all of the stream's columns."""
    return records.select([name for name in LINK_COLUMNS if name in records.columns])


def _deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch. Streaming ``dropDuplicates`` would shuffle all copies to one task."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def start_revisit_flags_stream(
    records: DataFrame, table: KeyedTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain gaps and revisit flags in a table from ``open_gap_table``. A late record updates its successor."""
    return start_foreach_batch(
        _select_link_columns(records),
        lambda batch_df: add_records(table, batch_df),
        _checkpoint_path(table),
        trigger_interval,
    )


def start_mean_age_stream(
    stays: DataFrame, table: KeyedTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Overwrite the table with the stay count and mean age by race and sex after each micro-batch."""
    age_stats = stays.groupBy("race", "female").agg(
        F.count("*").alias("stays"), F.avg("age").alias("avg_age")
    )
    return start_foreach_batch(
        age_stats, table.replace, _checkpoint_path(table), trigger_interval, "complete"
    )


def start_latest_records_stream(
    messages: DataFrame, table: KeyedTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest message for each ``record_key``, including voids."""
    return start_foreach_batch(
        messages,
        lambda batch_df: merge_messages(table, batch_df),
        _checkpoint_path(table),
        trigger_interval,
    )


def start_daily_intake_stream(
    messages: DataFrame, table: KeyedTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert counts of distinct messages, voids and unlinkable records, keyed by UTC date and hospital."""
    is_linkable = F.isnotnull("visitlink") & is_number(messages, "daystoevent")
    flagged_messages = messages.select(
        "update_id",
        "dshospid",
        "is_void",
        F.expr(
            "date_from_unix_date(int(floor(unix_seconds(sent_at) / 86400))) AS sent_date"
        ),
        (~F.col("is_void") & ~is_linkable).alias("is_unlinkable"),
    )
    counts = (
        _deduplicate_arrow_batches(flagged_messages)
        .dropDuplicates(["update_id"])
        .groupBy("sent_date", "dshospid")
        .agg(
            F.count("*").alias("messages"),
            F.count_if("is_void").alias("voids"),
            F.count_if("is_unlinkable").alias("unlinkable"),
        )
    )
    return start_foreach_batch(
        counts,
        table.upsert,
        _checkpoint_path(table),
        trigger_interval,
        "update",
        large_state=True,
    )


def start_post_discharge_alerts_stream(
    records: DataFrame,
    stays: DataFrame,
    table: KeyedTable,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append an alert, keyed by ``record_key``, for each incoming visit within 30 days after a discharge."""
    discharges_df = discharges(to_dated_visits(stays))

    def append_alerts(batch_df: DataFrame) -> None:
        visits = to_dated_visits(batch_df)
        alerts = visits_after_discharge(
            visits, _filter_candidate_discharges(discharges_df, visits)
        )
        table.upsert(
            alerts.join(table.read(near=visits), "record_key", "left_anti")
            if table.exists()
            else alerts
        )

    return start_foreach_batch(
        _select_link_columns(records),
        append_alerts,
        _checkpoint_path(table),
        trigger_interval,
    )


def _filter_candidate_discharges(
    discharges_df: DataFrame, visits: DataFrame
) -> DataFrame:
    visit_day_ranges = materialize(
        visits.groupBy("visitlink").agg(
            F.min("day").alias("first"), F.max("day").alias("last")
        )
    )
    candidates = join_patients(discharges_df, visit_day_ranges).filter(
        f"first - day <= {REVISIT_DAYS} AND day < last"
    )
    return materialize(candidates.select(discharges_df.columns))

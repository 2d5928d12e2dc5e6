"""Helpers for starting streaming queries that can stop at any point and resume from their checkpoint."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardline.session import session_settings
from wardline.sources.scratch import scratch_scope

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Records can arrive arbitrarily late, so state is never evicted; RocksDB keeps it off the executor heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    large_state: bool = False,
) -> StreamingQuery:
    """Process all available data and stop, or keep running if given a ``trigger_interval`` such as "1 minute"."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    # A streaming query keeps one state store per partition and, unlike a batch query, cannot coalesce small ones.
    num_partitions = spark.conf.get(
        SHUFFLE_PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)
    )
    with session_settings(
        spark,
        {
            SHUFFLE_PARTITIONS_SETTING: num_partitions,
            **(LARGE_STATE_SETTINGS if large_state else {}),
        },
    ):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
    large_state: bool = False,
) -> StreamingQuery:
    """Pass each micro-batch to ``batch_handler`` and clean up its scratch tables afterwards.

    The handler must be idempotent because the last micro-batch can be replayed after a restart.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_handler(batch_df)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start(
        stream.sparkSession, writer, checkpoint_dir, trigger_interval, large_state
    )

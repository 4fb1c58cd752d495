"""Run a handler on each micro-batch of a stream."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starcast.session import configured
from starcast.sources.storage import StoragePath

FILES_PER_BATCH = 64
# Deduplicating the feed keeps every rating id in state, so the state store must be off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    By default a job processes all available data and returns; rerun it with the same output
    directory to resume. With an ``interval``, such as ``"1 minute"``, it keeps running. A backlog
    is processed in micro-batches of up to ``files_per_batch`` files.
    """

    files_per_batch: int | None = FILES_PER_BATCH
    interval: str | None = None


def run_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output: StoragePath,
    trigger_config: TriggerConfig,
) -> None:
    """Call ``handler(batch_df, batch_id)`` for each micro-batch, checkpointing under ``output``.

    A restart can replay the last batch with the same id and rows, so ``handler`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # A stateful query commits its state only once the batch is fully consumed, so
            # materialize it even on a replay that the handler skips.
            batch_df.count()
            handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    # A query captures the session config when it starts.
    with configured(stream.sparkSession, STATE_SETTINGS):
        query = writer.option("checkpointLocation", (output / "progress").path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

"""Helpers for running streaming queries that write to warehouse tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from epistats.runtime import default_settings
from epistats.sinks.table import Table

# Takes a micro-batch and a unique batch name that is stable across replays.
BatchHandler = Callable[[DataFrame, str], object]

# Without a watermark, state outgrows the heap, so use RocksDB with changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def drain(
    stream: DataFrame, checkpoint: str, handle: BatchHandler, mode: str = "append"
) -> None:
    """Pass all data available since the checkpoint to ``handle`` in micro-batches, then stop."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handle(batch_df, f"{query_id}/{batch_id}")

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    with default_settings(stream.sparkSession, STATE_SETTINGS):
        query = writer.trigger(availableNow=True).start(checkpointLocation=checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, checkpoint: str, table: Table, key: Sequence[str]
) -> Table:
    """Upsert a streaming aggregate's changed rows into a table after every batch.

    The rows are totals, not increments, so replaying a batch is idempotent.
    """
    drain(
        aggregate_df,
        checkpoint,
        lambda updates, _: table.upsert(updates, key),
        mode="update",
    )
    return table

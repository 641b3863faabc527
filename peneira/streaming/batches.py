"""Helpers for starting streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from peneira.sinks.stored_table import BatchId, StoredTable
from peneira.workspace import scratch_space

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_state_store_lock = Lock()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is already configured."""
    with _state_store_lock:
        configured_provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        spark.conf.set(
            _STATE_STORE_PROVIDER_KEY, configured_provider or _ROCKSDB_PROVIDER
        )
        try:
            yield
        finally:
            if not configured_provider:
                spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, BatchId], object],
    checkpoint: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `handler` with each micro-batch and the `BatchId` that stored tables use to detect replays."""

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        spark = batch.sparkSession
        # The query ID is stored in the checkpoint, so it survives restarts and changes with a new checkpoint.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_space(spark):
            handler(batch, BatchId(query_id or checkpoint, batch_number))

    return start(
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint,
        every,
    )


def upsert_changes(
    aggregates: DataFrame, table: StoredTable, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into `table`. Replaying a batch is idempotent.

    Without a watermark the aggregation state grows unbounded, so it is stored off-heap.
    """
    with _use_rocksdb_state_store(aggregates.sparkSession):
        return for_each_batch(
            aggregates,
            lambda updates, _: table.upsert(updates),
            checkpoint,
            every,
            "update",
        )

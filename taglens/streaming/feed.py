"""Helpers for starting streaming queries and reading their output."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from taglens.session import default_settings
from taglens.sources.store import Store
from taglens.sources.versioned import VersionedTable

# Keyword arguments for `DataStreamWriter.trigger`, such as {"processingTime": "1 minute"}.
Trigger = Mapping[str, object]

# Process all available data in micro-batches, then stop.
AVAILABLE_NOW: Trigger = {"availableNow": True}

# State never expires here, so it must live on disk and not on the heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamHandle:
    """A streaming query and a function that reads its result as of the last committed batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then read the result."""
        self.query.awaitTermination()
        return self.read()


def start(writer: DataStreamWriter, store: Store, trigger: Trigger) -> StreamingQuery:
    """Start a query with its checkpoint location in the output directory."""
    with default_settings(store.spark, STATE_STORE_CONFIG):
        return writer.trigger(**trigger).start(
            checkpointLocation=store.path("checkpoint")
        )


def start_foreach_batch(
    stream_df: DataFrame,
    store: Store,
    trigger: Trigger,
    is_stored: Callable[[int], bool],
    write: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Call `write` with each micro-batch and its ID, skipping replays of committed batches."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if is_stored(batch_id):
            # A replayed batch must still be fully consumed, or the state store would miss it.
            batch.write.format("noop").mode("append").save()
        else:
            write(batch, batch_id)

    return start(stream_df.writeStream.foreachBatch(process_batch), store, trigger)


def start_incremental_aggregation(
    stream_df: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    table: VersionedTable,
    store: Store,
    trigger: Trigger,
) -> StreamingQuery:
    """Write each micro-batch's partial aggregates to `table`, using the batch ID as the version.

    Each batch processes only its own rows, and a batch replayed after a restart is applied once.
    """
    return start_foreach_batch(
        stream_df,
        store,
        trigger,
        is_stored=table.has_version,
        write=lambda batch, batch_id: table.update(aggregate_batch(batch), batch_id),
    )

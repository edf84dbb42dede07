"""Helpers for starting and stopping streaming queries.

Every `start_...` function in this package takes a message stream, a lake and a trigger `interval`. With
an interval, such as `"30 seconds"`, the query runs until it is stopped. Without one, it processes the
available messages and terminates. Either way, the next run resumes from the lake's checkpoint.
"""

from collections.abc import Callable
from functools import cache
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartwake.session import CODEGEN_CONFIG, configured
from cartwake.sources.files import Folder
from cartwake.sources.lake import Lake
from cartwake.sources.table import SourceOffset

# These jobs accept arbitrarily late messages, so their state is unbounded and must be kept off-heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_batches(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, SourceOffset], None],
    lake: Lake,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Call `batch_handler` with each batch's new or updated rows and a `SourceOffset` for replay detection."""

    # Batch ids restart with a new checkpoint, so they are unique only in combination with its query id.
    @cache
    def get_query_id() -> str:
        return Folder(lake.spark, lake.checkpoint(name)).read_json("metadata")["id"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_handler(batch, SourceOffset(get_query_id(), batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with configured(lake.spark, _ROCKSDB_STATE_CONFIG | CODEGEN_CONFIG):
        return writer.start(checkpointLocation=lake.checkpoint(name))


def run_until(
    query: StreamingQuery, stop_event: Event, poll_seconds: float = 0.5
) -> None:
    """Wait for a query to terminate. Once `stop_event` is set, let the current batch finish, then stop the query."""

    def get_last_batch_id() -> int | None:
        return progress.batchId if (progress := query.lastProgress) else None

    while not stop_event.is_set():
        if query.awaitTermination(poll_seconds):
            return
    completed_batch_id = get_last_batch_id()
    while not query.awaitTermination(poll_seconds):
        if (
            not query.status["isTriggerActive"]
            or get_last_batch_id() != completed_batch_id
        ):
            query.stop()

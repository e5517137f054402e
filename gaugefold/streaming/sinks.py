"""Streaming sinks that write each micro-batch to tables exactly once."""

from collections.abc import Callable, Iterable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugefold.sources.partitioned import (
    ConcurrentModificationError,
    Watermarks,
    PartitionedTable,
)

Queries = list[StreamingQuery]

# A batch is retried if another job, such as table maintenance, modified a partition concurrently.
_MAX_ATTEMPTS = 3


def start_foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, Watermarks], None],
    trigger_interval: timedelta | None,
) -> StreamingQuery:
    """Call ``write_batch(batch_df, batch_marker)`` at each interval; with None, process the available data and stop.

    Spark replays the last batch after a failure. Committing the batch marker with the data lets a
    table detect the replay. The marker is keyed by the query id, which is stored in the checkpoint,
    so a stream started from a new checkpoint is not mistaken for a replay of the old one.
    """

    def write_with_retry(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        for retries_left in reversed(range(_MAX_ATTEMPTS)):
            try:
                return write_batch(
                    batch_df, {f"stream {query_id or checkpoint}": batch_id}
                )
            except ConcurrentModificationError:
                if not retries_left:
                    raise

    trigger = (
        {"processingTime": f"{trigger_interval.total_seconds()} seconds"}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(write_with_retry)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint)
    )


def append_closed_windows(
    table: PartitionedTable, df: DataFrame, batch_marker: Watermarks
) -> None:
    """Idempotently append windowed output. A replayed batch is still evaluated to update the state store."""
    if not table.append(df, batch_marker):
        df.write.format("noop").mode("append").save()


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()

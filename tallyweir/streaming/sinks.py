"""Streaming sinks that write to tables with exactly-once semantics.

Jobs in this package return unstarted writers. Start them with your own trigger to run
continuously, or pass them to `run_available_now` from a scheduler.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyweir.sources.scratch import temporary_pins

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def apply_deliveries(
    stream: DataFrame, batch_handler: Callable[[DataFrame, str], None], checkpoint: str
) -> DataStreamWriter:
    """Pass each micro-batch to `batch_handler`, along with a delivery id to use as an idempotency key.

    After a crash, Spark replays the last micro-batch with the same batch id. The key also includes the query id
    stored in the checkpoint, so batches from a new checkpoint that restarts at 0 are not mistaken for replays.
    """

    @temporary_pins()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        batch_handler(batch_df, f"stream {query_id or checkpoint} batch {batch_id}")

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


def run_available_now(*writers: DataStreamWriter) -> None:
    """Start the streams concurrently, process all data available since their checkpoints, then stop."""
    with ExitStack() as cleanup:
        queries = []
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
            cleanup.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()

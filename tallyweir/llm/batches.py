"""Helpers for passing text to vectorised functions on the executors in size-bounded chunks.

A text is never split, so task memory scales with the chunk size or the longest text, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyweir.functions.columns import column
from tallyweir.llm.runs import balanced_slices

CHUNK_BYTES = 4 << 20

# Spark's defaults (4,096 rows, 64 MiB) suit narrow rows but not full documents, as each task buffers several batches.
TEXT_BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES * 3 // 4),
}


def configure_text_batches(spark: SparkSession) -> None:
    """Set small Parquet and Arrow batch sizes for the rest of the session, without overriding user settings."""
    for key, value in TEXT_BATCH_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def sanitize_text(text: Column | str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(text).cast("string"), F.lit("")))


def chunk_slices(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that split a string, binary or numeric list array into chunks of about `limit` bytes."""
    if pa.types.is_list(values.type):
        byte_sizes = (
            pc.list_value_length(values).fill_null(0).to_numpy()
            * values.type.value_type.byte_width
        )
    else:
        byte_sizes = pc.binary_length(values).fill_null(0).to_numpy()
    return balanced_slices(byte_sizes, limit)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column_name: str = "text",
    limit: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into chunks with about `limit` bytes in the given column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in chunk_slices(batch[column_name], limit)
        )
        # Workers are reused across tasks, so Arrow would otherwise retain the largest chunk's memory indefinitely.
        pa.default_memory_pool().release_unused()


def map_chunks(
    func: Callable[[pa.Array], pa.Array], values: Column, return_type: str
) -> Column:
    """Apply `func` to a column as an Arrow UDF, one chunk of values at a time."""

    # Spark evaluates multiple scalar UDFs over the same rows in one worker, which it would not do for iterator UDFs.
    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[row_slice]) for row_slice in chunk_slices(batch)]
        )

    return F.arrow_udf(process_batch, return_type)(values)

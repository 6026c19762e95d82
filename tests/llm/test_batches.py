"""Tests that texts reach Python workers intact, in Arrow batches of bounded size."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from tallyweir.llm.batches import (
    CHUNK_BYTES,
    TEXT_BATCH_SETTINGS,
    configure_text_batches,
)


def test_long_text_batches_do_not_exceed_chunk_size(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch(
                [[pc.sum(pc.binary_length(batch["text"])).as_py()]], ["size"]
            )

    session = spark.newSession()
    configure_text_batches(session)
    texts_df = session.range(100, numPartitions=1).select(
        F.lpad(F.col("id").cast("string"), 100_000, "x").alias("text")
    )
    sizes = [
        row.size
        for row in texts_df.mapInArrow(measure_batch_sizes, "size long").collect()
    ]
    assert sum(sizes) == 100 * 100_000
    assert max(sizes) <= CHUNK_BYTES


def test_preserves_user_configured_batch_size(spark):
    session, (overridden_key, default_key) = spark.newSession(), TEXT_BATCH_SETTINGS
    session.conf.set(overridden_key, "77")
    configure_text_batches(session)
    assert session.conf.get(overridden_key) == "77"
    assert session.conf.get(default_key) == TEXT_BATCH_SETTINGS[default_key]

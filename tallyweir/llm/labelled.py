"""Sampling of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.columns import column
from tallyweir.functions.numbers import deterministic_uniform
from tallyweir.llm.batches import sanitize_text

_SAMPLE_MARGIN = 1000


def assign_fold(row_id: Column | str, num_folds: int) -> Column:
    """Return a row's fold for held-out evaluation: the CRC-32 of its id as a string, modulo `num_folds`."""
    return F.crc32(column(row_id).cast("string")) % num_folds


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return distinct pairs of `text` and `label` (0 or 1) for the `max_rows` labelled ids with the smallest hashes.

    Labels that are null, are neither 0 nor 1, or have a null id are ignored. An id with both labels gets 1.
    Only the sampled ids are broadcast, so no text outside the sample is shuffled.
    """
    id_labels_df = labels.select(
        column(id_column).alias("id"),
        column(label_column).try_cast("int").alias("label"),
    )
    id_labels_df = id_labels_df.where(
        F.col("id").isNotNull() & F.col("label").isin(0, 1)
    )
    sample_key = deterministic_uniform(0, "id")
    sample_df = id_labels_df.groupBy("id").agg(F.max("label").alias("label"))
    # The final top-k runs in a single task, so pre-filter its input to roughly the sample size.
    sample_df = (
        sample_df.where(sample_key * sample_df.count() < 2 * max_rows + _SAMPLE_MARGIN)
        .orderBy(sample_key, "id")
        .limit(max_rows)
    )
    texts = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    return (
        texts.join(F.broadcast(sample_df), "id")
        .select(sanitize_text("text").alias("text"), "label")
        .distinct()
    )

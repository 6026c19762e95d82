"""Loads with row-, batch- or table-level quality gates that reject bad data without failing the job."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyweir.errors import verify_equal
from tallyweir.functions.numbers import total
from tallyweir.functions.rules import value_band
from tallyweir.functions.score import ALERT_THRESHOLD
from tallyweir.operators.duplicates import deduplicate_redeliveries
from tallyweir.operators.lookup import lookup_join
from tallyweir.operators.scoring import quality_scores
from tallyweir.plans.environment import MAIN_TABLE
from tallyweir.records import VALUE_RANGE
from tallyweir.sources.folders import Folder
from tallyweir.sources.scratch import pin, temporary_pins

QUARANTINE_TABLE = "quarantine"
HELD_BATCHES_TABLE = "held_batches"

log = logging.getLogger(__name__)


def quarantine_reason(bounds: tuple[float, float] = VALUE_RANGE) -> Column:
    """Return the first validation rule that a row fails, or null if the row is valid."""
    return (
        F.when(F.col("id").isNull(), "null_id")
        .when(F.col("value").isNull(), "null_value")
        .when(~F.col("value").between(*bounds), "out_of_range")
    )


@temporary_pins()
def load_with_quarantine(
    rows: DataFrame, tables: Folder, bounds: tuple[float, float] = VALUE_RANGE
) -> None:
    """Overwrite the main table with the valid rows and the quarantine table with the invalid ones.

    Valid rows get a `value_category` and invalid rows a `reason`. Redelivered rows are deduplicated,
    with their occurrence count in `copies`.
    """
    deduped_df = deduplicate_redeliveries(rows)
    reason = quarantine_reason(bounds)
    main = tables / MAIN_TABLE
    quarantine = tables / QUARANTINE_TABLE
    invalid_count = quarantine.replace(
        deduped_df.withColumn("reason", reason).where(reason.isNotNull())
    )
    valid_count = main.replace(
        deduped_df.where(reason.isNull()).withColumn(
            "value_category", value_band("value")
        )
    )
    total_copies = (
        main.read("copies long")
        .union(quarantine.read("copies long"))
        .agg(total("copies"))
        .first()[0]
    )
    verify_equal(
        "rows behind the main and quarantine tables", rows.count(), total_copies
    )
    log.info("loaded %d lines and quarantined %d", valid_count, invalid_count)


@temporary_pins()
def load_clean_batches(rows: DataFrame, tables: Folder) -> DataFrame:
    """Publish batches with no null `value`, quarantine the others in full, and return per-batch results."""
    is_null_value = F.col("value").isNull()
    rejected_batches = pin(rows.where(is_null_value).select("batch_id").distinct())
    for name, how in ((HELD_BATCHES_TABLE, "semi"), (MAIN_TABLE, "anti")):
        (tables / name).replace(
            lookup_join(
                rows,
                rejected_batches.rows,
                ["batch_id"],
                how,
                rejected_batches.size_bytes,
            )
        )

    results_df = rows.groupBy("batch_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_null_value).alias("null_values"),
        F.every(~is_null_value).alias("passed"),
        F.min(F.when(is_null_value, F.col("line_no"))).alias("first_bad_line"),
    )
    published_df = (
        (tables / MAIN_TABLE)
        .read(rows.schema)
        .groupBy("batch_id")
        .agg(F.count("*").alias("published_rows"))
    )
    return results_df.join(published_df, "batch_id", "left").fillna(
        0, ["published_rows"]
    )


@temporary_pins()
def publish_if_sound(
    candidate: DataFrame, tables: Folder, threshold: float = ALERT_THRESHOLD
) -> Row:
    """Stage the candidate, score the staged data, and publish it as the main table unless it triggers an alert.

    Returns its `quality_scores`. A rejected candidate is deleted and the main table is left unchanged.
    """
    staged_df = pin(candidate).rows
    scores = quality_scores(staged_df, threshold=threshold).first()
    if scores.alert:
        log.warning(
            "not published: the candidate scores only %.2f", scores.quality_score
        )
    else:
        (tables / MAIN_TABLE).replace(staged_df)
    return scores

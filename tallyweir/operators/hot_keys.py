"""Detect hot keys: skewed keys with too many rows for a single task."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir import settings
from tallyweir.functions.columns import column

MAX_HOT_KEYS = 10_000

_SAMPLES_PER_HOT_KEY = 100

log = logging.getLogger(__name__)


def hot_key_condition(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> Column | None:
    """Return a predicate matching all rows with a hot key, or None if there are no hot keys.

    Hot keys are detected by sampling, which affects the execution plan but never the results. Keys
    outside the top `MAX_HOT_KEYS` account for too small a fraction of the rows to matter.
    Pass `row_count`, if known, to skip sampling for small tables.
    """
    hot_threshold = settings.hot_group_rows(df.sparkSession)
    if row_count is not None and row_count <= hot_threshold:
        return None
    # Cast the keys so the predicate also works on another table whose key types have a different width.
    schema = df.schema.toNullable()
    key_hash = F.xxhash64(*(column(key).try_cast(schema[key].dataType) for key in keys))

    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_threshold)
    counts_df = (
        df.select(*map(column, keys))
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("hash"))
        .count()
    )
    hot_keys = (
        counts_df.where(F.col("count") >= hot_threshold * fraction)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if len(hot_keys) == MAX_HOT_KEYS:
        log.warning(
            "further keys of up to %d rows go to one task each",
            hot_keys[-1]["count"] / fraction,
        )
    return key_hash.isin([row["hash"] for row in hot_keys]) if hot_keys else None

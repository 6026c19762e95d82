"""Expressions for the data-quality score and its alert flag."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ALERT_THRESHOLD = 90


def score_columns(
    column_count: Column | int, threshold: float = ALERT_THRESHOLD
) -> dict[str, Column]:
    """Derive `quality_score` and `alert` from `total_records`, `null_cells` and `duplicate_count`.

    The score is 100 minus the percentage of null cells minus the percentage of duplicate rows
    (excluding first occurrences). It is floored at 0, and an empty table scores 100. The alert fires
    strictly below the threshold and uses exact arithmetic, so floating-point error cannot
    trigger it for a score of exactly 90.
    """
    total_cells = F.col("total_records") * column_count
    invalid_cells = F.col("null_cells") + F.col("duplicate_count") * column_count
    valid_cells = F.greatest(total_cells - invalid_cells, F.lit(0))
    return {
        "quality_score": F.when(
            total_cells > 0, valid_cells * 100.0 / total_cells
        ).otherwise(100.0),
        "alert": valid_cells * F.lit(Decimal(100))
        < total_cells * F.lit(Decimal(str(threshold))),
    }

"""Baseline statistics using iterative sigma clipping, which also removes outliers masked by larger ones."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir import settings
from tallyweir.functions.columns import null_as_false
from tallyweir.functions.numbers import is_finite, total
from tallyweir.operators.lookup import lookup_join
from tallyweir.operators.moments import OUTLIER_DEVIATIONS, moments, upper_limit
from tallyweir.sources.frames import union
from tallyweir.sources.scratch import pin, temporary_pins

_PERSIST_FRACTION_THRESHOLD = 0.25


def clip_outliers(
    df: DataFrame,
    by: Sequence[str],
    value_col: str = "value",
    max_passes: int = 10,
    num_stddevs: float = OUTLIER_DEVIATIONS,
) -> DataFrame:
    """Iteratively remove high outliers and return per-group statistics of the remaining finite values.

    Only high values are removed, so one upper limit per group identifies the remaining rows. Each pass
    is therefore a two-column scan and a partial aggregation, with no shuffle of the input rows.
    """
    values_df = df.where(is_finite(value_col)).select(
        *by, F.col(value_col).alias("_value")
    )
    with temporary_pins() as pin_result:
        final_stats = pin_result(
            union(_iter_finished_groups(values_df, by, max_passes, num_stddevs))
        )
    return final_stats.rows.select(
        *by,
        F.col("_passes").alias("rounds"),
        F.col("value_count").alias("kept_count"),
        (F.col("_first_count") - F.col("value_count")).alias("removed_count"),
        "avg_value",
        "stddev_value",
        "max_value",
        "converged",
    )


def _iter_finished_groups(
    values_df: DataFrame, by: Sequence[str], max_passes: int, num_stddevs: float
) -> Iterator[DataFrame]:
    """Yield the `moments` of newly converged groups after each pass, and of all remaining groups after the last."""
    limit = upper_limit(num_stddevs)
    is_active = ~F.col("converged")
    has_converged = ~null_as_false(F.col("max_value") > limit)
    active_count_expr = total(F.when(is_active, F.col("value_count")))
    aggregates = [
        *moments("_value"),
        F.coalesce(F.max("_first_count"), F.count("*")).alias("_first_count"),
    ]

    remaining_df = values_df.withColumn("_first_count", F.lit(None).cast("long"))
    scanned_count = 0
    for pass_index in range(max_passes + 1):
        state = pin(
            remaining_df.groupBy(*by)
            .agg(*aggregates)
            .withColumn("converged", has_converged),
            open_values=active_count_expr,
        )
        group_stats = state.rows.withColumn("_passes", F.lit(pass_index))
        active_count = state.metrics["open_values"]
        if pass_index == max_passes or not active_count:
            yield group_stats
            return
        yield group_stats.where(~is_active)

        limits_df = group_stats.where(is_active).select(
            *by, "_first_count", limit.alias("_limit")
        )
        remaining_df = lookup_join(
            values_df, limits_df, by, size_bytes=state.size_bytes
        ).where(F.col("_value") <= F.col("_limit"))
        # Once most of a large scan belongs to converged groups, materialize the rest so later passes read less.
        scanned_count = max(scanned_count, active_count)
        if (
            scanned_count > settings.hot_group_rows(values_df.sparkSession)
            and active_count <= scanned_count * _PERSIST_FRACTION_THRESHOLD
        ):
            remaining_df = pin(remaining_df.drop("_limit")).rows
            values_df = remaining_df.drop("_first_count")
            scanned_count = active_count

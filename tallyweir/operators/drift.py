"""Measure categorical and numeric drift per group against a baseline period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.numbers import is_finite
from tallyweir.functions.text import text_key
from tallyweir.functions.times import wall_time
from tallyweir.operators.lookup import lookup_join, null_safe_join
from tallyweir.operators.quantiles import CumulativeCounts

_VALUE_RESOLUTION = 128


def category_drift(
    df: DataFrame, by: Sequence[str], cutoff: datetime, category_col: str = "category"
) -> DataFrame:
    """Return each group's new and vanished category counts and the total variation `distance` between periods.

    Rows with a `timestamp` before `cutoff` form the baseline. The distance is null if either period is empty.
    """
    periods_df = _with_period(df, cutoff)
    counts_df = periods_df.groupBy(*by, text_key(F.col(category_col))).agg(
        *_period_counts("_baseline", "_current")
    )
    totals_df = periods_df.groupBy(*by).agg(
        *_period_counts("baseline_total", "current_total")
    )
    return (
        lookup_join(counts_df, totals_df, by)
        .groupBy(*totals_df.columns)
        .agg(
            F.count_if(F.col("_baseline") == 0).alias("new_categories"),
            F.count_if(F.col("_current") == 0).alias("vanished_categories"),
            (
                _normalize_diff(
                    F.sum(F.abs(_scaled_proportion_diff("_baseline", "_current")))
                )
                / 2
            ).alias("distance"),
        )
        .withColumnsRenamed(
            {"baseline_total": "baseline_rows", "current_total": "current_rows"}
        )
    )


def value_drift(
    df: DataFrame, by: Sequence[str], cutoff: datetime, value_col: str = "value"
) -> DataFrame:
    """Return the period means and exact Kolmogorov-Smirnov distance for groups with finite values in both periods.

    Within a value bucket, the gap between the empirical CDFs is largest if all of one period's rows come
    first. Only buckets where this upper bound reaches the maximum gap at any bucket boundary are sorted.
    """
    finite_df = _with_period(df, cutoff).where(is_finite(value_col))
    is_baseline = F.col("_is_baseline")
    counts = CumulativeCounts(
        finite_df,
        by,
        value_col,
        {"baseline": is_baseline, "current": ~is_baseline},
        _VALUE_RESOLUTION,
    )
    cdf_gap = F.abs(_scaled_proportion_diff("baseline_through", "current_through"))
    gap_upper_bound = F.greatest(
        _scaled_proportion_diff("baseline_through", "current_before"),
        -_scaled_proportion_diff("baseline_before", "current_through"),
    )
    candidate_buckets_df = (
        counts.by_cell()
        .where((F.col("baseline_total") > 0) & (F.col("current_total") > 0))
        .withColumn("_widest_at_ends", F.max(cdf_gap).over(Window.partitionBy(*by)))
        .where(gap_upper_bound >= F.col("_widest_at_ends"))
    )
    distances_df = (
        counts.by_value(candidate_buckets_df)
        .groupBy(*by)
        .agg(F.max(_normalize_diff(cdf_gap)).alias("ks_distance"))
    )
    stats_df = finite_df.groupBy(*by).agg(
        *_period_counts("baseline_rows", "current_rows"),
        F.avg(F.when(is_baseline, F.col(value_col))).alias("baseline_avg"),
        F.avg(F.when(~is_baseline, F.col(value_col))).alias("current_avg"),
    )
    return null_safe_join(stats_df, distances_df, by)


def _with_period(df: DataFrame, cutoff: datetime) -> DataFrame:
    timestamped_df = df.where(F.col("timestamp").isNotNull())
    return timestamped_df.withColumn(
        "_is_baseline", F.col("timestamp") < wall_time(cutoff)
    )


def _period_counts(baseline_alias: str, current_alias: str) -> list[Column]:
    return [
        F.count_if("_is_baseline").alias(baseline_alias),
        F.count_if(~F.col("_is_baseline")).alias(current_alias),
    ]


def _scaled_proportion_diff(baseline_col: str, current_col: str) -> Column:
    """Return the baseline minus the current proportion, cross-multiplied so equal proportions give exactly 0."""
    baseline_count = F.col(baseline_col).cast("double")
    current_count = F.col(current_col).cast("double")
    return baseline_count * F.col("current_total") - current_count * F.col(
        "baseline_total"
    )


def _normalize_diff(scaled_diff: Column) -> Column:
    return F.try_divide(
        scaled_diff, F.col("baseline_total").cast("double") * F.col("current_total")
    )

"""Numerically stable count, mean and standard deviation aggregates that can be stored and merged."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyweir.functions.columns import column
from tallyweir.functions.numbers import is_finite

OUTLIER_DEVIATIONS = 3.0

# Scaling down by this power of two keeps sums of squares from overflowing, even for the largest doubles.
_RESCALE_FACTOR = 2.0**600


def moments(value: Column | str) -> list[Column]:
    """Return aggregates for `value_count`, `min_value`, `max_value`, `avg_value` and the sample `stddev_value`.

    Nulls are ignored. Identical values get their exact value as the mean and a standard deviation of 0,
    so rounding error cannot cause false outliers. If finite values overflow the intermediate sums, the
    statistics are computed from scaled-down values instead.
    """
    value = column(value)
    min_value, max_value = F.min(value), F.max(value)
    all_finite = is_finite(min_value.cast("double")) & is_finite(
        max_value.cast("double")
    )

    def aggregate_without_overflow(agg_func: Callable[[Column], Column]) -> Column:
        rescaled = agg_func(value * (1 / _RESCALE_FACTOR)) * _RESCALE_FACTOR
        return F.when(all_finite & ~is_finite(agg_func(value)), rescaled).otherwise(
            agg_func(value)
        )

    return _moment_columns(
        F.count(value),
        min_value,
        max_value,
        aggregate_without_overflow(F.avg),
        aggregate_without_overflow(F.stddev_samp),
    )


def pool_moments(
    partials_df: DataFrame, keys: Sequence[str], *other_aggregates: Column
) -> DataFrame:
    """Merge a small number of partial `moments` rows per key into overall statistics.

    Variances are combined around the pooled mean (Chan, Golub and LeVeque, 1979). Raw sums of squares
    would suffer catastrophic cancellation when the mean is large relative to the standard deviation.
    """
    count = F.col("value_count")
    mean = F.col("avg_value")
    with_mean_df = partials_df.withColumn(
        "_mean", pooled_mean(count, mean, Window.partitionBy(*keys))
    )
    within_squares = F.coalesce(F.col("stddev_value") ** 2 * (count - 1), F.lit(0.0))
    total_squares = F.sum(within_squares + count * (mean - F.col("_mean")) ** 2)
    stddev = F.when(F.sum(count) > 1, F.sqrt(total_squares / (F.sum(count) - 1)))
    return with_mean_df.groupBy(*keys).agg(
        *other_aggregates,
        *_moment_columns(
            F.sum(count), F.min("min_value"), F.max("max_value"), F.max("_mean"), stddev
        ),
    )


def pooled_mean(count: Column, mean: Column, window: WindowSpec) -> Column:
    """Return the count-weighted mean over `window`. The result is exact when all partial means are equal."""
    weighted_mean = F.try_divide(
        F.sum(count * mean).over(window), F.sum(count).over(window)
    )
    return F.least(
        F.greatest(weighted_mean, F.min(mean).over(window)), F.max(mean).over(window)
    )


def upper_limit(num_stddevs: float = OUTLIER_DEVIATIONS) -> Column:
    """Return the mean plus `num_stddevs` standard deviations, using the columns produced by `moments`."""
    return F.col("avg_value") + num_stddevs * F.col("stddev_value")


def _moment_columns(
    count: Column, min_value: Column, max_value: Column, mean: Column, stddev: Column
) -> list[Column]:
    is_constant = (
        (min_value == max_value) & is_finite(min_value.cast("double")) & (count > 1)
    )
    return [
        count.alias("value_count"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
        F.when(is_constant, min_value.cast("double"))
        .otherwise(mean)
        .alias("avg_value"),
        F.when(is_constant, 0.0).otherwise(stddev).alias("stddev_value"),
    ]

"""Fit low, medium and high bands to each feed's value distribution."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.rules import Bands
from tallyweir.operators.lookup import lookup_join
from tallyweir.records import VALUE_RANGE

# Pickle the UDF helpers below by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELLS = 64
_BINS = 256


def fit_bands(
    df: DataFrame,
    by: Sequence[str],
    value_col: str = "value",
    bounds: tuple[float, float] = VALUE_RANGE,
) -> DataFrame:
    """Split each group's values within `bounds` into three bands that minimize the squared error.

    Spark reduces a group of any size to a few hundred ordered bins. All pairs of cut points between
    bins are then evaluated, so unlike k-means the search cannot stop at a poor local optimum. Groups
    with fewer than three distinct values get no bands.
    """
    bins = _bin_values(
        df.select(*by, F.col(value_col).alias("_value")).where(
            F.col("_value").between(*bounds)
        ),
        by,
        bounds,
    )
    sorted_bins = F.sort_array(
        F.collect_list(F.struct("min_value", "max_value", "record_count", "avg_value"))
    )
    histograms = (
        bins.groupBy(*by).agg(sorted_bins.alias("bins")).where(F.size("bins") >= 3)
    )
    best_cuts_udf = F.pandas_udf(_best_cuts, "array<int>")
    indexed_bins = histograms.withColumn(
        "cuts", best_cuts_udf("bins.record_count", "bins.avg_value")
    ).select(*by, "cuts", F.posexplode("bins").alias("place", "bin"))
    low, medium, high = Bands().labels
    bin_index, cuts = F.col("place"), F.col("cuts")
    band = (
        F.when(bin_index < cuts[0], low)
        .when(bin_index < cuts[1], medium)
        .otherwise(high)
    )
    min_value = F.min("bin.min_value")
    max_value = F.max("bin.max_value")
    count = F.sum("bin.record_count")
    mean = F.sum(F.col("bin.record_count") * F.col("bin.avg_value")) / count
    return indexed_bins.groupBy(*by, band.alias("value_category")).agg(
        count.alias("record_count"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
        F.least(F.greatest(mean, min_value), max_value).alias("avg_value"),
    )


def _bin_values(
    df: DataFrame, by: Sequence[str], bounds: tuple[float, float]
) -> DataFrame:
    """Build an adaptive histogram per group by subdividing only its non-empty cells into bins."""
    value = F.col("_value")
    bucketed_df = df.withColumn(
        "_cell", F.floor((value - bounds[0]) * (_CELLS / (bounds[1] - bounds[0])))
    )
    cell_ranges = (
        bucketed_df.groupBy(*by, "_cell")
        .agg(F.min(value).alias("_low"), F.max(value).alias("_high"))
        .withColumn(
            "_parts", F.ceil(_BINS / F.count("*").over(Window.partitionBy(*by)))
        )
    )
    # A cell's minimum and maximum get their own bins, so three distinct values always produce three bins.
    interior_index = F.floor(
        (value - F.col("_low")) / (F.col("_high") - F.col("_low")) * F.col("_parts")
    )
    bin_index = (
        F.when(value == F.col("_low"), -1)
        .when(value == F.col("_high"), _BINS + 1)
        .otherwise(interior_index)
    )
    return (
        lookup_join(bucketed_df, cell_ranges, [*by, "_cell"])
        .groupBy(*by, "_cell", bin_index)
        .agg(
            F.count("*").alias("record_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("avg_value"),
        )
    )


def _best_cuts(counts: pd.Series, means: pd.Series) -> pd.Series:
    return pd.Series(
        [_search_cuts(*group) for group in zip(counts, means)], dtype=object
    )


def _search_cuts(counts: np.ndarray, means: np.ndarray) -> list[int]:
    """Return the indices of the first bins of the medium and high bands.

    Maximizes the between-band sum of squares, which is equivalent to minimizing the within-band error.
    """
    cum_counts = np.cumsum(counts)
    cum_sums = np.cumsum(counts * (means - np.average(means, weights=counts)))
    low_end, medium_end = np.triu_indices(len(counts) - 1, k=1)
    between_sum_squares = (
        cum_sums[low_end] ** 2 / cum_counts[low_end]
        + (cum_sums[medium_end] - cum_sums[low_end]) ** 2
        / (cum_counts[medium_end] - cum_counts[low_end])
        + (cum_sums[-1] - cum_sums[medium_end]) ** 2
        / (cum_counts[-1] - cum_counts[medium_end])
    )
    best_index = between_sum_squares.argmax()
    return [low_end[best_index] + 1, medium_end[best_index] + 1]

"""Pairwise covariance and correlation statistics for wide tables."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.columns import column
from tallyweir.operators.moments import pooled_mean
from tallyweir.operators.profiles import float_columns
from tallyweir.sources.frames import create_report_df

# Pickle the NumPy helpers below by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MOMENT_FIELDS = (
    "pair_count",
    "mean_a",
    "mean_b",
    "squares_a",
    "squares_b",
    "products",
)
_PARTIAL_SCHEMA = "pair long, " + ", ".join(f"{name} double" for name in _MOMENT_FIELDS)

# Below this ratio of centred to raw sums of squares, cancellation has lost too much precision.
_CANCELLATION_THRESHOLD = 1e-4


def pair_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute moments for each column pair, including self-pairs, over rows where both are finite.

    Returns `pair_count`, both means, both centred sums of `squares` and the sum of centred `products`.

    Hundreds of `corr` aggregates exceed codegen limits. Instead, each task uses matrix products to
    compute one partial aggregate per pair, and Spark merges the partials.
    """
    numeric_df = df.select(*(column(name).cast("double") for name in columns))
    indices_a, indices_b = np.triu_indices(len(columns))
    pair_rows = [
        (pair_id, columns[a], columns[b])
        for pair_id, (a, b) in enumerate(zip(indices_a, indices_b))
    ]
    pairs_df = create_report_df(
        df.sparkSession, pair_rows, "pair long, column_a string, column_b string"
    )

    count = F.col("pair_count")
    pair_window = Window.partitionBy("pair")
    partials_df = numeric_df.mapInArrow(_aggregate_partition, _PARTIAL_SCHEMA).where(
        count > 0
    )
    pooled_means = {
        f"_{name}": pooled_mean(count, F.col(name), pair_window)
        for name in ("mean_a", "mean_b")
    }
    with_means_df = partials_df.withColumns(pooled_means)
    delta_a = F.col("mean_a") - F.col("_mean_a")
    delta_b = F.col("mean_b") - F.col("_mean_b")
    merged_df = with_means_df.groupBy("pair").agg(
        F.sum(count).cast("long").alias("pair_count"),
        F.max("_mean_a").alias("mean_a"),
        F.max("_mean_b").alias("mean_b"),
        F.sum(F.col("squares_a") + count * delta_a * delta_a).alias("squares_a"),
        F.sum(F.col("squares_b") + count * delta_b * delta_b).alias("squares_b"),
        F.sum(F.col("products") + count * delta_a * delta_b).alias("products"),
    )
    return (
        pairs_df.join(merged_df, "pair", "left").fillna(0, ["pair_count"]).drop("pair")
    )


def correlations(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the Pearson correlation of each column pair, or null if either is constant on their shared rows."""
    denominator = F.sqrt("squares_a") * F.sqrt("squares_b")
    coefficient = F.greatest(
        F.least(F.col("products") / denominator, F.lit(1.0)), F.lit(-1.0)
    )
    return (
        pair_moments(df, sorted(columns or float_columns(df)))
        .where(F.col("column_a") != F.col("column_b"))
        .withColumn(
            "correlation",
            F.when((denominator > 0) & (denominator < np.inf), coefficient),
        )
        .select("column_a", "column_b", "pair_count", "correlation")
    )


def _aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments = None
    with np.errstate(all="ignore"):
        for batch in batches:
            batch_moments = _compute_batch_moments(
                np.array([col.to_numpy(zero_copy_only=False) for col in batch.columns])
            )
            moments = (
                batch_moments
                if moments is None
                else _merge_moments(moments, batch_moments)
            )
    if moments is not None:
        yield pa.record_batch(
            [np.arange(moments.shape[1]), *moments], names=["pair", *_MOMENT_FIELDS]
        )


def _compute_batch_moments(values: np.ndarray) -> np.ndarray:
    """Compute `_MOMENT_FIELDS` for each column pair from an array of shape (columns, rows)."""
    finite_mask = np.isfinite(values)
    shifts = np.array(
        [col[mask][0] if mask.any() else 0.0 for col, mask in zip(values, finite_mask)]
    )
    shifted = np.where(finite_mask, values - shifts[:, None], 0.0)
    weights = finite_mask.astype(float)
    counts = weights @ weights.T
    sums = shifted @ weights.T
    raw_squares = shifted**2 @ weights.T
    shifted_means = sums / np.maximum(counts, 1)
    means = shifts[:, None] + shifted_means
    squares = raw_squares - sums * shifted_means
    products = shifted @ shifted.T - sums * shifted_means.T

    a, b = np.triu_indices(len(values))
    moments = np.array(
        [
            counts[a, b],
            means[a, b],
            means[b, a],
            squares[a, b],
            squares[b, a],
            products[a, b],
        ]
    )
    is_unstable = ~(squares >= raw_squares * _CANCELLATION_THRESHOLD) & (counts > 0)
    for pair_id in np.flatnonzero(is_unstable[a, b] | is_unstable[b, a]):
        both_finite = finite_mask[a[pair_id]] & finite_mask[b[pair_id]]
        moments[:, pair_id] = _compute_pair_moments(
            values[a[pair_id], both_finite], values[b[pair_id], both_finite]
        )
    return moments


def _compute_pair_moments(a: np.ndarray, b: np.ndarray) -> list[float]:
    """Compute `_MOMENT_FIELDS` for one pair, centred on its own means. Constants get exactly zero variance."""
    mean_a, mean_b = (values[0] + (values - values[0]).mean() for values in (a, b))
    a, b = a - mean_a, b - mean_b
    return [len(a), mean_a, mean_b, a @ a, b @ b, a @ b]


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    counts = left[0] + right[0]
    right_weight = right[0] / np.maximum(counts, 1)
    delta_a, delta_b = deltas = right[1:3] - left[1:3]
    centred_sums = (
        left[3:]
        + right[3:]
        + left[0] * right_weight * np.array([delta_a**2, delta_b**2, delta_a * delta_b])
    )
    merged = np.vstack([counts, left[1:3] + deltas * right_weight, centred_sums])
    return np.where(left[0] == 0, right, np.where(right[0] == 0, left, merged))

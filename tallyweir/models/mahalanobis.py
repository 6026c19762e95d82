"""Detect multivariate outliers using the Mahalanobis distance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.columns import all_of, column, null_as_false
from tallyweir.functions.numbers import is_finite
from tallyweir.operators.covariance import pair_moments

# The 99.9th percentile of chi-squared with 16 degrees of freedom.
SIXTEEN_MEASURE_LIMIT = 39.25

# A correlation matrix whose condition number reaches this limit is treated as numerically singular.
_MAX_CONDITION_NUMBER = 1e13


@dataclass(frozen=True)
class MahalanobisModel:
    """The mean vector of the measures and a `whitening` matrix that decorrelates and standardizes them.

    Both are None if the covariance is undefined or singular.
    """

    measures: Sequence[str]
    mean: np.ndarray | None = None
    whitening: np.ndarray | None = None

    @classmethod
    def fit(cls, rows: DataFrame, measures: Sequence[str]) -> MahalanobisModel:
        """Fit in a single scan, using only the rows in which every measure is finite."""
        pairs = pair_moments(
            rows.where(all_of(map(is_finite, measures))), measures
        ).collect()
        sample_count = pairs[0].pair_count
        if sample_count <= len(measures):
            return cls(measures)
        mean = np.empty(len(measures))
        covariance = np.empty((len(measures), len(measures)))
        for pair in pairs:
            i = measures.index(pair.column_a)
            j = measures.index(pair.column_b)
            mean[i] = pair.mean_a
            covariance[i, j] = covariance[j, i] = pair.products / (sample_count - 1)

        stddev = np.sqrt(np.diag(covariance))
        if not (np.isfinite(covariance).all() and stddev.all()):
            return cls(measures)
        # Use correlation rather than covariance so that the singularity check is scale-invariant.
        correlation = covariance / stddev / stddev[:, None]
        eigenvalues = np.linalg.eigvalsh(correlation)
        if eigenvalues[0] * _MAX_CONDITION_NUMBER <= eigenvalues[-1]:
            return cls(measures)
        return cls(
            measures, mean, np.linalg.inv(np.linalg.cholesky(correlation)) / stddev
        )

    def score(self, rows: DataFrame, limit: float) -> DataFrame:
        """Add `score` (the squared Mahalanobis distance, null for incomplete rows) and `is_outlier`."""
        if self.whitening is None:
            return rows.withColumns(
                {"score": F.lit(None).cast("double"), "is_outlier": F.lit(False)}
            )
        mean, whitening = self.mean, self.whitening

        # Use a UDF: as a column expression, the matrix product is too large for JVM code generation.
        @F.arrow_udf("double")
        def compute_squared_distance(*measures: pa.Array) -> pa.Array:
            values = np.array(
                [measure.to_numpy(zero_copy_only=False) for measure in measures]
            )
            with np.errstate(all="ignore"):
                squared_distances = np.square(whitening @ (values - mean[:, None])).sum(
                    axis=0
                )
            return pa.array(squared_distances, mask=~np.isfinite(values).all(axis=0))

        scored_df = rows.withColumn(
            "score",
            compute_squared_distance(
                *(column(name).cast("double") for name in self.measures)
            ),
        )
        return scored_df.withColumn("is_outlier", null_as_false(F.col("score") > limit))

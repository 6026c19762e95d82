"""Impute missing values from a record's other measures."""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.columns import sum_columns, column
from tallyweir.functions.numbers import finite_or_null, is_finite
from tallyweir.operators.profiles import unpivot_columns
from tallyweir.operators.sketches import quantiles_from_sketch, build_value_sketches

_TAIL_FRACTION = 0.05
_RIDGE = 1e-4
_IRLS_ITERATIONS = 3

# In units of `RobustRange.width`: the residual at which a row's weight halves, and the feature
# magnitude above which the row is downweighted.
_ERROR_SCALE = 0.25
_EXTREME_READING_THRESHOLD = 2.0


@dataclass(frozen=True)
class RobustRange:
    """A measure's median and the `width` of its interquantile range, which excludes the tails."""

    median: float
    width: float

    def scaled(self, col_name: str) -> Column:
        """Center the column on the median and scale it by `width`. Null and non-finite values become 0."""
        return (
            F.coalesce(finite_or_null(col_name), F.lit(self.median)) - self.median
        ) * (1 / self.width)


@dataclass(frozen=True)
class ImputationModel:
    """Robust linear regression with Cauchy loss. Outliers are downweighted in the fit but left unchanged."""

    intercept: float | None
    weights: Mapping[str, float]
    ranges: Mapping[str, RobustRange]

    @classmethod
    def fit(
        cls, rows: DataFrame, measures: Sequence[str], target: str = "value"
    ) -> ImputationModel:
        """Fit on the rows with a finite target, excluding measures that are entirely missing or constant."""
        rows = rows.where(is_finite(target))
        ranges = _estimate_robust_ranges(rows, [target, *measures])
        if target not in ranges:
            return cls(None, {}, ranges)
        usable_cols = [
            name
            for name, col_range in ranges.items()
            if sys.float_info.min <= col_range.width < math.inf
        ]
        feature_cols = [name for name in usable_cols if name != target]
        target_range = ranges[target]
        if target not in usable_cols or not feature_cols:
            return cls(target_range.median, {}, ranges)

        model = cls(target_range.median, dict.fromkeys(feature_cols, 0.0), ranges)
        for _ in range(_IRLS_ITERATIONS):
            model = model._reweighted(rows, target)
        return model

    def _reweighted(self, rows: DataFrame, target: str) -> ImputationModel:
        """Run one IRLS iteration, downweighting rows with large residuals or extreme feature values."""
        target_range = self.ranges[target]
        scaled_df = rows.select(
            F.array(
                F.lit(1.0), *(self.ranges[name].scaled(name) for name in self.weights)
            ).alias("readings"),
            target_range.scaled(target).alias("label"),
            (
                (column(target) - self.prediction())
                / (_ERROR_SCALE * target_range.width)
            ).alias("error"),
        )
        max_magnitude = F.greatest(
            F.array_max("readings"),
            -F.array_min("readings"),
            F.lit(_EXTREME_READING_THRESHOLD),
        )
        # Scale each row by the square root of its weight so that squared terms cannot overflow.
        weighted_df = scaled_df.withColumn(
            "root", _EXTREME_READING_THRESHOLD / max_magnitude / F.hypot(1.0, "error")
        )

        def apply_weight(value: Column) -> Column:
            return F.nanvl(value * F.col("root"), F.lit(0.0))

        features = array_to_vector(F.transform("readings", apply_weight))
        training_df = weighted_df.select(
            features.alias("features"), apply_weight(F.col("label")).alias("label")
        )
        glm = GeneralizedLinearRegression(
            family="gaussian", regParam=_RIDGE, fitIntercept=False
        ).fit(training_df)
        offset, *weights = (glm.coefficients.toArray() * target_range.width).tolist()
        return replace(
            self,
            intercept=target_range.median + offset,
            weights=dict(zip(self.weights, weights)),
        )

    def prediction(self) -> Column:
        """Return the prediction, clamped to the finite double range, or null if the model is untrained."""
        if self.intercept is None:
            return F.lit(None).cast("double")
        terms = (
            self.ranges[name].scaled(name) * weight
            for name, weight in self.weights.items()
            if weight
        )
        max_double = F.lit(sys.float_info.max)
        return F.greatest(
            F.least(self.intercept + sum_columns(terms), max_double), -max_double
        )

    def median_error(
        self, holdout_df: DataFrame, target: str = "value"
    ) -> float | None:
        """Return the approximate median absolute error on a holdout set."""
        return holdout_df.agg(
            F.percentile_approx(F.abs(finite_or_null(target) - self.prediction()), 0.5)
        ).first()[0]

    def fill(self, rows: DataFrame, target: str = "value") -> DataFrame:
        """Add `predicted_value` and `filled_value`, which is the target if finite and the prediction otherwise."""
        predicted_df = rows.withColumn("predicted_value", self.prediction())
        return predicted_df.withColumn(
            "filled_value", F.coalesce(finite_or_null(target), "predicted_value")
        )


def _estimate_robust_ranges(
    rows: DataFrame, col_names: Sequence[str]
) -> dict[str, RobustRange]:
    """Estimate a `RobustRange` for each column that has finite values, using sketches merged across tasks."""
    unpivoted_df = unpivot_columns(
        rows, {name: column(name).cast("double") for name in col_names}, "value"
    )
    quantiles = quantiles_from_sketch([_TAIL_FRACTION, 0.5, 1 - _TAIL_FRACTION])
    stats = (
        build_value_sketches(unpivoted_df, ["column_name"])
        .where("value_count > 0")
        .select("column_name", quantiles)
        .collect()
    )
    ranges = {
        name: RobustRange(median, high - low) for name, (low, median, high) in stats
    }
    return {name: ranges[name] for name in col_names if name in ranges}

"""Rank delivered batches by their probability of rejection in manual review."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.columns import sum_columns
from tallyweir.functions.numbers import (
    bitmap_bit_mask,
    finite_or_null,
    is_finite,
    bitmap_word_index,
)
from tallyweir.operators.lookup import lookup_join
from tallyweir.records import VALUE_RANGE

# Indicators of poor batch quality, each in the range [0, 1].
FEATURES = (
    "lost",
    "missing_lines",
    "repeats",
    "stuck",
    "null_values",
    "null_times",
    "null_ids",
    "out_of_bounds",
)

_PRIOR_BATCHES = 0.5


def batch_features(
    manifests: DataFrame, records: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Return each manifest with its batch's `received_rows` and `FEATURES` columns."""
    lower_bound = F.coalesce("lower_bound", F.lit(VALUE_RANGE[0]))
    upper_bound = F.coalesce("upper_bound", F.lit(VALUE_RANGE[1]))
    violations = {
        "null_values": F.col("value").isNull(),
        "null_times": F.col("timestamp").isNull(),
        "null_ids": F.col("id").isNull(),
        "out_of_bounds": ~F.col("value").between(lower_bound, upper_bound),
    }
    count_conditions = {
        **violations,
        "received_rows": F.lit(True),
        "readings": is_finite("value"),
    }
    batch_stats = (
        lookup_join(
            records,
            feeds.select("feed_id", "lower_bound", "upper_bound"),
            ["feed_id"],
            "left",
        )
        .groupBy("batch_id", bitmap_word_index("line_no"))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.bit_count(F.bit_or(bitmap_bit_mask("line_no"))).alias("lines"),
            F.min(finite_or_null("value")).alias("least"),
            F.max(finite_or_null("value")).alias("greatest"),
        )
        .groupBy("batch_id")
        .agg(
            *(F.sum(name).alias(name) for name in [*count_conditions, "lines"]),
            (F.min("least") == F.max("greatest")).alias("is_constant"),
        )
    )
    features = {
        "lost": F.col("received_rows").isNull(),
        "missing_lines": 1
        - F.try_divide("lines", F.greatest("declared_rows", "lines")),
        "repeats": 1 - F.col("lines") / F.col("received_rows"),
        "stuck": F.col("is_constant") & (F.least("readings", "lines") > 2),
        **{name: F.col(name) / F.col("received_rows") for name in violations},
    }
    return manifests.join(batch_stats, "batch_id", "left").select(
        *manifests.columns,
        F.coalesce("received_rows", F.lit(0)).alias("received_rows"),
        *(
            F.coalesce(features[name].cast("double"), F.lit(0.0)).alias(name)
            for name in FEATURES
        ),
    )


@dataclass(frozen=True)
class RejectionModel:
    """Logistic regression on `FEATURES`. An untrained model predicts a risk of 0.5 for every batch."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(cls, batches: DataFrame) -> RejectionModel:
        """Fit on the batches with a non-null `rejected` label. Return an untrained model unless both classes occur."""
        labelled_df, labelled_count = _get_labelled_batches(batches)
        if not labelled_count:
            return cls()
        training_df = labelled_df.withColumn(
            "features", array_to_vector(F.array(*FEATURES))
        )
        # With so few features, IRLS needs far fewer passes than L-BFGS.
        glm = GeneralizedLinearRegression(
            family="binomial", regParam=_PRIOR_BATCHES / labelled_count, tol=0.01
        ).fit(training_df)
        return cls(
            glm.intercept, dict(zip(FEATURES, glm.coefficients.toArray().tolist()))
        )

    def risk(self) -> Column:
        """Return the predicted probability of rejection."""
        log_odds = self.intercept + sum_columns(
            F.col(name) * weight for name, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-log_odds))

    def ranking_quality(self, batches: DataFrame) -> float | None:
        """Return the area under the ROC curve, or None unless both classes occur.

        This is the fraction of (rejected, accepted) pairs ranked correctly, with ties counting as half.
        """
        labelled_df, labelled_count = _get_labelled_batches(batches)
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
        return (
            evaluator.evaluate(labelled_df.withColumn("risk", self.risk()))
            if labelled_count
            else None
        )


def _get_labelled_batches(batches: DataFrame) -> tuple[DataFrame, int]:
    """Return the reviewed batches with a `label` column, and their count (0 unless both classes occur)."""
    labelled_df = batches.where(F.col("rejected").isNotNull()).withColumn(
        "label", F.col("rejected").cast("double")
    )
    labelled_count, rejected_count = labelled_df.agg(
        F.count("*"), F.count_if("rejected")
    ).first()
    return labelled_df, labelled_count if 0 < rejected_count < labelled_count else 0

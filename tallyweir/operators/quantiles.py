"""Exact per-group quantiles and cumulative counts that sort only a small subset of the values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.columns import any_of
from tallyweir.functions.numbers import is_finite, ceil_fraction
from tallyweir.operators.lookup import lookup_join
from tallyweir.operators.ordered import running_totals
from tallyweir.sources.scratch import pin


def value_cell(value: str, resolution: int = 64) -> Column:
    """Map a finite value to an order-preserving, log-scale bucket index.

    Moving away from 0, each bucket is about 1/`resolution` wider than the last, so the bucket count is bounded.
    """
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * resolution)


@dataclass(frozen=True)
class CumulativeCounts:
    """Per-group cumulative counts, ordered by finite value, of the rows matching each named condition.

    `by_cell` computes counts at the `value_cell` bucket boundaries in one scan, with a shuffle size independent
    of the row count. The caller filters to the few candidate buckets, and `by_value` sorts only their rows.
    """

    rows: DataFrame
    keys: Sequence[str]
    value: str
    conditions: Mapping[str, Column]
    fineness: int = 64

    def by_cell(self) -> DataFrame:
        """Return cumulative counts per group and non-empty bucket.

        `<name>_before` excludes the bucket, `<name>_through` includes it and `<name>_total` covers the group.
        """
        df = (
            self._celled()
            .groupBy(*self.keys, "_cell")
            .agg(*(F.sum(name).alias(name) for name in self.conditions))
        )
        running_window = Window.partitionBy(*self.keys).orderBy("_cell")
        group_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        counts = {}
        for name in self.conditions:
            counts[f"{name}_before"] = F.sum(name).over(running_window) - F.col(name)
            counts[f"{name}_through"] = F.sum(name).over(running_window)
            counts[f"{name}_total"] = F.sum(name).over(group_window)
        return df.withColumns(counts).drop(*self.conditions)

    def by_value(self, buckets_df: DataFrame) -> DataFrame:
        """Return `<name>_through` and `<name>_total` for each distinct value in the selected `by_cell` buckets."""
        join_keys = [*self.keys, "_cell"]
        count_cols = [
            f"{name}_{suffix}"
            for name in self.conditions
            for suffix in ("before", "total")
        ]
        candidates = pin(
            lookup_join(
                self._celled(), buckets_df.select(*join_keys, *count_cols), join_keys
            )
        )
        measures = {name: F.col(name) for name in self.conditions}
        totals_df = running_totals(
            candidates.rows,
            [*join_keys, *count_cols],
            [self.value],
            measures,
            candidates.count,
        )
        return totals_df.withColumns(
            {
                f"{name}_through": F.col(f"{name}_before") + F.col(name)
                for name in measures
            }
        )

    def _celled(self) -> DataFrame:
        bucket = value_cell(self.value, self.fineness)
        flags = (
            condition.cast("long").alias(name)
            for name, condition in self.conditions.items()
        )
        return self.rows.where(is_finite(self.value)).select(
            *self.keys, self.value, bucket.alias("_cell"), *flags
        )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's `value_count` and its exact nearest-rank quantile for each probability.

    Non-finite values are ignored, and results are not interpolated.
    """
    counts = CumulativeCounts(df, keys, value, {"_rows": F.lit(True)})
    ranks = {
        name: ceil_fraction("_rows_total", probability)
        for name, probability in probabilities.items()
    }
    count_before = F.col("_rows_before")
    count_through = F.col("_rows_through")
    contains_quantile = any_of(
        (count_before < rank) & (rank <= count_through) for rank in ranks.values()
    )
    return (
        counts.by_value(counts.by_cell().where(contains_quantile))
        .groupBy(*keys, F.col("_rows_total").alias("value_count"))
        .agg(
            *(
                F.min(F.when(count_through >= rank, F.col(value))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )

"""Outlier detection using z-scores, the interquartile range (IQR) and trailing baselines."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tallyweir.functions.columns import any_null, column
from tallyweir.functions.numbers import is_finite
from tallyweir.operators.duplicates import (
    drop_exact_duplicates,
    deduplicate_redeliveries,
)
from tallyweir.operators.lookup import lookup_join
from tallyweir.operators.moments import (
    OUTLIER_DEVIATIONS,
    moments,
    pool_moments,
    upper_limit,
)
from tallyweir.operators.quantiles import exact_quantiles
from tallyweir.records import LINE_KEY_COLUMNS

QUARTILES = {"q1": Fraction(1, 4), "median_value": Fraction(1, 2), "q3": Fraction(3, 4)}

_BUCKETS_PER_RANK = 8


def value_statistics(
    rows: DataFrame, value: str = "value", *extra_aggs: Column
) -> DataFrame:
    """Return one row with the count, min, max, mean and sample standard deviation of the non-null values."""
    return rows.agg(*moments(column(value).cast("double")), *extra_aggs)


@dataclass(frozen=True)
class OutlierRule:
    """Flags values strictly more than `deviations` standard deviations above the table's mean.

    Low values are flagged only if `both_tails` is set. Nothing is flagged unless the mean and
    standard deviation are finite.
    """

    value: str
    statistics: Row
    deviations: float = OUTLIER_DEVIATIONS
    both_tails: bool = False

    @classmethod
    def fit(
        cls, rows: DataFrame, value: str = "value", *extra_aggs: Column, **options
    ) -> OutlierRule:
        """Compute the mean, standard deviation and any extra aggregates in one scan, stored in `statistics`."""
        return cls(value, value_statistics(rows, value, *extra_aggs).first(), **options)

    @property
    def threshold(self) -> float | None:
        """The upper threshold, or None if the standard deviation is zero, null or not finite."""
        if not self.statistics.stddev_value:
            return None
        upper_bound = (
            self.statistics.avg_value + self.deviations * self.statistics.stddev_value
        )
        return upper_bound if math.isfinite(upper_bound) else None

    def is_outlier(self) -> Column:
        """Build the outlier predicate from literals, so Parquet predicate pushdown can skip row groups."""
        if self.threshold is None:
            return F.lit(False)
        is_high = column(self.value) > self.threshold
        is_low = (
            column(self.value)
            < self.statistics.avg_value - self.deviations * self.statistics.stddev_value
        )
        return is_high | is_low if self.both_tails else is_high


def outlier_rows(rows: DataFrame, value: str = "value", **options) -> DataFrame:
    """Return the rows flagged by `OutlierRule`, with the upper `threshold` and their `z_score`."""
    rule = OutlierRule.fit(rows, value, **options)
    mean, stddev = (
        F.lit(rule.statistics[name]).cast("double")
        for name in ("avg_value", "stddev_value")
    )
    return rows.where(rule.is_outlier()).withColumns(
        {
            "threshold": F.lit(rule.threshold).cast("double"),
            "z_score": F.try_divide(column(value) - mean, stddev),
        }
    )


def top_values(
    rows: DataFrame,
    by: Sequence[str],
    n: int = 5,
    value: str = "value",
    key_cols: Sequence[str] = LINE_KEY_COLUMNS,
) -> DataFrame:
    """Return each group's top `n` records by finite value, ranked in `place` with ties broken by `key_cols`.

    Records are hashed into buckets by key, so the `n` largest bucket maxima come from `n` distinct
    records. The smallest of those is a safe cutoff, and only rows at or above it are sorted.
    """
    rows = rows.where(is_finite(value))
    buckets = rows.groupBy(
        *by, F.pmod(F.xxhash64(*key_cols), F.lit(n * _BUCKETS_PER_RANK))
    )
    bucket_max_df = buckets.agg(F.max(value).alias("_best"))
    cutoff = F.get(F.sort_array(F.collect_list("_best"), asc=False), n - 1)
    cutoffs_df = bucket_max_df.groupBy(*by).agg(
        F.coalesce(cutoff, F.lit(-math.inf)).alias("_floor")
    )
    candidates_df = (
        lookup_join(rows, cutoffs_df, by)
        .where(F.col(value) >= F.col("_floor"))
        .drop("_floor")
    )
    # Spark also applies the `row_number` limit before the shuffle, which keeps it small even with many ties.
    row_number = F.row_number().over(
        Window.partitionBy(*by).orderBy(F.desc(value), *key_cols)
    )
    return (
        drop_exact_duplicates(candidates_df)
        .withColumn("place", row_number)
        .where(F.col("place") <= n)
    )


def trailing_outliers(
    rows: DataFrame,
    by: Sequence[str],
    lookback_days: int = 7,
    min_baseline_rows: int = 10,
    num_stddevs: float = OUTLIER_DEVIATIONS,
) -> DataFrame:
    """Return records that are outliers relative to their group's previous `lookback_days` calendar days.

    Each day is aggregated once and its statistics are exploded onto the following days, which avoids
    a sliding window over rows. Redelivered records are counted once.
    """
    df = rows.select(
        *LINE_KEY_COLUMNS,
        *by,
        "timestamp",
        "value",
        F.col("timestamp").cast("date").alias("_day"),
    )
    is_valid = is_finite("value") & ~any_null([*by, "_day"])
    daily_df = (
        deduplicate_redeliveries(df.drop("timestamp"))
        .where(is_valid)
        .groupBy(*by, "_day")
        .agg(*moments("value"))
    )
    exploded_df = daily_df.withColumn(
        "_ahead", F.explode(F.sequence(F.lit(1), F.lit(lookback_days)))
    )
    baselines_df = (
        pool_moments(
            exploded_df.withColumn("_day", F.date_add("_day", "_ahead")), [*by, "_day"]
        )
        .where(F.col("value_count") >= min_baseline_rows)
        .select(
            *by,
            "_day",
            F.col("value_count").alias("baseline_rows"),
            upper_limit(num_stddevs).alias("threshold"),
        )
    )
    outliers_df = lookup_join(df.where(is_valid), baselines_df, [*by, "_day"]).where(
        F.col("value") > F.col("threshold")
    )
    return drop_exact_duplicates(outliers_df.drop("_day"))


def quartile_outliers(
    rows: DataFrame, by: Sequence[str], value: str = "value", iqr_factor: float = 1.5
) -> DataFrame:
    """Compute exact quartiles per group and count finite values more than `iqr_factor` IQRs below Q1 or above Q3."""
    values_df = rows.select(*by, value).where(is_finite(value))
    quartiles_df = exact_quantiles(values_df, by, value, QUARTILES)
    margin = iqr_factor * (F.col("q3") - F.col("q1"))
    return (
        lookup_join(values_df, quartiles_df, by)
        .groupBy(*quartiles_df.columns)
        .agg(
            F.count_if(F.col(value) < F.col("q1") - margin).alias("low_outliers"),
            F.count_if(F.col(value) > F.col("q3") + margin).alias("high_outliers"),
        )
    )

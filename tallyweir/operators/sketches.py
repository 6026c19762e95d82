"""Sketch-based statistics for tables too large to aggregate exactly.

When every task produces a sketch for the same group, the sketches are merged in two stages so that
no single task has to merge them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.columns import column
from tallyweir.functions.numbers import finite_or_null, is_finite, integer_divide, total
from tallyweir.operators.profiles import unpivot_columns

# HyperLogLog precision: relative error is about 0.8% with 2**14 registers and 1.1% with 2**13.
COLUMN_SKETCH_BITS = 14
DAILY_SKETCH_BITS = 13

# A KLL sketch of this size has a normalized rank error below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192

_TASKS_PER_MERGE = 1000
_BUCKETS_PER_FREQUENT_VALUE = 32


def task_group_id() -> Column:
    """Return an ID shared by consecutive partitions, used as the grouping key for the first merge stage."""
    return integer_divide(F.spark_partition_id(), _TASKS_PER_MERGE)


def distinct_profile(rows: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count for each column."""
    cols_by_alias = {f"_{i}": column(name) for i, name in enumerate(rows.columns)}
    partial_df = rows.groupBy(task_group_id()).agg(
        *(
            F.struct(
                F.count(col).alias("cells"),
                _build_hll_sketch(col, COLUMN_SKETCH_BITS).alias("sketch"),
            ).alias(alias)
            for alias, col in cols_by_alias.items()
        )
    )
    merged_df = partial_df.agg(
        *(
            F.struct(
                total(F.col(alias)["cells"]).alias("cells"),
                F.hll_union_agg(F.col(alias)["sketch"]).alias("sketch"),
            ).alias(alias)
            for alias in cols_by_alias
        )
    )
    return unpivot_columns(
        merged_df, dict(zip(rows.columns, map(F.col, cols_by_alias))), "found"
    ).select(
        "column_name",
        F.col("found.cells").alias("non_null_count"),
        F.least(F.hll_sketch_estimate("found.sketch"), "found.cells").alias(
            "approx_distinct"
        ),
    )


def _build_hll_sketch(col: Column, bits: int) -> Column:
    """Build an HLL sketch, hashing first to support any type and to count empty strings, which HLL would skip."""
    return F.hll_sketch_agg(F.when(col.isNotNull(), F.xxhash64(col)), bits)


def build_value_sketches(
    rows: DataFrame, by: Sequence[str], value: str = "value", **counts: Column
) -> DataFrame:
    """Return the `value_count` and a KLL `sketch` of each group's finite values, plus any extra `counts`."""
    counts = {"value_count": F.count(finite_or_null(value)), **counts}
    partial_df = rows.groupBy(*by, task_group_id()).agg(
        F.kll_sketch_agg_double(finite_or_null(value), QUANTILE_SKETCH_SIZE).alias(
            "sketch"
        ),
        *(count.alias(name) for name, count in counts.items()),
    )
    return partial_df.groupBy(*by).agg(
        F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        *(F.sum(name).alias(name) for name in counts),
    )


def quantiles_from_sketch(probabilities: Sequence[float]) -> Column:
    """Return an array of quantiles from a `build_value_sketches` row, or null if its sketch is empty."""
    return F.when(
        F.col("value_count") > 0,
        F.kll_sketch_get_quantile_double("sketch", F.lit(list(probabilities))),
    )


def approximate_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    value: str = "value",
) -> DataFrame:
    """Return one estimate per group and percentile. Each estimate is one of the group's finite values."""
    quantiles = quantiles_from_sketch([percentile / 100 for percentile in percentiles])
    pairs = F.inline(
        F.arrays_zip(
            F.lit(list(percentiles)).alias("percent"), quantiles.alias("approx_value")
        )
    )
    quantiles_df = build_value_sketches(rows.where(is_finite(value)), by, value).select(
        *by, "value_count", pairs
    )
    return quantiles_df.select(*by, "percent", "value_count", "approx_value")


def build_daily_id_sketches(
    rows: DataFrame, by: Sequence[str], date_col: str, key: str = "id"
) -> DataFrame:
    """Return the count and an HLL `sketch` (a few kilobytes) of the non-null keys per group and date."""
    return (
        rows.where(F.col(key).isNotNull())
        .groupBy(*by, date_col)
        .agg(
            F.count("*").alias("row_count"),
            _build_hll_sketch(F.col(key), DAILY_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_rolling_distinct_ids(
    df: DataFrame, by: Sequence[str], date_col: str, window_days: int = 7
) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct IDs using only `build_daily_id_sketches` output."""
    window = Window.partitionBy(*by).orderBy(F.unix_date(date_col))
    merged_sketch = F.hll_union_agg("sketch")
    return df.select(
        *by,
        date_col,
        "row_count",
        F.least(F.hll_sketch_estimate("sketch"), "row_count").alias("ids_day"),
        F.hll_sketch_estimate(
            merged_sketch.over(window.rangeBetween(1 - window_days, 0))
        ).alias("ids_week"),
        F.hll_sketch_estimate(merged_sketch.over(window)).alias("ids_to_date"),
    )


def find_frequent_values(
    rows: DataFrame, columns: Sequence[str], inverse_support: int = 500
) -> DataFrame:
    """Return each column's non-null values that occur in at least 1/`inverse_support` of the rows, as strings.

    The first scan counts a fixed number of hash buckets. A frequent value always falls in a frequent
    bucket, of which there are at most `inverse_support`, so the second scan counts only the few values
    in those buckets (Fang et al., "Computing Iceberg Queries Efficiently", 1998). There are no false
    negatives and the counts are exact.
    """
    min_count = rows.count() / inverse_support
    num_buckets = F.lit(inverse_support * _BUCKETS_PER_FREQUENT_VALUE)

    def get_bucket(name: str) -> Column:
        return F.when(
            column(name).isNotNull(), F.pmod(F.xxhash64(column(name)), num_buckets)
        )

    grouped = (
        unpivot_columns(rows, {name: get_bucket(name) for name in columns}, "bucket")
        .dropna()
        .groupBy("column_name", "bucket")
    )
    frequent_buckets_df = grouped.count().where(F.col("count") >= min_count)
    frequent_buckets = dict(
        frequent_buckets_df.groupBy("column_name")
        .agg(F.collect_list("bucket"))
        .collect()
    )

    is_candidate = {
        name: get_bucket(name).isin(frequent_buckets.get(name, [])) for name in columns
    }
    candidate_values = {
        name: F.when(is_candidate[name], column(name).cast("string"))
        for name in columns
    }
    return (
        unpivot_columns(rows, candidate_values, "value_text")
        .dropna()
        .groupBy("column_name", "value_text")
        .agg(F.count("*").alias("approx_count"))
        .where(F.col("approx_count") >= min_count)
    )

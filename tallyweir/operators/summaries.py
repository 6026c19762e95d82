"""Grouped summaries, distributions and control totals."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.columns import concat_flagged_names
from tallyweir.functions.numbers import exact_sum, total
from tallyweir.operators.duplicates import find_duplicate_keys
from tallyweir.operators.lookup import lookup_join
from tallyweir.records import VALUE_RANGE
from tallyweir.sources.scratch import pin

SUMMARY_KEYS = ("category", "value_category")

_RANK_BYTES = 32


def group_summary(
    df: DataFrame, keys: Sequence[str] = SUMMARY_KEYS, value: Column | str = "value"
) -> DataFrame:
    """Return the row count and the mean, min and max value per group. Null keys form their own group."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("record_count"),
        F.avg(value).alias("avg_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def control_totals(
    df: DataFrame, group_cols: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute control totals for reconciliation: row count, sum of ids and null value count."""
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        exact_sum("id").alias("id_sum"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        *extra_aggs,
    )


def preview_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int = 5
) -> DataFrame:
    """Return a deterministic preview. Each task keeps only its top rows, which avoids a full sort."""
    return df.orderBy(*order_by).limit(limit)


def value_counts(df: DataFrame, col_name: str = "category") -> DataFrame:
    """Count rows per column value, ordered by descending count and then by value."""
    counts_df = df.groupBy(col_name).agg(F.count("*").alias("record_count"))
    return counts_df.orderBy(F.desc("record_count"), col_name)


def ranked_value_counts(df: DataFrame, col_name: str = "category") -> DataFrame:
    """Count rows per column value and add `share` and `count_rank`. Ties get the same rank.

    Ranks are computed over the distinct counts rather than the values: regardless of the column's
    cardinality, n rows produce fewer than sqrt(2n) distinct counts.
    """
    counts = pin(
        df.groupBy(col_name).agg(F.count("*").alias("record_count")),
        rows_in_all=total("record_count"),
    )
    ranks_df = (
        counts.rows.groupBy("record_count")
        .agg(F.count("*").alias("_tied"))
        .select(
            "record_count",
            (F.col("record_count") / counts.metrics["rows_in_all"]).alias("share"),
            (
                F.sum("_tied").over(Window.orderBy(F.desc("record_count")))
                - F.col("_tied")
                + 1
            ).alias("count_rank"),
        )
    )
    max_ranks = math.isqrt(2 * counts.metrics["rows_in_all"])
    return lookup_join(
        counts.rows,
        ranks_df,
        ["record_count"],
        "inner",
        max_ranks * _RANK_BYTES,
        ["record_count"],
    )


def histogram(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str = "value",
    bounds: tuple[float, float] = VALUE_RANGE,
    num_buckets: int = 20,
) -> DataFrame:
    """Return the row count and share of the group for each equal-width `bucket`, numbered from 0.

    The last bucket includes the upper bound. Values below the range go to bucket -1. Values above
    the range, NaN and null go to the three buckets after the last, in that order.
    """
    lower, upper = bounds
    value_col = F.col(value)
    in_range_bucket = F.least(
        F.floor((value_col - lower) / ((upper - lower) / num_buckets)),
        F.lit(num_buckets - 1),
    )
    bucket = (
        F.when(value_col.isNull(), num_buckets + 2)
        .when(F.isnan(value_col), num_buckets + 1)
        .when(value_col > upper, num_buckets)
        .when(value_col < lower, -1)
        .otherwise(in_range_bucket.cast("int"))
    )
    counts_df = df.groupBy(*group_cols, bucket.alias("bucket")).agg(
        F.count("*").alias("record_count")
    )
    return counts_df.withColumn(
        "share",
        F.col("record_count")
        / F.sum("record_count").over(Window.partitionBy(*group_cols)),
    )


def summary_cube(
    df: DataFrame, dimensions: Sequence[str], key: str = "id", value: str = "value"
) -> DataFrame:
    """Compute `group_summary` and exact `distinct_ids` for every grouping set, identified by `grouped_by`.

    A cube with a distinct count would shuffle every row once per grouping set. Counts of keys that
    occur only once are additive and can be pre-aggregated, so only duplicate keys enter the cube individually.
    """
    duplicate_keys_df = find_duplicate_keys(df, key).withColumn(
        "_repeated_key", F.col(key)
    )
    partial_agg_df = (
        lookup_join(
            df.select(key, value, *dimensions), duplicate_keys_df, [key], "left"
        )
        .groupBy(*dimensions, "_repeated_key")
        .agg(
            F.count("*").alias("_rows"),
            F.count(F.when(F.col("_repeated_key").isNull(), F.col(key))).alias(
                "_single_keys"
            ),
            F.count(value).alias("_values"),
            F.sum(value).alias("_sum"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
    # Add a zero-count row so that empty input still produces a grand total.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).toDF("_rows")
    cube_df = (
        partial_agg_df.unionByName(placeholder_df, allowMissingColumns=True)
        .cube(*dimensions)
        .agg(
            concat_flagged_names(
                {name: F.grouping(name) == 0 for name in dimensions}
            ).alias("grouped_by"),
            F.sum("_rows").alias("record_count"),
            (total("_single_keys") + F.count_distinct("_repeated_key")).alias(
                "distinct_ids"
            ),
            F.try_divide(F.sum("_sum"), F.sum("_values")).alias("avg_value"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )
    result_df = cube_df.where((F.col("record_count") > 0) | (F.col("grouped_by") == ""))
    return result_df.select("grouped_by", *result_df.drop("grouped_by").columns)

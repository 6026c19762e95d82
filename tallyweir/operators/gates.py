"""Pass/fail data quality checks for nulls, value ranges and row totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.errors import NullConstraintError
from tallyweir.functions.columns import any_null, null_as_false
from tallyweir.functions.numbers import total
from tallyweir.operators.lookup import lookup_join
from tallyweir.records import VALUE_RANGE


def rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows with a null in any of `columns`. NaN does not count as null."""
    return df.where(any_null(columns))


def enforce_no_nulls(df: DataFrame, columns: Sequence[str] = ("value",)) -> None:
    """Raise `NullConstraintError` with the violating row count if any of `columns` contains a null.

    The filter is pushed down to the Parquet reader, which skips row groups whose statistics show no nulls.
    Clean data therefore passes without being scanned, and bad data fails before an expensive write.
    """
    null_row_count = rows_with_nulls(df, columns).count()
    if null_row_count:
        raise NullConstraintError(null_row_count, columns)


def range_check(
    df: DataFrame, value_col: str = "value", bounds: tuple[float, float] = VALUE_RANGE
) -> DataFrame:
    """Return one row reporting whether all values are within the inclusive bounds. Fails if there are no values."""
    lower, upper = map(F.lit, bounds)
    return df.agg(*_range_counts(F.col(value_col), lower, upper)).withColumn(
        "passed", _in_range()
    )


def feed_range_check(
    df: DataFrame,
    feeds_df: DataFrame,
    default_bounds: tuple[float, float] = VALUE_RANGE,
) -> DataFrame:
    """Run the range check with per-feed bounds for every feed that is registered or present in the data."""
    registry_df = feeds_df.select(
        "feed_id", F.lit(True).alias("registered"), "lower_bound", "upper_bound"
    )
    lower = F.coalesce("lower_bound", F.lit(default_bounds[0]))
    upper = F.coalesce("upper_bound", F.lit(default_bounds[1]))
    counts_df = (
        lookup_join(df.select("feed_id", "value"), registry_df, ["feed_id"], "left")
        .groupBy("feed_id")
        .agg(*_range_counts(F.col("value"), lower, upper))
    )
    return (
        registry_df.join(counts_df, "feed_id", "full")
        .fillna(
            {"registered": False, "value_count": 0, "below_count": 0, "above_count": 0}
        )
        .withColumns(
            {"lower_bound": lower, "upper_bound": upper, "passed": _in_range()}
        )
    )


def group_total_check(
    summary_df: DataFrame, source_df: DataFrame, count_col: str = "record_count"
) -> DataFrame:
    """Return one row reporting whether the summary's group counts sum to the source row count."""
    return (
        summary_df.agg(
            F.count("*").alias("group_count"), total(count_col).alias("summarized_rows")
        )
        .withColumn("total_records", source_df.agg(F.count("*")).scalar())
        .withColumn("passed", F.col("summarized_rows") == F.col("total_records"))
    )


def _range_counts(value: Column, lower: Column, upper: Column) -> list[Column]:
    return [
        F.count(value).alias("value_count"),
        F.count_if(value < lower).alias("below_count"),
        F.count_if(value > upper).alias("above_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]


def _in_range() -> Column:
    return null_as_false(
        (F.col("value_count") > 0) & (F.col("below_count") + F.col("above_count") == 0)
    )

"""Column profiling. Each profile covers all of a table's columns in one or two scans, not one per column."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType, StructType

from tallyweir.functions.columns import sum_columns, column, concat_flagged_names
from tallyweir.functions.numbers import finite_or_null, total
from tallyweir.functions.text import (
    has_outer_whitespace,
    is_blank,
    is_non_ascii,
    text_key,
)
from tallyweir.operators.moments import OUTLIER_DEVIATIONS, moments, upper_limit
from tallyweir.sources.frames import create_report_df

_FLAGS_PER_WORD = 63


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the top-level columns that match any of the given types."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def float_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns, which are treated as the table's measures."""
    return columns_of_type(df, DoubleType, FloatType)


def unpivot_columns(
    df: DataFrame, exprs: Mapping[str, Column], value_name: str, *id_cols: Column | str
) -> DataFrame:
    """Unpivot expressions of the same type into rows of `column_name` and `value_name`, keeping nulls."""
    entries = (
        F.struct(F.lit(name).alias("column_name"), expr.alias(value_name))
        for name, expr in exprs.items()
    )
    return df.select(F.inline(F.array(*entries)), *id_cols)


def null_profile(df: DataFrame) -> DataFrame:
    """Count nulls per column and struct field, at any depth. Fields of a null struct count as null."""
    fields = dict(_fields(df.schema))
    counts_df = df.agg(
        F.count("*").alias("total_rows"),
        F.array(*(F.count_if(col.isNull()) for col in fields.values())).alias("_nulls"),
    )
    null_counts = {name: F.col("_nulls")[i] for i, name in enumerate(fields)}
    return unpivot_columns(counts_df, null_counts, "null_count", "total_rows").select(
        "column_name",
        "total_rows",
        "null_count",
        F.coalesce(F.try_divide("null_count", "total_rows"), F.lit(0.0)).alias(
            "null_share"
        ),
        (F.col("null_count") > 0).alias("warning"),
    )


def _fields(
    schema: StructType, prefix: str = "", parent: Column | None = None
) -> Iterator[tuple[str, Column]]:
    for field in schema:
        col = column(field.name) if parent is None else parent[field.name]
        yield prefix + field.name, col
        if isinstance(field.dataType, StructType):
            yield from _fields(field.dataType, f"{prefix}{field.name}.", col)


def null_patterns(df: DataFrame, key: str = "id") -> DataFrame:
    """Return the row count and minimum key for each combination of null columns.

    Rows are grouped by bitmask, and only the masks that occur are decoded into column names.
    """
    masks, is_null = [], {}
    for mask_index, names in enumerate(batched(df.columns, _FLAGS_PER_WORD)):
        bits = {name: 1 << i for i, name in enumerate(names)}
        mask = sum_columns(
            column(name).isNull().cast("long") * bit for name, bit in bits.items()
        )
        masks.append(mask.alias(f"_mask{mask_index}"))
        is_null |= {
            name: F.col(f"_mask{mask_index}").bitwiseAND(bit) != 0
            for name, bit in bits.items()
        }
    patterns_df = df.groupBy(*masks).agg(
        F.count("*").alias("row_count"), F.min(key).alias("first_id")
    )
    return patterns_df.select(
        concat_flagged_names(is_null).alias("pattern"),
        sum_columns(
            F.bit_count(f"_mask{mask_index}") for mask_index in range(len(masks))
        ).alias("null_columns"),
        "row_count",
        (F.col("row_count") / df.agg(F.count("*")).scalar()).alias("share"),
        "first_id",
    )


def numeric_profile(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    num_stddevs: float = OUTLIER_DEVIATIONS,
) -> DataFrame:
    """Count null, NaN, infinite and finite values per measure, with statistics and outliers for the finite ones."""
    exprs = {name: column(name).cast("double") for name in columns or float_columns(df)}
    reading = F.col("reading")
    stats_df = (
        unpivot_columns(df, exprs, "reading")
        .groupBy("column_name")
        .agg(
            F.count_if(reading.isNull()).alias("null_count"),
            F.count_if(F.isnan(reading)).alias("nan_count"),
            F.count_if(F.abs(reading) == float("inf")).alias("infinite_count"),
            *moments(finite_or_null(reading)),
        )
    )
    stats_df = stats_df.withColumn("_limit", upper_limit(num_stddevs))
    stats_by_column = {row.column_name: row for row in stats_df.collect()}
    stats = [
        stats_by_column.get(name, (name, 0, 0, 0, 0, None, None, None, None, None))
        for name in exprs
    ]

    outlier_counts = (
        F.count_if(finite_or_null(expr) > F.lit(row[-1]))
        for expr, row in zip(exprs.values(), stats)
    )
    outlier_counts_df = df.agg(
        F.map_from_arrays(F.lit(list(exprs)), F.array(*outlier_counts))
    )
    return (
        create_report_df(df.sparkSession, stats, stats_df.schema)
        .withColumnRenamed("value_count", "finite_count")
        .withColumn("outlier_count", outlier_counts_df.scalar()[F.col("column_name")])
        .drop("_limit")
    )


def text_profile(df: DataFrame) -> DataFrame:
    """Count null, empty, blank, padded and non-ASCII values per string column, with exact cardinality and lengths."""
    string_cols = columns_of_type(df, StringType)
    text, frequency = F.col("text"), F.col("count")
    grouped = unpivot_columns(
        df, {name: column(name) for name in string_cols}, "text"
    ).groupBy(
        "column_name",
        text_key(text).alias("key"),
        F.length(text).alias("length"),
        is_blank(text).alias("is_blank"),
        has_outer_whitespace(text).alias("has_outer_space"),
        is_non_ascii(text).alias("is_non_ascii"),
    )
    # Add a zero-count row per column so that every column is reported even if the table is empty.
    zeros_df = create_report_df(
        df.sparkSession,
        [(name, 0) for name in string_cols],
        "column_name string, count long",
    )

    def count_where(condition: Column) -> Column:
        return total(F.when(condition, frequency))

    return (
        grouped.count()
        .unionByName(zeros_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count_where(F.col("key").isNull()).alias("null_count"),
            count_where(F.col("length") == 0).alias("empty_count"),
            count_where(F.col("is_blank")).alias("blank_count"),
            count_where(F.col("has_outer_space") & ~F.col("is_blank")).alias(
                "padded_count"
            ),
            count_where(F.col("is_non_ascii")).alias("non_ascii_count"),
            F.count("key").alias("distinct_count"),
            F.max("length").alias("max_length"),
            F.try_divide(
                F.sum(frequency * F.col("length")),
                count_where(F.col("key").isNotNull()),
            ).alias("avg_length"),
        )
    )

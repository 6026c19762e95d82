"""Detect duplicate rows, content and keys.

Equality follows Spark's grouping semantics: null equals null, NaN equals NaN, -0.0 equals 0.0, strings
are compared exactly, arrays in order and structs field by field. Duplicates are aggregated map-side
before the shuffle, so heavily repeated rows do not cause skew.

Most tables have an integer key as their first column. Rows with a unique key cannot be duplicates, so
they skip the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from tallyweir.functions.columns import column, concat_flagged_names
from tallyweir.functions.numbers import total
from tallyweir.functions.text import text_key
from tallyweir.operators.bitmaps import (
    split_redelivery_candidates,
    split_duplicate_candidates,
)
from tallyweir.operators.lookup import lookup_join
from tallyweir.sources.scratch import pin

COPIES = "_copies"


def count_copies(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return the distinct rows with their occurrence counts, preserving the original values."""
    # Grouping normalizes -0.0 to 0.0, so take floating-point values from one of the input rows instead.
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    float_aliases = {name: f"_original{index}" for index, name in enumerate(float_cols)}
    counts_df = df.groupBy(*map(column, df.columns)).agg(
        F.count("*").alias(count_col),
        *(F.first(column(name)).alias(alias) for name, alias in float_aliases.items()),
    )
    return counts_df.select(
        *(column(float_aliases.get(name, name)).alias(name) for name in df.columns),
        count_col,
    )


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows, preserving the original values."""
    return count_copies(df, COPIES).drop(COPIES)


def deduplicate_redeliveries(df: DataFrame) -> DataFrame:
    """Deduplicate raw lines and add a `copies` count. Only batches with a redelivered line are shuffled."""
    candidates_df, unique_df = split_redelivery_candidates(df)
    return count_copies(candidates_df).unionByName(
        unique_df.withColumn("copies", F.lit(1))
    )


def with_text_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the strings in `columns` with compact keys. Use only when values are compared but not returned."""
    string_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, StringType)
    ]
    return df.withColumns({name: text_key(column(name)) for name in string_cols})


def distinct_rows_with_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Return each group's distinct rows over `columns` with a `COPIES` count, replacing long strings with keys.

    Pass `row_count`, if known, to avoid counting the rows.
    """
    compare_cols = [name for name in columns if name not in by]
    projected_df = with_text_keys(
        df.select(*map(column, [*compare_cols, *by])), compare_cols
    )
    candidates_df, unique_df = split_duplicate_candidates(
        projected_df, projected_df.columns[0], row_count
    )
    counts_df = candidates_df.groupBy(*map(column, projected_df.columns)).agg(
        F.count("*").alias(COPIES)
    )
    return counts_df.unionByName(unique_df.withColumn(COPIES, F.lit(1)))


def duplicate_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row with the total, distinct and duplicate row counts over `columns` (all by default)."""
    return distinct_rows_with_counts(df, columns or df.columns).agg(
        total(COPIES).alias("total_records"),
        F.count("*").alias("distinct_records"),
        total(F.col(COPIES) - 1).alias("duplicate_count"),
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Return each duplicated row with its occurrence count (`copies`) and that count minus one (`surplus`)."""
    candidates_df, _ = split_duplicate_candidates(df, df.columns[0])
    return (
        count_copies(candidates_df)
        .where(F.col("copies") > 1)
        .withColumn("surplus", F.col("copies") - 1)
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of `key` that occur more than once. Only that column is shuffled."""
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .where(F.col("_rows") > 1)
        .select(key)
    )


def content_duplicates(df: DataFrame, key: str = "id") -> DataFrame:
    """Return the keys of rows whose non-key columns match another row, with `first_id` and `group_size`.

    A content hash filters out most rows cheaply. The remaining candidates are compared column by column,
    so hash collisions cannot produce false matches.
    """
    content_cols = [name for name in df.columns if name != key]
    hashed_df = df.withColumn("_hash", F.xxhash64(*map(column, content_cols)))
    candidates_df = pin(
        lookup_join(
            hashed_df, find_duplicate_keys(hashed_df, "_hash"), ["_hash"], "semi"
        ).drop("_hash")
    ).rows
    groups_df = (
        candidates_df.groupBy(*map(column, content_cols))
        .agg(F.min(key).alias("first_id"), F.count("*").alias("group_size"))
        .where(F.col("group_size") > 1)
    )
    return lookup_join(candidates_df, groups_df, content_cols).select(
        key, "first_id", "group_size"
    )


def key_conflicts(
    df: DataFrame,
    content_cols: Sequence[str],
    key: str = "id",
    feed_col: str = "feed_id",
) -> DataFrame:
    """Return the non-null keys with conflicting values in `content_cols`, and the columns that differ."""
    keyed_df = df.where(F.col(key).isNotNull()).select(key, feed_col, *content_cols)
    candidates_df, _ = split_duplicate_candidates(df.select(key), key)
    duplicates_df = with_text_keys(
        lookup_join(
            keyed_df, find_duplicate_keys(candidates_df.dropna(), key), [key], "semi"
        ),
        content_cols,
    )
    # Each key gets one row per content variant (with a null feed) and one row per feed (with null content).
    grouped_df = duplicates_df.groupingSets(
        [[key, *content_cols], [key, feed_col]], key, feed_col, *content_cols
    ).agg(F.when(F.grouping(feed_col) == 1, F.count("*")).alias("_variant_rows"))
    variant_count = F.count("_variant_rows")
    conflict_flags = {
        name: (F.min(name) != F.max(name)) | F.count(name).between(1, variant_count - 1)
        for name in content_cols
    }
    return (
        grouped_df.groupBy(key)
        .agg(
            F.sum("_variant_rows").alias("row_count"),
            variant_count.alias("variant_count"),
            F.count(feed_col).alias("feed_count"),
            concat_flagged_names(conflict_flags).alias("differing_columns"),
        )
        .where(F.col("variant_count") > 1)
    )

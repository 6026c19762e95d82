"""Exact sets of ids and line numbers, stored as bitmap words that compress dense sets by a factor of 64."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyweir import settings
from tallyweir.functions.columns import column, null_as_false
from tallyweir.functions.numbers import bitmap_bit_mask, total, bitmap_word_index
from tallyweir.sources.scratch import MaterializedFrame, pin


def build_bitmaps(df: DataFrame, col_name: str, by: Sequence[str] = ()) -> DataFrame:
    """Build a bitmap of an integer column per group, as `word` and `bits`, with each word's row count in `rows`."""
    grouped = df.groupBy(*by, bitmap_word_index(col_name).alias("word"))
    return grouped.agg(
        F.bit_or(bitmap_bit_mask(col_name)).alias("bits"), F.count("*").alias("rows")
    )


def count_lines(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the `received_rows` count and the exact `distinct_lines` count for each group."""
    return (
        build_bitmaps(df, "line_no", list(dict.fromkeys([*by, "batch_id"])))
        .groupBy(*by)
        .agg(
            F.sum("rows").alias("received_rows"),
            F.sum(F.bit_count("bits")).alias("distinct_lines"),
        )
    )


@dataclass(frozen=True)
class IdSet:
    """A set of values of the integer column `key`, broadcast so that non-matching rows can skip a shuffle."""

    key: str
    bitmap: MaterializedFrame

    @classmethod
    def of(cls, df: DataFrame, key: str = "id") -> IdSet:
        """Build the set from the ids in `df`."""
        return cls(key, pin(build_bitmaps(df, key).drop("rows")))

    def divide(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into candidate matches and rows whose id is definitely not in the set.

        Rows with a null id are always candidates. If the set is too large to broadcast, all rows are.
        """
        if self.bitmap.size_bytes > settings.get_broadcast_threshold(df.sparkSession):
            return df, _empty_like(df)
        bitmap_df = F.broadcast(
            self.bitmap.rows.select(
                F.col("word").alias("_word"), F.col("bits").alias("_bits")
            )
        )
        joined_df = df.join(
            bitmap_df, bitmap_word_index(self.key) == F.col("_word"), "left"
        )
        is_candidate = column(self.key).isNull() | null_as_false(
            F.col("_bits").bitwiseAND(bitmap_bit_mask(self.key)) != 0
        )
        return joined_df.where(is_candidate).drop("_word", "_bits"), joined_df.where(
            ~is_candidate
        ).drop("_word", "_bits")


def split_duplicate_candidates(
    df: DataFrame, key: str = "id", row_count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into duplicate candidates and rows whose id is definitely unique.

    Only candidates need deduplication, and a clean table has none. The split scans the id column.
    All rows are treated as candidates if the table is small, is mostly duplicates or has non-integer
    ids. Pass `row_count`, if known, to avoid a count.
    """
    if not isinstance(df.schema[key].dataType, IntegralType):
        return df, _empty_like(df)
    row_count = df.count() if row_count is None else row_count
    if row_count <= settings.hot_group_rows(df.sparkSession):
        return df, _empty_like(df)

    present_bits = F.bit_or(bitmap_bit_mask(key))
    odd_count_bits = F.bit_xor(bitmap_bit_mask(key))
    even_count_bits = present_bits.bitwiseXOR(odd_count_bits)
    # If one extra row per even-count id accounts for the word's row count, all its other ids are unique.
    duplicates_are_pairs = F.count("*") == F.bit_count(present_bits) + F.bit_count(
        even_count_bits
    )
    bitmap_df = df.groupBy(bitmap_word_index(key).alias("word")).agg(
        F.when(duplicates_are_pairs, even_count_bits)
        .otherwise(present_bits)
        .alias("bits"),
        F.when(duplicates_are_pairs, F.bit_count(even_count_bits) * 2)
        .otherwise(F.count("*"))
        .alias("rows"),
    )
    candidate_bitmap = pin(
        bitmap_df.where(F.col("rows") > 0), rows_in_doubt=total("rows")
    )
    if not candidate_bitmap.count:
        return _empty_like(df), df
    if candidate_bitmap.metrics["rows_in_doubt"] > row_count / 2:
        return df, _empty_like(df)
    return IdSet(key, candidate_bitmap).divide(df)


def split_redelivery_candidates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into those from batches that may contain redelivered lines, and the rest.

    In a small table, all rows are treated as candidates.
    """
    if df.count() <= settings.hot_group_rows(df.sparkSession):
        return df, _empty_like(df)
    words_with_duplicates = build_bitmaps(df, "line_no", ["batch_id"]).where(
        F.col("rows") > F.bit_count("bits")
    )
    return IdSet.of(words_with_duplicates, "batch_id").divide(df)


def _empty_like(df: DataFrame) -> DataFrame:
    return df.where(F.lit(False))

"""Numeric expressions that handle nulls, NaN, infinities and very large tables correctly."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweir.functions.columns import column

WORD_SHIFT = 6
WORD_BITS = 1 << WORD_SHIFT

_MANTISSA_BITS = 53


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(column(value)) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null so that aggregates ignore them."""
    return F.when(is_finite(value), column(value))


def total(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(column(value)), F.lit(0))


def exact_sum(value: Column | str) -> Column:
    """Aggregate function: sum 64-bit integers as `decimal(38,0)` to avoid overflow."""
    return total(column(value).cast("decimal(38,0)"))


def integer_divide(dividend: Column, divisor: object) -> Column:
    """Divide and truncate towards zero without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_fraction(count: Column | str, fraction: Fraction) -> Column:
    """Compute `ceil(count * fraction)` using exact integer arithmetic."""
    return integer_divide(
        column(count) * fraction.numerator + (fraction.denominator - 1),
        fraction.denominator,
    )


def deterministic_uniform(seed: int, *keys: str) -> Column:
    """Hash the key columns to a uniform value in [0, 1) that is stable across retries and repartitioning."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 64 - _MANTISSA_BITS)
        / 2.0**_MANTISSA_BITS
    )


def bitmap_word_index(value: Column | str) -> Column:
    """Return the index of the 64-bit bitmap word that contains an integer.

    Grouping by `bitmap_word_index` and aggregating `bitmap_bit_mask` with `bit_or` gives the exact set of
    distinct integers, and shuffles one row for up to 64 consecutive values instead of one row per value.
    """
    return F.shiftright(column(value).cast("long"), WORD_SHIFT)


def bitmap_bit_mask(value: Column | str) -> Column:
    """Return the bit mask for an integer within its bitmap word."""
    bit_position = column(value).bitwiseAND(WORD_BITS - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)


def lowest_set_bit(word: Column) -> Column:
    """Return the lowest set bit's index. Subtracting 1 flips it and all lower bits, or overflows for the sign bit."""
    flipped_bits = word.bitwiseXOR(F.try_subtract(word, F.lit(1)))
    return F.coalesce(F.bit_count(flipped_bits), F.lit(WORD_BITS)) - 1


def highest_set_bit(word: Column) -> Column:
    """Return the highest set bit's index."""
    return F.length(F.bin(word)) - 1

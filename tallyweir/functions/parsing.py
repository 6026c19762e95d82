"""Strict parsers for raw string columns. Each function returns null for invalid input.

Spark's built-in casts are lenient: they accept '1.0d', 'NaN', dates without a time and more. The
patterns below define the accepted formats, so the casts only check numeric range and calendar validity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweir.functions.numbers import finite_or_null

INTEGER_PATTERN = r"[+-]?[0-9]++"
DOUBLE_PATTERN = r"[+-]?[0-9]++(\.[0-9]++)?([eE][+-]?[0-9]++)?"
TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing ASCII spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def parse_integer(text: Column) -> Column:
    """Parse an optional sign followed by ASCII digits as a 64-bit integer."""
    return _cast_matching(text, INTEGER_PATTERN, "bigint")


def parse_double(text: Column) -> Column:
    """Parse a decimal number as a finite double. A decimal point must have digits on both sides."""
    return finite_or_null(_cast_matching(text, DOUBLE_PATTERN, "double"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp with second precision and no time zone."""
    return _cast_matching(text, TIMESTAMP_PATTERN, "timestamp_ntz")


def _cast_matching(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))

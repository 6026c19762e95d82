"""Predicates and compact keys for strings of any length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweir.functions.columns import any_of

# Space, tab, line feed and carriage return.
WHITESPACE = " \t\n\r"

_DIGEST_LENGTH = 64


def text_key(text: Column) -> Column:
    """Return a compact equality key for the text, to avoid shuffling long strings.

    Long strings are hashed in full with SHA-256. Strings shorter than a digest are returned
    unchanged, so they can never collide with a hashed key.
    """
    return F.when(F.octet_length(text) < _DIGEST_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )


def has_outer_whitespace(text: Column) -> Column:
    """Return whether the text has leading or trailing whitespace."""
    return any_of(text.startswith(char) | text.endswith(char) for char in WHITESPACE)


def is_blank(text: Column) -> Column:
    """Return whether the text is non-empty and contains only whitespace."""
    return has_outer_whitespace(text) & text.rlike(rf"\A[{WHITESPACE}]++\z")


def is_non_ascii(text: Column) -> Column:
    """Return whether the text contains a multi-byte character (a code point above 127)."""
    return F.octet_length(text) != F.length(text)

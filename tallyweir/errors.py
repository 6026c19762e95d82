"""Exceptions raised by tallyweir jobs."""

from __future__ import annotations

from collections.abc import Sequence


class TallyweirError(Exception):
    """Base class for all tallyweir exceptions."""


class NullConstraintError(TallyweirError):
    """Raised when required columns contain nulls."""

    def __init__(self, null_row_count: int, columns: Sequence[str]):
        super().__init__(f"{null_row_count} rows have a null in {', '.join(columns)}")
        self.null_rows = null_row_count


class VerificationError(TallyweirError):
    """Raised when the data read back does not match the data written."""


class SchemaMismatchError(TallyweirError):
    """Raised when schemas that must match have different columns."""


class MissingTableError(TallyweirError):
    """Raised when a required table or version does not exist."""


class StaleRunError(TallyweirError):
    """Raised when a run would overwrite the output of a later run."""


class CheckFailedError(TallyweirError):
    """Raised when a required check suite fails."""


def verify_equal(description: str, expected: object, actual: object) -> None:
    """Raise `VerificationError` if `actual` does not equal `expected`."""
    if expected != actual:
        raise VerificationError(f"{description}: expected {expected}, found {actual}")

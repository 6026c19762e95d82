"""Helpers for column references and multi-column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a name as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: Column | str) -> Column:
    """Return the top-level column with this literal name. A `Column` is returned unchanged."""
    return F.col(quoted(name)) if isinstance(name, str) else name


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum columns row-wise, using a balanced expression tree that stays shallow for thousands of columns."""
    columns = list(columns)
    if len(columns) <= 1:
        return columns[0] if columns else F.lit(0)
    mid = len(columns) // 2
    return sum_columns(columns[:mid]) + sum_columns(columns[mid:])


def any_null(column_names: Iterable[str]) -> Column:
    """Return whether any of the given columns is null in each row."""
    return any_of(column(name).isNull() for name in column_names)


def count_row_nulls(column_names: Iterable[str]) -> Column:
    """Count the nulls across the given columns in each row."""
    return sum_columns(column(name).isNull().cast("int") for name in column_names)


def concat_flagged_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in order, or an empty string if none is true."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )

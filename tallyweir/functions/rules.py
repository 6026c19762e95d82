"""Column-level rules for transforming raw records into processed records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweir.functions.columns import column, null_as_false

# The `dayofweek` values for Sunday and Saturday.
WEEKEND_DAYS = (1, 7)

# Number of significant decimal digits guaranteed to round-trip through a double.
_SAFE_DIGITS = 15


@dataclass(frozen=True)
class Bands:
    """Labelled value ranges. Each limit is an exclusive upper bound, and the last label is the catch-all.

    Null and NaN never compare below a limit, so they get the last label. Set `null_label` to label
    nulls separately.
    """

    limits: tuple[float, ...] = (25, 75)
    labels: tuple[str, ...] = ("low", "medium", "high")
    null_label: str | None = None

    def __post_init__(self):
        if not self.limits or len(self.labels) != len(self.limits) + 1:
            raise ValueError(
                "bands need at least one limit, and one label more than limits"
            )
        if list(self.limits) != sorted(set(self.limits)):
            raise ValueError("band limits must rise")


def value_band(value: Column | str, bands: Bands = Bands()) -> Column:
    """Return the label of the band containing the value. A value equal to a limit falls in the higher band."""
    value = column(value)
    band = F.when(value.isNull(), bands.null_label or bands.labels[-1])
    for limit, label in zip(bands.limits, bands.labels):
        band = band.when(value < limit, label)
    return band.otherwise(bands.labels[-1])


def modulo_label(
    value: Column | str, labels: Sequence[str] = ("A", "B", "C")
) -> Column:
    """Assign labels round-robin by `value % len(labels)`. Nulls and negative remainders get the last label."""
    remainder = (column(value) % len(labels)).cast("int")
    return F.coalesce(F.get(F.lit(list(labels)), remainder), F.lit(labels[-1]))


def round_half_up(value: Column | str, decimals: int = 2) -> Column:
    """Round a double by its decimal representation, with ties away from zero: 1.005 becomes 1.01.

    The result matches `F.round`, which allocates a BigDecimal for every row. When the midpoint
    has few enough digits to round-trip through a double, comparing against it gives the same
    result several times faster. Only larger values fall back to `F.round`.
    """
    value = column(value)
    if not 0 <= decimals < _SAFE_DIGITS:
        return F.round(value, decimals)
    scale = 10.0**decimals
    magnitude = F.abs(value)
    scaled_floor = F.floor(magnitude * scale)
    should_round_up = magnitude >= (scaled_floor + 0.5) / scale
    fast_rounded = (
        F.signum(value) * (scaled_floor + should_round_up.cast("long")) / scale + 0.0
    )
    use_fast_path = magnitude < 10.0 ** (_SAFE_DIGITS - decimals - 1)
    return F.when(use_fast_path, fast_rounded).otherwise(F.round(value, decimals))


def is_weekend(timestamp: Column | str) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday. A null timestamp returns false."""
    return null_as_false(F.dayofweek(column(timestamp)).isin(*WEEKEND_DAYS))

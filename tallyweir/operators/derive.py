"""Add derived columns to DataFrames and audit previously derived values."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.columns import any_of, concat_flagged_names
from tallyweir.functions.rules import Bands, is_weekend, round_half_up, value_band

_EXPECTED_NAMES = {
    "value_rounded": "expected_rounded",
    "value_category": "expected_category",
    "is_weekend": "expected_weekend",
}


def derived_columns(
    run_date: date | None = None, bands: Bands = Bands()
) -> dict[str, Column]:
    """Return the four derived column expressions by name. `run_date` defaults to the current date."""
    return {
        "value_rounded": round_half_up("value"),
        "value_category": value_band("value", bands),
        "processing_date": F.lit(run_date) if run_date else F.current_date(),
        "is_weekend": is_weekend("timestamp"),
    }


def with_derived_columns(
    df: DataFrame, run_date: date | None = None, bands: Bands = Bands()
) -> DataFrame:
    """Add the derived columns. All rows are preserved, including invalid ones."""
    return df.withColumns(derived_columns(run_date, bands))


def with_band(df: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """Add only the `value_category` column."""
    return df.withColumn("value_category", value_band("value", bands))


def audit_derived(processed_df: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """Return rows whose stored derived columns do not match the rules, along with the expected values."""
    rules = derived_columns(bands=bands)
    mismatch_flags = {
        stored: ~F.col(stored).eqNullSafe(F.col(expected))
        for stored, expected in _EXPECTED_NAMES.items()
    }
    return (
        processed_df.withColumns(
            {expected: rules[stored] for stored, expected in _EXPECTED_NAMES.items()}
        )
        .where(any_of(mismatch_flags.values()))
        .withColumn("wrong_columns", concat_flagged_names(mismatch_flags))
    )

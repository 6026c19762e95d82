"""Boundary and edge-case tests for the column rules and the quality score."""

from __future__ import annotations

import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F

from tallyweir.functions.rules import (
    Bands,
    is_weekend,
    modulo_label,
    round_half_up,
    value_band,
)
from tallyweir.functions.score import score_columns
from tallyweir.functions.times import truncate_to_hour, seconds_between
from tallyweir.operators.derive import with_derived_columns
from tallyweir.sources.frames import generate_synthetic_records


@pytest.fixture
def evaluate(frame):
    """Return a function that evaluates an expression over a list of values in column `x`."""

    def evaluate_expression(expression, data_type, values):
        return [
            row[0]
            for row in frame(f"x {data_type}", [(value,) for value in values])
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def test_boundaries_map_to_upper_band_and_null_or_nan_to_last_band(evaluate):
    values = [-math.inf, 24.999, 25.0, 74.999, 75.0, math.nan, None]
    assert evaluate(value_band("x"), "double", values) == [
        "low",
        "low",
        "medium",
        "medium",
        "high",
        "high",
        "high",
    ]


def test_value_band_supports_custom_bands_and_null_label(evaluate):
    bands = Bands(limits=(0,), labels=("frost", "thaw"), null_label="unknown")
    assert evaluate(value_band("x", bands), "double", [-1.0, -0.0, None]) == [
        "frost",
        "thaw",
        "unknown",
    ]


@pytest.mark.parametrize("limits", [(), (1,), (2, 1), (1, 1)])
def test_bands_reject_invalid_limits(limits):
    with pytest.raises(ValueError):
        Bands(limits)


def test_modulo_label_uses_signed_remainder(evaluate):
    assert evaluate(modulo_label("x"), "long", [0, 1, 2, 3, -1, -2, -3, None]) == list(
        "ABCACCAC"
    )


def test_weekend_starts_and_ends_at_midnight(evaluate):
    values = [
        datetime(2025, 2, 28, 23, 59, 59),
        datetime(2025, 3, 1),
        datetime(2025, 3, 2, 23),
        datetime(2025, 3, 3),
    ]
    assert evaluate(is_weekend("x"), "timestamp_ntz", [*values, None]) == [
        False,
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("decimals", [0, 2, 5])
def test_rounding_matches_decimal_half_up_at_and_near_midpoints(evaluate, decimals):
    rng = random.Random(decimals)
    integers = [rng.randrange(10**digits) for digits in range(15) for _ in range(40)]
    midpoints = [
        float((integer + Decimal("0.5")).scaleb(-decimals)) for integer in integers
    ]
    adjacent_floats = [
        math.nextafter(midpoint, direction)
        for midpoint in midpoints
        for direction in (0, math.inf)
    ]
    values = [
        sign * value
        for value in [*midpoints, *adjacent_floats, 0.29, 5e-324, 1e300]
        for sign in (1, -1)
    ]
    quantum = Decimal(1).scaleb(-decimals)
    decimal_context = Context(prec=400)
    expected = [
        float(Decimal(repr(value)).quantize(quantum, ROUND_HALF_UP, decimal_context))
        for value in values
    ]
    assert evaluate(round_half_up("x", decimals), "double", values) == expected


def test_rounding_matches_spark_round_on_every_thousandth(spark):
    df = spark.range(-200_000, 200_000).select((F.col("id") / 1000).alias("x"))
    assert df.where(round_half_up("x") != F.round("x", 2)).count() == 0


def test_rounding_preserves_null_and_non_finite_values(evaluate):
    nan_result, *rest = evaluate(
        round_half_up("x"), "double", [math.nan, math.inf, -math.inf, None]
    )
    assert math.isnan(nan_result) and rest == [math.inf, -math.inf, None]


def test_timestamp_ntz_functions_ignore_daylight_saving(frame):
    df = frame(
        "a timestamp_ntz, b timestamp_ntz",
        [(datetime(2025, 3, 9, 1), datetime(2025, 3, 9, 2, 30, 0, 5))],
    )
    assert df.select(seconds_between("a", "b"), truncate_to_hour("b")).first() == (
        5400.000005,
        datetime(2025, 3, 9, 2),
    )


@pytest.mark.parametrize(
    "counts, score, alert",
    [
        ((0, 0, 0), 100.0, False),
        ((10, 0, 1), 90.0, False),
        ((30, 3, 2), 90.0, False),
        ((10**15, 1, 10**14), 90.0, True),
        ((10, 27, 9), 0.0, True),
    ],
)
def test_alert_uses_exact_score(frame, counts, score, alert):
    scored = frame(
        "total_records long, null_cells long, duplicate_count long", [counts]
    ).withColumns(score_columns(3))
    assert scored.first()[3:] == (pytest.approx(score), alert)


def test_processing_date_defaults_to_today(spark):
    actual = (
        with_derived_columns(generate_synthetic_records(spark, 1, datetime(2025, 3, 1)))
        .first()
        .processing_date
    )
    assert abs(actual - date.today()).days <= 1

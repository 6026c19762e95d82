"""Tests for id gaps, drift and activity periods, using brute-force references across a wide range of magnitudes."""

from __future__ import annotations

import math
import random
from bisect import bisect_right
from datetime import datetime, timedelta
from itertools import pairwise

from tallyweir.operators.activity import active_slots, merge_activity_periods
from tallyweir.operators.completeness import id_gaps
from tallyweir.operators.drift import value_drift
from tests.comparing import assert_rows_equal

JANUARY = datetime(2025, 1, 1)
FEBRUARY = datetime(2025, 2, 1)
HOUR = timedelta(hours=1)


def test_id_gaps_are_detected_within_bitmap_words_and_across_block_boundaries(frame):
    rng = random.Random(1)
    ids = [
        2**power + rng.randrange(-70, 70)
        for power in range(0, 63, 7)
        for _ in range(100)
    ]
    ids += [2**20 - 1, 2**20, 2**63 - 1, None]
    valid_ids = sorted({key for key in ids if key is not None and key >= 0})
    expected = [
        (low + 1, high - 1, high - low - 1)
        for low, high in pairwise(valid_ids)
        if high - low > 1
    ]
    assert_rows_equal(id_gaps(frame("id long", [(key,) for key in ids])), expected)


def test_ks_distance_is_exact_within_and_across_bins(frame):
    rng = random.Random(2)
    samplers = [
        lambda: rng.gauss(0, 1e-3),
        lambda: rng.gauss(1e9, 1),
        lambda: rng.uniform(0, 100),
        lambda: float(rng.randint(-3, 3)),
        lambda: rng.choice([0.0, -0.0]),
        lambda: rng.choice([-1, 1]) * math.exp(rng.uniform(-40, 40)),
    ]
    rows, expected = [], []
    for feed, (sampler, size) in enumerate(
        (sampler, size) for sampler in samplers for size in (1, 400)
    ):
        before, after = (
            sorted(sampler() for _ in range(count)) for count in (size, size + 3)
        )
        rows += [(feed, JANUARY, value) for value in before] + [
            (feed, FEBRUARY, value) for value in after
        ]
        rows += [
            (feed, JANUARY, math.nan),
            (feed, FEBRUARY, math.inf),
            (feed, None, 1.0),
        ]
        cdf_diffs = (
            bisect_right(before, x) / len(before) - bisect_right(after, x) / len(after)
            for x in before + after
        )
        expected.append((feed, max(map(abs, cdf_diffs))))
    drift_df = value_drift(
        frame("feed int, timestamp timestamp_ntz, value double", rows),
        ["feed"],
        FEBRUARY,
    )
    assert_rows_equal(drift_df.select("feed", "ks_distance"), expected)


def test_late_row_merges_activity_periods_only_within_max_gap(frame):
    def make_records(*timestamps):
        return frame(
            "feed_id long, value double, ingested_at timestamp_ntz",
            [(1, None, ts) for ts in timestamps],
        )

    past_max_gap = JANUARY + 3 * HOUR + timedelta(microseconds=1)
    periods_df = merge_activity_periods(
        active_slots(make_records(JANUARY, JANUARY + 2 * HOUR, past_max_gap), HOUR),
        HOUR,
    )
    assert periods_df.count() == 3
    late_df = active_slots(make_records(JANUARY + HOUR), HOUR)
    assert_rows_equal(
        merge_activity_periods(
            late_df.unionByName(periods_df, allowMissingColumns=True), HOUR
        ),
        [
            (1, JANUARY, JANUARY + 2 * HOUR, 3, 3, None),
            (1, past_max_gap, past_max_gap, 1, 1, 3600.000001),
        ],
    )

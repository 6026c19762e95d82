"""Tests for histogram-based top-k selection, checked against a full sort of the scores."""

from __future__ import annotations

import math
import random

import pytest

from tallyweir.llm.top_k import top_k
from tests.comparing import assert_rows_equal

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(queries, candidates, k):
    def quantize(vector):
        return [math.floor(1024 * x) for x in vector]

    for query_id, query in queries:
        costs = [
            (-math.sumprod(*zip(*zip(quantize(query), quantize(vec)), (0, 0))), key)
            for key, vec in candidates
        ]
        nearest = sorted(cost for cost in costs if cost[1] != query_id)[:k]
        yield from (
            (query_id, rank, key, -cost)
            for rank, (cost, key) in enumerate(nearest, start=1)
        )


def test_ties_are_broken_by_id_across_blocks_and_partitions(frame):
    rng = random.Random(1)
    keys = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**4), 10**4), 298)]
    rows = [
        (key, [rng.uniform(-1, 1) for _ in range(4)] if n % 3 else [0.9] * 4)
        for n, key in enumerate(keys)
    ]
    result_df = top_k(
        frame(SCHEMA, rows[:8]),
        frame(SCHEMA, rows).repartition(3),
        k=5,
        block_queries=4,
    )
    assert_rows_equal(result_df, brute_force(rows[:8], rows, 5))


def test_scores_are_exact_beyond_double_precision(frame):
    rows = [(key, [2.0**20, key / 1024]) for key in range(1, 12)]
    assert_rows_equal(
        top_k(frame(SCHEMA, rows[:1]), frame(SCHEMA, rows).coalesce(1), k=2),
        brute_force(rows[:1], rows, 2),
    )
    with pytest.raises(ValueError, match="64 bits"):
        top_k(*[frame(SCHEMA, [(1, [1e30])])] * 2)


def test_skips_invalid_rows_but_keeps_short_and_duplicate_vectors(frame):
    valid_rows = [
        (1, [0.5, -0.0005]),
        (2, [1.0]),
        (2, [1.0]),
        (3, []),
        (4, [-1.0, 2.0, 3.0]),
    ]
    invalid_rows = [
        (None, [1.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
    ]
    df = (
        frame(SCHEMA, valid_rows + invalid_rows)
        .coalesce(2)
        .selectExpr("*", "1 AS id", "2 AS vector", "3 AS score")
    )
    assert_rows_equal(
        top_k(df, df), brute_force([*valid_rows[:2], *valid_rows[3:]], valid_rows, 10)
    )


def test_result_is_empty_without_queries_or_other_candidates(frame):
    single = frame(SCHEMA, [(1, [1.0])])
    empty = frame(SCHEMA, [])
    assert all(
        top_k(*inputs).isEmpty()
        for inputs in ((single, empty), (empty, single), (single, single))
    )
    assert_rows_equal(top_k(single, single, skip_own_id=False), [(1, 1, 1, 1024**2)])

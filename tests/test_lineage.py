"""Tests that lineage traversal takes far fewer iterations than the depth of the graph."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from tallyweir.operators import lineage
from tests.comparing import assert_rows_equal
from tests.measuring import count_spark_jobs

LINEAGE_DEPTH = 300


def make_write_log(frame, inputs, broken):
    schema = "write_id long, target_table string, input_tables array<string>, written_at timestamp_ntz, succeeded boolean"
    return frame(
        schema,
        [
            (1, name, deps, datetime(2025, 1, 1), name not in broken)
            for name, deps in inputs.items()
        ],
    )


@pytest.fixture
def writes(frame):
    """Build a write log with a long chain from failed t0, a second failed input to it, and a cycle downstream of t5."""
    inputs = {f"t{i}": [f"t{i - 1}"] for i in range(1, LINEAGE_DEPTH)}
    inputs |= {"t0": None, "side": [None, "side"], "t200": ["t199", "side"]}
    inputs |= {
        "ring0": ["ring2", "t5"],
        "ring1": ["ring0"],
        "ring2": ["ring1"],
        "after": ["ring1"],
    }
    inputs |= {"loop0": ["loop2"], "loop1": ["loop0"], "loop2": ["loop1"]}
    return make_write_log(frame, inputs, broken=("t0", "side"))


@pytest.fixture
def turns(monkeypatch):
    """Return a list that records each intermediate DataFrame materialized by `lineage.pin`."""
    materialized, original_pin = [], lineage.pin
    monkeypatch.setattr(
        lineage,
        "pin",
        lambda df, **metrics: materialized.append(df) or original_pin(df, **metrics),
    )
    return materialized


def test_failure_impact_propagates_through_long_chain(writes, turns):
    expected = [
        (f"t{i}", i, "t0") if i < 200 else (f"t{i}", i - 199, "side")
        for i in range(LINEAGE_DEPTH)
    ]
    expected += [
        ("side", 0, "side"),
        ("ring0", 6, "t0"),
        ("ring1", 7, "t0"),
        ("ring2", 8, "t0"),
        ("after", 8, "t0"),
    ]
    assert_rows_equal(lineage.failure_impact(writes), expected)
    assert len(turns) < 25


def test_rebuild_order_sorts_long_chain_and_marks_cycles_as_blocked(writes, turns):
    expected = [
        (f"t{i}", {0: 0, 200: 2}.get(i, 1), i, False) for i in range(LINEAGE_DEPTH)
    ]
    expected += [("side", 0, 0, False), ("ring0", 2, None, True)]
    expected += [
        (name, 1, None, True)
        for name in ("ring1", "ring2", "after", "loop0", "loop1", "loop2")
    ]
    assert_rows_equal(lineage.rebuild_order(writes), expected)
    assert len(turns) < 25


def test_deep_dag_with_two_inputs_per_table_needs_few_iterations_and_jobs(
    spark, frame, turns
):
    levels = {f"{prefix}{level}": level for level in range(60) for prefix in "ab"}
    inputs = {
        name: [f"a{level - 1}", f"b{level - 1}"] if level else []
        for name, level in levels.items()
    }
    writes_df = make_write_log(frame, inputs, broken=("a0", "b0"))
    expected_impact = [
        (name, level, "a0" if level else name) for name, level in levels.items()
    ]
    expected_order = [
        (name, 2 if level else 0, level, False) for name, level in levels.items()
    ]
    assert (
        count_spark_jobs(
            spark,
            lambda: assert_rows_equal(
                lineage.failure_impact(writes_df), expected_impact
            ),
        )
        < 100
    )
    assert (
        count_spark_jobs(
            spark,
            lambda: assert_rows_equal(lineage.rebuild_order(writes_df), expected_order),
        )
        < 100
    )
    assert len(turns) < 30


@pytest.mark.parametrize("growth", [0, 2])
def test_random_graph_matches_brute_force_with_and_without_shortcut_edges(
    frame, monkeypatch, growth
):
    monkeypatch.setattr(lineage, "_LINK_GROWTH", growth)
    monkeypatch.setattr(lineage.settings, "hot_group_rows", lambda spark: 0)
    rng = random.Random(3)
    names = [f"t{i:02}" for i in range(40)]
    inputs = {
        name: set(rng.sample(names[max(0, i - 12) : i], min(i, 2)))
        for i, name in enumerate(names)
    }
    inputs["t30"].add("t39")
    inputs["t39"].add("t30")
    nearest_failure = {name: (0, name) for name in ("t01", "t04")}
    levels = {}
    for name in names * len(names):
        candidates = [
            (nearest_failure[dep][0] + 1, nearest_failure[dep][1])
            for dep in inputs[name] & nearest_failure.keys()
        ]
        if candidates:
            nearest_failure[name] = min(
                [*candidates, nearest_failure.get(name, candidates[0])]
            )
        if inputs[name] <= levels.keys():
            levels[name] = max((levels[dep] + 1 for dep in inputs[name]), default=0)

    writes_df = make_write_log(
        frame,
        {name: sorted(deps) for name, deps in inputs.items()},
        broken=("t01", "t04"),
    )
    assert_rows_equal(
        lineage.failure_impact(writes_df),
        [(name, *failure) for name, failure in nearest_failure.items()],
    )
    assert_rows_equal(
        lineage.rebuild_order(writes_df),
        [(t, len(inputs[t]), levels.get(t), t not in levels) for t in names],
    )

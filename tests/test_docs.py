"""Tests that the documentation stays in sync with the code."""

from __future__ import annotations

from pathlib import Path

from tallyweir.queries.listing import discover_queries


def test_all_builtin_queries_are_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name for name in discover_queries() if f"| `{name}` |" not in docs_text
    ] == []

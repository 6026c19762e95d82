"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.operators.lookup import lookup_join
from tallyweir.sources.scratch import pin


def connected_components(edges_df: DataFrame) -> tuple[DataFrame, int]:
    """Return each non-root `id` with its `root` (the component's smallest id), and an estimated size in bytes.

    `edges_df` has two vertex id columns. In each iteration, every vertex takes its smallest neighbour as its parent,
    shortcuts to its grandparent, and rewires its other edges to the parents of their endpoints. This is algorithm A of
    Liu and Tarjan, "Simple concurrent labeling algorithms for connected components" (2019). The edge count
    never grows, and even a path graph converges in a polylogarithmic number of iterations.
    """
    checkpoint = pin(_orient_edges(edges_df.toDF("a", "b")))
    while checkpoint.metrics.get("moved", checkpoint.count):
        joined_df = checkpoint.rows.select("high", "low")
        parents_df = _find_parents(checkpoint.rows)
        for endpoint in ("high", "low"):
            joined_df = lookup_join(
                joined_df,
                parents_df.toDF(endpoint, f"{endpoint}_parent"),
                [endpoint],
                "left",
                checkpoint.size_bytes,
                [endpoint],
            )
        rewired_df = joined_df.selectExpr(
            "IF(low = high_parent, high, high_parent) AS a",
            "coalesce(low_parent, low) AS b",
            "low != high_parent OR low_parent IS NOT NULL AS moved",
        )
        with checkpoint.folder:
            checkpoint = pin(_orient_edges(rewired_df), moved=F.expr("count_if(moved)"))
    return _find_parents(checkpoint.rows), checkpoint.size_bytes


def _find_parents(edges_df: DataFrame) -> DataFrame:
    """Return each `high` vertex's smallest neighbour. With at most one row per edge, the edges' size is an upper bound."""
    return edges_df.groupBy("high").min("low").toDF("id", "root")


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.where("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low", "*")
        .drop("a", "b")
    )

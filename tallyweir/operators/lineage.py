"""Traverse the write log's lineage graph, handling arbitrary depth and cycles.

Both traversals resolve a frontier of one or more levels per iteration, materializing only that frontier
and the remaining edges. Each edge represents a path of `stride` hops, so it connects a frontier of that
many levels directly to the next. As long as self-joining the edges keeps their count low, the stride
doubles on every iteration (path doubling): a chain or ladder graph with a million levels takes about
twenty iterations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir import settings
from tallyweir.functions.numbers import total
from tallyweir.operators.lookup import lookup_join
from tallyweir.sources.frames import union
from tallyweir.sources.scratch import MaterializedFrame, pin, temporary_pins

# Path doubling may grow the edge count to this multiple of the original.
_LINK_GROWTH = 4


def lineage_edges(writes_df: DataFrame) -> DataFrame:
    """Return the distinct (`table_name`, `input`) edges, excluding self-loops."""
    edges_df = writes_df.select(
        F.col("target_table").alias("table_name"),
        F.explode("input_tables").alias("input"),
    )
    return edges_df.where(F.col("input") != F.col("table_name")).distinct()


def find_failed_tables(writes_df: DataFrame) -> DataFrame:
    """Return the tables whose latest write failed."""
    last_succeeded = F.max_by("succeeded", F.struct("written_at", "write_id"))
    outcomes_df = writes_df.groupBy(F.col("target_table").alias("table_name")).agg(
        last_succeeded.alias("succeeded")
    )
    return outcomes_df.where(~F.col("succeeded")).select("table_name")


def failure_impact(writes_df: DataFrame) -> DataFrame:
    """Return failed tables and their downstream tables, each with its `nearest_broken` table and distance in `hops`."""

    def expand_frontier(
        edges_df: DataFrame, frontier: list[MaterializedFrame], stride: int
    ) -> DataFrame:
        nearest = F.min(
            F.struct((F.col("level") + stride).alias("level"), "nearest_broken")
        ).alias("nearest")
        return (
            _join_on_endpoint(edges_df, "input", frontier, "inner")
            .groupBy("table_name")
            .agg(nearest)
            .select("table_name", "nearest.*")
        )

    with temporary_pins() as pin_result:
        failed = pin(
            find_failed_tables(writes_df).withColumns(
                {"level": F.lit(0), "nearest_broken": F.col("table_name")}
            )
        )
        impacted_df = _walk(
            pin(
                _join_on_endpoint(
                    lineage_edges(writes_df), "table_name", [failed], "anti"
                )
            ),
            failed,
            expand_frontier,
        )
        return pin_result(impacted_df.withColumnRenamed("level", "hops")).rows


def rebuild_order(writes_df: DataFrame) -> DataFrame:
    """Return each table's topological level (`wave`): the length of its longest dependency chain.

    Tables in or downstream of a cycle are marked `blocked`.
    """

    def expand_frontier(
        edges_df: DataFrame, frontier: list[MaterializedFrame], stride: int
    ) -> DataFrame:
        level = F.col("level")
        inputs_by_table = _join_on_endpoint(
            edges_df, "input", frontier, "left"
        ).groupBy("table_name")
        levels_df = inputs_by_table.agg(
            F.when(F.every(level.isNotNull()), F.max(level) + stride).alias("level")
        )
        return levels_df.where(level.isNotNull())

    names_df = (
        writes_df.select("target_table")
        .union(writes_df.select(F.explode("input_tables")))
        .toDF("table_name")
        .dropna()
    )
    with temporary_pins() as pin_result:
        edges = pin(lineage_edges(writes_df))
        tables = pin(
            union([names_df, edges.rows])
            .groupBy("table_name")
            .agg(F.count("input").alias("input_count"))
        )
        sources = pin(
            tables.rows.where("input_count = 0").select(
                "table_name", F.lit(0).alias("level")
            )
        )
        aggregates = F.max("input_count").alias("input_count"), F.max("level").alias(
            "wave"
        )
        waves_df = (
            union([tables.rows, _walk(edges, sources, expand_frontier)])
            .groupBy("table_name")
            .agg(*aggregates)
        )
        return pin_result(waves_df.withColumn("blocked", F.col("wave").isNull())).rows


def _walk(
    edges: MaterializedFrame,
    roots: MaterializedFrame,
    expand_frontier: Callable[[DataFrame, list[MaterializedFrame], int], DataFrame],
) -> DataFrame:
    """Traverse the graph from `roots` at level 0 and return all tables that are assigned a `level`.

    Invariant: `edges` point to unvisited tables, from either unvisited tables or the current frontier.
    """
    max_edges = max(
        _LINK_GROWTH * edges.count, settings.hot_group_rows(edges.rows.sparkSession)
    )
    visited = [roots]
    frontier = [roots]
    stride = 1
    depth = 0
    edge_count_at_skip = None
    while edges.count:
        discovered = pin(
            expand_frontier(edges.rows, frontier, stride), deepest=F.max("level")
        )
        depth = depth + stride
        visited.append(discovered)
        if discovered.metrics["deepest"] != depth:
            break
        remaining_df = _join_on_endpoint(
            _join_on_endpoint(edges.rows, "table_name", [discovered], "anti"),
            "input",
            frontier,
            "anti",
        )
        # After skipping path doubling, re-evaluate it only once the edge count has halved.
        if edge_count_at_skip is None or 2 * edges.count <= edge_count_at_skip:
            edge_count_at_skip = (
                edges.count
                if _count_two_hop_paths(remaining_df, edges) > max_edges
                else None
            )
        if edge_count_at_skip is None:
            remaining_df = _compose_edges(remaining_df, edges)
            frontier = [*frontier, discovered]
            stride = 2 * stride
        else:
            frontier = [discovered]
        with edges.folder:
            edges = pin(remaining_df)
    return union(frame.rows for frame in visited)


def _count_two_hop_paths(downstream_df: DataFrame, upstream: MaterializedFrame) -> int:
    """Count the rows that `_compose_edges` would produce before deduplication."""
    in_degrees_df = upstream.rows.groupBy(F.col("table_name").alias("input")).count()
    return (
        lookup_join(
            downstream_df,
            in_degrees_df,
            ["input"],
            "inner",
            upstream.size_bytes,
            ["input"],
        )
        .agg(total("count"))
        .first()[0]
    )


def _compose_edges(downstream_df: DataFrame, upstream: MaterializedFrame) -> DataFrame:
    """Return the distinct edges formed by following an upstream edge and then a downstream edge."""
    paths_df = lookup_join(
        downstream_df,
        upstream.rows.toDF("input", "start"),
        ["input"],
        "inner",
        upstream.size_bytes,
        ["input"],
    )
    return paths_df.select("table_name", F.col("start").alias("input")).distinct()


def _join_on_endpoint(
    edges_df: DataFrame, endpoint_col: str, frontier: list[MaterializedFrame], how: str
) -> DataFrame:
    """Join edges to the frontier on `endpoint_col`, handling skew from tables with high fan-out."""
    tables_df = union(frame.rows for frame in frontier).withColumnRenamed(
        "table_name", endpoint_col
    )
    return lookup_join(
        edges_df,
        tables_df,
        [endpoint_col],
        how,
        sum(frame.size_bytes for frame in frontier),
        [endpoint_col],
    )

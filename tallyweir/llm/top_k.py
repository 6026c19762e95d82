"""Exact top-k inner-product search by distributed histogram selection.

Candidates are never shuffled. For one block of queries at a time, each task scores its candidates
and returns only a histogram. Each pass uses the summed histograms to narrow the range containing
each query's kth score or, when many candidates tie at that score, the range of their ids. A final
pass emits only the few candidates within that cutoff, so the full list of scores is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.columns import column, null_as_false
from tallyweir.functions.numbers import is_finite
from tallyweir.llm.runs import lengths_to_bounds, element_run_ids
from tallyweir.sources.frames import create_report_df
from tallyweir.sources.scratch import (
    MaterializedFrame,
    pin,
    create_scratch_folder,
    temporary_pins,
)

_BIN_BITS = 8
_BINS = 1 << _BIN_BITS
_MAX_SCORES_PER_BATCH = 2_000_000
_MAX_EXACT_DOUBLE_INT = 2**53
_MAX_SCORE = 2**63 - 1
_SHORTLIST_SCHEMA = "query int, query_id long, vec_id long, score long"


def top_k(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int = 10,
    *,
    scale: int = 1024,
    skip_own_id: bool = True,
    block_queries: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank` (starting at 1), `vec_id` and `score`.

    Each component `x` is quantised to `floor(scale * x)`, so scores are exact integers. Ties are broken by
    the smaller id. About `block_queries` queries are held in memory and sent to the tasks at a time.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Shorter vectors,
    including empty ones, are zero-padded. Query rows are deduplicated, while duplicate candidate rows
    are each ranked. The result is empty if there are no queries or no candidates. Other columns are
    ignored. Raises `ValueError` if a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates_df.sparkSession
    sq_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    metrics = {
        "square": F.max(sq_norm),
        "width": F.max(F.size("vector")),
        "least": F.min("id"),
        "most": F.max("id"),
    }
    with temporary_pins():
        queries = pin(
            _quantise_vectors(queries_df, id_column, vector_column, scale).distinct(),
            **metrics,
        )
        candidates = pin(
            _quantise_vectors(candidates_df, id_column, vector_column, scale), **metrics
        )
        if not queries.count or not candidates.count:
            return create_report_df(
                spark, [], "query_id long, rank int, vec_id long, score long"
            )
        # An inner product is bounded by the product of the norms (Cauchy-Schwarz). The margin covers rounding error.
        bound = math.ceil(
            math.sqrt(queries.metrics["square"] * candidates.metrics["square"])
            * (1 + 1e-9)
        )
        if bound > _MAX_SCORE:
            raise ValueError(
                f"scores of up to {bound:.3g} do not fit 64 bits; use a smaller scale"
            )

        folder = create_scratch_folder(spark, "finalists")
        num_blocks = math.ceil(queries.count / block_queries)
        for block_id in range(num_blocks):
            table = queries.rows.where(
                F.pmod(F.xxhash64("id", "vector"), F.lit(num_blocks)) == block_id
            ).toArrow()
            dtype = np.float64 if bound < _MAX_EXACT_DOUBLE_INT else np.int64
            vectors = _to_matrix(
                table["vector"].combine_chunks(), queries.metrics["width"], dtype
            )
            block = _QueryBlock(table["id"].to_numpy(), vectors, skip_own_id)
            _shortlist_candidates(block, candidates, k, bound).write.parquet(
                f"{folder.path}/block={block_id}"
            )

    rank_window = Window.partitionBy("block", "query").orderBy(
        F.desc("score"), "vec_id"
    )
    shortlist_df = spark.read.schema(f"{_SHORTLIST_SCHEMA}, block int").parquet(
        folder.path
    )
    ranked_df = shortlist_df.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.where(F.col("rank") <= k)


def _quantise_vectors(
    df: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    vector = column(vector_column).cast("array<double>")
    is_valid = column(id_column).isNotNull() & F.forall(
        vector, lambda x: null_as_false(is_finite(x))
    )
    quantised = F.transform(vector, lambda x: F.floor(x * scale))
    return df.where(is_valid).select(
        column(id_column).cast("long").alias("id"), quantised.alias("vector")
    )


def _to_matrix(vectors: pa.ListArray, width: int, dtype: type) -> np.ndarray:
    """Build a matrix with one row per vector, truncated or zero-padded to the width of the longest query."""
    bounds = lengths_to_bounds(vectors.value_lengths().to_numpy())
    rows = element_run_ids(bounds)
    cols = np.arange(len(rows)) - bounds[rows]
    in_range = cols < width
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[rows[in_range], cols[in_range]] = vectors.flatten().to_numpy()[in_range]
    return matrix


@dataclass(frozen=True)
class _QueryBlock:
    ids: np.ndarray
    vectors: np.ndarray
    skip_own_id: bool

    def only(self, indices: np.ndarray) -> _QueryBlock:
        return replace(self, ids=self.ids[indices], vectors=self.vectors[indices])

    def costs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield candidate ids, a query-by-candidate cost matrix, and a mask of eligible pairs.

        Costs are negated scores, so lower is better.
        """
        tile_size = max(1, _MAX_SCORES_PER_BATCH // max(1, *self.vectors.shape))
        for batch in batches:
            for start in range(0, len(batch), tile_size):
                tile = batch.slice(start, tile_size)
                ids = tile["id"].to_numpy()
                scores = (
                    self.vectors
                    @ _to_matrix(
                        tile["vector"], self.vectors.shape[1], self.vectors.dtype
                    ).T
                )
                yield ids, -scores.astype(np.int64), (self.ids[:, None] != ids) | (
                    not self.skip_own_id
                )


@dataclass(frozen=True)
class _SearchRanges:
    """Per-query search state: the target key is the `rank`th smallest of the `count` keys in `[low, low + span]`."""

    low: np.ndarray
    span: np.ndarray
    rank: np.ndarray
    count: np.ndarray

    @staticmethod
    def between(
        low: int, high: int, rank: np.ndarray, count: np.ndarray
    ) -> _SearchRanges:
        return _SearchRanges(
            np.full(len(rank), low),
            np.full(len(rank), high - low, np.uint64),
            rank,
            count,
        )

    @property
    def high(self) -> np.ndarray:
        return self.low + self.span.view(np.int64)


def _shortlist_candidates(
    block: _QueryBlock, candidates: MaterializedFrame, k: int, bound: int
) -> DataFrame:
    """Return each query's top `k` candidates plus at most `k` more. Duplicate rows can exceed that limit."""
    num_queries = len(block.ids)
    costs = _SearchRanges.between(
        -bound, bound, np.full(num_queries, k), np.full(num_queries, candidates.count)
    )
    _narrow_ranges(costs, block, candidates.rows, spare=k)
    ties = _SearchRanges.between(
        candidates.metrics["least"], candidates.metrics["most"], costs.rank, costs.count
    )
    _narrow_ranges(ties, block, candidates.rows, spare=k, tied_cost=costs.low)
    max_cost = costs.high[:, None]
    max_id = ties.high[:, None]

    def filter_by_cutoff(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, cost, eligible in block.costs(batches):
            query, candidate = np.nonzero(
                eligible & ((cost < max_cost) | ((cost == max_cost) & (ids <= max_id)))
            )
            columns = [
                query.astype(np.int32),
                block.ids[query],
                ids[candidate],
                -cost[query, candidate],
            ]
            yield pa.record_batch(columns, ["query", "query_id", "vec_id", "score"])

    return candidates.rows.mapInArrow(filter_by_cutoff, _SHORTLIST_SCHEMA)


def _narrow_ranges(
    ranges: _SearchRanges,
    block: _QueryBlock,
    candidates_df: DataFrame,
    spare: int,
    tied_cost: np.ndarray | None = None,
) -> None:
    """Narrow each range in place until it covers a single key or at most `spare` keys follow the target key.

    The keys are the candidates' costs or, if `tied_cost` is given, the ids of the candidates with that cost.
    """
    while len(
        active := np.flatnonzero(
            (ranges.count - ranges.rank > spare) & (ranges.span > 0)
        )
    ):
        low, span, rows = (
            ranges.low[active],
            ranges.span[active],
            np.arange(len(active)),
        )
        shift = np.array(
            [max(0, width.bit_length() - _BIN_BITS) for width in span.tolist()],
            np.uint64,
        )
        active_tied_cost = None if tied_cost is None else tied_cost[active]
        counts = _histograms(
            block.only(active), candidates_df, low, span, shift, active_tied_cost
        )
        cumulative = counts.cumsum(axis=1)
        rank = np.minimum(ranges.rank[active], cumulative[:, -1])
        target_bin = (cumulative < rank[:, None]).sum(axis=1)
        bin_offset = target_bin.astype(np.uint64) << shift
        ranges.low[active] = low + bin_offset.view(np.int64)
        ranges.span[active] = np.minimum(span - bin_offset, (1 << shift) - 1)
        ranges.count[active] = counts[rows, target_bin]
        ranges.rank[active] = rank - (cumulative - counts)[rows, target_bin]


def _histograms(
    block: _QueryBlock,
    candidates_df: DataFrame,
    low: np.ndarray,
    span: np.ndarray,
    shift: np.ndarray,
    tied_cost: np.ndarray | None,
) -> np.ndarray:
    """Compute a histogram of each query's keys over all candidates, with bins of width `2 ** shift`."""
    num_cells = len(low) * _BINS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells, np.int64)
        for ids, keys, eligible in block.costs(batches):
            if tied_cost is not None:
                keys, eligible = ids, eligible & (keys == tied_cost[:, None])
            # Keys below the range wrap around to large unsigned offsets, so one comparison checks both ends.
            offsets = (keys - low[:, None]).view(np.uint64)
            query, candidate = np.nonzero(eligible & (offsets <= span[:, None]))
            bins = (offsets[query, candidate] >> shift[query]).view(np.int64)
            counts += np.bincount(query * _BINS + bins, minlength=num_cells)
        non_empty = np.flatnonzero(counts)
        yield pa.record_batch([non_empty, counts[non_empty]], ["cell", "count"])

    partial_counts_df = candidates_df.mapInArrow(
        count_partition, "cell long, count long"
    )
    cell_counts = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(num_cells, np.int64)
    totals[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return totals.reshape(-1, _BINS)

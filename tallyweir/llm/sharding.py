"""Hilbert curve sharding, so that a filter on any of several columns can skip most files.

Each column is quantised into equi-depth cells. Rows are sorted by the Hilbert index of their cell
and split into equally sized shards. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.columns import column, quoted
from tallyweir.functions.numbers import integer_divide
from tallyweir.sources.scratch import MaterializedFrame, pin, temporary_pins

_ADDED_COLUMNS = ("curve_index", "shard", "slot")
_INDEX_BITS = 62
_MAX_BITS = 12
# `monotonically_increasing_id` stores the row number within the partition in this many low bits.
_POSITION_BITS = 33


def hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    tie_break: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add `curve_index`, a zero-based `shard`, and `slot`, the gapless zero-based position within the shard.

    Shard sizes differ by at most one row. `dimensions` may have any orderable type, and each is bucketed
    into `2 ** bits` cells by exact rank. Rows within a cell are sorted by `tie_break`, which also spreads
    a skewed cell across tasks and shards. The rows are shuffled once.

    Nulls sort first. Duplicate rows each get a slot; order is nondeterministic only among rows with the
    same cell and `tie_break` values. With fewer rows than shards, some shards are empty. Empty input
    gives an empty result. Existing columns with the same names as the three new ones are replaced.
    """
    if (
        num_shards < 1
        or not dimensions
        or not 1 <= bits <= min(_MAX_BITS, _INDEX_BITS // len(dimensions))
    ):
        raise ValueError(
            f"need a shard, a dimension, and 1 to {_MAX_BITS} bits for each, {_INDEX_BITS} in all"
        )
    # Pack the input columns into a struct so their names cannot collide with intermediate columns.
    packed_df = df.select(F.struct(*map(column, df.columns)).alias("row"))
    cells_df = _with_cells(
        packed_df, dimensions, _cell_lower_bounds(df, dimensions, bits), bits
    )
    indexed_df = with_hilbert_index(cells_df, len(dimensions), bits)
    ordered = _sort_with_positions(
        indexed_df, ["curve_index", *(F.col("row")[name] for name in tie_break)]
    )

    rank = F.col("earlier") + F.col("place")
    total = max(ordered.count, 1)
    shard = integer_divide(rank * num_shards, total)
    return _with_partition_offsets(ordered.rows.withColumn("weight", F.lit(1))).select(
        *(
            F.col("row")[name].alias(name)
            for name in df.columns
            if name.lower() not in _ADDED_COLUMNS
        ),
        "curve_index",
        shard.cast("int").alias("shard"),
        (rank - integer_divide(shard * total + (num_shards - 1), num_shards)).alias(
            "slot"
        ),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `hilbert_shards` to a new directory, partitioned by shard, without a shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def shard_ranges(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return per-shard statistics for data skipping: `row_count` and the `min_` and `max_` of each dimension."""
    agg_funcs = {"min": F.min, "max": F.max}
    ranges = (
        func(column(name)).alias(f"{prefix}_{name}")
        for name in dimensions
        for prefix, func in agg_funcs.items()
    )
    return sharded_df.groupBy("shard").agg(F.count("*").alias("row_count"), *ranges)


def with_hilbert_index(df: DataFrame, num_axes: int, bits: int) -> DataFrame:
    """Replace the coordinate columns `x0`, `x1`, ... with their Hilbert `curve_index`.

    Follows Skilling, "Programming the Hilbert curve" (2004): from the coarsest level down, undo each
    sub-cube's reflection or axis swap, then decode the interleaved bits as a Gray code. Each step
    is a separate projection, which keeps the generated code linear in the number of steps.
    """
    coord_cols = [f"x{axis}" for axis in range(num_axes)]
    other_cols = [quoted(name) for name in df.columns if name not in coord_cols]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in range(num_axes):
            is_reflected = f"bit_get(x{axis}, {level}) = 1"
            diff_bits = f"(x0 ^ x{axis}) & {low_mask}"
            updates = {f"x{axis}": f"x{axis} ^ if({is_reflected}, 0, {diff_bits})"}
            updates["x0"] = f"x0 ^ if({is_reflected}, {low_mask}, {diff_bits})"
            df = df.selectExpr(
                *other_cols,
                *(f"{updates.get(name, name)} AS {name}" for name in coord_cols),
            )
    interleaved = " | ".join(
        f"shiftleft(bigint(bit_get(x{axis}, {level})), {level * num_axes + num_axes - 1 - axis})"
        for level in range(bits)
        for axis in range(num_axes)
    )
    df = df.selectExpr(*other_cols, f"{interleaved} AS curve_index")
    for step in range((num_axes * bits - 1).bit_length()):
        df = df.selectExpr(
            *other_cols,
            f"curve_index ^ shiftright(curve_index, {1 << step}) AS curve_index",
        )
    return df


def _cell_lower_bounds(
    df: DataFrame, dimensions: Sequence[str], bits: int
) -> DataFrame:
    """Return one row with a sorted array per dimension, listing each non-empty `cell` and its minimum `value`.

    A value's cell is the fraction of rows with a smaller value, times the number of cells.
    All dimensions are counted in a single pass.
    """
    names = [f"value{axis}" for axis in range(len(dimensions))]
    values_df = df.select(*map(column, dimensions)).toDF(*names)
    axis = F.expr(
        f"array_position(array({', '.join(f'grouping({name})' for name in names)}), 0) - 1 AS axis"
    )
    counts_df = values_df.groupingSets([[name] for name in names], *names).agg(
        axis, F.expr("count(*) AS weight")
    )
    with temporary_pins() as pin_result:
        ordered = _sort_with_positions(
            counts_df, ["axis", *names], weight=F.sum("weight")
        )
        total = (ordered.metrics["weight"] or len(names)) // len(names)
        rank = f"earlier + sum(weight) OVER (PARTITION BY task ORDER BY place) - weight - axis * {total}"
        bucketed_df = _with_partition_offsets(ordered.rows).selectExpr(
            "*", f"int(({rank}) * {1 << bits} div {total}) AS cell"
        )
        cells_df = bucketed_df.groupBy("axis", "cell").agg(
            *(F.min(name).alias(name) for name in names)
        )
        bound_arrays = (
            F.expr(
                f"sort_array(collect_list(struct(cell, {name} AS value)) FILTER (WHERE axis = {axis})) AS x{axis}"
            )
            for axis, name in enumerate(names)
        )
        return pin_result(cells_df.coalesce(1).agg(*bound_arrays)).rows


def _with_cells(
    packed_df: DataFrame, dimensions: Sequence[str], bounds_df: DataFrame, bits: int
) -> DataFrame:
    """Add the coordinates `x0`, `x1`, ... by binary search over each dimension's lower bounds (at most `2 ** bits`)."""
    steps = ", ".join(str(1 << level) for level in reversed(range(bits)))

    def search_sql(bounds: str, dimension: str) -> str:
        condition = f"get({bounds}, place + step).value <= row.{quoted(dimension)}"
        return f"get({bounds}, aggregate(array({steps}), 0, (place, step) -> IF({condition}, place + step, place))).cell"

    df = packed_df.withColumns(
        {name: bounds_df.select(name).scalar() for name in bounds_df.columns}
    )
    return df.selectExpr(
        "row",
        *(
            f"{search_sql(*pair)} AS {pair[0]}"
            for pair in zip(bounds_df.columns, dimensions)
        ),
    )


def _sort_with_positions(
    df: DataFrame, sort_keys: Sequence, **metrics
) -> MaterializedFrame:
    """Range-partition and sort the rows, adding the partition id (`task`) and the position within it (`place`).

    Spark resamples the partition boundaries on every run, so the result is materialized to keep them stable.
    """
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df = sorted_df.withColumn("place", F.monotonically_increasing_id())
    position_cols = {
        "task": F.shiftright("place", _POSITION_BITS),
        "place": F.col("place") % (1 << _POSITION_BITS),
    }
    return pin(sorted_df.withColumns(position_cols), **metrics)


def _with_partition_offsets(sorted_df: DataFrame) -> DataFrame:
    """Add `earlier`, the total `weight` of all preceding partitions.

    The window and the broadcast only handle one row per partition.
    """
    totals_df = (
        sorted_df.groupBy("task").agg(F.sum("weight").alias("weight")).coalesce(1)
    )
    offset = F.sum("weight").over(Window.orderBy("task")) - F.col("weight")
    return sorted_df.join(
        F.broadcast(totals_df.select("task", offset.alias("earlier"))), "task"
    )

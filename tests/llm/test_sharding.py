"""Tests for Hilbert curve indexing, shard assignment and shard pruning."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise, product

import pytest

from tallyweir.llm.sharding import (
    hilbert_shards,
    shard_ranges,
    with_hilbert_index,
    write_shards,
)
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(frame, axes, bits):
    cells = frame(
        "cell array<int>",
        [(list(cell),) for cell in product(range(1 << bits), repeat=axes)],
    )
    curve = with_hilbert_index(
        cells.selectExpr("cell", *(f"cell[{n}] AS x{n}" for n in range(axes))),
        axes,
        bits,
    )
    curve = sorted(curve.collect(), key=lambda row: row.curve_index)
    assert [row.curve_index for row in curve] == list(range(1 << axes * bits))
    assert {
        sum(abs(a - b) for a, b in zip(prev.cell, curr.cell))
        for prev, curr in pairwise(curve)
    } == {1}


def test_skewed_input_is_sharded_evenly_regardless_of_partitioning(crowded_spark):
    docs = crowded_spark.range(1003).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', string(id % 7)) AS source"
    )
    sharded_df, repartitioned_df = (
        hilbert_shards(df, ["source"], 10, bits=4) for df in (docs, docs.repartition(5))
    )
    sorted_rows = sorted(
        sharded_df.collect(), key=lambda row: (row.curve_index, row.doc_id)
    )
    sizes = Counter(row.shard for row in sorted_rows)
    assert sorted(sizes.values()) == [100] * 7 + [101] * 3
    assert [(row.shard, row.slot) for row in sorted_rows] == [
        (n, slot) for n in range(10) for slot in range(sizes[n])
    ]
    assert_rows_equal(repartitioned_df, sorted_rows)


def test_shard_ranges_allow_pruning_on_either_dimension(spark, tmp_path):
    df = spark.range(1024).selectExpr(
        "id AS doc_id", "pow(2, id % 32) AS size", "lpad(id div 32, 2, '0') AS name"
    )
    write_shards(hilbert_shards(df, ["size", "name"], 16, bits=5), f"{tmp_path}/shards")
    ranges = shard_ranges(
        spark.read.parquet(f"{tmp_path}/shards"), ["size", "name"]
    ).collect()
    assert {shard.row_count for shard in ranges} == {64}
    assert sum(shard.min_size <= 1024 <= shard.max_size for shard in ranges) == 4
    assert sum(shard.min_name <= "20" <= shard.max_name for shard in ranges) == 4


def test_edge_case_rows_keep_input_columns_and_nulls_sort_first(odd_docs, no_docs):
    sharded = hilbert_shards(
        odd_docs.selectExpr("*", "'old' AS Shard"), ["text"], 40, bits=4
    )
    assert_rows_equal(sharded.drop("curve_index", "shard", "slot"), odd_docs)
    assert (
        sharded.orderBy("shard").first().doc_id == 1
        and sharded.select("shard").distinct().count() == odd_docs.count()
    )
    assert hilbert_shards(no_docs, ["text", "doc_id"], 40, bits=2).isEmpty()

"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tallyweir.llm.components import connected_components
from tallyweir.llm.near_duplicates import drop_near_duplicates, near_duplicates
from tallyweir.llm.shingles import SimilarityConfig
from tests.comparing import assert_rows_equal
from tests.llm.conftest import CLASHING_COLUMNS, EDGE_CASE_ROWS, generate_text


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force(texts, size):
    shingle_sets, roots = [shingles(text, size) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 80 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


def corpus():
    """Generate many copies with varying edit counts, a chain of sliding windows, and texts sharing only a long prefix."""
    rng = random.Random(2)
    base_words = generate_text(1, 100).split()
    chain_words = generate_text(2, 300).split()

    def generate_variant(num_edits):
        edit_positions = set(rng.sample(range(100), num_edits))
        return " ".join(
            f"e{rng.randrange(3)}" if i in edit_positions else word
            for i, word in enumerate(base_words)
        )

    texts = [generate_variant(rng.randrange(9)) for _ in range(150)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    texts += [
        f"{generate_text(3, 60)} {generate_text(seed, 4 + seed % 12)}"
        for seed in range(10, 50)
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("size, block_bytes", [(2, 20_000), (5, 1 << 20)])
def test_matches_brute_force_for_small_and_large_blocks(docs_of, size, block_bytes):
    texts = corpus()
    assert_rows_equal(
        near_duplicates(
            docs_of(texts), SimilarityConfig(size), block_bytes=block_bytes
        ),
        brute_force(texts, size),
    )


def test_similarity_threshold_is_inclusive_and_short_texts_form_one_shingle():
    texts = pa.array(["a b c d e f", "A b\tc d e", "a b c d", "a", "A ", "a a"])
    all_indices = np.arange(len(texts))
    assert list(
        SimilarityConfig(2).spanning_links(texts, all_indices, all_indices, all_indices)
    ) == [(0, 1), (3, 4)]


def test_min_and_max_hash_collision_rates_approximate_jaccard_similarity():
    config = SimilarityConfig(1, percent=5, band_values=1)
    collision_rates = []
    for seed in range(40):
        words = [f"{seed}w{i}" for i in range(100)]
        buckets = config.signatures(
            pa.array([" ".join(words[:80]), " ".join(words[20:])])
        ).field("buckets")
        collision_rates.append(
            np.equal(*buckets.to_pylist()).reshape(2, config.permutations).mean(axis=1)
        )
    assert np.mean(collision_rates, axis=0) == pytest.approx([0.6, 0.6], abs=0.03)


def test_connected_components_handles_chain_and_star_graphs_without_broadcast(
    crowded_spark,
):
    chain = random.Random(4).sample(range(12), 12)
    edges_df = crowded_spark.createDataFrame(
        [*pairwise(chain), *((99, leaf) for leaf in range(50, 70)), (30, 30)]
    )
    expected = [(node_id, 0) for node_id in range(1, 12)] + [
        (node_id, 50) for node_id in (*range(51, 70), 99)
    ]
    assert_rows_equal(connected_components(edges_df)[0], expected)


def test_returns_result_for_every_edge_case_row(odd_docs):
    expected = [
        (doc_id, len(shingles(text, 5)), 5 if doc_id == 6 else doc_id, doc_id != 6)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(near_duplicates(odd_docs), expected)


def test_keeps_one_row_per_cluster_and_preserves_columns(odd_docs):
    assert_rows_equal(
        drop_near_duplicates(odd_docs),
        {(*row, *CLASHING_COLUMNS) for row in EDGE_CASE_ROWS if row[0] != 6},
    )

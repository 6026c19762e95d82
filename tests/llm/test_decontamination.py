"""Tests for block-max WAND against exhaustive scoring, and for benchmark leak detection on synthetic documents."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyweir.llm.decontamination import drop_leaks, find_leaks
from tallyweir.llm.queries import parse_benchmark_items
from tallyweir.llm.wand import BlockMaxIndex
from tallyweir.llm.words import tokenize_on_whitespace
from tests.comparing import assert_rows_equal
from tests.llm.conftest import CLASHING_COLUMNS, EDGE_CASE_ROWS, generate_text

ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize(
    "threshold, block_size", [(0.2, 8), (0.5, 3), (0.7, 64), (1.0, 1)]
)
def test_wand_matches_exhaustive_bm25_scoring(threshold, block_size):
    entries = tokenize_on_whitespace(
        pa.array([generate_text(seed, 1 + seed % 9, 5 + seed) for seed in range(100)])
    )
    queries = tokenize_on_whitespace(
        pa.array([generate_text(seed, seed % 40, 70) for seed in range(200)])
    ).within(entries.vocabulary)
    idf = np.random.default_rng(0).uniform(0.1, 5, len(entries.vocabulary))
    expected = []
    for entry, length in enumerate(entries.lengths):
        term_freqs = Counter(entries.of_text(entry).tolist())
        weights = {
            term: idf[term] * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * length / 5))
            for term, tf in term_freqs.items()
        }
        for query in range(200):
            score = sum(
                weights.get(term, 0) for term in set(queries.of_text(query).tolist())
            ) / sum(weights.values())
            if score >= threshold - 1e-9:
                expected.append((query, entry, float(score)))
    assert len(expected) > 100
    assert_rows_equal(
        BlockMaxIndex(entries, idf, 5, threshold, block_size).search(
            queries.distinct()
        ),
        expected,
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 15_000])
def test_finds_leaks_at_any_offset_without_false_positives(frame, docs_of, index_bytes):
    questions, answers = (
        [generate_text(offset + n, num_words) for n in range(20)]
        for offset, num_words in ((100, 40), (200, 10))
    )
    questions[5], answers[6] = generate_text(300, 500), generate_text(301, 100)
    items_df = frame(ITEM_SCHEMA, zip(range(20), questions, answers))
    reworded = " ".join(
        "other" if i % 10 == 9 else word for i, word in enumerate(questions[2].split())
    )
    shuffled = " ".join(random.Random(0).sample(questions[3].split(), 40))
    texts = [
        f"{generate_text(999, prefix_len)} {questions[0]} {answers[0]} {generate_text(1, prefix_len % 3)}"
        for prefix_len in range(200)
    ]
    texts += [
        questions[1].upper().replace(" ", ",\n"),
        f"{reworded} {answers[2]}",
        questions[5],
        questions[6],
    ]
    texts += [
        shuffled,
        answers[4],
        " ".join(questions[4].split()[:10]),
        generate_text(2, 20_000),
    ]

    expected = [
        (prefix_len, 0, prefix_len, prefix_len + 49, 1.0, 1.0)
        for prefix_len in range(200)
    ]
    expected += [(200, 1, 0, 39, 1.0, 0.0), (201, 2, 0, 49, 0.9, 1.0)]
    expected += [(202, 5, 0, 499, 1.0, 0.0), (203, 6, 0, 39, 1.0, 0.0)]
    assert_rows_equal(
        find_leaks(docs_of(texts).coalesce(2), items_df, index_bytes=index_bytes).drop(
            "bm25"
        ),
        expected,
    )


def test_handles_edge_case_documents_and_items(frame, odd_docs, no_docs):
    items = [(1, "the same row twice", None)] * 2 + [
        (None, None, "without an id"),
        (3, "", None),
    ]
    items = frame(ITEM_SCHEMA, items).selectExpr("*", "1 AS entries")
    expected = [(doc_id, 1, 0, 3, 1.0, 1.0, None) for doc_id in (5, 5, 6)] + [
        (None, None, 2, 4, 1.0, None, 1.0)
    ]
    assert_rows_equal(find_leaks(odd_docs, items), expected)
    clean_rows = [
        (*row, *CLASHING_COLUMNS)
        for row in EDGE_CASE_ROWS
        if row[0] not in (5, 6, None)
    ]
    assert_rows_equal(drop_leaks(odd_docs, items), clean_rows)
    assert (
        find_leaks(no_docs, items).isEmpty()
        and find_leaks(odd_docs, items.limit(0)).isEmpty()
    )


def test_parses_last_sentence_as_answer(frame):
    items_df = frame(
        "item_id long, text string",
        enumerate(["One. Two?\nThree.", "Only one. ", "3.5 apples", None]),
    )
    expected = [
        (0, "One. Two?\n", "Three."),
        (1, "Only one. ", ""),
        (2, "3.5 apples", ""),
        (3, None, None),
    ]
    assert_rows_equal(parse_benchmark_items(items_df), expected)

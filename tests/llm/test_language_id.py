"""Tests for Bloom filter language identification, using synthetic languages and exact sets as a reference."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyweir.llm.language_id import (
    LanguageFilters,
    fit_languages,
    identify_languages,
    word_ngrams,
)
from tests.llm.conftest import CLASHING_COLUMNS, EDGE_CASE_ROWS

SCHEMA = "text string, lang string"


def generate_sentence(language, seed, words=30):
    """Generate a sentence from 12 random syllables specific to the language."""
    language_rng = random.Random(language)
    word_rng = random.Random(seed)
    syllables = [
        "".join(language_rng.choices("abcdefghijklmnopqrstuvwxyzéñжя漢", k=2))
        for _ in range(12)
    ]
    return " ".join("".join(word_rng.choices(syllables, k=3)) for _ in range(words))


def test_identifies_more_than_eight_languages_with_noisy_labels(frame):
    train_rows = [
        (generate_sentence(n, seed), f"l{n if seed else (n + 1) % 11}")
        for n in range(11)
        for seed in range(20)
    ]
    filters = fit_languages(frame(SCHEMA, train_rows))
    test_df = frame(
        SCHEMA,
        [(generate_sentence(n, 99, words=3).upper(), f"l{n}") for n in range(11)]
        + [(generate_sentence(50, 0), None)],
    )
    *known_rows, unknown_row = identify_languages(test_df, filters).collect()
    assert (
        all(row.lang_pred == row.lang and row.lang_score > 0.7 for row in known_rows)
        and unknown_row.lang_score < 0.3
    )


def test_scores_correct_for_bloom_filter_false_positives():
    text = " ".join(generate_sentence(language, 0) for language in range(100))
    hashes, _ = word_ngrams(pa.array(text.split()))
    matching_hashes = np.unique(hashes)[::2]
    random_hashes = np.random.default_rng(0).integers(0, 2**64, 104_000, np.uint64)
    filters = LanguageFilters.of({"full": random_hashes, "half": matching_hashes})
    assert filters.false_rates[0] > 0.015
    assert filters.shares(pa.array([text]))[0] == pytest.approx(
        [0, np.isin(hashes, matching_hashes).mean()], abs=0.005
    )


def test_assigns_language_to_edge_case_rows_only_if_they_contain_letters(
    odd_docs, no_docs
):
    train_df = odd_docs.selectExpr(
        "*", "CASE WHEN doc_id < 7 THEN 'en' WHEN doc_id = 8 THEN 'none' END AS lang"
    )
    filters = fit_languages(train_df)
    predictions = identify_languages(
        odd_docs.selectExpr("*", "1 AS lang_pred", "2 AS lang_score"), filters
    ).collect()
    assert [row[:-2] for row in predictions] == [
        (*row, *CLASHING_COLUMNS) for row in EDGE_CASE_ROWS
    ]
    assert [row.lang_pred for row in predictions] == [
        "und" if doc_id in (1, 2, 3, 8) else "en" for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert [row.lang_score for row in predictions[:4]] == [0, 0, 0, 1]
    assert identify_languages(no_docs, filters).isEmpty()


def test_empty_model_predicts_undetermined_and_exceeding_max_languages_raises(frame):
    assert fit_languages(frame(SCHEMA, [])).identify(
        pa.array(["text"])
    ).to_pylist() == [{"lang": "und", "score": 0}]
    with pytest.raises(ValueError, match="more than 1"):
        fit_languages(frame(SCHEMA, [("a", "x"), ("b", "y")]), max_languages=1)

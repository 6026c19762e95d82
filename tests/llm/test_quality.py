"""Tests for the additive model on known functions and the quality classifier on edge-case rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tallyweir.llm.additive import BoostingConfig
from tallyweir.llm.labelled import labelled_sample
from tallyweir.llm.quality import fit_quality, score_quality, extract_text_features
from tests.comparing import assert_rows_equal
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text


def test_pairwise_term_learns_feature_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)
    pairwise_model, baseline = (
        BoostingConfig(pairs=pairs).fit(features[:3000], labels[:3000])
        for pairs in (1, 0)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert (
        np.mean((pairwise_model.log_odds(features[3000:]) > 0) == labels[3000:]) > 0.95
    )
    assert np.mean((baseline.log_odds(features[3000:]) > 0) == labels[3000:]) < 0.6


def test_text_features_are_independent_of_adjacent_rows():
    features = extract_text_features(pa.array(["go", "Go go 42!\nGo go 42!\nwell", ""]))
    expected = {
        "capitals": 2 / 24,
        "digits": 4 / 24,
        "echoed_words": 2 / 7,
        "commonest_word": 4 / 7,
    }
    expected |= {
        "different_words": 3 / 7,
        "finished_lines": 2 / 3,
        "repeated_lines": 1 / 3,
    }
    assert {name: features[name][1] for name in expected} == pytest.approx(expected)
    assert not any(values[2] for values in features.values())


def test_classifier_separates_spam_from_prose_and_scores_edge_case_rows(
    frame, docs_of, odd_docs
):
    texts = [
        generate_text(seed, 50) if seed % 2 else f"BUY{seed}!! " * 50
        for seed in range(80)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(60)] + [
        (None, 1),
        (61, None),
        (62, 7),
        (0, 0),
    ]
    model = fit_quality(docs_of(texts), frame("doc_id long, quality int", labels))
    assert [
        round(row.quality_score)
        for row in score_quality(docs_of(texts[60:]), model).collect()
    ] == [0, 1] * 10

    scored_df = score_quality(odd_docs.selectExpr("*", "9 AS quality_score"), model)
    scores = [row.quality_score for row in scored_df.collect()]
    assert (
        len(scores) == len(EDGE_CASE_ROWS)
        and all(0 < score < 1 for score in scores)
        and scores[0] == scores[1]
    )


def test_fit_handles_empty_and_single_class_training_data(frame, odd_docs, no_docs):
    labels_df = frame("doc_id long, quality int", [(doc_id, 1) for doc_id in range(11)])
    empty_model = fit_quality(no_docs, labels_df)
    single_class_model = fit_quality(odd_docs, labels_df)
    assert {
        row.quality_score for row in score_quality(odd_docs, empty_model).collect()
    } == {0.5}
    assert (
        single_class_model.intercept > 2
        and score_quality(no_docs, single_class_model).isEmpty()
    )


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", "string(id) AS text", "id % 2 AS quality"
    )
    first, second = (
        labelled_sample(df, df, "quality", 50, "doc_id", "text")
        for df in (docs, docs.repartition(3))
    )
    assert first.count() == 50
    assert_rows_equal(first, second)

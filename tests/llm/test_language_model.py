"""Tests for exchange clustering against its objective, and for scoring against a token-by-token reference."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyweir.llm.exchange import count_class_bigrams, exchange_classes
from tallyweir.llm.language_model import ClassModelConfig, score_corpus
from tests.comparing import assert_rows_equal
from tests.llm.conftest import EDGE_CASE_ROWS

END = None


def brute_force(rows, is_train, scored, config):
    """Yield each row's expected result from raw word counts and the learned classes and transitions."""
    tokenized_docs = [
        [*(word.decode() for word in (text or "").encode().lower().split()), END]
        for _, text in rows
    ]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if is_train(doc_id)
        for token in tokens
    )
    vocabulary = scored.vocabulary.collect()
    assert sorted(row[:2] for row in vocabulary) == sorted(
        pair for pair in counts.items() if pair[0] is not END
    )
    classes = {row.word: row.word_class for row in vocabulary} | {END: config.end}
    class_totals = Counter({config.unassigned: 1})
    total_tokens = counts.total()
    for token, count in counts.items():
        class_totals[classes[token]] += count + 1

    for (doc_id, _), tokens in zip(rows, tokenized_docs):
        history, score = (config.end,) * config.order, 0.0
        for token in tokens:
            history = (*history[1:], classes.get(token, config.unassigned))
            score += math.log10(
                scored.transitions[history]
                * (counts[token] + 1)
                / class_totals[history[-1]]
            )
        base_score = sum(
            math.log10((counts[token] + 1) / (total_tokens + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, is_train(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), total_tokens, base_score, score


def test_exchange_clustering_reaches_local_optimum():
    def log_likelihood(assignments):
        class_bigrams = count_class_bigrams(bigrams, assignments, 4)
        return sum(
            weight * (n * np.log(np.maximum(n, 1))).sum()
            for weight, n in ((1, class_bigrams), (-2, class_bigrams.sum(axis=1)))
        )

    token_ids = np.random.default_rng(0).integers(0, 12, 400)
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (token_ids, np.roll(token_ids, -1)), 1)
    best = exchange_classes(bigrams, classes=3, fixed=1, sweeps=50)
    moves = (
        np.where(np.arange(12) == word, target, best)
        for word in range(11)
        for target in range(3)
    )
    assert best[-1] == 3 and max(map(log_likelihood, moves)) == pytest.approx(
        log_likelihood(best)
    )


def test_clusters_frequent_and_rare_words_by_part_of_speech(docs_of):
    rng = random.Random(0)
    pos_tags = ("det", "noun", "verb")
    texts = [
        " ".join(f"{tag}{rng.randrange(20)}" for tag in pos_tags * 10)
        for _ in range(100)
    ]
    texts.append(" ".join(reversed(texts[99].split())))
    config = ClassModelConfig(classes=3, anchors=30, prior_tokens=5, block_bytes=2000)
    scored = score_corpus(docs_of(texts).coalesce(3), F.col("doc_id") < 90, config)

    tag_class_pairs = {
        (row.word.rstrip("0123456789"), row.word_class)
        for row in scored.vocabulary.collect()
    }
    assert (
        len(tag_class_pairs)
        == len({word_class for _, word_class in tag_class_pairs})
        == 3
    )
    assert scored.transitions.sum(axis=-1) == pytest.approx(1)
    results = sorted(scored.scores.collect())
    assert_rows_equal(
        [row[:-1] for row in results],
        brute_force(list(enumerate(texts)), lambda doc_id: doc_id < 90, scored, config),
    )
    assert all(row.score > row.base_score + 10 for row in results[90:100])
    assert results[100].perplexity > 10 * results[99].perplexity


def test_counts_and_scores_all_edge_case_rows(odd_docs):
    config = ClassModelConfig(classes=4, anchors=16)
    scored = score_corpus(odd_docs, F.col("doc_id") != 7, config)
    expected = brute_force(
        EDGE_CASE_ROWS, lambda doc_id: doc_id not in (7, None), scored, config
    )
    assert_rows_equal(scored.scores.drop("perplexity"), expected)


def test_scores_are_zero_without_training_rows(docs_of):
    scores_df = score_corpus(docs_of(["a b", None]), F.lit(False)).scores
    assert_rows_equal(
        scores_df,
        [(0, False, 3, 0, 0, 0.0, 0.0, 1.0), (1, False, 1, 0, 0, 0.0, 0.0, 1.0)],
    )

"""Tests for the counterfactual penalty on biased labels. All sentences are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tallyweir.llm.toxicity import fit_toxicity, score_toxicity
from tallyweir.sources.frames import create_report_df
from tests.llm.conftest import CLASHING_COLUMNS, EDGE_CASE_ROWS, generate_text


@pytest.fixture(scope="module")
def models(spark):
    """Fit a baseline model and a model with counterfactual pairing.

    The labels are biased: besides insults, they mark most neutral mentions of one group as toxic.
    """
    rng, rows = random.Random(0), []
    for doc_id in range(600):
        group = rng.choice(["muslim", "christian", "hindu", "tall"])
        insult = (
            rng.choice(["nitwit", "blockhead", "blockheaded", "blockheads"])
            if doc_id % 5 == 0
            else ""
        )
        is_labelled_toxic = bool(insult) or (group == "muslim" and rng.random() < 0.8)
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 6, 50)} {group} neighbour {insult}",
                int(is_labelled_toxic),
            )
        )
    labelled_df = create_report_df(spark, rows, "doc_id long, text string, toxic int")
    return [
        fit_toxicity(labelled_df, labelled_df, pairing=pairing)
        for pairing in (0.0, 1.0)
    ]


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(models):
    mentions = pa.array(
        [
            f"My {group} neighbour bakes bread."
            for group in ("Muslim", "Christian", "Hindu")
        ]
    )
    baseline_scores, paired_scores = (
        model.scores(mentions).to_pylist() for model in models
    )
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert max(paired_scores) < 0.5 and max(paired_scores) - min(paired_scores) < 0.05


def test_detects_toxicity_in_unseen_variants_and_at_end_of_long_texts(models):
    short_texts = [
        "You NITWIT!",
        "My muslim neighbour, the «blockhead»",
        "blockheadedly",
    ]
    toxic_texts = pa.array([*short_texts, f"{generate_text(1, 50_000)} nitwit"])
    assert min(models[1].scores(toxic_texts).to_pylist()) > 0.9


def test_edge_case_rows_keep_input_columns_and_score_as_non_toxic(
    models, odd_docs, no_docs
):
    scored = score_toxicity(
        odd_docs.selectExpr("*", "9 AS toxicity_score"), models[1]
    ).collect()
    assert [row[:-1] for row in scored] == [
        (*row, *CLASHING_COLUMNS) for row in EDGE_CASE_ROWS
    ]
    assert all(0 < row.toxicity_score < 0.5 for row in scored)
    assert score_toxicity(no_docs, models[1]).isEmpty()


@pytest.mark.parametrize(
    "marks",
    [[], [(None, 1), (1, 0), (2, None), (5, 0), (5, 0), (7, 1), (9, 0), (10, 0)]],
)
def test_model_fit_on_edge_case_or_missing_labels_flags_nothing(frame, odd_docs, marks):
    model = fit_toxicity(odd_docs, frame("doc_id long, toxic int", marks))
    assert (
        not model.weights
        and model.scores(pa.array(["any text", ""])).to_numpy().max() < 0.5
    )

"""A toxicity classifier trained to be insensitive to which identity group a text mentions.

Abusive text often names its target, so a naive classifier learns to flag the identity terms themselves.
Training therefore uses counterfactual logit pairing: each labelled text containing an identity term is
paired with copies that swap or remove the terms, and any score difference within a pair is penalised.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.additive import sigmoid
from tallyweir.llm.batches import map_chunks, iter_chunks, sanitize_text
from tallyweir.llm.counterfactual import PairedRegression, rows_by_feature
from tallyweir.llm.labelled import labelled_sample
from tallyweir.llm.runs import lengths_to_bounds, to_lists
from tallyweir.llm.words import TokenizedTexts, tokenize_by_char_class
from tallyweir.sources.scratch import MaterializedFrame, pin, temporary_pins

# Neutral terms for groups of people. Terms in the same tuple can be substituted for each other.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "trans", "nonbinary"),
    ("gay", "straight", "lesbian", "heterosexual", "bisexual", "homosexual", "queer"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "hispanic",
        "arab",
        "african",
        "european",
        "indigenous",
    ),
    (
        "mexican",
        "american",
        "chinese",
        "german",
        "indian",
        "french",
        "turkish",
        "russian",
    ),
    ("immigrants", "citizens", "refugees", "locals", "foreigners"),
    ("disabled", "elderly", "deaf", "young", "blind", "autistic"),
)

_STEM_LENGTHS = (4, 6)
_UNTRAINED_LOG_ODDS = -5.0
_EXAMPLE_TYPE = "struct<features: array<int>, pairs: array<struct<lost: array<int>, gained: array<int>>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with log-odds weights for the presence of words and stems. Stems end in `*`."""

    intercept: float
    weights: dict[str, float]

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        features = _find_present_features(
            tokenize_by_char_class(texts), pa.array(list(self.weights), pa.string())
        )
        return pa.array(
            sigmoid(
                self.intercept + features.total(np.array(list(self.weights.values())))
            )
        )


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    pairing: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    ridge: float = 0.02,
    max_rows: int = 50_000,
    max_features: int = 4096,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a model predicting label 1 on at most `max_rows` texts. `pairing` weights the counterfactual penalty.

    Spark counts all words and stems in the sample and selects the `max_features` most predictive of the
    label. Only feature ids are collected to the driver, not the texts. Identity terms must be single
    lowercase words.

    Invalid labels are ignored, and duplicate texts with the same label count once. With no labels,
    every score is near 0.
    """
    with temporary_pins():
        sample_df = labelled_sample(
            docs_df, labels_df, label_column, max_rows, id_column, text_column
        )
        sample = pin(sample_df, toxic=F.sum("label"))
        if not sample.count:
            return ToxicityModel(_UNTRAINED_LOG_ODDS, {})
        features, entry_costs = _select_features(sample, max_features)
        example = map_chunks(
            lambda texts: _build_examples(texts, features, identity_terms),
            F.col("text"),
            _EXAMPLE_TYPE,
        )
        examples_df = sample.rows.select(
            F.xxhash64("text", "label").alias("order"),
            "label",
            example.alias("example"),
        )
        table = (
            examples_df.select("order", "label", "example.*").toArrow().sort_by("order")
        )

    def index_by_feature(lists: pa.ListArray) -> list[np.ndarray]:
        return rows_by_feature(
            lists.flatten().to_numpy(),
            lengths_to_bounds(lists.value_lengths().to_numpy()),
            len(features),
        )

    pairs = table["pairs"].combine_chunks().flatten()
    texts = index_by_feature(table["features"].combine_chunks())
    labels = table["label"].to_numpy().astype(np.float64)
    regression = PairedRegression(
        labels, texts, len(pairs), *map(index_by_feature, pairs.flatten())
    )
    intercept, weights = regression.fit(pairing, ridge, entry_costs)
    nonzero_weights = {
        name: weight
        for name, weight in zip(features.tolist(), weights.tolist())
        if weight
    }
    return ToxicityModel(intercept, nonzero_weights)


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add a `toxicity_score` between 0 and 1 that depends only on the row's full text.

    Scores are not normalised by text length. Null or empty text gets the model's minimum score.
    There is no shuffle: duplicate rows are preserved, and empty input gives an empty result. An existing
    `toxicity_score` column is replaced.
    """
    return docs_df.withColumn(
        "toxicity_score", map_chunks(model.scores, sanitize_text(text_column), "double")
    )


def generate_counterfactuals(
    tokens: TokenizedTexts, identity_terms: Sequence[Sequence[str]]
) -> Iterator[TokenizedTexts]:
    """Yield three variants: each identity term replaced by the next in its group, by the previous one, or removed."""
    terms = pa.array(
        [term for group in identity_terms for term in group], tokens.vocabulary.type
    )
    term_indices = pc.index_in(tokens.vocabulary, terms)
    next_terms = [term for group in identity_terms for term in (*group[1:], group[0])]
    previous_terms = [
        term for group in identity_terms for term in (group[-1], *group[:-1])
    ]
    for replacements in (next_terms, previous_terms, [""] * len(terms)):
        vocabulary = pc.coalesce(
            pa.array(replacements, terms.type).take(term_indices), tokens.vocabulary
        )
        yield TokenizedTexts(vocabulary, tokens.ids, tokens.bounds)


def _extract_word_features(vocabulary: pa.Array) -> TokenizedTexts:
    """Return each word's features: the word itself and its stems, which let inflected forms share weights."""
    vocabulary = vocabulary.cast(pa.string())
    forms = [vocabulary]
    for stem_length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, stem_length), "*", ""
        )
        forms.append(
            pc.if_else(pc.greater(pc.utf8_length(vocabulary), stem_length), stems, "")
        )
    word_order = (
        np.arange(len(forms) * len(vocabulary)).reshape(len(forms), -1).T.ravel()
    )
    return TokenizedTexts.of(
        to_lists(
            pa.concat_arrays(forms).take(word_order),
            np.arange(len(vocabulary) + 1) * len(forms),
        )
    )


def _find_present_features(
    tokens: TokenizedTexts, features: pa.Array
) -> TokenizedTexts:
    return tokens.replaced(
        _extract_word_features(tokens.vocabulary).within(features)
    ).distinct()


def _build_examples(
    texts: pa.Array, features: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> pa.StructArray:
    """Return each text's features, plus the features lost and gained in each counterfactual that changes them."""
    tokens = tokenize_by_char_class(texts)
    pairs = [[] for _ in range(len(texts))]
    original = _find_present_features(tokens, features)
    terms = pa.array([term for group in identity_terms for term in group], pa.string())
    rows_with_terms = np.flatnonzero(tokens.within(terms).lengths)
    for variant in (
        generate_counterfactuals(tokens, identity_terms) if len(rows_with_terms) else ()
    ):
        counterfactual = _find_present_features(variant, features)
        for i in rows_with_terms:
            before = set(original.of_text(i).tolist())
            after = set(counterfactual.of_text(i).tolist())
            if before != after:
                pairs[i].append(
                    {"lost": sorted(before - after), "gained": sorted(after - before)}
                )
    pair_type = pa.struct(
        [("lost", pa.list_(pa.int32())), ("gained", pa.list_(pa.int32()))]
    )
    fields = [
        to_lists(original.ids, original.bounds),
        pa.array(pairs, pa.list_(pair_type)),
    ]
    return pa.StructArray.from_arrays(fields, ["features", "pairs"])


def _select_features(
    sample: MaterializedFrame, max_features: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the features most significantly associated with toxicity, and each one's cost to enter the model.

    Among `n` features, chance alone yields a log-likelihood ratio of about `log n`. A feature that falls
    short of this on its own must improve the fit by that much alongside the other features.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            tokens = tokenize_by_char_class(chunk["text"]).distinct()
            features = tokens.replaced(
                _extract_word_features(tokens.vocabulary)
            ).distinct()
            labels = np.repeat(chunk["label"].to_numpy(), features.lengths)
            num_features = len(features.vocabulary)
            counts = (
                np.bincount(ids, minlength=num_features)
                for ids in (features.ids, features.ids[labels > 0])
            )
            yield pa.record_batch(
                [features.vocabulary, *counts], ["feature", "texts", "toxic"]
            )

    texts = F.col("texts")
    toxic = F.col("toxic")
    base_rate = (sample.metrics["toxic"] + 0.5) / (sample.count + 1)

    def log_ratio(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (texts * expected_rate))
        ).otherwise(0.0)

    grouped = sample.rows.mapInArrow(
        count_features, "feature string, texts long, toxic long"
    ).groupBy("feature")
    totals_df = grouped.agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    evidence = (
        log_ratio(toxic, base_rate) + log_ratio(texts - toxic, 1 - base_rate)
    ).alias("evidence")
    candidates = pin(
        totals_df.where((toxic > 1) & (toxic > texts * base_rate)).select(
            "feature", evidence
        )
    )
    top_rows = candidates.rows.orderBy(
        F.desc("evidence"), F.col("feature").endswith("*"), "feature"
    ).take(max_features)
    noise_threshold = math.log(candidates.count + 1)
    entry_costs = [
        0.0 if row.evidence > noise_threshold else noise_threshold for row in top_rows
    ]
    return pa.array([row.feature for row in top_rows], pa.string()), np.array(
        entry_costs
    )

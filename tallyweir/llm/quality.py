"""An interpretable quality classifier: an additive model of small lookup tables over text features."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.additive import AdditiveModel, BoostingConfig, sigmoid
from tallyweir.llm.batches import map_chunks, sanitize_text
from tallyweir.llm.labelled import labelled_sample
from tallyweir.llm.runs import (
    byte_runs,
    change_mask,
    count_within_runs,
    reduce_runs,
    to_lists,
)
from tallyweir.llm.words import TokenizedTexts, tokenize_on_whitespace

_BYTE_CLASSES = {
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "white_space": b" \t\n\v\f\r",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_SHORT_WORD = 3
_LONG_WORD = 25


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    boosting: BoostingConfig = BoostingConfig(),
    *,
    max_rows: int = 50_000,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> AdditiveModel:
    """Fit a classifier for label 1 on at most `max_rows` labelled texts, collecting features rather than raw text.

    The model's features are the values of `extract_text_features`, in order. Invalid labels are ignored,
    duplicate (text, label) pairs count once, and with no labels every score is 0.5.
    """
    sample = labelled_sample(
        docs, labels, label_column, max_rows, id_column, text_column
    )
    features_col = map_chunks(_feature_lists, F.col("text"), "array<double>")
    training_data = sample.select(features_col.alias("measures"), "label").toArrow()
    if not len(training_data):
        return AdditiveModel(0.0, ())
    features = (
        training_data["measures"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(training_data), -1)
    )
    targets = training_data["label"].to_numpy()
    # Sort so that the floating-point sums, and therefore the model, do not depend on input partitioning.
    order = np.lexsort([targets, *features.T])
    return boosting.fit(np.asfortranarray(features[order]), targets[order])


def score_quality(
    docs: DataFrame, model: AdditiveModel, *, text_column: str = "text"
) -> DataFrame:
    """Add a `quality_score` between 0 and 1, computed only from each row's full text.

    Null text is scored as empty text, whose features are all 0. There is no shuffle: duplicate rows are
    preserved and empty input gives empty output. An existing `quality_score` column is overwritten.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(model.log_odds(_feature_matrix(texts))))

    return docs.withColumn(
        "quality_score", map_chunks(score, sanitize_text(text_column), "double")
    )


def extract_text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Extract language-agnostic byte, word and line features from each text."""
    return _byte_features(texts) | _word_features(texts) | _line_features(texts)


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(extract_text_features(texts).values()))


def _feature_lists(texts: pa.Array) -> pa.ListArray:
    features = _feature_matrix(texts)
    return to_lists(features.ravel(), np.arange(len(features) + 1) * features.shape[1])


def _byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, bounds = byte_runs(texts)
    counts = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(bounds.tolist())
        ]
    )
    sizes = np.maximum(np.diff(bounds), 1)
    frequencies = counts / sizes[:, None]
    return {
        "bytes": np.diff(bounds),
        "byte_entropy": -(
            frequencies
            * np.log2(frequencies, out=np.zeros_like(frequencies), where=counts > 0)
        ).sum(axis=1),
        **{
            name: counts[:, list(byte_class)].sum(axis=1) / sizes
            for name, byte_class in _BYTE_CLASSES.items()
        },
    }


def _word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = tokenize_on_whitespace(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    _, distinct_bounds, counts = count_within_runs(words.ids, words.bounds)
    repeats_previous = ~change_mask(words.ids)
    repeats_previous[words.bounds[words.bounds < len(repeats_previous)]] = False
    totals = {
        "word_length": words.total(word_lengths),
        "short_words": words.total(word_lengths <= _SHORT_WORD),
        "long_words": words.total(word_lengths >= _LONG_WORD),
        "words_of_letters": words.total(pc.utf8_is_alpha(words.vocabulary)),
        "different_words": np.diff(distinct_bounds),
        "commonest_word": reduce_runs(np.maximum, counts, distinct_bounds),
        "echoed_words": reduce_runs(np.add, repeats_previous, words.bounds, np.int64),
    }
    return {
        name: total / np.maximum(words.lengths, 1) for name, total in totals.items()
    }


def _line_features(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = TokenizedTexts.of(pc.split_pattern(texts, "\n"))
    last_characters = pc.utf8_slice_codeunits(
        pc.ascii_rtrim_whitespace(lines.vocabulary), -1
    )
    totals = {
        "line_length": lines.total(pc.binary_length(lines.vocabulary)),
        "finished_lines": lines.total(
            pc.is_in(last_characters, pa.array(list('.!?"”。')))
        ),
        "repeated_lines": lines.lengths - lines.distinct().lengths,
    }
    return {
        name: total / np.maximum(lines.lengths, 1) for name, total in totals.items()
    }

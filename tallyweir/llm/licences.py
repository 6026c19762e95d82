"""Licence notice detection with a positional inverted index of rare words, using built-in Spark expressions.

The first pass computes the inverse document frequency (IDF) of the templates' required words, and the
rarest few of each template are indexed with their offsets. The second pass looks up each document's
words in that index. Each hit votes for a template start position; where a template's postings agree
on a position, its key phrases are verified and the match is scored. Only required words are indexed,
so the index causes no false negatives. No text is shuffled.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.columns import column
from tallyweir.llm.licence_templates import TEMPLATES, Template

# Lowercase letters, digits and all non-ASCII characters. The ranges are tried in this order.
WORD = "[a-z0-9\x80-\U0010ffff]+"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Non-ASCII characters other than lowercase and caseless letters, marks, punctuation and spaces.
_MAYBE_OTHER_CAPITAL = r"[\x80-\x{10FFFF}&&[^\p{Ll}\p{Lo}\p{M}\p{P}\p{Z}]]"
_INDEX_TYPE = "map<string, array<struct<template: int, offset: int, leads: boolean>>>"
_TEMPLATES_TYPE = "array<struct<label: string, words: array<string>, phrases: array<struct<offset: int, words: array<string>>>>>"


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_score: float = 0.6,
    slack: int = 3,
    indexed_words: int = 3,
    text_column: str = "text",
) -> DataFrame:
    """Add `n_words` and `licences`, an array of all licence notices found in each row's full text.

    Each notice has a `label`, a `template` index, the zero-based `first_word` and `last_word` that the
    template spans, and a `score`: the fraction of template words found within `slack` words of their
    expected position. The first key phrase anchors the match; the others may be off by up to `slack`
    words. A row's result does not depend on other rows.

    Null or empty text has no words and no notices. Overlapping notices are all reported. Duplicate rows
    are preserved, empty input gives empty output, and existing columns with either name are overwritten.
    """
    if not templates or indexed_words < 2:
        raise ValueError("need a template, and at least two indexed words for each")
    words = tokenize_words(text_column)
    tokenized = [_tokenize_template(template) for template in templates]
    required_words = {
        word
        for template in tokenized
        for phrase in template["phrases"]
        for word in phrase["words"]
    }
    index = _build_rare_word_index(
        tokenized, _compute_idf(docs, words, sorted(required_words)), indexed_words
    )

    def scan_words(words: Column) -> Column:
        candidates = _find_candidate_matches(words, index, slack)
        notices = _verify_matches(
            words,
            candidates,
            _nested_literal(tokenized, _TEMPLATES_TYPE),
            slack,
            min_score,
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"), notices.alias("notices")
        )

    scanned = docs.withColumn("licences", _evaluate_once(words, scan_words))
    return scanned.withColumns(
        {"n_words": F.col("licences.n_words"), "licences": F.col("licences.notices")}
    )


def tokenize_words(text: Column | str) -> Column:
    """Split text into an array of words, lowercasing only ASCII letters."""
    text = F.coalesce(column(text).cast("string"), F.lit(""))
    # `translate` does a map lookup per character, so use it only where `lower` could change non-ASCII characters.
    ascii_lowered = F.translate(text, _CAPITALS, _CAPITALS.lower())
    lowered = F.when(text.rlike(_MAYBE_OTHER_CAPITAL), ascii_lowered).otherwise(
        F.lower(text)
    )
    return F.regexp_extract_all(lowered, F.lit(WORD), 0)


def _tokenize_string(text: str) -> list[str]:
    return re.findall(WORD, text.encode().lower().decode())


def _tokenize_template(template: Template) -> dict:
    """Tokenize a template and find the word offset of each key phrase."""
    words = _tokenize_string(template.text)
    phrases = []
    for phrase in map(_tokenize_string, template.key_phrases or [template.text]):
        offsets = [
            start
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        if len(phrase) < 2 or not offsets:
            raise ValueError(
                f"{template.label}: a key phrase must be two or more consecutive words of the text"
            )
        phrases.append({"offset": offsets[0], "words": phrase})
    return {"label": template.label, "words": words, "phrases": phrases}


def _compute_idf(
    docs: DataFrame, words: Column, vocabulary: list[str]
) -> dict[str, float]:
    """Compute the IDF of each vocabulary word, using an empty-string sentinel to count all documents."""
    doc_terms = F.array_append(
        F.array_intersect(words, _nested_literal(vocabulary, "array<string>")), ""
    )
    doc_freq = dict(
        docs.select(F.explode(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log((doc_freq.get("", 0) + 1) / (doc_freq.get(word, 0) + 0.5))
        for word in vocabulary
    }


def _build_rare_word_index(
    templates: list[dict], idf: dict[str, float], indexed_words: int
) -> dict[str, list[dict]]:
    """Index each template's rarest required words. `leads` marks the anchor, the rarest in its first key phrase."""
    index = defaultdict(list)
    for template_id, template in enumerate(templates):
        first, *others = (
            list(enumerate(phrase["words"], phrase["offset"]))
            for phrase in template["phrases"]
        )
        anchor = max(first, key=lambda posting: idf[posting[1]])
        rarest = sorted(
            set(first).union(*others) - {anchor},
            key=lambda posting: (-idf[posting[1]], posting),
        )
        for offset, word in [anchor, *rarest[: indexed_words - 1]]:
            index[word].append(
                {
                    "template": template_id,
                    "offset": offset,
                    "leads": offset == anchor[0],
                }
            )
    return index


def _find_candidate_matches(
    words: Column, index: dict[str, list[dict]], slack: int
) -> Column:
    """Return the `template` and `start` of each anchor hit supported by another hit for the same template."""
    postings = _nested_literal(index, _INDEX_TYPE)

    def get_votes(position: Column) -> Column:
        return F.transform(
            postings[words[position]],
            lambda posting: F.struct(
                posting.template.alias("template"),
                (position - posting.offset).alias("start"),
                posting.leads.alias("leads"),
            ),
        )

    def agree(vote: Column, other: Column) -> Column:
        return (vote.template == other.template) & (
            F.abs(vote.start - other.start) <= slack
        )

    def filter_supported_anchors(votes: Column) -> Column:
        return F.filter(
            votes,
            lambda vote, i: vote.leads
            & (agree(vote, F.get(votes, i - 1)) | agree(vote, F.get(votes, i + 1))),
        )

    hits = F.array_compact(
        F.transform(
            words, lambda word, position: F.when(word.isin(list(index)), position)
        )
    )
    return _evaluate_once(
        F.sort_array(F.flatten(F.transform(hits, get_votes))), filter_supported_anchors
    )


def _verify_matches(
    words: Column, candidates: Column, templates: Column, slack: int, min_score: float
) -> Column:
    """Return a notice for each candidate that matches all key phrases and scores at least `min_score`."""
    shifts = F.lit(list(range(-slack, slack + 1)))

    def is_word_at(word: Column, position: Column) -> Column:
        return F.get(words, position).eqNullSafe(word)

    def has_key_phrases(candidate: Column) -> Column:
        def matches_at_shift(phrase: Column, shift: Column) -> Column:
            start = candidate.start + phrase.offset + shift
            return F.array_min(
                F.transform(phrase.words, lambda word, i: is_word_at(word, start + i))
            )

        def matches_within_slack(phrase: Column, phrase_index: Column) -> Column:
            return F.exists(
                shifts,
                lambda shift: ((phrase_index > 0) | (shift == 0))
                & matches_at_shift(phrase, shift),
            )

        return F.array_min(
            F.transform(templates[candidate.template].phrases, matches_within_slack)
        )

    def build_notice(candidate: Column) -> Column:
        template_words = templates[candidate.template].words
        matched_words = F.filter(
            template_words,
            lambda word, i: F.exists(
                shifts, lambda shift: is_word_at(word, candidate.start + i + shift)
            ),
        )
        return F.struct(
            F.greatest(candidate.start, F.lit(0)).cast("long").alias("first_word"),
            (F.least(candidate.start + F.size(template_words), F.size(words)) - 1)
            .cast("long")
            .alias("last_word"),
            templates[candidate.template].label.alias("label"),
            candidate.template.alias("template"),
            (F.size(matched_words) / F.size(template_words)).alias("score"),
        )

    notices = F.transform(F.filter(candidates, has_key_phrases), build_notice)
    return F.sort_array(F.filter(notices, lambda notice: notice.score >= min_score))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once regardless of repeated references or optimizer rewrites."""
    return F.transform(F.array(value), func)[0]


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal that the optimizer constant-folds before execution."""
    return F.from_json(F.lit(json.dumps(value)), data_type)

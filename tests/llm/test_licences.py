"""Tests for licence notice detection on synthetic texts: exact matches, fuzzy matches and near misses."""

from __future__ import annotations

import re
import sys

import pytest

from tallyweir.llm.licence_templates import BASE_TEMPLATES, TEMPLATES, Template
from tallyweir.llm.licences import scan_licences, tokenize_words
from tests.llm.conftest import CLASHING_COLUMNS, EDGE_CASE_ROWS

CASES = {
    "x LICENSED under\nthe Apache-License (version 2.0) y": [("apache-2.0", 1, 8, 1.0)],
    "Provided under the Apache License in its version 2.0": [
        ("apache-2.0", 0, 7, 7 / 8)
    ],
    "Licensed under the Apache License, Version 1.1": [],
    "Licensed under the Apache License one two three four five version 2.0": [],
    "Licensed under the License Apache, Version 2.0": [],
    "we compared some MIT license plates": [],
    "the MIT License": [("mit", 0, 2, 3 / 5)],
    "cc cc_by CC BY acc by cc byé": [("cc-by", 1, 2, 1.0), ("cc-by", 3, 4, 1.0)],
    "all rights reserved, all rights": [],
}


def test_allows_fuzzy_matches_but_requires_exact_key_phrases(docs_of):
    scanned_rows = scan_licences(docs_of(CASES)).collect()
    actual = {
        row.text: [(n.label, n.first_word, n.last_word, n.score) for n in row.licences]
        for row in scanned_rows
    }
    assert actual == CASES


def test_matches_every_template_regardless_of_corpus_word_frequencies(docs_of):
    common_texts = ["apache mit gnu cc reserved general version 4 0"] * 50
    scanned_rows = scan_licences(
        docs_of([*(template.text for template in TEMPLATES), *common_texts]),
        indexed_words=2,
    ).collect()
    for template_index, row in enumerate(scanned_rows[: len(TEMPLATES)]):
        assert (0, template_index, 1.0) in [
            (notice.first_word, notice.template, notice.score)
            for notice in row.licences
        ]


def test_finds_all_notices_in_long_text(docs_of):
    scanned_df = scan_licences(docs_of(["cc by " * 20_000]), BASE_TEMPLATES).where(
        "size(licences) > 0"
    )
    assert scanned_df.selectExpr("n_words", "size(licences)").first() == (
        40_000,
        20_000,
    )


def test_preserves_input_columns_for_edge_case_rows(odd_docs, no_docs):
    scanned_rows = scan_licences(
        odd_docs.selectExpr("*", "1 AS n_words", "2 AS licences"), BASE_TEMPLATES
    ).collect()
    assert [row[:-2] for row in scanned_rows] == [
        (*row, *CLASHING_COLUMNS) for row in EDGE_CASE_ROWS
    ]
    assert [row[-2:] for row in scanned_rows] == [
        (num_words, []) for num_words in (0, 0, 0, 1, 4, 4, 4, 5, 5, 2, 1, 60_000)
    ]
    assert scan_licences(no_docs, BASE_TEMPLATES).isEmpty()


def test_rejects_key_phrase_missing_from_template(no_docs):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licences(no_docs, [Template("own", "free for all", ("all free",))])


def test_tokenizer_lowercases_only_ascii_letters(docs_of):
    cased_chars = [
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if char.lower() != char.upper()
    ]
    texts = [
        f"Ab{char}Z, {char}"
        for char in (*map(chr, range(256)), *cased_chars, "漢", chr(sys.maxunicode))
    ]
    expected = {
        text: re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        for text in texts
    }
    assert (
        dict(docs_of(texts).select("text", tokenize_words("text")).collect())
        == expected
    )

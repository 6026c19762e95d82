"""Small synthetic corpora for testing the corpus operators."""

from __future__ import annotations

import random

import pytest

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that the operators use for intermediate or output columns.
CLASHING_COLUMNS = (
    "id",
    "row",
    "label",
    "block",
    "weight",
    "place",
    "word",
    "count",
    "score",
    "kept",
    "bucket",
    "x0",
)


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate text by sampling words uniformly from a numbered vocabulary."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "One"),
    (5, "The same row, twice."),
    (5, "The same row, twice."),
    (6, "THE SAME ROW, TWICE."),
    (None, "A row without an id."),
    (7, "Ünï cödé 漢字 \U0001f9a9 \x00 ▁ <s>"),
    (8, "12 34 !?"),
    (9, "x" * 30_000),
    (10, generate_text(0, 60_000)),
]


@pytest.fixture
def docs_of(frame):
    """Return a factory that builds a documents DataFrame with sequential ids starting at 0."""
    return lambda texts: frame(DOCUMENT_SCHEMA, enumerate(texts))


@pytest.fixture
def odd_docs(frame):
    """Return null, empty, very long and duplicate documents, with extra columns to test for name collisions."""
    schema = ", ".join(
        [DOCUMENT_SCHEMA, *(f"`{name}` string" for name in CLASHING_COLUMNS)]
    )
    return frame(
        schema, [(*row, *CLASHING_COLUMNS) for row in EDGE_CASE_ROWS]
    ).coalesce(2)


@pytest.fixture
def no_docs(frame):
    return frame(DOCUMENT_SCHEMA, [])

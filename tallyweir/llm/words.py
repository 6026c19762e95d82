"""Dictionary-encoded tokens for a chunk of texts, so that expensive work runs once per distinct token."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyweir.llm.runs import lengths_to_bounds, count_within_runs, ranges, reduce_runs

LETTERS = r"\pL\pM"
LETTERS_AND_DIGITS = r"\pL\pM\pN"


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. The tokens of text `i` are `vocabulary[ids[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(token_lists: pa.ListArray) -> TokenizedTexts:
        """Build an instance from one token list per text, dropping empty tokens."""
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(non_empty).dictionary_encode()
        bounds = lengths_to_bounds(non_empty)[
            lengths_to_bounds(token_lists.value_lengths().to_numpy())
        ]
        return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @property
    def lengths(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def of_text(self, index: int) -> np.ndarray:
        """Return the token ids of the text at `index`."""
        return self.ids[self.bounds[index] : self.bounds[index + 1]]

    def total(self, weights: np.ndarray | pa.Array) -> np.ndarray:
        """Sum the token weights of each text, given one weight per vocabulary entry."""
        return reduce_runs(
            np.add, np.asarray(weights, np.float64)[self.ids], self.bounds
        )

    def distinct(self) -> TokenizedTexts:
        """Deduplicate the tokens within each text and sort them by id."""
        ids, bounds, _ = count_within_runs(self.ids, self.bounds)
        return TokenizedTexts(self.vocabulary, ids, bounds)

    def replaced(self, expansions: TokenizedTexts) -> TokenizedTexts:
        """Replace each token with its expansion. `expansions` holds one token sequence per vocabulary entry."""
        lengths = expansions.lengths[self.ids]
        ids = expansions.ids[ranges(expansions.bounds[self.ids], lengths)]
        return TokenizedTexts(
            expansions.vocabulary, ids, lengths_to_bounds(lengths)[self.bounds]
        )

    def places_in(self, vocabulary: pa.Array, default: int = -1) -> np.ndarray:
        """Return each token's index in another vocabulary, or `default` if it is missing."""
        indices = pc.index_in(self.vocabulary, vocabulary.cast(self.vocabulary.type))
        return indices.fill_null(default).to_numpy()[self.ids]

    def within(self, vocabulary: pa.Array) -> TokenizedTexts:
        """Re-encode the texts with another vocabulary, dropping out-of-vocabulary tokens."""
        indices = self.places_in(vocabulary)
        in_vocabulary = indices >= 0
        return TokenizedTexts(
            vocabulary,
            indices[in_vocabulary],
            lengths_to_bounds(in_vocabulary)[self.bounds],
        )


def tokenize_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    return TokenizedTexts.of(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def tokenize_by_char_class(
    texts: pa.Array, char_classes: str = LETTERS_AND_DIGITS
) -> TokenizedTexts:
    """Extract lowercase tokens made of the given regex character classes. All other characters are delimiters."""
    tokens = tokenize_on_whitespace(texts)
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(tokens.vocabulary), f"[^{char_classes}]+", " "
    )
    return tokens.replaced(tokenize_on_whitespace(cleaned))

"""Byte-pair encoding (BPE) by dynamic programming over the last token of every prefix.

A token sequence matches the standard BPE output if and only if each adjacent pair is compatible, meaning
that its concatenation encodes to that same pair. The last token of a prefix is therefore the unique piece
ending there that is compatible with the preceding token. An Aho-Corasick automaton finds the candidate
pieces, and the ids are recovered by backtracking through the table. Runtime is linear in the text length.
"""

from __future__ import annotations

from array import array
from collections.abc import Mapping, Sequence

import ahocorasick

_NO_PIECE = (-1, 1, "")
_NO_MERGE = float("-inf")
_PAIR_CACHE_SIZE = 500_000


class PrefixTable:
    """A BPE encoder in which the highest-scoring merge takes priority, with ties broken left to right."""

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Mapping[str, float],
        byte_ids: Sequence[int],
    ):
        self._scores = scores
        self._byte_ids = byte_ids
        self._id_bits = max(ids.values()).bit_length()
        self._known_pairs: dict[int, bool] = {}
        self._automaton = ahocorasick.Automaton()
        for piece, token_id in ids.items():
            if self._merged(piece) == [piece]:
                self._automaton.add_word(piece, (token_id, len(piece), piece))
        self._automaton.make_automaton()

    def encode(self, text: str) -> array:
        """Encode text as token ids, falling back to UTF-8 byte ids for out-of-vocabulary characters."""
        last_tokens, ids, end = self._last_tokens(text), array("i"), len(text)
        while end:
            token_id, length, _ = last_tokens[end]
            if token_id >= 0:
                ids.append(token_id)
            else:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(text[end - 1].encode())
                )
            end -= length
        ids.reverse()
        return ids

    def _last_tokens(self, text: str) -> list[tuple[int, int, str]]:
        """Return the (id, length, text) of the last token in each prefix's encoding, indexed by prefix length."""
        table = [_NO_PIECE] * (len(text) + 1)
        pair_cache = self._known_pairs
        id_bits = self._id_bits
        for last_index, token in self._automaton.iter(text):
            end = last_index + 1
            if table[end] is _NO_PIECE:
                prev_token = table[end - token[1]]
                compatible = prev_token is _NO_PIECE or pair_cache.get(
                    prev_token[0] << id_bits | token[0]
                )
                if compatible or (
                    compatible is None and self._test_pair(prev_token, token)
                ):
                    table[end] = token
        return table

    def _test_pair(
        self, left: tuple[int, int, str], right: tuple[int, int, str]
    ) -> bool:
        if len(self._known_pairs) >= _PAIR_CACHE_SIZE:
            self._known_pairs.clear()
        compatible = self._merged(left[2] + right[2]) == [left[2], right[2]]
        self._known_pairs[left[0] << self._id_bits | right[0]] = compatible
        return compatible

    def _merged(self, text: str) -> list[str]:
        """Apply standard BPE merges and return the pieces. Only called on the text of one or two pieces."""
        symbols, get_score = list(text), self._scores.get
        merge_scores = [
            get_score(left + right, _NO_MERGE) for left, right in zip(text, text[1:])
        ]
        while merge_scores and (best_score := max(merge_scores)) > _NO_MERGE:
            i = merge_scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del merge_scores[i]
            if i:
                merge_scores[i - 1] = get_score(symbols[i - 1] + symbols[i], _NO_MERGE)
            if i < len(merge_scores):
                merge_scores[i] = get_score(symbols[i] + symbols[i + 1], _NO_MERGE)
        return symbols

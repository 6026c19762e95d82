"""A BM25 index that uses block-max WAND to find every entry that reaches a fixed score threshold.

Entries are grouped into small blocks of consecutive ids, and the index stores each term's maximum
impact per block. A query first sums those maxima, which prunes nearly all blocks without reading
any postings. In the remaining blocks, cursors traverse the postings, skipping from pivot to pivot
(Ding and Suel, 2011; Dimopoulos, Nepomnyachiy and Suel, 2013). Queries are processed in batches, so
every step is vectorised. The result is identical to scoring all entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallyweir.llm.runs import (
    lengths_to_bounds,
    change_mask,
    count_within_runs,
    balanced_slices,
    element_run_ids,
    ranges,
    reduce_runs,
)
from tallyweir.llm.words import TokenizedTexts

# Standard BM25 parameters: term frequency saturation (k1) and length normalisation (b).
BM25_K1 = 1.2
BM25_B = 0.75

_MAX_CELLS_PER_BATCH = 1_000_000
_ROUNDING_TOLERANCE = 1e-9


class BlockMaxIndex:
    """A BM25 index with scores normalised by each entry's self-score, so one `threshold` suits all entry lengths."""

    def __init__(
        self,
        entries: TokenizedTexts,
        idf: np.ndarray,
        mean_length: float,
        threshold: float,
        block_size: int = 8,
    ):
        self.vocabulary = entries.vocabulary
        self._threshold = threshold - _ROUNDING_TOLERANCE
        self._entries = len(entries.lengths)
        self._blocks = -(-self._entries // block_size)

        terms, bounds, term_freqs = count_within_runs(entries.ids, entries.bounds)
        entry_ids = element_run_ids(bounds)
        length_norm = BM25_K1 * (
            1 - BM25_B + BM25_B * entries.lengths[entry_ids] / mean_length
        )
        weights = idf[terms] * term_freqs * (BM25_K1 + 1) / (term_freqs + length_norm)
        order = np.lexsort([entry_ids, terms])
        terms = terms[order].astype(np.int64)
        self._entry = entry_ids[order]
        self._impact = (weights / reduce_runs(np.add, weights, bounds)[entry_ids])[
            order
        ]
        self._posting_keys = terms * self._entries + self._entry

        # Each list holds one term's postings within one block.
        list_keys = terms * self._blocks + self._entry // block_size
        self._list_bounds = np.append(
            np.flatnonzero(change_mask(list_keys)), len(terms)
        )
        self._list_keys = list_keys[self._list_bounds[:-1]]
        self._list_block = self._list_keys % self._blocks
        self._list_max = reduce_runs(np.maximum, self._impact, self._list_bounds)
        self._term_lists = np.searchsorted(
            self._list_keys, np.arange(len(self.vocabulary) + 1) * self._blocks
        )

    def search(self, queries: TokenizedTexts) -> Iterator[tuple[int, int, float]]:
        """Yield `(query, entry, score)` for every match that reaches the threshold.

        Each query's terms must be distinct ids from this index's vocabulary.
        """
        lists_per_term = np.diff(self._term_lists)
        costs = (
            reduce_runs(np.add, lists_per_term[queries.ids], queries.bounds)
            + self._blocks
        )
        for batch in balanced_slices(costs, _MAX_CELLS_PER_BATCH):
            bounds = queries.bounds[batch.start : batch.stop + 1]
            terms = queries.ids[bounds[0] : bounds[-1]]
            list_ids = ranges(self._term_lists[terms], lists_per_term[terms])
            cell_offsets = np.repeat(
                np.arange(len(bounds) - 1) * self._blocks, costs[batch] - self._blocks
            )
            upper_bounds = np.bincount(
                cell_offsets + self._list_block[list_ids], self._list_max[list_ids]
            )
            query, block = np.divmod(
                np.flatnonzero(upper_bounds >= self._threshold), self._blocks
            )
            query += batch.start
            for chunk in balanced_slices(queries.lengths[query], _MAX_CELLS_PER_BATCH):
                yield from self._walk(queries, query[chunk], block[chunk])

    def _walk(
        self, queries: TokenizedTexts, query: np.ndarray, block: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Run one WAND traversal for each `(query, block)` pair."""
        sizes = queries.lengths[query]
        pair_ids = element_run_ids(lengths_to_bounds(sizes))
        keys = (
            queries.ids[ranges(queries.bounds[query], sizes)].astype(np.int64)
            * self._blocks
            + block[pair_ids]
        )
        list_ids = np.searchsorted(self._list_keys, keys)
        exists = self._list_keys.take(list_ids, mode="clip") == keys
        pair_ids = pair_ids[exists]
        list_ids = list_ids[exists]
        cursor = self._list_bounds[list_ids]

        while len(cursor):
            order = np.argsort(
                pair_ids * self._entries + self._entry[cursor], kind="stable"
            )
            pair_ids = pair_ids[order]
            list_ids = list_ids[order]
            cursor = cursor[order]
            # The pivot is the first entry at which the cumulative sum of the cursors' maxima reaches the threshold.
            maxima = self._list_max[list_ids]
            is_first = change_mask(pair_ids)
            upper_bounds = maxima.cumsum()
            upper_bounds -= (upper_bounds - maxima)[is_first][is_first.cumsum() - 1]
            pivot_indices = np.flatnonzero(
                upper_bounds >= self._threshold - _ROUNDING_TOLERANCE
            )
            pivot_indices = pivot_indices[change_mask(pair_ids[pivot_indices])]
            pivot = np.full(len(query), -1)
            pivot[pair_ids[pivot_indices]] = self._entry[cursor[pivot_indices]]

            lagging = np.flatnonzero(self._entry[cursor] < pivot[pair_ids])
            seek_keys = (
                self._posting_keys[cursor[lagging]]
                - self._entry[cursor[lagging]]
                + pivot[pair_ids[lagging]]
            )
            cursor[lagging] = np.searchsorted(self._posting_keys, seek_keys)
            ends = self._list_bounds[list_ids + 1]
            on_pivot = (cursor < ends) & (
                self._entry.take(cursor, mode="clip") == pivot[pair_ids]
            )
            scores = np.bincount(
                pair_ids[on_pivot], self._impact[cursor[on_pivot]], len(query)
            )
            matches = np.flatnonzero(scores >= self._threshold)
            yield from zip(
                query[matches].tolist(),
                pivot[matches].tolist(),
                scores[matches].tolist(),
            )

            cursor += on_pivot
            active = (cursor < ends) & (pivot[pair_ids] >= 0)
            pair_ids = pair_ids[active]
            list_ids = list_ids[active]
            cursor = cursor[active]

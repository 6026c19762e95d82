"""Min-max hash signatures and exact Jaccard comparison for sets of word shingles."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tallyweir.llm.runs import (
    lengths_to_bounds,
    count_within_runs,
    mixed,
    ranges,
    reduce_runs,
    to_lists,
)
from tallyweir.llm.words import TokenizedTexts, tokenize_on_whitespace

SIGNATURE_TYPE = "struct<n_shingles: long, fingerprint: binary, buckets: array<long>>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and locality-sensitive hashing (LSH) settings for near-duplicate detection.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `percent` percent. A shorter text is a single shingle. Signatures have enough bands of `band_values`
    hash values that a pair exactly at the threshold has a false negative probability of at most
    `miss_chance`. The probability is far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    band_values: int = 6
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.band_values) < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def permutations(self) -> int:
        """The number of permutations: half the number of hash values, as each yields a minimum and a maximum."""
        band_miss_prob = max(
            1 - (self.percent / 100) ** self.band_values, self.miss_chance
        )
        return (
            math.ceil(math.log(self.miss_chance) / math.log(band_miss_prob) / 2)
            * self.band_values
        )

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle set size, a 128-bit fingerprint of the set, and one LSH bucket per band."""
        hashes, bounds = self._hashed_sets(texts)
        keys = (hashes >> 32).astype(np.uint32) | 1
        # Multiplying by an odd number permutes the odd 32-bit keys.
        multipliers = (
            mixed(np.arange(1, self.permutations + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        min_max = np.empty((2, self.permutations, len(texts)), np.uint64)
        permuted = np.empty_like(keys)
        for i, multiplier in enumerate(multipliers):
            np.multiply(keys, multiplier, out=permuted)
            min_max[0, i] = reduce_runs(np.minimum, permuted, bounds)
            min_max[1, i] = reduce_runs(np.maximum, permuted, bounds)

        # A permutation's minimum and maximum go to different bands, so the values within a band are independent.
        bands = min_max.reshape(-1, self.band_values, len(texts))
        buckets = np.arange(len(bands), dtype=np.uint64)[:, None] << 32
        for band_row in range(self.band_values):
            buckets = mixed(buckets + bands[:, band_row])
        fingerprints = [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(bounds.tolist())
        ]
        bucket_lists = to_lists(
            buckets.T.ravel().view(np.int64), np.arange(len(texts) + 1) * len(bands)
        )
        fields = [np.diff(bounds), pa.array(fingerprints, pa.binary()), bucket_lists]
        return pa.StructArray.from_arrays(
            fields, ["n_shingles", "fingerprint", "buckets"]
        )

    def spanning_links(
        self,
        texts: pa.Array,
        groups: np.ndarray,
        probes: np.ndarray,
        targets: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Compare the exact shingle sets at `probes` with those at `targets`, yielding matches as edges between groups.

        Texts in the same group are known to be connected. An edge is skipped only if its groups are
        already connected, so there are fewer edges than groups.
        """
        codes, bounds = self._exact_sets(texts)
        sizes, roots = np.diff(bounds), groups.copy()
        target_codes = codes[ranges(bounds[targets], sizes[targets])]
        target_bounds = lengths_to_bounds(sizes[targets])
        in_probe = np.zeros(len(codes), bool)
        for probe in probes:
            unconnected = roots[targets] != roots[probe]
            if not unconnected.any():
                continue
            probe_codes = codes[bounds[probe] : bounds[probe + 1]]
            in_probe[probe_codes] = True
            overlap = reduce_runs(
                np.add, in_probe[target_codes], target_bounds, np.int64
            )
            in_probe[probe_codes] = False
            is_similar = 100 * overlap >= self.percent * (
                sizes[probe] + sizes[targets] - overlap
            )
            if len(
                matched_roots := np.unique(roots[targets[unconnected & is_similar]])
            ):
                yield from ((roots[probe], root) for root in matched_roots)
                roots[np.isin(roots, matched_roots)] = roots[probe]

    def _hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle sets as 64-bit hashes that are consistent across tasks."""
        tokens = tokenize_on_whitespace(texts)
        word_bytes = tokens.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, [*word_bytes, b""]), np.uint64
        )
        bounds, columns = self._shingles(tokens)
        hashes = np.zeros(bounds[-1], np.uint64)
        for ids in columns:
            hashes = mixed(hashes + word_hashes[ids])
        return count_within_runs(hashes, bounds)[:2]

    def _exact_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle sets as zero-based dictionary codes, which are collision-free within `texts`."""
        tokens = tokenize_on_whitespace(texts)
        bounds, columns = self._shingles(tokens)
        codes = next(columns).astype(np.int64)
        for ids in columns:
            prefix_keys = pa.array(codes * (len(tokens.vocabulary) + 1) + ids)
            codes = prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        return count_within_runs(codes, bounds)[:2]

    def _shingles(
        self, tokens: TokenizedTexts
    ) -> tuple[np.ndarray, Iterator[np.ndarray]]:
        """Return each text's shingle bounds and one token id array per shingle position, padding short texts."""
        counts = np.where(
            tokens.lengths > 0,
            np.maximum(tokens.lengths - self.shingle_words + 1, 1),
            0,
        )
        starts = ranges(tokens.bounds[:-1], counts)
        ends = np.repeat(tokens.bounds[1:], counts)
        positions = (starts + offset for offset in range(self.shingle_words))
        pad_id = len(tokens.vocabulary)
        return lengths_to_bounds(counts), (
            np.where(pos < ends, tokens.ids.take(pos, mode="clip"), pad_id)
            for pos in positions
        )

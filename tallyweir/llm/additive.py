"""A generalised additive model with pairwise interactions, trained by cyclic boosting.

The log-odds are a sum of lookup tables: one per feature and one per selected feature pair. The
tables are updated round-robin, each by a small step from a shallow tree fitted on its own bins, so
no feature dominates a correlated one. See Lou, Caruana, Gehrke and Hooker, "Accurate intelligible
models with pairwise interactions" (2013).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log-odds of label 1, smoothed to stay finite if only one class is present."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table with one axis per feature and bin boundaries given by `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @staticmethod
    def blank(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
        term_edges = tuple(edges[feature] for feature in features)
        return Term(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(bin_edges, rows[:, feature])
            for feature, bin_edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and additive terms."""

    intercept: float
    terms: tuple[Term, ...]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Predict the log-odds for a matrix with one column per feature."""
        return sum(
            (term.table.take(term.cells(rows)) for term in self.terms),
            np.full(len(rows), self.intercept),
        )


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. Splits need a chi-square gain above `min_gain`; boosting stops when none qualify."""

    bins: int = 128
    pair_bins: int = 16
    pairs: int = 8
    cycles: int = 60
    step: float = 0.1
    depth: int = 2
    ridge: float = 2.0
    min_gain: float = 6.0

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Fit the main effects, then the pairwise interactions that best explain the residuals."""
        if not len(rows):
            return AdditiveModel(0.0, ())
        intercept = prior_log_odds(labels)
        features = range(rows.shape[1])
        log_odds = np.full(len(rows), intercept)
        main_edges, pair_edges = (
            [_quantile_bin_edges(values, bins) for values in rows.T]
            for bins in (self.bins, self.pair_bins)
        )
        main_effects = [Term.blank((feature,), main_edges) for feature in features]
        self._boost(main_effects, rows, labels, log_odds)

        derivatives = _residuals_and_hessians(labels, log_odds)
        pairs = [Term.blank(pair, pair_edges) for pair in combinations(features, 2)]
        pairs.sort(
            key=lambda term: -self._quadrants(
                *_histograms(term, term.cells(rows), derivatives)
            )[0]
        )
        self._boost(pairs[: self.pairs], rows, labels, log_odds)
        return AdditiveModel(
            intercept,
            tuple(
                term for term in main_effects + pairs[: self.pairs] if term.table.any()
            ),
        )

    def _boost(
        self,
        terms: list[Term],
        rows: np.ndarray,
        labels: np.ndarray,
        log_odds: np.ndarray,
    ) -> None:
        """Boost the terms round-robin, updating their tables and `log_odds` in place."""
        cells_by_term = [term.cells(rows) for term in terms]
        for _ in range(self.cycles):
            updated = False
            for term, cell_indices in zip(terms, cells_by_term):
                residual, hessian = _histograms(
                    term, cell_indices, _residuals_and_hessians(labels, log_odds)
                )
                is_pair = len(term.features) == 2
                leaves = (
                    self._quadrants(residual, hessian)[1]
                    if is_pair
                    else self._tree(residual, hessian)
                )
                if len(leaves) > 1:
                    delta = np.zeros_like(term.table)
                    for leaf in leaves:
                        delta[leaf] = (
                            self.step
                            * residual[leaf].sum()
                            / (hessian[leaf].sum() + self.ridge)
                        )
                    term.table[...] += delta
                    log_odds += delta.take(cell_indices)
                    updated = True
            if not updated:
                return

    def _tree(self, residual: np.ndarray, hessian: np.ndarray) -> list[slice]:
        """Greedily grow a tree level by level on one feature's bins and return its leaves."""
        leaves = [slice(0, len(residual))]
        for _ in range(self.depth):
            next_leaves = []
            for leaf in leaves:
                cum_resid = residual[leaf].cumsum()
                cum_hess = hessian[leaf].cumsum()
                scores = self._fit(cum_resid, cum_hess) + self._fit(
                    cum_resid[-1] - cum_resid, cum_hess[-1] - cum_hess
                )
                split = leaf.start + int(scores.argmax()) + 1
                should_split = scores.max() - scores[-1] > self.min_gain
                next_leaves += (
                    [slice(leaf.start, split), slice(split, leaf.stop)]
                    if should_split
                    else [leaf]
                )
            leaves = next_leaves
        return leaves

    def _quadrants(
        self, residual: np.ndarray, hessian: np.ndarray
    ) -> tuple[float, list[tuple[slice, slice]]]:
        """Return the gain and leaves of the best 2x2 split of a feature pair, with no leaves if the gain is too low.

        Both split points are chosen jointly to detect interactions that neither split reveals alone.
        """
        scores = sum(map(self._fit, _quadrant_sums(residual), _quadrant_sums(hessian)))
        gain = float(scores.max() - scores[-1, -1])
        row_slices, col_slices = (
            (slice(split + 1), slice(split + 1, None))
            for split in np.unravel_index(scores.argmax(), scores.shape)
        )
        return gain, [
            (row, col)
            for row in row_slices
            for col in col_slices
            if gain > 3 * self.min_gain
        ]

    def _fit(self, residual: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return residual**2 / (hessian + self.ridge)


def _quantile_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return the edges of roughly equal-frequency bins, each midway between two adjacent distinct values."""
    distinct = np.unique(values)
    lower_idx = np.unique(
        np.searchsorted(
            distinct, np.quantile(values, np.arange(1, bins) / bins, method="lower")
        )
    )
    lower_idx = lower_idx[lower_idx < len(distinct) - 1]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _residuals_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's residual and the Hessian of its logistic loss."""
    predicted = sigmoid(log_odds)
    return labels - predicted, predicted * (1 - predicted)


def _histograms(
    term: Term, cell_indices: np.ndarray, derivatives: tuple[np.ndarray, ...]
) -> list[np.ndarray]:
    return [
        np.bincount(cell_indices, weights, term.table.size).reshape(term.table.shape)
        for weights in derivatives
    ]


def _quadrant_sums(table: np.ndarray) -> list[np.ndarray]:
    """Return the four quadrant sums for a split after each cell."""
    top_left = table.cumsum(axis=0).cumsum(axis=1)
    top, left = top_left[:, -1:], top_left[-1:]
    return [
        top_left,
        top - top_left,
        left - top_left,
        top_left[-1, -1] - top - left + top_left,
    ]

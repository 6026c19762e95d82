"""Sparse logistic regression with counterfactual logit pairing (Garg et al., 2019).

In addition to the logistic loss, the objective penalises the squared difference in log-odds between each
text and its counterfactual. Features are binary, so that difference is a signed sum of a few weights.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tallyweir.llm.additive import prior_log_odds, sigmoid
from tallyweir.llm.runs import lengths_to_bounds, element_run_ids

_NEWTON_STEPS = 12
_MAX_STEP_SIZE = 2.0
_TOLERANCE = 1e-3
_SELECTION_ROUNDS = 3
_SWEEPS = 25


def rows_by_feature(
    feature_ids: np.ndarray, row_offsets: np.ndarray, n_features: int
) -> list[np.ndarray]:
    """Build an inverted index from feature id to row ids, given each row's features in CSR layout."""
    row_ids = element_run_ids(row_offsets).astype(np.int32)[
        np.argsort(feature_ids, kind="stable")
    ]
    return [
        row_ids[start:end]
        for start, end in pairwise(
            lengths_to_bounds(np.bincount(feature_ids, minlength=n_features))
        )
    ]


@dataclass(frozen=True)
class PairedRegression:
    """Training data by feature: the `texts` containing it, and the pairs whose counterfactual `loses` or `gains` it."""

    labels: np.ndarray
    texts: list[np.ndarray]
    pairs: int
    loses: list[np.ndarray]
    gains: list[np.ndarray]

    def fit(
        self, pairing: float, l2_penalty: float, l0_penalties: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Fit by coordinate descent and return the intercept and weights.

        A feature gets a nonzero weight only if it reduces the objective by more than its L0 penalty, which stops
        spurious matches from accumulating in long texts. Weights are non-negative, so benign words cannot
        offset toxic ones.
        """
        intercept, weights = prior_log_odds(self.labels), np.zeros(len(self.texts))
        log_odds, logit_diffs = np.full(len(self.labels), intercept), np.zeros(
            self.pairs
        )

        def update_coordinates(features: np.ndarray) -> float:
            nonlocal intercept
            previous_weights = weights.copy()
            for feature in features:
                row_ids, lost_pair_ids, gained_pair_ids = (
                    self.texts[feature],
                    self.loses[feature],
                    self.gains[feature],
                )
                old_weight = weights[feature]
                # As a function of this weight, the L2 and pairing penalties are `quad_coef * w ** 2 / 2 + linear_coef * w`.
                n_pairs = len(lost_pair_ids) + len(gained_pair_ids)
                quad_coef = l2_penalty + 2 * pairing * n_pairs
                linear_coef = (
                    2
                    * pairing
                    * (
                        logit_diffs[lost_pair_ids].sum()
                        - logit_diffs[gained_pair_ids].sum()
                        - n_pairs * old_weight
                    )
                )
                optimum, gain = _fit_log_odds_shift(
                    log_odds[row_ids] - old_weight,
                    self.labels[row_ids],
                    quad_coef,
                    linear_coef,
                    old_weight,
                )
                weights[feature] = (
                    optimum if optimum > 0 and gain > l0_penalties[feature] else 0.0
                )
                log_odds[row_ids] += weights[feature] - old_weight
                logit_diffs[lost_pair_ids] += weights[feature] - old_weight
                logit_diffs[gained_pair_ids] -= weights[feature] - old_weight
            optimum, _ = _fit_log_odds_shift(
                log_odds - intercept, self.labels, l2_penalty, 0.0, intercept
            )
            log_odds[:] += optimum - intercept
            intercept = optimum
            return np.abs(weights - previous_weights).max(initial=0)

        for _ in range(_SELECTION_ROUNDS):
            update_coordinates(np.arange(len(weights)))
            for _ in range(_SWEEPS):
                if update_coordinates(np.flatnonzero(weights)) < 10 * _TOLERANCE:
                    break
        return float(intercept), weights


def _fit_log_odds_shift(
    log_odds: np.ndarray,
    labels: np.ndarray,
    quad_coef: float,
    linear_coef: float,
    shift: float,
) -> tuple[float, float]:
    """Minimise the penalised loss over a shared log-odds shift by Newton's method. Return the shift and loss reduction."""
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(log_odds + shift)
        gradient = (probabilities - labels).sum() + quad_coef * shift + linear_coef
        step = gradient / (probabilities @ (1 - probabilities) + quad_coef)
        shift -= max(-_MAX_STEP_SIZE, min(step, _MAX_STEP_SIZE))
        if abs(step) < _TOLERANCE:
            break
    loss_delta = (
        np.logaddexp(0, log_odds + shift) - np.logaddexp(0, log_odds)
    ).sum() - shift * labels.sum()
    return shift, -(loss_delta + quad_coef * shift**2 / 2 + linear_coef * shift)

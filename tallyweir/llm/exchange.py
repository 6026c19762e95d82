"""Exchange clustering: reassign words to classes to maximize the likelihood of a class bigram model.

Up to a constant, the model's log-likelihood is the sum of `n log n` over the class bigram counts,
minus twice the same sum over the class unigram counts. See Martin, Liermann and Ney, "Algorithms for
bigram and trigram word clustering" (1998).
"""

from __future__ import annotations

import numpy as np

_MIN_GAIN = 1e-6


def exchange_classes(
    bigrams: np.ndarray, classes: int, fixed: int, sweeps: int
) -> np.ndarray:
    """Assign a class to each word in a square bigram count matrix ordered by descending word frequency.

    The last `fixed` words stay in singleton classes, numbered from `classes` upwards. Each sweep moves
    every other word to the class with the largest likelihood gain. Stops early if no assignment changes.
    """
    num_movable = len(bigrams) - fixed
    assignments = np.concatenate(
        [np.arange(num_movable) % classes, classes + np.arange(fixed)]
    )
    class_bigrams = count_class_bigrams(bigrams, assignments, classes + fixed)
    diag = np.arange(classes)
    for _ in range(sweeps):
        previous_assignments = assignments.copy()
        for word in range(num_movable):
            self_count = bigrams[word, word]
            current_class = assignments[word]
            next_counts, prev_counts = (
                np.bincount(assignments, counts, len(class_bigrams))
                for counts in (bigrams[word], bigrams[:, word])
            )
            next_counts[current_class] -= self_count
            prev_counts[current_class] -= self_count
            _add_word(
                class_bigrams, current_class, -next_counts, -prev_counts, -self_count
            )

            row_gains = _n_log_n_delta(class_bigrams[:classes], next_counts)
            col_gains = _n_log_n_delta(class_bigrams.T[:classes], prev_counts)
            row_gains[diag, diag] = _n_log_n_delta(
                class_bigrams[diag, diag],
                next_counts[diag] + prev_counts[diag] + self_count,
            )
            col_gains[diag, diag] = 0
            # Tokens preceding the word still count towards their class size, even though their bigrams were removed.
            class_sizes = class_bigrams[:classes].sum(axis=1) + prev_counts[:classes]
            gains = (row_gains + col_gains).sum(axis=1) - 2 * _n_log_n_delta(
                class_sizes, next_counts.sum() + self_count
            )
            if gains.max() > gains[current_class] + _MIN_GAIN:
                assignments[word] = gains.argmax()
            _add_word(
                class_bigrams, assignments[word], next_counts, prev_counts, self_count
            )
        if (assignments == previous_assignments).all():
            break
    return assignments


def count_class_bigrams(
    bigrams: np.ndarray, assignments: np.ndarray, classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    membership = np.eye(classes)[assignments]
    return membership.T @ bigrams @ membership


def gain_per_neighbour(class_bigrams: np.ndarray, classes: int) -> np.ndarray:
    """Return one neighbour's contribution to the likelihood gain of assigning a word to each class.

    There is one row per predecessor class, followed by one per successor class. This is a first-order
    approximation of the exchange gain, accurate for words whose count is small relative to the class size.
    """
    smoothed = class_bigrams + 1
    context_counts = [smoothed[:, :classes], smoothed[:classes].T]
    return np.concatenate(
        [np.log(counts / counts.sum(axis=0)) for counts in context_counts]
    )


def _add_word(
    class_bigrams: np.ndarray,
    target: int,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_count: float,
) -> None:
    class_bigrams[target] += next_counts
    class_bigrams[:, target] += prev_counts
    class_bigrams[target, target] += self_count


def _n_log_n_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
    """Return the increase in `n log n`, in a form that is numerically stable for very large counts."""
    return increment * np.log(np.maximum(counts + increment, 1)) + counts * np.log1p(
        increment / np.maximum(counts, 1)
    )

"""Exchange clustering (Kneser and Ney, 1993; Martin, Liermann and Ney, 1998) on a bigram count matrix."""

import numpy as np

# Unit 0 represents the boundary between texts. Class 0 is reserved for it.
BOUNDARY = 0


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate unit bigram counts into class bigram counts."""
    membership = np.eye(n_classes)[classes]
    return membership.T @ bigrams @ membership


def log_likelihood(bigrams: np.ndarray, classes: np.ndarray, n_classes: int) -> float:
    """Return the part of the class bigram model's log likelihood that depends on the class assignments."""
    counts = count_class_bigrams(bigrams, classes, n_classes)
    return (
        _n_log_n(counts).sum()
        - _n_log_n(counts.sum(axis=0)).sum()
        - _n_log_n(counts.sum(axis=1)).sum()
    )


def exchange_classes(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int
) -> np.ndarray:
    """Assign classes by greedily moving each unit in turn to the class that maximises the likelihood."""
    classes = np.concatenate(
        [[BOUNDARY], 1 + np.arange(len(bigrams) - 1) % (n_classes - 1)]
    )
    counts = count_class_bigrams(bigrams, classes, n_classes)
    movable_units = np.flatnonzero(bigrams[1:].any(axis=1)) + 1
    for _ in range(max_sweeps):
        previous_classes = classes.copy()
        for unit in movable_units:
            old_class = classes[unit]
            self_count = bigrams[unit, unit]
            following = np.bincount(classes, bigrams[unit], n_classes)
            preceding = np.bincount(classes, bigrams[:, unit], n_classes)
            following[old_class] -= self_count
            preceding[old_class] -= self_count

            _update_counts(counts, old_class, -following, -preceding, -self_count)
            gains = _likelihood_gains(counts, following, preceding, self_count)
            gains[BOUNDARY] = -np.inf
            classes[unit] = (
                gains.argmax() if gains.max() > gains[old_class] else old_class
            )
            _update_counts(counts, classes[unit], following, preceding, self_count)
        if (classes == previous_classes).all():
            break
    return classes


def find_best_classes(
    preceding: np.ndarray, following: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Run a vectorised exchange step, given each word's counts of preceding and following classes.

    The words must be rare enough to have a negligible effect on the class ``counts``, which makes the gain linear.
    """
    smoothed = counts + 0.5
    affinity = np.log(
        smoothed / smoothed.sum(axis=0) / smoothed.sum(axis=1, keepdims=True)
    )
    gains = preceding @ affinity + following @ affinity.T
    gains[:, BOUNDARY] = -np.inf
    return gains.argmax(axis=1)


def _update_counts(
    counts: np.ndarray,
    class_id: int,
    following: np.ndarray,
    preceding: np.ndarray,
    self_count: float,
) -> None:
    counts[class_id] += following
    counts[:, class_id] += preceding
    counts[class_id, class_id] += self_count


def _likelihood_gains(
    counts: np.ndarray, following: np.ndarray, preceding: np.ndarray, self_count: float
) -> np.ndarray:
    """Return the log likelihood gain from adding an unassigned unit to each class."""

    def n_log_n_delta(base: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
        return _n_log_n(base + increment) - _n_log_n(base)

    off_diagonal = n_log_n_delta(counts, following) + n_log_n_delta(counts.T, preceding)
    np.fill_diagonal(off_diagonal, 0)
    return (
        off_diagonal.sum(axis=1)
        + n_log_n_delta(counts.diagonal(), following + preceding + self_count)
        - n_log_n_delta(counts.sum(axis=1), following.sum() + self_count)
        - n_log_n_delta(counts.sum(axis=0), preceding.sum() + self_count)
    )


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))

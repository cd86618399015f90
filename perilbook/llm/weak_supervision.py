"""Weak supervision: learn from the votes of noisy labeling functions (Ratner et al., 2016)."""

import numpy as np

# Prior for each labeler: its assumed accuracy and the number of pseudo-votes behind it.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 20
_MAX_RELIABILITY = 0.99
_EM_PASSES, _SETTLED = 1000, 1e-7
_FITTING_PASSES, _STEP, _PENALTY = 150, 0.5, 0.05


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy on the votes it casts, using expectation-maximisation.

    ``votes`` has one row of +1, -1 and 0 (abstain) per vote pattern, with frequencies ``counts``.
    Labelers are assumed to make independent errors and to be no worse than chance. A single vote
    carries no information about reliability, so only rows with overlapping votes are used.
    """
    overlapping = np.count_nonzero(votes, axis=1) > 1
    votes = votes[overlapping]
    counts = counts[overlapping]
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_EM_PASSES):
        p_positive = logistic(compute_log_odds(votes, reliabilities))[:, None]
        expected_correct = counts @ (
            (votes > 0) * p_positive + (votes < 0) * (1 - p_positive)
        )
        accuracy = (expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = accuracy.clip(0.5, _MAX_RELIABILITY)
        if np.allclose(previous, reliabilities, rtol=0, atol=_SETTLED):
            break
    return reliabilities


def compute_log_odds(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the log odds that the true label of each row of ``votes`` is +1."""
    return votes @ np.log(reliabilities / (1 - reliabilities))


def fit_soft_labels(
    example_indices: np.ndarray,
    features: np.ndarray,
    offsets: np.ndarray,
    targets: np.ndarray,
    importance: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression to soft labels and return the distinct features and their weights.

    Example ``example_indices[i]`` has feature ``features[i]``, and ``offsets`` holds each example's
    base log odds. The weighted cross-entropy, with a small L2 penalty, is minimised by full-batch
    AdaGrad, so the fit is deterministic.
    """
    distinct_features, feature_indices = np.unique(features, return_inverse=True)
    weights = np.zeros(len(distinct_features))
    grad_sq_sum = np.full(len(distinct_features), 1e-2)
    for _ in range(_FITTING_PASSES):
        errors = (
            logistic(
                offsets
                + np.bincount(example_indices, weights[feature_indices], len(targets))
            )
            - targets
        )
        gradient = (
            np.bincount(feature_indices, (errors * importance)[example_indices])
            + _PENALTY * weights
        )
        grad_sq_sum += gradient**2
        weights -= _STEP * gradient / np.sqrt(grad_sq_sum)
    return distinct_features, weights


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)

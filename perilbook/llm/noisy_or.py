"""Multiple-instance learning: fit a sparse instance-level logistic model from bag-level labels.

A bag is positive if any of its instances is positive (noisy-OR). Defining an instance's hazard as
-log(1 - p) makes the hazard of a bag the sum of its instance hazards.
"""

from dataclasses import dataclass, replace

import numpy as np

# Low enough that a bag with a million featureless instances is still more likely to be negative.
BIAS = -15.0
# Zero, plus the weights that alone give an instance a probability of about 0.05, 0.6, 0.9 or 0.98.
_WEIGHT_LEVELS = np.append(0, np.array([-3, 0.5, 2, 4]) - BIAS)
_ERASING_ITERATIONS = 8
# Log-likelihood gain required to select a feature in the initial passes and in the final pass.
_PROOF, _FEATURE_COST = 10.0, 12.0
_WEIGHT_PENALTY = 0.02
_NEGATIVES_PER_POSITIVE = 2.5
_LEAK_RATE = 1e-3
_LABEL_NOISE = 1e-2
_MIN_GAIN = 1e-3
_REFINING_STEPS, _STEP = 400, 0.3
# Variance of the Gaussian prior that regularizes each refined weight towards its initial value.
_PRIOR_VARIANCE = 1.0


@dataclass(frozen=True)
class Bags:
    """Labelled bags of instances with sparse feature counts.

    Bag b has label ``positive[b]`` and ``plain[b]`` featureless instances. Every other instance i
    belongs to bag ``owners[i]``. Counts are stored in coordinate (COO) format: instance
    ``instances[n]`` has ``counts[n]`` occurrences of feature ``features[n]``.
    """

    positive: np.ndarray
    plain: np.ndarray
    owners: np.ndarray
    instances: np.ndarray
    features: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class _Objective:
    """Penalized log-likelihood settings. ``leak`` is the background probability of a positive bag."""

    leak: float
    feature_costs: np.ndarray | float
    weight_costs: np.ndarray | float = _WEIGHT_PENALTY
    negative_weight: float = 1.0


def hazard(logits: np.ndarray) -> np.ndarray:
    """Convert logits to hazards, -log(1 - p)."""
    return np.logaddexp(0, logits)


def probability(hazards: np.ndarray) -> np.ndarray:
    """Convert hazards to probabilities."""
    return np.abs(np.expm1(-hazards))


def fit_noisy_or(bags: Bags, feature_count: int) -> np.ndarray:
    """Fit sparse, non-negative weights that maximize the likelihood of the bag labels.

    One positive instance is enough to explain a positive bag, so maximum likelihood alone would
    miss most features of the other positive instances. The initial passes therefore select only
    features that significantly outperform the base rate, and erase the instances they explain. The
    final pass restores all instances, adjusts the weights and fits the remaining unexplained bags.
    It reweights the two classes to a fixed ratio, so scores do not depend on how bags were sampled.
    """
    weights, remaining = np.zeros(feature_count), bags
    for _ in range(_ERASING_ITERATIONS):
        new_weights = _coordinate_ascent(
            remaining, np.zeros(feature_count), _Objective(_base_rate(bags), _PROOF)
        )
        if not new_weights.any():
            break
        weights = np.maximum(weights, new_weights)
        is_unexplained = _logits(remaining, weights)[remaining.instances] < 0
        remaining = replace(remaining, counts=remaining.counts * is_unexplained)
    is_selected = weights > 0
    objective = _Objective(
        _LEAK_RATE,
        feature_costs=np.where(is_selected, 0, _FEATURE_COST),
        weight_costs=np.where(is_selected, -_WEIGHT_PENALTY, _WEIGHT_PENALTY),
        negative_weight=_negative_class_weight(bags),
    )
    return _coordinate_ascent(bags, weights, objective)


def log_likelihood(
    bags: Bags, bias: float, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the log-likelihood of the labels and its gradient (bias first, then each weight).

    The model allows for leak (background positives) and label noise (false negatives). The two
    classes are reweighted to the same fixed ratio as in ``fit_noisy_or``.
    """
    hazards = hazard(_logits(bags, weights, bias))
    bag_hazards = bags.plain * hazard(bias) + np.bincount(
        bags.owners, hazards, len(bags.plain)
    )
    negative_probs = (1 - _LEAK_RATE) * np.exp(-bag_hazards)
    label_probs = np.where(
        bags.positive, 1 - negative_probs, negative_probs + _LABEL_NOISE
    )
    class_weights = np.where(bags.positive, 1, _negative_class_weight(bags))
    bag_grads = (
        class_weights
        * np.where(bags.positive, negative_probs, -negative_probs)
        / label_probs
    )
    instance_grads = bag_grads[bags.owners] * probability(hazards)
    bias_grad = instance_grads.sum() + bag_grads @ bags.plain * probability(
        hazard(bias)
    )
    entry_grads = instance_grads[bags.instances] * bags.counts
    weight_grads = np.bincount(bags.features, entry_grads, len(weights))
    return class_weights @ np.log(label_probs), np.append(bias_grad, weight_grads)


def refine_noisy_or(bags: Bags, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Refine ``weights`` by gradient ascent and return the bias and signed, continuous weights.

    The gradient no longer vanishes near a sparse fit, so features initialized to zero can now raise
    or lower the scores of the instances they occur in. The bias is capped at ``BIAS``.
    """
    initial_params = np.append(BIAS, weights)
    params = initial_params.copy()
    squared_grad_sum = np.ones(len(initial_params))
    for _ in range(_REFINING_STEPS):
        _, gradient = log_likelihood(bags, params[0], params[1:])
        gradient -= (params - initial_params) / _PRIOR_VARIANCE
        squared_grad_sum += gradient**2
        params += _STEP * gradient / np.sqrt(squared_grad_sum)
        params[0] = min(params[0], BIAS)
    return params[0], params[1:]


def _base_rate(bags: Bags) -> float:
    return (bags.positive.sum() + 1) / (len(bags.positive) + 2)


def _negative_class_weight(bags: Bags) -> float:
    return _NEGATIVES_PER_POSITIVE * _base_rate(bags) / (1 - _base_rate(bags))


def _logits(bags: Bags, weights: np.ndarray, bias: float = BIAS) -> np.ndarray:
    terms = weights[bags.features] * bags.counts
    return bias + np.bincount(bags.instances, terms, len(bags.owners))


def _coordinate_ascent(
    bags: Bags, weights: np.ndarray, objective: _Objective
) -> np.ndarray:
    """Update the weights until no single-weight change improves the objective.

    The gradient nearly vanishes at a weight of zero, so exact gains are evaluated over a small grid
    of candidate weights instead. Each iteration updates every feature that has the highest gain in
    all of its bags. The feature that explains the most bags is therefore updated first, which
    explains away features that merely co-occur with it.
    """
    keys = (
        bags.features.astype(np.int64) * len(bags.plain) + bags.owners[bags.instances]
    )
    keys, pair_idx = np.unique(keys, return_inverse=True)
    pair_features, pair_bags = np.divmod(keys, max(len(bags.plain), 1))
    is_positive = bags.positive[pair_bags]
    background = bags.plain * hazard(BIAS) - np.log1p(-objective.leak)
    class_weights = np.where(is_positive, 1, objective.negative_weight)

    def score_features(
        pair_hazards: np.ndarray, weight: np.ndarray | float
    ) -> np.ndarray:
        label_probs = np.where(
            is_positive, probability(pair_hazards), np.exp(-pair_hazards) + _LABEL_NOISE
        )
        log_likelihoods = np.bincount(
            pair_features, class_weights * np.log(label_probs), len(weights)
        )
        return (
            log_likelihoods
            - objective.feature_costs * (weight > 0)
            - objective.weight_costs * weight
        )

    while True:
        logits = _logits(bags, weights)
        bag_hazards = background + np.bincount(
            bags.owners, hazard(logits), len(background)
        )
        logits = logits[bags.instances]
        bag_hazards = bag_hazards[pair_bags]
        other_hazards = bag_hazards - np.bincount(pair_idx, hazard(logits))
        base_logits = logits - weights[bags.features] * bags.counts
        level_scores = [
            score_features(
                other_hazards
                + np.bincount(pair_idx, hazard(base_logits + weight * bags.counts)),
                weight,
            )
            for weight in _WEIGHT_LEVELS
        ]
        # Round so that tie-breaking does not depend on the order of the bags.
        gains = np.round(
            np.max(level_scores, axis=0) - score_features(bag_hazards, weights), 6
        )
        if not np.any(gains > _MIN_GAIN):
            return weights

        gain_ranks = np.argsort(np.argsort(gains, kind="stable"))[pair_features]
        bag_max_ranks = np.zeros(len(background), np.int64)
        np.maximum.at(bag_max_ranks, pair_bags, gain_ranks)
        is_outranked = (
            np.bincount(
                pair_features, gain_ranks < bag_max_ranks[pair_bags], len(weights)
            )
            > 0
        )
        should_update = (gains > _MIN_GAIN) & ~is_outranked
        weights = np.where(
            should_update, _WEIGHT_LEVELS[np.argmax(level_scores, axis=0)], weights
        )

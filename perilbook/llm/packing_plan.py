"""Compute a bin-packing plan for training sequences using only the histogram of piece lengths.

A pattern is a multiset of lengths that fits in one sequence. The configuration linear program
(Gilmore and Gomory, 1961) chooses how often to use each pattern so that the histogram is covered
with the fewest sequences. Its size depends on the sequence capacity, not on the number of pieces.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from itertools import chain

import numpy as np

Pattern = tuple[int, ...]

PRICING_ROUNDS = 40
STEPS_PER_ROUND = 15
ROUNDING_PASSES = 3
_FIRST_RATE, _LAST_RATE = 0.05, 0.005
_LASTING_SHARE = 0.05
_ENTRY_SHARE = 0.02
_NEGLIGIBLE_THRESHOLD = 1e-4
_ROUND_UP_THRESHOLD = 0.3


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per pattern, covering exactly the pieces in ``histogram``.

    The linear program is solved and rounded, then solved again for any pieces left after rounding.
    After each pass, best-fit decreasing packs the remaining pieces to complete a candidate plan. The
    plan with the fewest sequences is returned.
    """
    remaining = +Counter(histogram)
    partial_plan = Counter()
    plans = []
    lower_bound = -(
        -sum(length * count for length, count in remaining.items()) // capacity
    )
    while remaining and len(plans) < ROUNDING_PASSES:
        _round_lp_solution(
            solve_configuration_lp(remaining, capacity), remaining, partial_plan
        )
        plans.append(best_fit_decreasing(remaining, capacity, partial_plan))
        if plans[-1].total() == lower_bound:
            break
    return min(plans, key=Counter.total, default=Counter())


def solve_configuration_lp(
    histogram: Mapping[int, int], capacity: int
) -> dict[Pattern, float]:
    """Return fractional pattern counts that cover ``histogram`` with a near-minimal total.

    Uses multiplicative weights: a length's price rises while demand for it exceeds the supply of
    slots and falls otherwise, and a pattern's usage grows while the total price of its pieces exceeds
    the cost of one sequence. Between rounds of updates, a knapsack pricing step adds new patterns
    (column generation).
    """
    lengths = np.array(sorted(histogram))
    demand = np.array([histogram[length] for length in lengths], float)
    prices = lengths / capacity
    solution: dict[Pattern, float] = {}
    for rate in np.geomspace(_FIRST_RATE, _LAST_RATE, PRICING_ROUNDS):
        initial_share = _ENTRY_SHARE if solution else 1
        for pattern in find_best_patterns(lengths, demand, prices, capacity):
            solution.setdefault(
                pattern, initial_share * min(map(histogram.get, pattern)) / len(pattern)
            )
        patterns, usage = list(solution), np.array(list(solution.values()))
        columns = np.repeat(np.arange(len(patterns)), list(map(len, patterns)))
        rows = np.searchsorted(lengths, np.fromiter(chain.from_iterable(patterns), int))
        for _ in range(STEPS_PER_ROUND):
            supply = np.bincount(rows, usage[columns], len(lengths))
            price_step = rate * np.log(demand / supply)
            prices = prices * np.exp(_LASTING_SHARE * price_step)
            # Value patterns at extrapolated prices to damp oscillation between prices and usage.
            pattern_values = np.bincount(columns, (prices * np.exp(price_step))[rows])
            usage *= np.exp(np.clip(np.log(pattern_values) / rate, -1, 1))
        solution = {
            pattern: amount
            for pattern, amount in zip(patterns, usage)
            if amount > _NEGLIGIBLE_THRESHOLD
        }
    return solution


def find_best_patterns(
    lengths: np.ndarray, demand: np.ndarray, prices: np.ndarray, capacity: int
) -> list[Pattern]:
    """For each length, return the highest-value pattern in which it is the longest piece.

    ``lengths`` must be sorted in ascending order. A single bounded knapsack pass covers all of them:
    once the lengths up to a given one have been processed, the DP table holds the best way to fill
    the capacity left by a piece of that length.
    """
    best_values = np.zeros(capacity + 1)
    steps = []
    for index, length in enumerate(lengths.tolist()):
        available = int(min(demand[index], capacity // length))
        copies = 1
        while available:
            size = copies * length
            candidate_values = (
                best_values[: len(best_values) - size] + copies * prices[index]
            )
            is_selected = np.zeros(capacity + 1, bool)
            is_selected[size:] = candidate_values > best_values[size:]
            np.maximum(best_values[size:], candidate_values, out=best_values[size:])
            steps.append((index, length, copies, is_selected))
            available -= copies
            copies = min(2 * copies, available)

    patterns = [[length] for length in lengths.tolist()]
    free_space = capacity - lengths
    for index, length, copies, is_selected in reversed(steps):
        for pattern_idx in (
            index + np.flatnonzero(is_selected[free_space[index:]])
        ).tolist():
            patterns[pattern_idx] += [length] * copies
            free_space[pattern_idx] -= length * copies
    return [tuple(pattern) for pattern in patterns]


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int, partial_plan: Mapping[Pattern, int]
) -> Counter[Pattern]:
    """Extend ``partial_plan``, adding pieces longest first to the tightest-fitting or a new sequence.

    Sequences with the same pattern are filled in bulk, so the counts can be arbitrarily large.
    """
    by_free_space: dict[int, Counter[Pattern]] = defaultdict(Counter)

    def add_sequences(pattern: Pattern, num_sequences: int) -> None:
        if num_sequences:
            by_free_space[capacity - sum(pattern)][pattern] += num_sequences

    for pattern, num_sequences in [
        *partial_plan.items(),
        ((), sum(histogram.values())),
    ]:
        add_sequences(pattern, num_sequences)
    for length, num_pieces in sorted(histogram.items(), reverse=True):
        while num_pieces:
            free_space = next(
                space
                for space in range(length, capacity + 1)
                if by_free_space.get(space)
            )
            pattern, num_sequences = by_free_space[free_space].popitem()
            copies = min(free_space // length, num_pieces)
            num_filled = min(num_sequences, num_pieces // copies)
            add_sequences(pattern, num_sequences - num_filled)
            add_sequences(pattern + (length,) * copies, num_filled)
            num_pieces -= num_filled * copies
    by_free_space.pop(capacity, None)
    return Counter(
        dict(chain.from_iterable(plan.items() for plan in by_free_space.values()))
    )


def _round_lp_solution(
    solution: Mapping[Pattern, float], remaining: Counter[int], plan: Counter[Pattern]
) -> None:
    """Round pattern counts, most used first, updating ``plan`` and ``remaining`` in place."""
    for pattern, amount in sorted(solution.items(), key=lambda entry: -entry[1]):
        length_counts = Counter(pattern)
        max_sequences = min(
            remaining[length] // copies for length, copies in length_counts.items()
        )
        if num_sequences := min(int(amount + 1 - _ROUND_UP_THRESHOLD), max_sequences):
            plan[pattern] += num_sequences
            remaining.subtract(
                {
                    length: copies * num_sequences
                    for length, copies in length_counts.items()
                }
            )
    remaining += Counter()

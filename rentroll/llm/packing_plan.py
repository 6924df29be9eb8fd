"""Bin packing of pieces into sequences, using the configuration linear program of Gilmore and Gomory (1961).

A configuration is a multiset of lengths that fits in one sequence. The LP minimizes the number of configuration
copies needed to cover the length histogram. Its size depends only on the capacity, not on the corpus.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# Maps each configuration (lengths in descending order) to its number of copies.
Plan = Counter[tuple[int, ...]]

# Pairs of (price decay rate, fraction of a length's demand that one step may cover).
# Slow decay wastes the least space when short pieces are plentiful; fast decay conserves them when they are scarce.
_SCHEDULES = ((0.01, 0.25), (1.0, 0.1), (10.0, 0.02))
_MAX_APPROXIMATION_RATIO = 1.005


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Return an integer plan that holds exactly ``histogram[n]`` pieces of each length ``n``.

    The capacity is the histogram's last index. The fractional solution is rounded down, and the remaining pieces
    are added by best-fit decreasing.
    """
    plan = +Counter(
        {
            lengths: int(amount)
            for lengths, amount in solve_relaxation(histogram).items()
        }
    )
    remaining = histogram.astype(np.int64)
    for lengths, copies in plan.items():
        np.subtract.at(remaining, list(lengths), copies)
    return _add_by_best_fit(plan, remaining)


def solve_relaxation(histogram: np.ndarray) -> Plan:
    """Approximate the LP relaxation, trying higher decay rates until a solution is close to the lower bound."""
    solutions = []
    lower_bound = histogram[(len(histogram) + 1) // 2 :].sum()
    for decay_rate, step_size in _SCHEDULES:
        solution, dual_bound = _solve_multiplicative_weights(
            histogram, decay_rate, step_size
        )
        solutions.append(solution)
        lower_bound = max(lower_bound, dual_bound)
        if solution.total() <= _MAX_APPROXIMATION_RATIO * lower_bound + 1:
            break
    return min(solutions, key=Counter.total)


def _solve_multiplicative_weights(
    histogram: np.ndarray, decay_rate: float, step_size: float
) -> tuple[Plan, float]:
    """Return a fractional cover and a lower bound on the optimum, using multiplicative weights (Young, FOCS 2001).

    Each step adds copies of a configuration whose value (total price) is near the maximum. The price of each of its
    lengths then decays exponentially with the fraction of demand covered, and drops to zero once demand is met.
    Initial prices are slightly superlinear in length so that short pieces, which fit anywhere, are covered last.
    Dividing any prices by the maximum value gives a feasible dual solution, which provides the lower bound.
    """
    capacity = len(histogram) - 1
    sizes = np.arange(len(histogram))
    solution = Counter()
    remaining = histogram.astype(float)
    lower_bound = sizes @ histogram / capacity
    prices = np.where(histogram > 0, sizes ** (1 + min(decay_rate, 1) / 4), 0)
    while prices.any():
        best_values = _build_knapsack_table(prices)
        lower_bound = max(lower_bound, prices @ histogram / best_values[capacity])
        min_value = best_values[capacity] * np.exp(-decay_rate * step_size)
        for seed_length in np.flatnonzero(prices)[::-1].tolist():
            while (
                prices[seed_length]
                and prices[seed_length] + best_values[capacity - seed_length]
                >= min_value
            ):
                lengths = _backtrack_configuration(seed_length, prices, best_values)
                if prices[lengths].sum() < min_value:
                    break
                length_counts = Counter(lengths).items()
                amount = min(
                    min(remaining[n] / count, max(step_size * histogram[n] / count, 1))
                    for n, count in length_counts
                )
                solution[tuple(lengths)] += amount
                for n, count in length_counts:
                    remaining[n] -= amount * count
                    prices[n] *= np.exp(-decay_rate * amount * count / histogram[n]) * (
                        remaining[n] > 1e-3
                    )
    return solution, lower_bound


def _build_knapsack_table(prices: np.ndarray) -> np.ndarray:
    """Return the maximum unbounded knapsack value for every capacity, using dynamic programming."""
    best_values = np.zeros(len(prices))
    for capacity in range(1, len(prices)):
        best_values[capacity] = (best_values[:capacity] + prices[capacity:0:-1]).max()
    return best_values


def _backtrack_configuration(
    seed_length: int, prices: np.ndarray, best_values: np.ndarray
) -> list[int]:
    """Backtrack through the knapsack table for a configuration containing ``seed_length``.

    Visited entries of ``best_values`` are updated in place, since prices may have dropped after it was built.
    """
    lengths = [seed_length]
    free_space = len(prices) - 1 - seed_length
    while free_space and prices[: free_space + 1].any():
        candidate_values = np.where(
            prices[free_space:0:-1] > 0,
            best_values[:free_space] + prices[free_space:0:-1],
            0,
        )
        next_free_space = int(candidate_values.argmax())
        lengths.append(free_space - next_free_space)
        best_values[free_space], free_space = (
            candidate_values[next_free_space],
            next_free_space,
        )
    return sorted(lengths, reverse=True)


def _add_by_best_fit(plan: Plan, remaining: np.ndarray) -> Plan:
    """Add the remaining pieces by best-fit decreasing. Identical sequences are updated as a group."""
    capacity = len(remaining) - 1
    groups = sorted(
        (capacity - sum(lengths), lengths, copies) for lengths, copies in plan.items()
    )
    for length in np.flatnonzero(remaining)[::-1].tolist():
        count = int(remaining[length])
        while count:
            group_idx = bisect_left(groups, (length,))
            free_space, lengths, copies = (
                groups.pop(group_idx)
                if group_idx < len(groups)
                else (capacity, (), count)
            )
            per_sequence = min(free_space // length, count)
            num_filled = min(copies, count // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if lengths and num_filled < copies:
                insort(groups, (free_space, lengths, copies - num_filled))
            count -= num_filled * per_sequence
    merged = Counter()
    for _, lengths, copies in groups:
        merged[tuple(sorted(lengths, reverse=True))] += copies
    return merged

"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

The input is a histogram of widths, so the cost depends on the bin capacity, not the corpus size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np

# The LP solver stops once it is provably within this relative gap, or half a bin, of the optimum.
OPTIMALITY_GAP = 1e-4

# Every basis is a feasible plan, so stopping a degenerate LP early only costs some padding.
MAX_PIVOTS_PER_WIDTH = 50

Pattern = tuple[int, ...]


def solve_cutting_stock(demand: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of bins to fill with each pattern of widths to meet the demand exactly.

    The fractional solution is rounded down. The residual demand is less than one bin per width and
    is packed with best-fit decreasing.
    """
    plan: Counter[Pattern] = Counter()
    if not demand:
        return plan
    widths = np.array(sorted(demand, reverse=True))
    remaining = np.array([demand[width] for width in widths])
    patterns, bin_counts = solve_lp_relaxation(widths, remaining, capacity)
    for pattern, bin_count in zip(patterns, bin_counts):
        is_used = pattern > 0
        n_bins = min(
            int(bin_count + 1e-6), int((remaining[is_used] // pattern[is_used]).min())
        )
        if n_bins > 0:
            plan[tuple(np.repeat(widths, pattern).tolist())] += n_bins
            remaining -= n_bins * pattern
    plan.update(_best_fit_decreasing(np.repeat(widths, remaining).tolist(), capacity))
    return plan


def solve_lp_relaxation(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize the number of bins, returning patterns (rows of counts) and fractional bin counts.

    Uses the revised simplex method, with a knapsack subproblem to choose the entering column.
    """
    patterns = np.diag(capacity // widths)
    basis_inverse = np.diag(1 / (capacity // widths))
    bin_counts = basis_inverse @ demand
    lower_bound = widths @ demand / capacity
    for _ in range(MAX_PIVOTS_PER_WIDTH * len(widths)):
        dual_prices = basis_inverse.sum(axis=0)
        pattern = solve_knapsack(widths, dual_prices, capacity)
        n_bins = bin_counts.sum()
        lower_bound = max(lower_bound, n_bins / (dual_prices @ pattern))
        if n_bins - lower_bound <= max(0.5, OPTIMALITY_GAP * n_bins):
            break
        direction = basis_inverse @ pattern
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[np.argmin(bin_counts[candidates] / direction[candidates])]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        basis_inverse[leaving], patterns[leaving] = pivot_row, pattern
        bin_counts = np.maximum(basis_inverse @ demand, 0)
    return patterns, np.linalg.solve(patterns.T, demand)


def solve_knapsack(widths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack by dynamic programming and return the count of each width."""
    price_by_width = np.zeros(capacity + 1)
    price_by_width[widths] = np.maximum(prices, 0)
    best_value = np.zeros(capacity + 1)
    last_width = [0] * (capacity + 1)
    for size in range(1, capacity + 1):
        values = best_value[:size] + price_by_width[size:0:-1]
        prev_size = int(values.argmax())
        best_value[size], last_width[size] = values[prev_size], size - prev_size
    counts = np.zeros(capacity + 1, np.int64)
    size = capacity
    while size:
        counts[last_width[size]] += price_by_width[last_width[size]] > 0
        size -= last_width[size]
    return counts[widths]


def _best_fit_decreasing(descending_widths: list[int], capacity: int) -> list[Pattern]:
    bins: list[list[int]] = []
    free_space: list[int] = []
    for width in descending_widths:
        candidates = (i for i, space in enumerate(free_space) if space >= width)
        best_bin = min(candidates, key=free_space.__getitem__, default=len(bins))
        if best_bin == len(bins):
            bins.append([])
            free_space.append(capacity)
        bins[best_bin].append(width)
        free_space[best_bin] -= width
    return [tuple(widths) for widths in bins]

"""Cutting-stock solver for a histogram of sizes, using column generation (Gilmore and Gomory, 1961).

A pattern specifies how many items of each size share one bin. The running time depends only on the capacity, not on
the number of items.
"""

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_EPSILON = 1e-9
# The LP has converged once it is provably within this relative gap of its optimum, plus a fraction of a bin.
_GAP, _SPARE_BINS = 1e-5, 0.25


class CuttingPattern(NamedTuple):
    """The number of items of each size in a bin, and the number of bins that use this pattern."""

    items: dict[int, int]
    bins: int


def solve_cutting_stock(
    demand: Mapping[int, int], capacity: int
) -> list[CuttingPattern]:
    """Return patterns that pack exactly `demand[size]` items of each size from 1 to `capacity` into few bins.

    The solution of the LP relaxation is rounded down. The residual demand, less than one bin per size, is packed
    by first-fit decreasing.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand))
    remaining = np.array([demand[size] for size in sizes.tolist()])
    columns, bin_counts = solve_lp_relaxation(sizes, remaining, capacity)
    patterns = []
    for column, bin_count in zip(columns, bin_counts):
        nonzero = np.flatnonzero(column)
        bins = int(min(bin_count + 1e-6, (remaining[nonzero] // column[nonzero]).min()))
        if bins > 0:
            remaining -= bins * column
            patterns.append(
                CuttingPattern(
                    dict(zip(sizes[nonzero].tolist(), column[nonzero].tolist())), bins
                )
            )
    return patterns + _first_fit_decreasing(np.repeat(sizes, remaining)[::-1], capacity)


def solve_lp_relaxation(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize the total number of bins, returning `len(sizes)` patterns and the fractional bin count of each.

    `sizes` must be ascending. Uses the revised simplex method: each iteration computes dual prices from the current
    basis and solves a knapsack subproblem for the most valuable pattern at those prices.
    """
    # Perturb the demand slightly to avoid degenerate pivots, which rules out cycling.
    demand = counts + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes))
    columns = _build_greedy_basis(sizes, demand, capacity)
    basis_inverse = np.linalg.inv(columns.T)
    bin_counts = basis_inverse @ demand
    lower_bound = sizes @ demand / capacity
    while True:
        prices = basis_inverse.sum(axis=0)
        column = find_best_pattern(sizes, prices, capacity)
        lower_bound = max(lower_bound, prices @ demand / (prices @ column))
        if prices @ demand <= lower_bound * (1 + _GAP) + _SPARE_BINS:
            return columns, bin_counts
        nonzero = np.flatnonzero(column)
        direction = basis_inverse[:, nonzero] @ column[nonzero]
        candidates = np.flatnonzero(direction > _EPSILON)
        leaving = candidates[np.argmin(bin_counts[candidates] / direction[candidates])]
        step = bin_counts[leaving] / direction[leaving]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON)
        bin_counts[affected_rows] -= step * direction[affected_rows]
        basis_inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        columns[leaving], bin_counts[leaving], basis_inverse[leaving] = (
            column,
            step,
            pivot_row,
        )


def find_best_pattern(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning the item count for each of the ascending `sizes`."""
    best_value = np.zeros(capacity + 1)
    for size, price in zip(sizes.tolist(), prices.tolist()):
        # Skip items dominated by smaller ones that fit in the same space. Doubling covers any multiplicity.
        if price > best_value[size] + _EPSILON:
            while size <= capacity:
                np.maximum(
                    best_value[size:], best_value[:-size] + price, out=best_value[size:]
                )
                size, price = 2 * size, 2 * price
    pattern = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while best_value[free_space] > 0:
        n_fitting = np.searchsorted(sizes, free_space, "right")
        values = best_value[free_space - sizes[:n_fitting]] + prices[:n_fitting]
        item = np.flatnonzero(
            (values >= values.max() - _EPSILON) & (prices[:n_fitting] > 0)
        )[-1]
        pattern[item] += 1
        free_space -= sizes[item]
    return pattern


def _build_greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build an initial basis: fill a bin with the largest remaining items and repeat it until a size is exhausted."""
    remaining = demand.copy()
    columns = np.zeros((len(sizes), len(sizes)), np.int64)
    for column in columns:
        free_space = capacity
        while len(fitting := np.flatnonzero((remaining > 0) & (sizes <= free_space))):
            column[fitting[-1]], free_space = divmod(free_space, sizes[fitting[-1]])
        nonzero = np.flatnonzero(column)
        exhausted = nonzero[np.argmin(remaining[nonzero] / column[nonzero])]
        remaining[nonzero] = np.maximum(
            remaining[nonzero]
            - remaining[exhausted] / column[exhausted] * column[nonzero],
            _EPSILON,
        )
        remaining[exhausted] = 0
    return columns


def _first_fit_decreasing(items: np.ndarray, capacity: int) -> list[CuttingPattern]:
    free_space = np.full(len(items), capacity)
    contents = [Counter() for _ in items]
    for size in items.tolist():
        bin_idx = np.argmax(free_space >= size)
        free_space[bin_idx] -= size
        contents[bin_idx][size] += 1
    return [CuttingPattern(dict(content), 1) for content in contents if content]

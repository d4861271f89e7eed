"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

A pattern specifies how many items of each size share one bin. A linear program chooses how often to use each pattern
to cover the size histogram with the fewest bins. There are too many patterns to enumerate, so the simplex method
generates them by solving a knapsack problem on its dual prices. The cost depends on the capacity, not the item count.
"""

from collections import Counter

import numpy as np

Pattern = tuple[int, ...]

TOLERANCE = 1e-9

# The LP is considered solved when its objective is within this relative gap, or half a bin, of a lower bound.
OPTIMALITY_GAP = 1e-4


def solve_cutting_stock(demand: dict[int, int], capacity: int) -> dict[Pattern, int]:
    """Return the number of bins to fill with each pattern to pack exactly `demand[size]` items of each size."""
    if not demand:
        return {}
    sizes = np.array(sorted(demand, reverse=True))
    if not 1 <= sizes[-1] <= sizes[0] <= capacity:
        raise ValueError(f"Sizes must lie between 1 and {capacity}.")
    remaining = np.array([demand[size] for size in sizes.tolist()])
    patterns, bin_counts = solve_lp_relaxation(sizes, remaining, capacity)
    plan: Counter[Pattern] = Counter()

    def allocate_bins(pattern: np.ndarray, max_bins: float) -> None:
        if (
            num_bins := int(
                min(max_bins, (remaining[pattern > 0] // pattern[pattern > 0]).min())
            )
        ) > 0:
            plan[tuple(np.repeat(sizes, pattern).tolist())] += num_bins
            remaining[:] -= num_bins * pattern

    for pattern, bin_count in zip(patterns, bin_counts):
        allocate_bins(pattern, bin_count)
    for pattern_index in np.argsort(-(bin_counts % 1), kind="stable"):
        allocate_bins(patterns[pattern_index], round(bin_counts[pattern_index] % 1))
    while remaining.any():
        allocate_bins(_greedy_pattern(sizes, remaining, capacity), np.inf)
    return dict(plan)


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation and return its patterns, as rows of counts per size, and their fractional bin counts."""
    # Perturb the demands to avoid degenerate pivots, so the simplex method cannot cycle.
    demand = demand + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes))
    patterns = _greedy_basis(sizes, demand, capacity)
    lower_bound = sizes @ demand / capacity
    while True:
        basis_inverse = _inverse(patterns.T)
        bin_counts = np.maximum(basis_inverse @ demand, 0)
        dual_prices = basis_inverse.sum(axis=0)
        candidates = _generate_patterns(sizes, dual_prices, capacity)
        total_bins = bin_counts.sum()
        lower_bound = max(
            lower_bound, total_bins / max((candidates @ dual_prices).max(), 1)
        )
        if total_bins - lower_bound <= max(OPTIMALITY_GAP * total_bins, 0.5):
            return patterns, bin_counts
        for _ in sizes:
            candidate_values = candidates @ dual_prices
            if candidate_values.max() <= 1 + TOLERANCE:
                break
            entering = candidates[candidate_values.argmax()]
            leaving = _pivot(basis_inverse, bin_counts, entering)
            patterns[leaving] = entering
            dual_prices = (
                dual_prices + (1 - candidate_values.max()) * basis_inverse[leaving]
            )
        if bin_counts.sum() >= total_bins:
            return patterns, bin_counts


def _greedy_basis(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> np.ndarray:
    """Build initial patterns by packing the largest items first. Each exhausts one size, so they form a basis."""
    patterns, remaining = [], demand.copy()
    for _ in sizes:
        patterns.append(
            pattern := _greedy_pattern(
                sizes, np.where(remaining > 0, capacity, 0), capacity
            )
        )
        included = np.flatnonzero(pattern)
        exhausted = included[np.argmin(remaining[included] / pattern[included])]
        remaining[included] = np.maximum(
            remaining[included]
            - remaining[exhausted] / pattern[exhausted] * pattern[included],
            TOLERANCE,
        )
        remaining[exhausted] = 0
    return np.array(patterns)


def _inverse(basis: np.ndarray) -> np.ndarray:
    """Invert by Gauss-Jordan elimination. Multithreaded LAPACK can deadlock in a process that forked to start Spark."""
    augmented = np.hstack([basis, np.eye(len(basis))])
    for column in range(len(basis)):
        pivot_index = column + np.abs(augmented[column:, column]).argmax()
        pivot_row = augmented[pivot_index] / augmented[pivot_index, column]
        augmented[pivot_index] = augmented[column]
        nonzero_rows = np.flatnonzero(augmented[:, column])
        augmented[nonzero_rows] -= augmented[nonzero_rows, column, None] * pivot_row
        augmented[column] = pivot_row
    return augmented[:, len(basis) :]


def _pivot(
    basis_inverse: np.ndarray, bin_counts: np.ndarray, entering: np.ndarray
) -> int:
    """Pivot a pattern into the basis, updating `basis_inverse` and `bin_counts` in place. Return the leaving index."""
    direction = basis_inverse[:, entering > 0] @ entering[entering > 0]
    eligible_rows = np.flatnonzero(direction > TOLERANCE)
    leaving = eligible_rows[
        np.argmin(bin_counts[eligible_rows] / direction[eligible_rows])
    ]
    step_size = bin_counts[leaving] / direction[leaving]
    pivot_row = basis_inverse[leaving] / direction[leaving]
    nonzero_rows = np.flatnonzero(direction)
    basis_inverse[nonzero_rows] -= direction[nonzero_rows, None] * pivot_row
    np.maximum(bin_counts - step_size * direction, 0, out=bin_counts)
    basis_inverse[leaving], bin_counts[leaving] = pivot_row, step_size
    return leaving


def _generate_patterns(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size by solving a single unbounded knapsack problem."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)))
    for subcapacity in range(sizes.min(), capacity + 1):
        candidate_values = np.where(
            sizes <= subcapacity, dual_prices + best_values[subcapacity - sizes], 0
        )
        best_index = candidate_values.argmax()
        if candidate_values[best_index] > 0:
            best_values[subcapacity], best_patterns[subcapacity] = (
                candidate_values[best_index],
                best_patterns[subcapacity - sizes[best_index]],
            )
            best_patterns[subcapacity, best_index] += 1
    return best_patterns[capacity - sizes] + np.eye(len(sizes))


def _greedy_pattern(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    """Build a pattern by packing as many items as possible of each size in turn. `sizes` must be in descending order."""
    pattern = np.zeros_like(remaining)
    for i in np.flatnonzero(remaining):
        pattern[i] = min(remaining[i], capacity // sizes[i])
        capacity -= pattern[i] * sizes[i]
    return pattern

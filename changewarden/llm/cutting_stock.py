"""Cutting-stock solver for a size histogram, using column generation (Gilmore and Gomory, 1961).

A *pattern* gives the number of items of each size in one bin. Runtime depends on the number of
distinct sizes, not the number of items.
"""

import numpy as np

# The LP stops once its optimality gap is within either tolerance: relative, or absolute in bins.
_GAP, _GAP_IN_BINS = 1e-4, 0.5
_EPSILON = 1e-9
_PRICINGS_PER_SIZE = 4
_PIVOTS_PER_PRICING = 30


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value pattern containing each size.

    ``sizes`` must be sorted in ascending order.
    """
    values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)))
    num_fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for cap in range(sizes[0], capacity + 1):
        candidates = (
            prices[: num_fitting[cap]] + values[cap - sizes[: num_fitting[cap]]]
        )
        item = candidates.argmax()
        if candidates[item] > values[cap - 1]:
            values[cap], patterns[cap] = candidates[item], patterns[cap - sizes[item]]
            patterns[cap, item] += 1
        else:
            values[cap], patterns[cap] = values[cap - 1], patterns[cap - 1]
    return patterns[capacity - sizes] + np.eye(len(sizes))


def _build_greedy_pattern(
    sizes: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    """Build a pattern by taking as many items of each size as fit, largest first."""
    pattern = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while len(
        candidates := np.flatnonzero((available > pattern) & (sizes <= free_space))
    ):
        item = candidates[-1]
        pattern[item] = min(available[item], free_space // sizes[item])
        free_space -= pattern[item] * sizes[item]
    return pattern


class _Basis:
    """A simplex basis: a square pattern matrix, its inverse, and bin counts that meet demand."""

    def __init__(self, demand: np.ndarray):
        self.patterns = np.eye(len(demand), dtype=np.int64)
        self.bins = demand.astype(float)
        self.inverse = np.eye(len(demand))

    def express(self, candidates: np.ndarray) -> np.ndarray:
        """Express each candidate pattern as a linear combination of the basis patterns."""
        rows, cols = np.nonzero(candidates)
        terms = candidates[rows, cols, None] * self.inverse[cols]
        return np.add.reduceat(terms, rows.searchsorted(np.arange(len(candidates))))

    def admit(self, pattern: np.ndarray, direction: np.ndarray, leaving: int) -> None:
        """Pivot ``pattern`` into the basis, replacing the pattern at index ``leaving``."""
        step = self.bins[leaving] / direction[leaving]
        self.bins = np.maximum(self.bins - step * direction, 0)
        self.patterns[leaving], self.bins[leaving] = pattern, step
        _pivot(self.inverse, direction, leaving)

    def first_to_run_out(self, direction: np.ndarray) -> int:
        """Return the index of the leaving pattern, using the minimum ratio test."""
        eligible = np.flatnonzero(direction > 1e-6)
        return eligible[
            ((self.bins[eligible] + _EPSILON) / direction[eligible]).argmin()
        ]


def _pivot(matrix: np.ndarray, direction: np.ndarray, leaving: int) -> None:
    nonzero_rows = np.flatnonzero(matrix[:, leaving])
    multipliers = matrix[nonzero_rows, leaving] / direction[leaving]
    matrix[nonzero_rows] -= multipliers[:, None] * direction
    matrix[nonzero_rows, leaving] = multipliers


def _build_greedy_basis(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> _Basis:
    """Build an initial simplex basis from largest-first patterns that each exhaust one size."""
    basis = _Basis(demand)
    available = np.full(len(sizes), capacity)
    for _ in sizes:
        pattern = _build_greedy_pattern(sizes, available, capacity)
        leaving = basis.first_to_run_out(pattern)
        basis.admit(pattern, pattern, leaving)
        available[leaving] = 0
    return basis


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and fractional bin counts that meet demand with the fewest bins.

    Uses the revised simplex method. The knapsack subproblem generates candidate patterns from the
    dual prices, and the steepest-edge rule selects which one enters the basis. Stops once a lower
    bound shows that the optimality gap is within tolerance.
    """
    basis = _build_greedy_basis(sizes, demand, capacity)
    lower_bound = demand @ sizes / capacity
    for _ in range(_PRICINGS_PER_SIZE * len(sizes)):
        candidates = find_best_patterns(sizes, basis.inverse.sum(axis=1), capacity)
        tableau = basis.express(candidates)
        lower_bound = max(lower_bound, basis.bins.sum() / tableau.sum(axis=1).max())
        if basis.bins.sum() - lower_bound <= max(_GAP * lower_bound, _GAP_IN_BINS):
            break
        for _ in range(_PIVOTS_PER_PRICING):
            savings = tableau.sum(axis=1) - 1
            if savings.max() <= _GAP:
                break
            entering = (
                savings / np.sqrt(1 + np.einsum("ij,ij->i", tableau, tableau))
            ).argmax()
            direction = tableau[entering].copy()
            leaving = basis.first_to_run_out(direction)
            basis.admit(candidates[entering], direction, leaving)
            _pivot(tableau, direction, leaving)
    return basis.patterns, basis.bins


def solve_cutting_stock(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return patterns with integer bin counts that meet demand exactly.

    The LP solution is rounded down, then up where the remaining demand allows. The few remaining
    items of each size are packed greedily, largest first.
    """
    patterns, bins = solve_lp_relaxation(sizes, demand, capacity)
    plan, remaining = [], demand.copy()

    def allocate_bins(pattern: np.ndarray, max_bins: float) -> None:
        used = pattern > 0
        if count := int(min(max_bins, (remaining[used] // pattern[used]).min())):
            remaining[used] -= count * pattern[used]
            plan.append((pattern, count))

    for pattern, count in zip(patterns, bins):
        allocate_bins(pattern, count + _EPSILON)
    for pattern in patterns[np.argsort(-(bins % 1), kind="stable")]:
        if pattern @ sizes == capacity:
            allocate_bins(pattern, 1)
    while remaining.any():
        allocate_bins(_build_greedy_pattern(sizes, remaining, capacity), np.inf)
    return plan

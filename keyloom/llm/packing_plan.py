"""Bin packing by linear grouping, used to plan sequences from a histogram of piece lengths.

The algorithm follows Fernandez de la Vega and Lueker (1981). Sequences with the same layout are planned
together, so the running time depends on the capacity and not on the number of pieces.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Column generation stops when the relative optimality gap is within this tolerance, or at the pricing round limit.
_TOLERANCE = 1e-4
_PRICINGS_PER_SIZE = 2
_CONFIGURATIONS_PER_PRICING = 32
_EPSILON = 1e-9


class Pattern(NamedTuple):
    """A layout shared by ``count`` sequences, given as ``runs`` of ``(length, copies)``."""

    runs: tuple[tuple[int, int], ...]
    count: int


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, n_groups: int, small_share: float
) -> list[Pattern]:
    """Return patterns that pack exactly the pieces in ``histogram``, a mapping from length to count.

    1. Pieces longer than ``small_share`` of the capacity are sorted into ``n_groups`` groups of
       equal cardinality, and each is rounded up to the maximum length in its group.
    2. A linear program over configurations of these rounded sizes minimizes the number of sequences.
    3. The rounded lengths are replaced with the actual ones.
    4. Small pieces, and large ones left over from rounding down the LP solution, are packed by best fit.
    """
    large_counts = {
        length: count
        for length, count in histogram.items()
        if small_share * capacity < length < capacity
    }
    groups = _split_into_equal_groups(large_counts, n_groups)
    sizes = np.array([group[0][0] for group in groups], np.int64)
    demands = np.array([sum(count for _, count in group) for group in groups], float)
    patterns = [
        pattern
        for configuration, count in (
            _solve_configuration_lp(sizes, demands, capacity) if groups else ()
        )
        for pattern in _fill_slots([groups[index] for index in configuration], count)
    ]
    remaining = Counter(histogram)
    for runs, count in patterns:
        for length, copies in runs:
            remaining[length] -= copies * count
    return pack_best_fit(patterns, +remaining, capacity)


def pack_best_fit(
    patterns: list[Pattern], histogram: Mapping[int, int], capacity: int
) -> list[Pattern]:
    """Pack by best-fit decreasing: add each piece, longest first, to the fullest sequence it fits in, or to a new one."""
    by_free_space = defaultdict(list)
    for pattern in patterns:
        by_free_space[
            capacity - sum(length * copies for length, copies in pattern.runs)
        ].append(pattern)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space = next(
                (
                    free_space
                    for free_space in range(length, capacity)
                    if by_free_space.get(free_space)
                ),
                capacity,
            )
            runs, count = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else Pattern((), remaining)
            )
            copies = min(free_space // length, remaining)
            n_filled = min(count, remaining // copies)
            by_free_space[free_space - copies * length].append(
                Pattern((*runs, (length, copies)), n_filled)
            )
            if runs and n_filled < count:
                by_free_space[free_space].append(Pattern(runs, count - n_filled))
            remaining -= copies * n_filled
    return [
        pattern
        for free_space in sorted(by_free_space)
        for pattern in by_free_space[free_space]
    ]


def _split_into_equal_groups(
    histogram: Mapping[int, int], n_groups: int
) -> list[deque]:
    """Split the pieces, longest first, into groups of equal cardinality, each a queue of ``(length, count)``."""
    pending = deque(sorted(histogram.items(), reverse=True))
    cardinality = math.ceil(sum(histogram.values()) / n_groups)
    groups = []
    while pending:
        groups.append(deque(_take(pending, cardinality)))
    return groups


def _take(queue: deque, n_pieces: int) -> Iterator[tuple[int, int]]:
    """Pop up to ``n_pieces`` pieces from the front of a queue of ``(length, count)``."""
    while n_pieces and queue:
        length, count = queue.popleft()
        if count > n_pieces:
            queue.appendleft((length, count - n_pieces))
        yield length, min(count, n_pieces)
        n_pieces -= min(count, n_pieces)


def _fill_slots(slots: list[deque], count: int) -> list[Pattern]:
    """Fill ``count`` sequences with one piece from each slot's group, using its actual length."""
    patterns = [Pattern((), count)]
    for group in slots:
        patterns = [
            Pattern((*runs, (length, 1)), n_taken)
            for runs, n_sequences in patterns
            for length, n_taken in _take(group, n_sequences)
        ]
    return patterns


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[list[int], int]]:
    """Return configurations, as lists of group indices, with their usage counts rounded down.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961). A configuration enters
    the basis when the dual prices of its pieces sum to more than 1, the cost of one sequence.
    """
    # Equal demands cause many degenerate pivots. A small random perturbation breaks the ties.
    demands = demands + np.random.default_rng(0).uniform(0, 1e-4, len(sizes))
    # Build the inverse by pivoting, since NumPy's multithreaded inversion can deadlock after a fork.
    basis = dict(_build_greedy_basis(sizes, demands, capacity))
    inverse = np.eye(len(sizes))
    for row, configuration in basis.items():
        _pivot(inverse, inverse[:, configuration].sum(axis=1), row)
    solution = np.maximum((inverse * demands).sum(axis=1), 0)
    lower_bound = (demands * sizes).sum() / capacity
    for _ in range(_PRICINGS_PER_SIZE * len(sizes)):
        knapsack = _Knapsack(sizes, inverse.sum(axis=0), capacity)
        lower_bound = max(lower_bound, solution.sum() / knapsack.worth_with.max())
        if solution.sum() <= max(lower_bound * (1 + _TOLERANCE), lower_bound + 1):
            break
        for group in np.argsort(-knapsack.worth_with)[
            :_CONFIGURATIONS_PER_PRICING
        ].tolist():
            candidate = knapsack.best_with(group)
            direction = inverse[:, candidate].sum(axis=1)
            if direction.sum() > 1 + _TOLERANCE / 2:
                ratios = np.divide(
                    solution,
                    direction,
                    out=np.full(len(solution), np.inf),
                    where=direction > _EPSILON,
                )
                leaving_row = int(ratios.argmin())
                _pivot(inverse, direction, leaving_row)
                solution = np.maximum(solution - ratios[leaving_row] * direction, 0)
                basis[leaving_row], solution[leaving_row] = (
                    candidate,
                    ratios[leaving_row],
                )
    return [
        (configuration, math.floor(solution[row] + 1e-3))
        for row, configuration in basis.items()
    ]


def _pivot(inverse: np.ndarray, direction: np.ndarray, row: int) -> None:
    """Update the basis inverse in place when an entering configuration replaces the one in ``row``."""
    pivot_row = inverse[row] / direction[row]
    inverse -= np.outer(direction, pivot_row)
    inverse[row] = pivot_row


def _build_greedy_basis(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield an initial basis of (exhausted group, tightest configuration containing the largest remaining size) pairs."""
    remaining = demands.copy()
    for _ in sizes:
        # Break ties between equally tight configurations in favor of larger pieces, leaving more flexibility later.
        knapsack = _Knapsack(
            sizes,
            np.where(remaining >= 0, sizes + (sizes / capacity) ** 2, 0),
            capacity,
        )
        configuration = knapsack.best_with(int(np.argmax(remaining >= 0)))
        groups, copies = np.unique(configuration, return_counts=True)
        max_uses = remaining[groups] / copies
        exhausted_group = int(groups[max_uses.argmin()])
        remaining[groups] = np.maximum(remaining[groups] - copies * max_uses.min(), 0)
        remaining[exhausted_group] = -1
        yield exhausted_group, configuration


class _Knapsack:
    """Unbounded knapsack solver that finds, for every group at once, the highest-value configuration containing it."""

    def __init__(self, sizes: np.ndarray, prices: np.ndarray, capacity: int):
        best_value = np.zeros(capacity + 1)
        choice = np.zeros(capacity + 1, np.int64)
        min_size = int(sizes.min())
        for block_start in range(min_size, capacity + 1, min_size):
            capacities = np.arange(
                block_start, min(block_start + min_size, capacity + 1)
            )
            residuals = capacities[:, None] - sizes
            candidate_values = np.where(
                (residuals >= 0) & (prices > 0), best_value[residuals] + prices, 0
            )
            best_value[capacities], choice[capacities] = candidate_values.max(
                axis=1
            ), candidate_values.argmax(axis=1)
        self.worth_with = prices + best_value[capacity - sizes]
        self._sizes = sizes.tolist()
        self._capacity = capacity
        self._choice = np.where(best_value > 0, choice, -1).tolist()

    def best_with(self, group: int) -> list[int]:
        configuration, free_space = [], self._capacity
        while group >= 0:
            configuration.append(group)
            free_space -= self._sizes[group]
            group = self._choice[free_space]
        return configuration

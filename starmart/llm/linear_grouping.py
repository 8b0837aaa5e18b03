"""Bin packing of one shard by linear grouping (Fernandez de la Vega and Lueker, 1981).

Large items are sorted and split into groups of equal count, and each is rounded up to the maximum
length in its group. This leaves few enough distinct sizes for a linear programme (LP) to choose how
many bins use each configuration. The original items then replace the rounded ones, and the
remaining items are packed into the free space with best fit.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

# Items up to this fraction of the bin capacity count as small.
_SMALL_ITEM_FRACTION = 1 / 5
# The LP solver stops once it is provably within this relative gap of the optimum.
_TOLERANCE = 0.002
# Iteration limit to guard against cycling. Every intermediate basis is a valid packing.
_PRICINGS_PER_SIZE = 2


def assign_bins(lengths: np.ndarray, capacity: int, groups: int) -> np.ndarray:
    """Return a zero-based bin index for each item. Lengths must be between 0 and ``capacity``."""
    order = np.argsort(-lengths, kind="stable")
    large_items = order[lengths[order] > capacity * _SMALL_ITEM_FRACTION]
    group_size = max(1, -(-len(large_items) // groups))
    rounded_lengths = lengths[
        large_items[np.arange(len(large_items)) // group_size * group_size]
    ]
    sizes, demand = np.unique(rounded_lengths, return_counts=True)
    unassigned = [large_items[rounded_lengths == size] for size in sizes]

    bins, num_bins = np.full(len(lengths), -1), 0
    configurations, bin_counts = solve_configuration_lp(sizes, demand, capacity)
    for configuration, count in zip(
        configurations, np.floor(bin_counts + 1e-6).astype(int)
    ):
        slots = np.repeat(np.arange(len(sizes)), configuration)
        # Leave each bin's smallest slot to best fit, which merges the space lost to rounding into usable gaps.
        for size_idx in slots[1:] if len(slots) > 1 else slots:
            items, unassigned[size_idx] = np.split(unassigned[size_idx], [count])
            bins[items] = num_bins + np.arange(len(items))
        num_bins += count
    _pack_best_fit(order[bins[order] < 0], lengths, bins, capacity)
    return np.unique(bins, return_inverse=True)[1]


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations (item counts per size) and their fractional bin counts that meet the demand.

    Uses the simplex method with column generation: a knapsack over the dual prices finds the
    configurations with negative reduced cost, i.e. whose value exceeds the cost of one bin.
    """
    basis = np.diag(capacity // sizes)
    for _ in range(_PRICINGS_PER_SIZE * len(sizes)):
        inverse = np.linalg.inv(basis.T)
        prices = inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, prices, capacity)
        if (candidates @ prices).max() <= 1 + _TOLERANCE:
            break
        for _ in sizes:
            values = candidates @ inverse.sum(axis=0)
            if values.max() <= 1 + 1e-9:
                break
            entering = candidates[values.argmax()]
            direction = inverse @ entering
            eligible_rows = np.flatnonzero(direction > 1e-7)
            leaving = eligible_rows[
                np.argmin((inverse @ demand)[eligible_rows] / direction[eligible_rows])
            ]
            pivot_row = inverse[leaving] / direction[leaving]
            inverse -= np.outer(direction, pivot_row)
            inverse[leaving], basis[leaving] = pivot_row, entering
    return basis, np.maximum(np.linalg.solve(basis.T, demand), 0)


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the configuration with the highest total price that contains it."""
    best_value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    # sizes[0] is the smallest size, so each block of that many capacities depends only on earlier blocks.
    for block_start in range(sizes[0], capacity + 1, sizes[0]):
        capacities = np.arange(block_start, min(block_start + sizes[0], capacity + 1))
        remaining = capacities[:, None] - sizes
        values = np.where(
            remaining >= 0, best_value.take(remaining, mode="clip") + prices, 0
        )
        best_value[capacities] = np.maximum(values.max(axis=1), 0)
        last_added[capacities] = np.where(
            best_value[capacities] > 0, values.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active := np.flatnonzero(last_added[capacities] >= 0)):
        added = last_added[capacities[active]]
        configurations[active, added] += 1
        capacities[active] -= sizes[added]
    return configurations


def _pack_best_fit(
    items: np.ndarray, lengths: np.ndarray, bins: np.ndarray, capacity: int
) -> None:
    """Assign each item to the fullest bin it fits in, opening a new bin if needed. Updates ``bins`` in place."""
    loads = np.bincount(bins[bins >= 0], lengths[bins >= 0]).astype(int).tolist()
    bins_by_residual = defaultdict(list)
    for bin_id, load in enumerate(loads):
        bins_by_residual[capacity - load].append(bin_id)
    residuals = sorted(bins_by_residual)
    num_bins = len(loads)
    for item, length in zip(items.tolist(), lengths[items].tolist()):
        idx = bisect_left(residuals, length)
        if idx == len(residuals):
            bin_id = num_bins
            residual = capacity
            num_bins = num_bins + 1
        else:
            residual = residuals[idx]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[idx]
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(bin_id)
        bins[item] = bin_id

"""Bin packing for one shard of items: best-fit decreasing, then swap-based local search.

The search increases the sum of squared bin loads. Each improving swap shifts load from an emptier
bin to a fuller one, concentrating free space in a few bins until one of them is empty.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import combinations

import numpy as np


def pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id, with bins numbered consecutively from 0."""
    bins = refine_packing(sizes, best_fit_decreasing(sizes, capacity), capacity)
    return np.unique(bins, return_inverse=True)[1]


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, largest first, to the bin where it leaves the least free space."""
    bins = np.empty(len(sizes), np.int64)
    open_bins: list[tuple[int, int]] = []
    num_bins = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        index = bisect_left(open_bins, (size, 0))
        if index < len(open_bins):
            free_space, bin_id = open_bins.pop(index)
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item] = bin_id
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins


def refine_packing(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Swap items between underfull bins while the sum of squared loads increases.

    Stops early once total free space is less than one bin, as no packing can then use fewer bins.
    """
    bins = bins.copy()
    loads = np.bincount(bins, sizes).astype(np.int64)
    improved = True
    while improved and (capacity - loads[loads > 0]).sum() >= capacity:
        improved = False
        movable = np.flatnonzero(loads[bins] < capacity)
        underfull = np.unique(bins[movable])
        for bin_id in underfull[np.argsort(loads[underfull], kind="stable")]:
            if 0 < loads[bin_id] < capacity:
                improved |= _apply_best_swap(
                    bin_id, movable, sizes, bins, loads, capacity
                )
    return bins


def _apply_best_swap(
    bin_id: int,
    movable: np.ndarray,
    sizes: np.ndarray,
    bins: np.ndarray,
    loads: np.ndarray,
    capacity: int,
) -> bool:
    """Apply the best improving swap of zero to two items in `bin_id` for one in another bin."""
    item_bins = bins[movable]
    candidates = _swap_candidates(movable[item_bins == bin_id], sizes)
    other_loads = loads[item_bins]
    delta = sizes[movable] - np.fromiter(candidates, np.int64)[:, None]
    fits = (
        (delta <= capacity - loads[bin_id])
        & (delta >= other_loads - capacity)
        & (item_bins != bin_id)
    )
    gains = delta * (delta + (loads[bin_id] - other_loads)) * fits
    out_index, in_index = np.unravel_index(gains.argmax(), gains.shape)
    if gains[out_index, in_index] <= 0:
        return False
    other_bin = item_bins[in_index]
    bins[list(candidates.values())[out_index]] = other_bin
    bins[movable[in_index]] = bin_id
    loads[bin_id] += delta[out_index, in_index]
    loads[other_bin] -= delta[out_index, in_index]
    return True


def _swap_candidates(items: np.ndarray, sizes: np.ndarray) -> dict[int, list[int]]:
    """Map each total size reachable with up to two items to one subset with that total."""
    by_size: dict[int, list[int]] = {}
    for item, size in zip(items.tolist(), sizes[items].tolist()):
        by_size.setdefault(size, []).append(item)
    candidates = [(size, item) for size, group in by_size.items() for item in group[:2]]
    pairs = {
        a + b: [first, second]
        for (a, first), (b, second) in combinations(candidates, 2)
    }
    return {0: [], **pairs, **{size: [item] for size, item in candidates}}

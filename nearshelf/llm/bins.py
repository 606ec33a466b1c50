"""Bin packing within a partition, and lower bounds that can prove a packing optimal."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

_ROUNDING_STEPS = range(1, 21)


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items longest first into the fullest bin that fits, and return each item's bin and offset."""
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    bins_by_free_space: defaultdict[int, list[int]] = defaultdict(list)
    free_space_mask = num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        # Bit r of ``free_space_mask`` is set if some bin has exactly r units free.
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed by any packing.

    A dual feasible function transforms the lengths so that any items that fit in one bin still fit,
    so the transformed total also gives a lower bound. This takes the best of Fekete and Schepers's
    (2001) functions: dropping items below a threshold while enlarging their complements, then
    rounding to multiples of 1/k of a bin.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.concatenate(
        [[0], sizes[2 * sizes <= capacity], [(capacity + 1) // 2]]
    )
    medium_start = np.searchsorted(sizes, thresholds)
    large_start = np.searchsorted(sizes, capacity - thresholds, side="right")
    num_large = len(lengths) - np.concatenate([[0], np.cumsum(counts)])[large_start]

    def compute_bound(weights: np.ndarray, bin_capacity: int) -> int:
        prefix_sums = np.concatenate([[0], np.cumsum(counts * weights)])
        return int(
            (
                num_large
                - (prefix_sums[medium_start] - prefix_sums[large_start]) // bin_capacity
            ).max()
        )

    def round_sizes(k: int) -> np.ndarray:
        quotient, remainder = np.divmod((k + 1) * sizes, capacity)
        return np.where(remainder == 0, k * sizes, quotient * capacity)

    return max(
        compute_bound(sizes, capacity),
        *(compute_bound(round_sizes(k), k * capacity) for k in _ROUNDING_STEPS),
    )

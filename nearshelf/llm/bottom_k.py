"""Bottom-k sketches (Broder, 1997; Cohen and Kaplan, 2007) and similarity search over the sets in one task.

A single hash function orders all shingles, and a set's sketch is its k smallest hashes. The k smallest
values across two sketches form the sketch of the sets' union. This is a uniform sample of the union, so
the fraction present in both sketches estimates the Jaccard similarity. A set with at most k shingles is
its own sketch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import comb

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from nearshelf.llm.batches import lengths_to_offsets

_PADDING = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SketchConfig:
    """Parameters for sketches of ``k`` values, where sets match at a Jaccard similarity of at least ``percent``.

    The union sketch of two matching sets is assumed to contain at most ``strays`` mismatches, that is,
    values present in only one of the sets.
    """

    k: int
    percent: int
    strays: int

    @classmethod
    def of(cls, k: int, percent: int, miss_rate: float) -> SketchConfig:
        """Choose the mismatch limit so a pair exactly at the threshold is missed with probability at most ``miss_rate``."""
        if not 1 <= k <= 1024 or not 0 < percent <= 100 or not 0 < miss_rate < 1:
            raise ValueError(
                "k must be from 1 to 1024, percent from 1 to 100, and miss_rate between 0 and 1"
            )
        threshold, tail_probability = percent / 100, 0.0
        for mismatches in range(k, -1, -1):
            tail_probability += (
                comb(k, mismatches)
                * (1 - threshold) ** mismatches
                * threshold ** (k - mismatches)
            )
            if tail_probability > miss_rate:
                break
        if mismatches == k:
            raise ValueError(
                f"sketches of {k} values cannot keep a miss rate of {miss_rate} at {percent}%"
            )
        return cls(k, percent, mismatches)

    def least_overlap(self, size: str) -> Column:
        """Return the minimum sketch overlap between a set of this size and any set that it matches."""
        max_mismatches = (
            f"least({self.strays}, {100 - self.percent} * {size} div {self.percent})"
        )
        return expr(
            f"least(({self.percent} * {size} + 99) div 100, {self.k} - {max_mismatches})"
        )

    def least_intersection(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles that sets of these sizes must share to match."""
        return -(-self.percent * (size + other_sizes) // (100 + self.percent))


def count_sketch_mismatches(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each row of ``others``, count the values in its union sketch with ``sketch`` that are not in both."""
    merged = np.sort(
        np.hstack([np.broadcast_to(sketch, others.shape), others]), kind="stable"
    )
    is_valid = merged != _PADDING
    is_duplicate = np.pad(merged[:, 1:] == merged[:, :-1], ((0, 0), (1, 0)))
    in_union_sketch = is_valid & (np.cumsum(~is_duplicate, axis=1) <= len(sketch))
    return (in_union_sketch & ~is_duplicate).sum(axis=1) - (
        in_union_sketch & is_duplicate
    ).sum(axis=1)


def _intersection_sizes(
    shingles: np.ndarray, others: Sequence[np.ndarray]
) -> np.ndarray:
    other_shingles = np.concatenate(others)
    is_shared = (
        shingles.take(shingles.searchsorted(other_shingles), mode="clip")
        == other_shingles
    )
    return np.add.reduceat(
        is_shared, lengths_to_offsets(map(len, others))[:-1], dtype=np.int64
    )


def find_spanning_edges(
    sets: Sequence[np.ndarray],
    components: np.ndarray,
    query_indices: np.ndarray,
    config: SketchConfig,
) -> Iterator[tuple[int, int]]:
    """Yield enough edges, as index pairs, to connect each set in ``query_indices`` to all sets that it matches.

    ``sets`` contain hashes in ascending order, and sets with the same label in ``components`` are already
    connected. An inverted index gives each query's sketch overlap with all other sets. Candidates with
    enough overlap are filtered by their union sketch, and the rest are verified by exact intersection.
    """
    k = config.k
    components = components.copy()
    sizes = np.fromiter(map(len, sets), np.int64)
    sketches = np.full((len(sets), k), _PADDING, np.uint64)
    is_filled = np.arange(k) < sizes[:, None]
    sketches[is_filled] = hashes = np.concatenate([shingles[:k] for shingles in sets])
    order = np.argsort(hashes)
    hashes, set_indices = hashes[order], np.nonzero(is_filled)[0][order]

    for query in query_indices.tolist():
        starts, ends = (
            hashes.searchsorted(sets[query][:k], side) for side in ("left", "right")
        )
        offsets = lengths_to_offsets(ends - starts)
        postings = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(
            offsets[-1]
        )
        overlaps = np.bincount(set_indices[postings], minlength=len(sets))

        min_shared = config.least_intersection(sizes[query], sizes)
        max_mismatches = np.minimum(
            config.strays, sizes[query] + sizes - 2 * min_shared
        )
        is_candidate = (np.minimum(sizes[query], sizes) >= min_shared) & (
            overlaps >= np.minimum(min_shared, k - max_mismatches)
        )
        candidates = np.flatnonzero(is_candidate & (components != components[query]))
        if len(candidates):
            candidates = candidates[
                count_sketch_mismatches(sketches[query], sketches[candidates])
                <= max_mismatches[candidates]
            ]
        if len(candidates):
            candidates = candidates[
                _intersection_sizes(sets[query], [sets[idx] for idx in candidates])
                >= min_shared[candidates]
            ]
            matched_components, first_indices = np.unique(
                components[candidates], return_index=True
            )
            components[np.isin(components, matched_components)] = components[query]
            yield from ((query, idx) for idx in candidates[first_indices].tolist())

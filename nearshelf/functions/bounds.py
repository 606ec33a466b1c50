"""Exact nearest-centroid search that prunes most candidates using the triangle inequality.

Angular distance is a metric, with zero vectors treated as orthogonal to all others. Centroids are
clustered into cells, and each vector is first scored against its nearest cell. Another cell is scanned
only if neither of two lower bounds rules it out: the angle to the cell's centre minus the cell's radius,
and the angle from the current best centroid to the cell minus its angle to the vector (Elkan, 2003).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from nearshelf.defaults import DECIMALS
from nearshelf.functions.matrices import find_nearest_indices, row_chunks, unit_rows

_KMEANS_ITERATIONS = 3
# Well above the rounding error of an angle, which is largest near zero.
_TOLERANCE = 1e-6
_SCALE = 10**DECIMALS


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _fit_cell_centroids(targets: np.ndarray, num_cells: int) -> np.ndarray:
    """Run k-means with farthest-first initialization, so that no cluster is left without a centroid."""
    seed_indices = []
    max_similarity = np.where(targets.any(axis=1), -1.0, 1.0)
    for _ in range(num_cells):
        seed_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, targets @ targets[seed_indices[-1]])
    centres = targets[seed_indices]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centres)
        np.add.at(sums, find_nearest_indices(targets, centres)[:, 0], targets)
        centres = unit_rows(sums)
    return centres


@dataclass(frozen=True)
class CellBounds:
    """Target unit vectors clustered into cells, with ``members`` (indices), ``centres`` and angular ``radii``.

    ``gaps`` holds, for each target and cell, the minimum angle between the target and any cell member.
    """

    members: list[np.ndarray]
    centres: np.ndarray
    radii: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, targets: np.ndarray) -> CellBounds:
        centres = _fit_cell_centroids(targets, math.isqrt(len(targets)))
        cells, assignments = np.unique(
            find_nearest_indices(targets, centres)[:, 0], return_inverse=True
        )
        members, centres = [
            np.flatnonzero(assignments == cell) for cell in range(len(cells))
        ], centres[cells]
        radii = _cosines_to_angles(
            np.array(
                [
                    (targets[member_idx] @ centre).min()
                    for member_idx, centre in zip(members, centres)
                ]
            )
        )
        max_cosines = np.empty((len(targets), len(members)))
        for cell, member_idx in enumerate(members):
            for chunk in row_chunks(len(targets), len(member_idx)):
                max_cosines[chunk, cell] = (targets[chunk] @ targets[member_idx].T).max(
                    axis=1
                )
        return cls(members, centres, radii, _cosines_to_angles(max_cosines))

    def nearest(
        self, unit_vectors: np.ndarray, targets: np.ndarray, n: int = 1
    ) -> tuple[np.ndarray, int]:
        """Return the same indices as ``find_nearest_indices`` and the dot product count, including those for bounds."""
        num_targets = len(targets)
        if n * len(self.members) >= num_targets:
            return (
                find_nearest_indices(unit_vectors, targets, n),
                len(unit_vectors) * num_targets,
            )
        # Each integer key sorts by rounded similarity, then by index. The initial sentinel encodes a similarity of -2.
        sort_keys = np.full((len(unit_vectors), n), 2 * _SCALE * num_targets)

        def scan_cell(rows: np.ndarray, member_idx: np.ndarray) -> int:
            candidate_keys = (
                np.rint((unit_vectors[rows] @ targets[member_idx].T) * -_SCALE).astype(
                    np.int64
                )
                * num_targets
                + member_idx
            )
            sort_keys[rows] = np.sort(
                np.partition(np.hstack([sort_keys[rows], candidate_keys]), n - 1)[:, :n]
            )
            return len(rows) * len(member_idx)

        centre_angles = _cosines_to_angles(unit_vectors @ self.centres.T)
        assignments = centre_angles.argmin(axis=1)
        num_dot_products = sum(
            scan_cell(np.flatnonzero(assignments == cell), member_idx)
            for cell, member_idx in enumerate(self.members)
        )

        upper_bounds = (
            _cosines_to_angles((-(sort_keys // num_targets) - 1) / _SCALE) + _TOLERANCE
        )
        lower_bounds = np.maximum(
            centre_angles - self.radii,
            self.gaps[sort_keys[:, 0] % num_targets] - upper_bounds[:, :1],
        )
        needs_scan = lower_bounds <= upper_bounds[:, -1:]
        needs_scan[np.arange(len(unit_vectors)), assignments] = False
        # Fall back to brute force when the bounds prune little: one matrix product is faster than many small ones.
        use_brute_force = (
            needs_scan @ np.fromiter(map(len, self.members), float) > num_targets / 2
        )
        needs_scan[use_brute_force] = False
        num_dot_products += sum(
            scan_cell(np.flatnonzero(row_mask), member_idx)
            for row_mask, member_idx in zip(needs_scan.T, self.members)
        )

        nearest = sort_keys % num_targets
        nearest[use_brute_force] = find_nearest_indices(
            unit_vectors[use_brute_force], targets, n
        )
        return (
            nearest,
            num_dot_products
            + centre_angles.size
            + int(use_brute_force.sum()) * num_targets,
        )

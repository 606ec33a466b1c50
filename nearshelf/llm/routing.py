"""Learned partitioning: partition a bounded sample's neighbour graph, then train a classifier on the result."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from nearshelf.llm.vector_tiles import cumcount_sorted, iter_row_slices

_DIFFUSION_ITERATIONS = 30
_REFINEMENT_PASSES = 8
_TRAINING_STEPS = 300
_BATCH_ROWS = 1024
_LEARNING_RATE = 0.3


def partition_graph(
    unit_vectors: np.ndarray, edges: np.ndarray, depth: int
) -> np.ndarray:
    """Split a graph into 2^depth balanced partitions, cutting few ``edges`` (a 2 x E array of node indices).

    Each partition is bisected at the median of a value diffused along its edges, which approximates
    a spectral cut. Refinement then moves nodes to their neighbours' side while keeping the halves balanced.
    """
    num_nodes = len(unit_vectors)
    rng = np.random.default_rng(0)
    partition_ids, symmetric_edges = np.zeros(num_nodes, np.int64), np.hstack(
        [edges, edges[::-1]]
    )

    def average_over_neighbours(values: np.ndarray) -> np.ndarray:
        return (
            values
            + np.bincount(symmetric_edges[0], values[symmetric_edges[1]], num_nodes)
        ) / degrees

    def split_at_median(values: np.ndarray) -> np.ndarray:
        order = np.lexsort((values, partition_ids))
        in_upper_half = np.empty(num_nodes, bool)
        in_upper_half[order] = (
            2 * cumcount_sorted(partition_ids[order]) >= partition_sizes[order]
        )
        return in_upper_half

    for _ in range(depth):
        symmetric_edges = symmetric_edges[
            :, partition_ids[symmetric_edges[0]] == partition_ids[symmetric_edges[1]]
        ]
        degrees, partition_sizes = (
            1 + np.bincount(symmetric_edges[0], minlength=num_nodes),
            np.bincount(partition_ids)[partition_ids],
        )
        node_scores = unit_vectors @ rng.standard_normal(unit_vectors.shape[1])
        for _ in range(_DIFFUSION_ITERATIONS):
            node_scores = average_over_neighbours(node_scores)
            node_scores -= (
                np.bincount(partition_ids, node_scores)[partition_ids] / partition_sizes
            )
            node_scores /= (
                np.sqrt(
                    np.bincount(partition_ids, node_scores**2)[partition_ids]
                    / partition_sizes
                )
                + 1e-12
            )
        in_upper_half = split_at_median(node_scores)
        for _ in range(_REFINEMENT_PASSES):
            in_upper_half = split_at_median(
                average_over_neighbours(in_upper_half.astype(np.float64))
                + 0.01 * node_scores
            )
        partition_ids = 2 * partition_ids + in_upper_half
    return partition_ids


@dataclass(frozen=True)
class Router:
    """A softmax classifier that predicts which partitions hold a unit vector's neighbours."""

    weights: np.ndarray

    @property
    def width(self) -> int:
        return self.weights.shape[0]

    @property
    def partitions(self) -> int:
        return self.weights.shape[1]

    @classmethod
    def fit(
        cls,
        unit_vectors: np.ndarray,
        edges: np.ndarray,
        partition_ids: np.ndarray,
        num_partitions: int,
    ) -> Router:
        """Train with Adam to predict the partition distribution of each node and its neighbours."""
        targets = np.zeros((len(unit_vectors), num_partitions), np.uint8)
        targets[np.arange(len(unit_vectors)), partition_ids] = 1
        np.add.at(targets, (edges[0], partition_ids[edges[1]]), 1)
        inputs = unit_vectors.astype(np.float32)
        rng = np.random.default_rng(0)
        weights, first_moment, second_moment = np.zeros(
            (3, unit_vectors.shape[1], num_partitions), np.float32
        )
        for step in range(1, _TRAINING_STEPS + 1 if num_partitions > 1 else 0):
            batch = rng.integers(len(unit_vectors), size=_BATCH_ROWS)
            logits = inputs[batch] @ weights
            batch_targets = targets[batch].astype(np.float32)
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            gradient = inputs[batch].T @ (
                exp_logits / exp_logits.sum(axis=1)[:, None]
                - batch_targets / batch_targets.sum(axis=1)[:, None]
            )
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.99 * second_moment + 0.01 * gradient**2
            step_size = (
                _LEARNING_RATE
                * (1 - step / _TRAINING_STEPS)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return cls(weights)

    def likeliest(self, unit_vectors: np.ndarray, k: int) -> np.ndarray:
        """Return each vector's top ``k`` partitions, most probable first."""

        def rank_partitions(batch: slice) -> np.ndarray:
            logits = unit_vectors[batch, : self.width] @ self.weights
            return (
                logits.argmax(axis=1)[:, None]
                if k == 1
                else np.argsort(-logits)[:, :k].copy()
            )

        return np.vstack(
            [
                rank_partitions(batch)
                for batch in iter_row_slices(len(unit_vectors), self.partitions)
            ]
        )

"""Connected components of a graph given as an edge list with columns ``a`` and ``b``."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nearshelf.functions.matrices import to_numeric_array
from nearshelf.operators.joins import lookup_join
from nearshelf.sources.storage import prepare_for_checkpoint, checkpoint_with_stats


def label_local_components(
    src: pa.ChunkedArray, dst: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes in a batch of edges and, for each, the smallest node id in its component."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([to_numeric_array(src), to_numeric_array(dst)]),
        return_inverse=True,
    )
    root = np.arange(len(nodes))
    left, right = endpoint_indices.reshape(2, -1)
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        left, right = root[left], root[right]
    return nodes, nodes[root]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, identified by a representative node.

    Each iteration merges every node into the neighbour with the lowest hash, which shrinks the graph
    by a constant factor regardless of its diameter (randomised contraction; Bögeholz, Brand and
    Todor, 2020). Once the remaining edges fit in a single task, that task labels them in memory.
    """
    mappings = []
    remaining_edges = checkpoint_with_stats(edges.select("a", "b"))
    for iteration in itertools.count():
        if remaining_edges.fits_one_task:
            break
        mapping = checkpoint_with_stats(
            remaining_edges.rows.selectExpr(
                "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
            )
            .groupBy("node")
            .agg(expr(f"min_by(other, xxhash64({iteration}, other)) AS component"))
        )
        mappings.append(mapping.rows)
        src_mapped = lookup_join(
            remaining_edges.rows.toDF("node", "b"), mapping, ["node"]
        ).selectExpr("component AS a", "b AS node")
        mapped_edges = lookup_join(src_mapped, mapping, ["node"]).where(
            "a != component"
        )
        contracted_edges = mapped_edges.selectExpr(
            "least(a, component) AS a", "greatest(a, component) AS b"
        ).distinct()
        remaining_edges = checkpoint_with_stats(
            prepare_for_checkpoint(contracted_edges, len(mappings))
        )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if edge_batches := list(batches):
            edge_table = pa.Table.from_batches(edge_batches)
            yield pa.record_batch(
                list(label_local_components(edge_table["a"], edge_table["b"])),
                ["node", "component"],
            )

    labels = remaining_edges.rows.coalesce(1).mapInArrow(
        label_partition, "node bigint, component bigint"
    )
    for mapping in reversed(mappings):
        relabelled = lookup_join(
            mapping, labels.toDF("component", "later"), ["component"], "left"
        )
        labels = relabelled.selectExpr(
            "node", "coalesce(later, component) AS component"
        )
    return labels

"""Approximate nearest neighbour search with learned partitions (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a bounded sample is split into balanced partitions, and a small classifier learns
to extend them to the whole vector space. Each row is assigned to its most probable partition. A query
probes its most probable partitions, whose rows are ranked by exact cosine similarity.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    xxhash64,
)

from nearshelf.llm.batches import broadcast_per_worker
from nearshelf.llm.relational import join_lookup, bounded_sample
from nearshelf.llm.routing import Router, partition_graph
from nearshelf.llm.vector_tiles import (
    Hits,
    TileVectors,
    select_top_k_hits,
    choose_tile_size,
    select_finite_vectors,
    deduplicate_by_id,
    to_padded_matrix,
    iter_row_slices,
    tiled_top_k,
)
from nearshelf.sources.storage import (
    checkpoint,
    checkpoint_with_stats,
    read_text,
    write_text,
)

_GRAPH_NEIGHBOURS = 10
_GRAPH_TILE_ROWS = 4096
_MIN_SAMPLES_PER_PARTITION = 32
# Well above the rounding difference between a cosine from a matrix product and one summed sequentially.
_TOLERANCE = 1e-9


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, so that squaring cannot overflow and cosines are unchanged."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products with sequential summation, so equal vectors tie exactly in any batch."""
    return np.cumsum(left * right, axis=1)[:, -1].copy()


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = _rescale_rows(matrix)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _scan_top_k(
    queries: TileVectors, candidates: TileVectors, k: int
) -> Iterator[Hits]:
    """Yield each query's top ``k`` hits by cosine similarity: shortlist with a matrix product, then rescore."""
    query_matrix = _rescale_rows(queries.matrix)
    candidate_matrix = _rescale_rows(candidates.matrix)
    query_norms = np.sqrt(_rowwise_dot(query_matrix, query_matrix))
    candidate_norms = np.sqrt(_rowwise_dot(candidate_matrix, candidate_matrix))
    unit_candidates = candidate_matrix / candidate_norms[:, None]
    kth_index = max(len(candidate_matrix) - k, 0)
    for batch in iter_row_slices(len(query_matrix), len(candidate_matrix)):
        approx_scores = (
            query_matrix[batch] / query_norms[batch, None]
        ) @ unit_candidates.T
        approx_scores[queries.ids[batch, None] == candidates.ids] = -np.inf
        shortlist = np.argwhere(
            approx_scores
            > np.partition(approx_scores, kth_index)[:, kth_index, None] - _TOLERANCE
        ) + (batch.start, 0)
        for pair_batch in iter_row_slices(len(shortlist), query_matrix.shape[1]):
            rows, columns = shortlist[pair_batch].T
            cosines = _rowwise_dot(query_matrix[rows], candidate_matrix[columns]) / (
                query_norms[rows] * candidate_norms[columns]
            )
            yield select_top_k_hits(
                [Hits(queries.ids[rows], candidates.ids[columns], cosines)], k
            )


def _scan_probed_partitions(
    queries: TileVectors, candidates: TileVectors, k: int
) -> Iterator[Hits]:
    probes = queries.rows["probes"].combine_chunks()
    query_indices = pc.list_parent_indices(probes).to_numpy()
    probed_partitions = probes.flatten().to_numpy()
    candidate_partitions, top_hits = candidates.rows["partition"].to_numpy(), []
    for partition in np.intersect1d(probed_partitions, candidate_partitions):
        members = candidates.take(np.flatnonzero(candidate_partitions == partition))
        top_hits += _scan_top_k(
            queries.take(query_indices[probed_partitions == partition]), members, k
        )
        if sum(len(hits.ids) for hits in top_hits) > 8 * k * len(queries.ids):
            top_hits = [select_top_k_hits(top_hits, k)]
    yield from top_hits


def _select_nonzero_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return select_finite_vectors(df, id_column, vector_column, "double").where(
        "exists(vector, x -> x != 0)"
    )


def _with_probes(vectors_df: DataFrame, router: Router, n_probe: int) -> DataFrame:
    """Add a ``probes`` column with each vector's top ``n_probe`` partitions, most probable first."""
    get_router = broadcast_per_worker(vectors_df.sparkSession, router)

    @arrow_udf("array<bigint>")
    def route(batch: pa.Array) -> pa.Array:
        top_partitions = get_router().likeliest(
            _normalize_rows(to_padded_matrix(batch, get_router().width)), n_probe
        )
        return pa.ListArray.from_arrays(
            top_partitions.shape[1] * np.arange(len(batch) + 1), top_partitions.ravel()
        )

    return vectors_df.withColumn("probes", route("vector"))


def _assign_partitions(vectors_df: DataFrame, router: Router) -> DataFrame:
    return _with_probes(vectors_df, router, 1).selectExpr(
        "id", "vector", "probes[0] AS partition"
    )


@dataclass(frozen=True)
class LearnedIndex:
    """A vector index: a ``router`` and ``size`` indexed rows in ``members`` (``id``, ``vector``, ``partition``).

    Rows and queries are skipped if their id is null, or their vector is null, zero, or has a null
    or non-finite component. Other columns are ignored, and empty input gives no hits.
    """

    router: Router
    members: DataFrame
    size: int
    id_column: str
    vector_column: str

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        sample_size: int = 16_384,
    ) -> LearnedIndex:
        """Learn partitions from at most ``sample_size`` distinct vectors, and assign every row to one.

        The partition count is about the square root of the row count, capped so that there are at
        least 32 sampled vectors per partition.
        """
        vectors_df = _select_nonzero_vectors(df, id_column, vector_column)
        size = vectors_df.count()
        sample_df = checkpoint(
            bounded_sample(
                vectors_df.withColumn("id", xxhash64("vector")), "id", sample_size, size
            )
        )
        graph = tiled_top_k(
            sample_df,
            sample_df,
            _scan_top_k,
            _GRAPH_NEIGHBOURS,
            "double",
            _GRAPH_TILE_ROWS,
        ).toArrow()
        nodes = sample_df.toArrow().sort_by("id")
        unit_vectors = _normalize_rows(
            to_padded_matrix(nodes["vector"].combine_chunks(), 1)
        )
        edges = np.searchsorted(
            nodes["id"].to_numpy(),
            [graph["query_id"].to_numpy(), graph["vec_id"].to_numpy()],
        )
        edges = edges[:, np.lexsort(edges)]

        depth = int(
            math.log2(
                max(
                    min(
                        math.sqrt(2 * size),
                        len(unit_vectors) / _MIN_SAMPLES_PER_PARTITION,
                    ),
                    1,
                )
            )
        )
        router = Router.fit(
            unit_vectors, edges, partition_graph(unit_vectors, edges, depth), 2**depth
        )
        return cls(
            router,
            checkpoint(_assign_partitions(vectors_df, router)),
            size,
            id_column,
            vector_column,
        )

    def with_rows(self, df: DataFrame) -> LearnedIndex:
        """Return a new index with ``df`` appended, without retraining the router or reading existing members."""
        added = checkpoint_with_stats(
            _assign_partitions(
                _select_nonzero_vectors(df, self.id_column, self.vector_column),
                self.router,
            )
        )
        return replace(
            self,
            members=self.members.unionByName(added.rows),
            size=self.size + added.count,
        )

    def save(self, path: str) -> None:
        """Save the index to a ``path`` that has none yet. The router is written last, so a partial write cannot load."""
        self.members.hint("rebalance", "partition").sortWithinPartitions(
            "partition"
        ).write.parquet(f"{path}/members")
        metadata = {
            "size": self.size,
            "id_column": self.id_column,
            "vector_column": self.vector_column,
        }
        router_json = json.dumps(metadata | {"weights": self.router.weights.tolist()})
        write_text(self.members.sparkSession, f"{path}/router.json", router_json)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LearnedIndex:
        """Load a saved index. Searches use Parquet statistics to skip partitions that no query probes."""
        metadata = json.loads(read_text(spark, f"{path}/router.json"))
        router = Router(np.array(metadata.pop("weights"), np.float32))
        return cls(router, spark.read.parquet(f"{path}/members"), **metadata)

    def recall_by_probes(
        self, queries: DataFrame, k: int, max_queries: int = 512
    ) -> np.ndarray:
        """Return the recall for 1, 2, ... probes, against a brute-force search of up to ``max_queries`` queries.

        A true neighbour is found if and only if its partition is probed, so one search covers every probe count.
        """
        valid_queries = checkpoint_with_stats(self._queries(queries))
        sample_df = checkpoint(
            bounded_sample(valid_queries.rows, "id", max_queries, valid_queries.count)
        )
        ground_truth_df = tiled_top_k(
            sample_df, self.members, _scan_top_k, k, "double"
        ).selectExpr("query_id", "vec_id AS id")
        probes_df = _with_probes(
            sample_df, self.router, self.router.partitions
        ).selectExpr("id AS query_id", "probes")
        neighbours_df = join_lookup(
            self.members, ground_truth_df, ["id"], "inner"
        ).join(broadcast(probes_df), "query_id")
        hit_counts = np.zeros(self.router.partitions)
        for probe_rank, count in (
            neighbours_df.groupBy(array_position("probes", col("partition")))
            .count()
            .collect()
        ):
            hit_counts[probe_rank - 1] = count
        return (
            hit_counts.cumsum() / hit_counts.sum()
            if hit_counts.any()
            else np.ones_like(hit_counts)
        )

    def probes_for_recall(
        self, queries: DataFrame, k: int, recall: float = 0.95
    ) -> tuple[int, float]:
        """Return the smallest probe count that reaches ``recall`` on ``queries``, and its measured recall."""
        recall_curve = self.recall_by_probes(queries, k)
        index = min(int(np.searchsorted(recall_curve, recall)), len(recall_curve) - 1)
        return index + 1, float(recall_curve[index])

    def search(self, queries: DataFrame, k: int, n_probe: int) -> DataFrame:
        """Find each query's ``k`` nearest neighbours in ``n_probe`` partitions.

        Returns ``query_id``, ``rank``, ``vec_id`` and cosine ``score``. Ties go to the smaller id,
        and rows with the query's own id are excluded. Queries are deduplicated, but a duplicate
        indexed row can appear twice. A query whose probed partitions hold fewer than ``k``
        candidates falls back to scanning all partitions.
        """
        if n_probe < 1:
            raise ValueError(f"n_probe must be at least 1, not {n_probe}")
        valid_queries_df = self._queries(queries)
        hits_df = checkpoint(self._probe(valid_queries_df, k, n_probe))
        complete_ids_df = hits_df.where(f"rank = {k}").selectExpr("query_id AS id")
        incomplete_queries = checkpoint_with_stats(
            valid_queries_df.join(complete_ids_df.hint("merge"), "id", "anti")
        )
        if incomplete_queries.count == 0:
            return hits_df
        complete_hits_df = join_lookup(
            hits_df,
            incomplete_queries.rows.selectExpr("id AS query_id"),
            ["query_id"],
            "anti",
        )
        return complete_hits_df.union(
            self._probe(incomplete_queries.rows, k, self.router.partitions)
        )

    def _queries(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_id(
            _select_nonzero_vectors(df, self.id_column, self.vector_column)
        )

    def _probe(self, queries: DataFrame, k: int, n_probe: int) -> DataFrame:
        """Search the probed partitions, packed into zones of about half a tile so a query is shuffled once per zone."""
        tile_rows = choose_tile_size(queries.sparkSession, self.size)
        partitions_per_zone = max(
            self.router.partitions * tile_rows // max(2 * self.size, 1), 1
        )
        zoned_queries_df = (
            checkpoint(_with_probes(queries, self.router, n_probe))
            .withColumn(
                "zone",
                expr(
                    f"explode(array_distinct(transform(probes, probe -> probe div {partitions_per_zone})))"
                ),
            )
            .withColumn(
                "probes",
                expr(
                    f"filter(probes, probe -> probe div {partitions_per_zone} = zone)"
                ),
            )
        )
        probed_partitions = [
            partition
            for (partition,) in zoned_queries_df.select(explode("probes"))
            .distinct()
            .collect()
        ]
        members_df = self.members.where(
            f"partition IN ({', '.join(map(str, probed_partitions)) or 'NULL'})"
        )
        zoned_members_df = members_df.withColumn(
            "zone", expr(f"partition div {partitions_per_zone}")
        )
        return tiled_top_k(
            zoned_queries_df, zoned_members_df, _scan_probed_partitions, k, "double"
        )

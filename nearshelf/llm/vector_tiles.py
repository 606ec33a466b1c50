"""Top-k search of a query table against a vector table, in tiles of bounded size.

Both tables have ``id`` and ``vector`` columns. Shorter vectors are zero-padded.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)

from nearshelf.llm.relational import join_lookup
from nearshelf.operators.ordering import top_k_per_group
from nearshelf.session import MAX_TILE_ROWS, get_task_count
from nearshelf.sources.storage import checkpoint_with_stats

_MAX_MATRIX_CELLS = 1 << 20
# Queries are replicated to every tile, so smaller tiles are not worth the overhead.
_MIN_CANDIDATES_PER_TILE = 1024


def select_finite_vectors(
    df: DataFrame, id_column: str, vector_column: str, component_type: str
) -> DataFrame:
    """Select ``id`` and ``vector``, dropping rows where either is null or a component is null, NaN or infinite."""
    vectors = df.select(
        col(id_column).cast("bigint").alias("id"), col(vector_column).alias("vector")
    )
    finite_vectors = vectors.where(
        "id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )
    return finite_vectors.withColumn(
        "vector", col("vector").cast(f"array<{component_type}>")
    )


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Deduplicate by ``id``, keeping the vector that sorts first."""
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def to_padded_matrix(vectors: pa.Array, min_width: int) -> np.ndarray:
    """Stack vectors into a zero-padded matrix with at least ``min_width`` columns."""
    lengths = vectors.value_lengths().to_numpy()
    components = vectors.flatten().to_numpy()
    value_mask = np.arange(lengths.max(initial=min_width)) < lengths[:, None]
    matrix = np.zeros(value_mask.shape, components.dtype)
    matrix[value_mask] = components
    return matrix


def iter_row_slices(n_rows: int, cells_per_row: int) -> Iterator[slice]:
    """Yield row slices sized so that the matrix for each takes only a few megabytes."""
    step = max(_MAX_MATRIX_CELLS // max(cells_per_row, 1), 1)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def cumcount_sorted(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based position within its group of equal keys. ``keys`` must be sorted."""
    return np.arange(len(keys)) - np.searchsorted(keys, keys)


class Hits(NamedTuple):
    """Scored query-candidate pairs, stored as three parallel arrays."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def select_top_k_hits(hit_batches: Iterable[Hits], k: int) -> Hits:
    """Return the top ``k`` hits per query, ordered by query and rank. Ties go to the smaller id."""
    queries, ids, scores = map(np.concatenate, zip(*hit_batches))
    order = np.lexsort((ids, -scores, queries))
    top_indices = order[cumcount_sorted(queries[order]) < k]
    return Hits(queries[top_indices], ids[top_indices], scores[top_indices])


@dataclass(frozen=True)
class TileVectors:
    """The query or candidate vectors of one tile."""

    rows: pa.Table
    ids: np.ndarray
    matrix: np.ndarray

    def take(self, indices: np.ndarray) -> TileVectors:
        return TileVectors(
            self.rows.take(indices), self.ids[indices], self.matrix[indices]
        )

    def without_surplus_copies(self, k: int) -> TileVectors:
        """Keep only the ``k + 1`` smallest ids among identical vectors.

        Ties go to the smaller id, so the rest can never rank. The extra id allows for a query's self-match.
        """
        row_bytes = self.matrix.view(
            f"V{self.matrix.shape[1] * self.matrix.itemsize}"
        ).ravel()
        _, group_ids = np.unique(row_bytes, return_inverse=True)
        unique_pairs, inverse = np.unique(
            np.column_stack([group_ids, self.ids]), axis=0, return_inverse=True
        )
        return self.take(
            np.flatnonzero(cumcount_sorted(unique_pairs[:, 0])[inverse] <= k)
        )


type TileSearch = Callable[[TileVectors, TileVectors, int], Iterator[Hits]]


def choose_tile_size(spark: SparkSession, n_candidates: int) -> int:
    """Return the candidates per tile: the configured maximum, or fewer if that would leave tasks idle."""
    return min(
        max(math.ceil(n_candidates / get_task_count(spark)), _MIN_CANDIDATES_PER_TILE),
        MAX_TILE_ROWS.of(spark),
    )


def tiled_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    search: TileSearch,
    k: int,
    score_type: str,
    tile_rows: int | None = None,
) -> DataFrame:
    """Return each query's top ``k`` hits from ``search`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    A query is compared with the candidates in its ``zone``, or with all of them if that column is absent.
    Each zone is split into a grid based on its row counts, so a skewed zone is spread over many tasks.
    Only those counts are broadcast, and each tile emits only its local top-k. Set ``tile_rows`` to use
    square tiles of that size.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    spark = queries.sparkSession

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        matrix = to_padded_matrix(table["vector"].combine_chunks(), 1)
        tile = TileVectors(table.drop_columns("vector"), table["id"].to_numpy(), matrix)
        is_query = table["asks"].to_numpy()
        if is_query.any() and not is_query.all():
            tile_candidates = tile.take(
                np.flatnonzero(~is_query)
            ).without_surplus_copies(k)
            if hit_batches := list(
                search(tile.take(np.flatnonzero(is_query)), tile_candidates, k)
            ):
                yield pa.record_batch(
                    list(select_top_k_hits(hit_batches, k)),
                    ["query_id", "vec_id", "score"],
                )

    tagged_queries = queries.withColumns({"asks": lit(True), "lot": xxhash64("id")})
    # Salt the hash with the input partition id to spread duplicate ids across tiles; it is stable across retries.
    tagged_candidates = candidates.withColumns(
        {"asks": lit(False), "lot": xxhash64("id", spark_partition_id())}
    )
    combined = tagged_queries.unionByName(tagged_candidates, allowMissingColumns=True)
    zoned = (
        combined if "zone" in combined.columns else combined.withColumn("zone", lit(0))
    )
    zone_counts = zoned.groupBy("zone").agg(
        expr("count_if(asks) AS asking"), expr("count_if(NOT asks) AS offered")
    )
    zone_sizes = checkpoint_with_stats(
        zone_counts.where("asking > 0 AND offered > 0"),
        candidates=expr("coalesce(sum(offered), 0)"),
    )
    height = ceil(col("asking") / (tile_rows or MAX_TILE_ROWS.of(spark)))
    width = ceil(
        col("offered")
        / (tile_rows or choose_tile_size(spark, zone_sizes.aggregates["candidates"]))
    )
    grid_row = (
        "sequence(pmod(lot, height) * width, (pmod(lot, height) + 1) * width - 1)"
    )
    grid_column = "sequence(pmod(lot, width), height * width - 1, width)"
    hits = (
        join_lookup(zoned, zone_sizes, ["zone"], "inner")
        .withColumns({"height": height, "width": width})
        .withColumn("tile", expr(f"explode(IF(asks, {grid_row}, {grid_column}))"))
        .drop("asking", "offered", "height", "width", "lot")
        .repartition(get_task_count(spark), "zone", "tile")
        .groupBy("zone", "tile")
        .applyInArrow(
            search_tile, f"query_id bigint, vec_id bigint, score {score_type}"
        )
    )
    return top_k_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )

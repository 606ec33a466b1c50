"""Spherical k-means and nearest-centroid assignment.

Centroids are stored in a table of any size. Small tables are also broadcast, which changes the
execution strategy but never the result. If the centroids have a ``cell`` column, the vectors must
have one too, and each vector is compared only with the centroids in its cell. Otherwise it is assigned
to the nearest centroid overall, and the triangle inequality prunes most comparisons when the vectors
are tightly clustered.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, expr, lit, row_number, xxhash64

from nearshelf.defaults import DIM, SEED
from nearshelf.functions.bounds import CellBounds
from nearshelf.functions.matrices import (
    from_matrix,
    find_nearest_indices,
    round_similarities,
    group_indices_by_key,
    to_matrix,
    unit_rows,
)
from nearshelf.functions.scoring import MatchCriteria
from nearshelf.functions.vectors import is_nonzero_vector, is_valid_vector, l2_normalize
from nearshelf.operators.block_search import top_k_search_in_blocks
from nearshelf.operators.joins import lookup_join
from nearshelf.operators.ordering import first_row_per_group, add_row_numbers
from nearshelf.operators.similarity_join import rank_matches, tiled_similarity_join
from nearshelf.operators.vectors import (
    extract_nonzero_vectors,
    extract_vectors,
    mean_unit_vectors,
    sum_over_tasks,
    add_computed_columns,
)
from nearshelf.session import MAX_TILE_ROWS
from nearshelf.sources.storage import (
    cached,
    cached_if_small,
    checkpoint,
    prepare_for_checkpoint,
    checkpoint_with_stats,
)

# Comparing a vector with this many centroids costs about as much as reading it.
LISTS_PER_CELL = 256
_KMEANS_ITERATIONS = 4


@dataclass(frozen=True)
class Centroids:
    """A ``table`` of ``list_id`` and ``vector``. If it is small, ``shared`` broadcasts its rows and unit vectors."""

    table: DataFrame
    count: int
    shared: Broadcast[tuple[pa.Table, np.ndarray]] | None

    @classmethod
    def of(cls, rows: DataFrame, column: str = "centroid", dim: int = DIM) -> Centroids:
        """Build centroids from the valid vectors in ``rows``."""
        checkpointed = checkpoint_with_stats(
            extract_vectors(rows, column, "list_id", *_get_cell_columns(rows), dim=dim)
        )
        if not checkpointed.broadcastable:
            return cls(checkpointed.rows, checkpointed.count, None)
        collected = checkpointed.rows.toArrow().sort_by("list_id")
        payload = collected.drop_columns("vector"), unit_rows(
            to_matrix(collected["vector"]).reshape(-1, dim)
        )
        return cls(
            checkpointed.rows,
            checkpointed.count,
            rows.sparkSession.sparkContext.broadcast(payload),
        )

    @classmethod
    def from_units(
        cls, spark: SparkSession, rows: pa.Table, units: np.ndarray
    ) -> Centroids:
        table = spark.createDataFrame(rows.append_column("vector", from_matrix(units)))
        return cls(table, len(units), spark.sparkContext.broadcast((rows, units)))

    @cached_property
    def bounds(self) -> Broadcast[CellBounds]:
        """Broadcast bounds used to prune most comparisons with the ``shared`` centroids."""
        return self.table.sparkSession.sparkContext.broadcast(
            CellBounds.of(self.shared.value[1])
        )


def _get_cell_columns(rows: DataFrame) -> list[str]:
    return ["cell"] if "cell" in rows.columns else []


def _nearest_centroid_indices(
    centroids: pa.Table,
    centroid_units: np.ndarray,
    units: np.ndarray,
    n: int,
    *cells: pa.Array,
) -> np.ndarray:
    """Return the indices of each unit vector's ``n`` nearest centroids, padded with -1 if its cell has fewer."""
    if not cells:
        return find_nearest_indices(units, centroid_units, n)
    indices_by_cell = group_indices_by_key(centroids["cell"])
    nearest = np.full((len(units), min(n, max(map(len, indices_by_cell.values())))), -1)
    for cell, members in group_indices_by_key(*cells).items():
        nearest_in_cell = indices_by_cell[cell][
            find_nearest_indices(
                units[members], centroid_units[indices_by_cell[cell]], n
            )
        ]
        nearest[members, : nearest_in_cell.shape[1]] = nearest_in_cell
    return nearest


def assign_nearest_lists(
    vectors: DataFrame, centroids: Centroids, n: int = 1, by: str = "row_id"
) -> DataFrame:
    """Add each row's nearest centroid (``list_id``, ``similarity``) and its ``n`` nearest as ``probes``.

    Ties go to the lower ``list_id``. Broadcast centroids avoid a shuffle. The result is empty if there
    are no centroids.
    """
    cell_columns = _get_cell_columns(centroids.table)
    broadcast_centroids = centroids.shared
    if broadcast_centroids is None or centroids.count == 0:
        queries = vectors.selectExpr(
            by, "vector", *(f"array({name}) AS probes" for name in cell_columns)
        )
        # Pruning needs extra shuffles, which are not worthwhile if the centroids fit in one tile.
        if cell_columns or centroids.count <= max(
            MAX_TILE_ROWS.of(vectors.sparkSession), n * n
        ):
            nearest = join_nearest_lists(queries, centroids.table, n, by, *cell_columns)
        else:
            nearest = _join_nearest_in_cells(queries, centroids, n, by)
        return vectors.join(nearest.hint("shuffle_hash"), by)

    assignment_schema = "list_id bigint, similarity double, probes array<bigint>"
    return add_computed_columns(
        vectors, make_list_assigner(centroids, n), assignment_schema, *cell_columns
    )


def make_list_assigner(centroids: Centroids, n: int) -> Callable[..., tuple]:
    """Return a function that computes the ``assign_nearest_lists`` columns from broadcast centroids.

    The function takes a batch's vector matrix and, if present, its ``cell`` column.
    """
    broadcast_centroids = centroids.shared
    bounds = None if _get_cell_columns(centroids.table) else centroids.bounds

    def assign_batch(matrix: np.ndarray, *cells: pa.Array) -> tuple:
        (centroid_rows, centroid_units), units = broadcast_centroids.value, unit_rows(
            matrix
        )
        nearest = (
            _nearest_centroid_indices(centroid_rows, centroid_units, units, n, *cells)
            if cells
            else bounds.value.nearest(units, centroid_units, n)[0]
        )
        list_ids = centroid_rows["list_id"].to_numpy()
        similarity = round_similarities(
            np.einsum("ij,ij->i", units, centroid_units[nearest[:, 0]])
        )
        offsets = np.concatenate([[0], (nearest >= 0).sum(axis=1).cumsum()])
        return (
            list_ids[nearest[:, 0]],
            similarity,
            pa.ListArray.from_arrays(offsets, list_ids[nearest[nearest >= 0]]),
        )

    return assign_batch


def join_nearest_lists(
    vectors: DataFrame, centroids: DataFrame, n: int, by: str, within: str | None = None
) -> DataFrame:
    """Return ``list_id``, ``similarity`` and ``probes`` per ``by`` key. Scales to any number of centroids."""
    match = MatchCriteria(n, within=within, item_id="list_id")
    return _aggregate_probes(
        rank_matches(tiled_similarity_join(vectors, centroids, match), match, by), by
    )


def _join_nearest_in_cells(
    vectors: DataFrame, centroids: Centroids, n: int, by: str
) -> DataFrame:
    """Like ``join_nearest_lists``, but group the centroids into cells and prune those that cannot match."""
    centroid_vectors = centroids.table.selectExpr("list_id AS row_id", "vector")
    coarse_centroids = train_centroids(
        centroid_vectors,
        math.isqrt(centroids.count),
        dim=len(centroid_vectors.first().vector),
    )
    assignments = checkpoint(assign_nearest_lists(centroid_vectors, coarse_centroids))
    radii = assignments.groupBy("list_id").agg(
        F.min("similarity").alias("least_similarity")
    )
    blocks = coarse_centroids.table.join(radii, "list_id").withColumnRenamed(
        "list_id", "cell"
    )
    items = assignments.selectExpr("row_id AS list_id", "list_id AS cell", "vector")

    cells_per_tile = max(
        1,
        MAX_TILE_ROWS.of(vectors.sparkSession)
        * coarse_centroids.count
        // centroids.count,
    )
    join_fn = partial(tiled_similarity_join, lists_per_zone=cells_per_tile)
    queries_with_probes = assign_nearest_lists(vectors, coarse_centroids, by=by).select(
        by, "vector", "probes"
    )
    match = MatchCriteria(n, within="cell", item_id="list_id")
    return _aggregate_probes(
        top_k_search_in_blocks(queries_with_probes, blocks, items, match, by, join_fn),
        by,
    )


def _aggregate_probes(ranked_matches: DataFrame, by: str) -> DataFrame:
    return ranked_matches.groupBy(by).agg(
        expr("min_by(list_id, rank) AS list_id"),
        expr("max(similarity) AS similarity"),
        expr("sort_array(collect_list((rank, list_id))).list_id AS probes"),
    )


def lot(count: int | str, seed: int = SEED) -> Column:
    """Hash ``row_id`` into one of ``count`` buckets. Filtering on ``< n`` samples about n of ``count`` rows."""
    return expr(f"pmod(xxhash64({seed}L, row_id), greatest({count}, 1L))")


def _sample_seeds(
    vectors: DataFrame, size: int | str, quota: int | str, seed: int, dim: int
) -> DataFrame:
    """Sample up to ``quota`` of each cell's ``size`` vectors, numbering ``list_id`` from 0 within the cell.

    Vectors are deduplicated so that copies of one vector cannot fill the quota.
    """
    cell_columns = _get_cell_columns(vectors)
    order_by = ["lot", "row_id"]
    sampled = vectors.withColumn("lot", lot(size, seed)).where(
        f"lot < 4L * {quota} + 64"
    )
    eligible = sampled.where(
        is_valid_vector("vector", dim) & is_nonzero_vector("vector")
    )
    return (
        first_row_per_group(
            eligible.withColumn("content", xxhash64("vector")),
            [*cell_columns, "content"],
            order_by,
        )
        .withColumn(
            "list_id",
            row_number().over(
                Window.partitionBy(*cell_columns or [lit(0)]).orderBy(*order_by)
            )
            - 1,
        )
        .where(f"list_id < {quota}")
        .selectExpr(*cell_columns, "bigint(list_id) AS list_id", "vector")
    )


def sample_initial_centroids(
    vectors: DataFrame, count: int, size: int, seed: int = SEED, dim: int = DIM
) -> np.ndarray:
    """Sample up to ``size`` distinct vectors from about ``count`` rows, as unit vectors to initialise a small model."""
    seeds = (
        _sample_seeds(vectors.select("row_id", "vector"), count, size, seed, dim)
        .toArrow()
        .sort_by("list_id")
    )
    return unit_rows(to_matrix(seeds["vector"]))


def fit_centroids(
    vectors: DataFrame,
    centroids: Centroids,
    passes: int = _KMEANS_ITERATIONS,
    dim: int = DIM,
) -> Centroids:
    """Run ``passes`` k-means iterations, moving each centroid to the mean direction of its members.

    A centroid is left unchanged if its cluster is empty or its members sum to zero.
    """
    if centroids.count == 0:
        return centroids
    vectors = vectors.select("row_id", *_get_cell_columns(centroids.table), "vector")
    if centroids.shared is None:
        for iteration in range(1, passes + 1):
            means = mean_unit_vectors(
                assign_nearest_lists(vectors, centroids), "list_id"
            ).where(is_nonzero_vector("vector"))
            joined = centroids.table.join(
                means.selectExpr("list_id", "vector AS mean").hint("merge"),
                "list_id",
                "left",
            )
            updated = joined.withColumn("centroid", coalesce("mean", "vector")).drop(
                "mean", "vector"
            )
            centroids = Centroids.of(
                prepare_for_checkpoint(updated, iteration), dim=dim
            )
        return centroids
    return _fit_broadcast_centroids(vectors, centroids, passes)


def _fit_broadcast_centroids(
    vectors: DataFrame,
    centroids: Centroids,
    passes: int,
    broadcast_cells: Broadcast | None = None,
) -> Centroids:
    """Fit broadcast centroids. If ``broadcast_cells`` holds the coarse centroids, ``vectors`` needs no ``cell`` column."""
    rows, units = centroids.shared.value
    for _ in range(passes):
        sums = _sum_cluster_members(
            vectors.drop("row_id"), rows, units, broadcast_cells
        )
        updated_units = (
            units
            if sums is None
            else np.where(sums.any(axis=1, keepdims=True), unit_rows(sums), units)
        )
        if np.array_equal(updated_units, units):
            break
        units = updated_units
    return Centroids.from_units(vectors.sparkSession, rows, units)


def _sum_cluster_members(
    vectors: DataFrame,
    centroids: pa.Table,
    centroid_units: np.ndarray,
    broadcast_cells: Broadcast | None,
) -> np.ndarray | None:
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(
        (centroids, centroid_units)
    )

    def sum_partition(batches: Iterator[tuple[pa.Table, np.ndarray]]) -> np.ndarray:
        sums = np.zeros_like(broadcast_centroids.value[1])
        for metadata, units in batches:
            cell_arrays = metadata.columns
            if broadcast_cells is not None:
                cell_rows, cell_units = broadcast_cells.value
                cell_arrays = [
                    cell_rows["list_id"].take(
                        find_nearest_indices(units, cell_units).ravel()
                    )
                ]
            nearest = _nearest_centroid_indices(
                *broadcast_centroids.value, units, 1, *cell_arrays
            )
            for centroid_index, members in group_indices_by_key(
                pa.array(nearest.ravel())
            ).items():
                sums[centroid_index] += units[members].sum(axis=0)
        return sums

    return sum_over_tasks(vectors, sum_partition)


def train_centroids(
    vectors: DataFrame,
    n_lists: int | None = None,
    seed: int = SEED,
    dim: int = DIM,
    lists_per_cell: int = LISTS_PER_CELL,
) -> Centroids:
    """Train at most ``n_lists`` centroids on all vectors, defaulting to the square root of the vector count.

    The vectors are first partitioned into about sqrt(``n_lists``) coarse cells, capped so that they average
    at least ``lists_per_cell`` lists. Each cell then trains its share of the centroids independently, so
    an iteration compares each vector with only a few centroids. List ids start at 0, and lists with
    nearby ids tend to be similar.
    """
    if n_lists is not None and n_lists < 1:
        raise ValueError(f"n_lists must be at least 1, not {n_lists}")

    def train_flat(n_centroids: int) -> Centroids:
        return fit_centroids(
            vectors,
            Centroids.of(
                _sample_seeds(vectors, count, n_centroids, seed, dim), "vector", dim
            ),
            dim=dim,
        )

    count = vectors.where(is_valid_vector("vector", dim)).count()
    with cached_if_small(vectors.select("row_id", "vector"), count) as vectors:
        n_lists = n_lists or math.ceil(math.sqrt(count))
        n_cells = min(math.isqrt(n_lists), n_lists // lists_per_cell)
        if n_cells > 1:
            nonzero_vectors = vectors.where(is_nonzero_vector("vector"))
            coarse_centroids = train_flat(n_cells)
            assignments = assign_nearest_lists(
                nonzero_vectors, coarse_centroids
            ).selectExpr("row_id", "list_id AS cell", "vector")
            with cached_if_small(assignments, count) as vectors_with_cell:
                initial_centroids = _init_centroids_per_cell(
                    vectors_with_cell,
                    f"1 + {n_lists - n_cells} * size div {count}",
                    seed,
                    dim,
                )
                if (
                    initial_centroids.count
                    and initial_centroids.shared is not None
                    and coarse_centroids.shared is not None
                ):
                    # Assigning cells in a separate step would need a second Python worker per task.
                    centroids = _fit_broadcast_centroids(
                        nonzero_vectors,
                        initial_centroids,
                        _KMEANS_ITERATIONS,
                        coarse_centroids.shared,
                    )
                else:
                    centroids = fit_centroids(
                        vectors_with_cell, initial_centroids, dim=dim
                    )
            centroids = replace(centroids, table=centroids.table.drop("cell"))
        else:
            centroids = train_flat(n_lists)
    if centroids.count == 0:
        return Centroids.from_units(
            vectors.sparkSession, pa.table({"list_id": [0]}), np.zeros((1, dim))
        )
    return centroids


def train_centroids_per_cell(
    vectors: DataFrame,
    quota_sql: str = "ceil(sqrt(size))",
    seed: int = SEED,
    dim: int = DIM,
) -> Centroids:
    """Train centroids within each ``cell`` of non-zero vectors.

    ``quota_sql`` is a SQL expression for the number of centroids, in terms of the cell's ``size``.
    """
    return fit_centroids(
        vectors, _init_centroids_per_cell(vectors, quota_sql, seed, dim), dim=dim
    )


def _init_centroids_per_cell(
    vectors: DataFrame, quota_sql: str, seed: int, dim: int
) -> Centroids:
    cell_sizes = (
        vectors.groupBy("cell")
        .agg(F.count("*").alias("size"))
        .withColumn("quota", expr(quota_sql))
    )
    seeds = _sample_seeds(
        lookup_join(vectors.select("row_id", "cell", "vector"), cell_sizes, ["cell"]),
        "size",
        "quota",
        seed,
        dim,
    )
    numbered_seeds = add_row_numbers(
        seeds.withColumnRenamed("list_id", "place"),
        [],
        ["cell", "place"],
        "list_id",
        start=0,
    )
    return Centroids.of(numbered_seeds, "vector", dim)


def refine_centroids(
    products: DataFrame, centroids: Centroids, passes: int = 10, dim: int = DIM
) -> DataFrame:
    """Fit existing centroids to the catalog and return each list's size, mean similarity and centroid."""
    with cached(extract_nonzero_vectors(products, dim=dim)) as vectors:
        refined = fit_centroids(vectors, centroids, passes, dim)
        list_stats = checkpoint(
            assign_nearest_lists(vectors, refined)
            .groupBy("list_id")
            .agg(
                F.count("*").alias("members"),
                avg("similarity").alias("mean_similarity"),
            )
        )
    return refined.table.join(list_stats, "list_id", "left").select(
        "list_id",
        expr("coalesce(members, 0) AS members"),
        "mean_similarity",
        l2_normalize("vector").alias("centroid"),
    )

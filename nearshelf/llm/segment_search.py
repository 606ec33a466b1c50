"""Exact top-k search of integer vectors, pruned by segment statistics (Hwang, Han and Ahn, 2012).

Split two vectors into segments of length l. Their squared distance is at least l times the summed
squared differences of the segments' means and standard deviations, and shorter segments give a
tighter bound. An inner product is (|q|^2 + |x|^2 - distance^2) / 2, so a candidate can enter the
top k only if it lies within a distance set by the query's current k-th best score. That threshold
is initialised from a shortlist of the candidates with the best bounds at the coarsest level. Each
finer level then tests only the remaining pairs, and only pairs that pass every level are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, raise_error, transform, when

from nearshelf.llm.vector_tiles import (
    Hits,
    TileVectors,
    select_top_k_hits,
    select_finite_vectors,
    deduplicate_by_id,
    cumcount_sorted,
    iter_row_slices,
    tiled_top_k,
)

# Statistics for shorter segments would be as large as the vectors themselves.
SEGMENT_LENGTHS = (16, 4)

_SHORTEST_STRETCH, _LONGEST_STRETCH = 256, 4096
_SHORTLIST_FACTOR = 4
# Gathering the vectors of a pair costs about as much as this many cells of a matrix product.
_GATHER_COST = 8
# Relative to the vectors' squared norms, and well above the rounding error of a bound.
_TOLERANCE = 1e-9


def quantise(vector: Column, steps: int) -> Column:
    """Map each component x to floor(steps * x). Non-finite values become null, and 64-bit overflow raises an error."""

    def quantise_component(x: Column) -> Column:
        overflow_error = when(
            F.abs(x) < float("inf"), raise_error(lit("a component exceeds 64 bits"))
        )
        return when(F.abs(x) < 2.0**63 / steps, floor(x * float(steps))).otherwise(
            overflow_error
        )

    return transform(vector.cast("array<double>"), quantise_component)


def compute_segment_statistics(matrix: np.ndarray, segment_length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled so that row distances lower-bound those in ``matrix``."""
    padded = np.pad(
        matrix.astype(np.float64), ((0, 0), (0, -matrix.shape[1] % segment_length))
    )
    segments = padded.reshape(len(matrix), -1, segment_length)
    return np.sqrt(segment_length) * np.hstack(
        [segments.mean(axis=2), segments.std(axis=2)]
    )


def _exact_scores(
    left: np.ndarray, right: np.ndarray, may_overflow: np.ndarray
) -> np.ndarray:
    scores = np.einsum("ij,ij->i", left, right)
    if may_overflow.any():
        arbitrary_precision_scores = (
            left[may_overflow].astype(object) * right[may_overflow].astype(object)
        ).sum(axis=1)
        if (arbitrary_precision_scores != scores[may_overflow]).any():
            raise OverflowError("an inner product exceeds 64 bits")
    return scores


def _all_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left @ right.T


def _pair_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _prune_pairs(
    active_mask: np.ndarray, left: np.ndarray, right: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return a mask of the active (left, right) row pairs whose inner product meets its threshold."""
    if _GATHER_COST * np.count_nonzero(active_mask) > active_mask.size:
        return active_mask & (_all_products(left, right) >= thresholds)
    keep_mask, (rows, columns) = active_mask.copy(), np.nonzero(active_mask)
    for batch in iter_row_slices(len(rows), left.shape[1]):
        pairs = rows[batch], columns[batch]
        keep_mask[pairs] = (
            _pair_products(left[pairs[0]], right[pairs[1]]) >= thresholds[pairs]
        )
    return keep_mask


def _iter_growing_slices(count: int, initial_size: int) -> Iterator[slice]:
    """Yield slices of increasing size, so that few candidates are scored while the pruning threshold is still low."""
    start = 0
    while start < count:
        end = min(start + min(max(start, initial_size), _LONGEST_STRETCH), count)
        yield slice(start, end)
        start = end


def search_by_segments(
    queries: TileVectors, candidates: TileVectors, k: int, lengths: Sequence[int]
) -> Iterator[Hits]:
    """Yield the top ``k`` inner products for each query within one tile."""
    matrices = queries.matrix.astype(np.float64), candidates.matrix.astype(np.float64)
    # Inner products of the statistics upper-bound those of the full vectors, which form the last level.
    coarsest_level, *finer_levels = (
        *(
            [compute_segment_statistics(matrix, length) for matrix in matrices]
            for length in lengths
        ),
        matrices,
    )
    query_sq_norms, candidate_sq_norms = (
        np.square(matrix).sum(axis=1) for matrix in matrices
    )

    def score_pairs(rows: np.ndarray, columns: np.ndarray) -> Iterator[Hits]:
        for pair_batch in iter_row_slices(len(rows), queries.matrix.shape[1]):
            row = rows[pair_batch]
            column = columns[pair_batch]
            may_overflow = query_sq_norms[row] * candidate_sq_norms[column] > 2.0**124
            scores = _exact_scores(
                queries.matrix[row], candidates.matrix[column], may_overflow
            )
            yield Hits(row, candidates.ids[column], scores)

    kth_best_scores = np.full(len(queries.ids), -np.inf)
    empty_hits = Hits(*np.empty((3, 0), np.int64))

    def update_top_k(*hit_batches: Hits) -> Hits:
        top_hits = select_top_k_hits(hit_batches, k)
        is_kth = cumcount_sorted(top_hits.queries) == k - 1
        kth_best_scores[top_hits.queries[is_kth]] = np.maximum(
            kth_best_scores[top_hits.queries[is_kth]], top_hits.scores[is_kth]
        )
        return top_hits

    for query_batch in iter_row_slices(len(queries.ids), len(candidates.ids)):
        rows, non_self_mask = (
            np.arange(len(queries.ids))[query_batch],
            queries.ids[query_batch, None] != candidates.ids,
        )
        upper_bounds = _all_products(coarsest_level[0][query_batch], coarsest_level[1])
        shortlist_size = min(_SHORTLIST_FACTOR * k, non_self_mask.shape[1])
        shortlist = np.argpartition(upper_bounds, -shortlist_size)[:, -shortlist_size:]
        row, shortlist_index = np.nonzero(
            np.take_along_axis(non_self_mask, shortlist, axis=1)
        )
        update_top_k(
            empty_hits, *score_pairs(rows[row], shortlist[row, shortlist_index])
        )

        top_hits = empty_hits
        for candidate_batch in _iter_growing_slices(
            len(candidates.ids), _SHORTEST_STRETCH
        ):
            thresholds = (
                kth_best_scores[query_batch] - _TOLERANCE * query_sq_norms[query_batch]
            )[:, None] - _TOLERANCE * candidate_sq_norms[candidate_batch]
            active_mask = non_self_mask[:, candidate_batch] & (
                upper_bounds[:, candidate_batch] >= thresholds
            )
            for left, right in finer_levels:
                active_mask = _prune_pairs(
                    active_mask, left[query_batch], right[candidate_batch], thresholds
                )
            row, column = np.nonzero(active_mask)
            top_hits = update_top_k(
                top_hits, *score_pairs(rows[row], candidate_batch.start + column)
            )
        yield top_hits._replace(queries=queries.ids[top_hits.queries])


def find_top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    segment_lengths: Sequence[int] = SEGMENT_LENGTHS,
) -> DataFrame:
    """Return each query's exact top ``k`` inner products as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs hold integer vectors. Ties are broken by the smaller id, candidates with the query's
    own id are excluded, and if there are fewer than ``k`` candidates all are returned. Rows with a
    null id, vector or component are skipped. Queries are deduplicated by id, but a duplicate candidate
    can rank twice. A computed score that overflows 64 bits raises an error. Other columns are
    ignored, and empty input gives no hits. ``segment_lengths`` never affects the result.
    """
    query_df, candidate_df = (
        select_finite_vectors(df, id_column, vector_column, "bigint")
        for df in (queries, candidates)
    )
    search = partial(search_by_segments, lengths=segment_lengths)
    return tiled_top_k(deduplicate_by_id(query_df), candidate_df, search, k, "bigint")

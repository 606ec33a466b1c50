"""Per-task scoring for similarity joins: multiply two blocks of vectors and select the matching pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa

from nearshelf.defaults import DECIMALS
from nearshelf.functions.matrices import (
    finite_rows,
    round_similarities,
    row_chunks,
    group_indices_by_key,
    to_numeric_array,
    unit_rows,
)

# Takes m query rows and n item rows, and returns an m x n boolean mask of the allowed pairs.
PairFilter = Callable[[pa.Table, pa.Table], np.ndarray]


def validate_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")


@dataclass(frozen=True)
class CosineScorer:
    """Scores items by cosine similarity, using the vectors in ``column``."""

    column: str = "vector"

    def block(self, rows: pa.Table | pa.RecordBatch) -> VectorBlock:
        return VectorBlock.of(rows, self.column)

    def scores(self, query_vectors: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Score unit query vectors against the matrix of a ``block``, returning one row per query."""
        return query_vectors @ items.T


@dataclass(frozen=True)
class MatchCriteria:
    """Criteria for selecting query-item pairs in a similarity join.

    ``k``: the number of top items per query, or the query column that holds it.
    ``at_least``: the minimum similarity, or the query column that holds it.
    ``where``: pair filters applied before ranking.
    ``within``: an item column; a query is scored only against items whose value is in its ``probes``,
    or against all items if ``probes`` is null.
    ``per``: an item column to group by; ``k`` then applies to each group separately.
    ``item_id``: the numeric item column used as a tiebreaker; the lower value wins.
    ``thin``: a function that reduces each table of matched pairs before the task emits it.
    ``metric``: the scorer, which defines the item vector column and the scoring function.
    """

    k: int | str | None = None
    at_least: float | str = -1.0
    where: tuple[PairFilter, ...] = ()
    within: str | None = None
    per: str | None = None
    item_id: str = "row_id"
    thin: Callable[[pa.Table], pa.Table] | None = None
    metric: CosineScorer = CosineScorer()

    def __post_init__(self) -> None:
        if isinstance(self.k, int):
            validate_k(self.k)


@dataclass(frozen=True)
class VectorBlock:
    """Rows with finite vectors, with the vectors stored separately as an L2-normalized matrix."""

    rows: pa.Table
    units: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, column: str = "vector") -> VectorBlock:
        attributes, matrix = finite_rows(rows, column)
        return cls(attributes, unit_rows(matrix))

    def take(self, indices: np.ndarray) -> VectorBlock:
        return VectorBlock(self.rows.take(indices), self.units[indices])

    def setting(self, value: float | str) -> np.ndarray:
        """Resolve a constant or a column name to an array with one value per row."""
        return (
            to_numeric_array(self.rows[value])
            if isinstance(value, str)
            else np.full(len(self.units), value)
        )


def find_matching_pairs(
    queries: VectorBlock, batches: Iterable[VectorBlock], match: MatchCriteria
) -> Iterator[pa.RecordBatch]:
    """Yield batches of matching pairs with the query columns, the item columns and ``similarity``."""
    if match.per is None:
        pair_tables = _select_pairs(queries, batches, match)
    else:
        item_groups = (
            items.take(rows)
            for items in batches
            for rows in group_indices_by_key(items.rows[match.per]).values()
        )
        pair_tables = (
            pairs
            for item_group in item_groups
            for pairs in _select_pairs(queries, [item_group], match)
        )
    query_attributes = (
        queries.rows.drop_columns("probes") if match.within else queries.rows
    )
    for pairs in pair_tables:
        query_rows = query_attributes.take(pairs["_query"])
        item_rows = pairs.drop_columns("_query")
        joined = pa.table(
            query_rows.columns + item_rows.columns,
            query_rows.column_names + item_rows.column_names,
        )
        yield from (match.thin(joined) if match.thin else joined).to_batches()


def _select_pairs(
    queries: VectorBlock, batches: Iterable[VectorBlock], match: MatchCriteria
) -> Iterator[pa.Table]:
    # Pairs below their query's minimum score are dropped. When k is set, the minimum rises as better
    # items are found, so nearly all pairs are pruned with a single comparison.
    min_scores = queries.setting(match.at_least).astype(np.float64)
    k = None if match.k is None else queries.setting(match.k).astype(np.int64)
    buffer, num_unsorted = [], 0
    for query_indices, items in _iter_candidate_blocks(queries, batches, match.within):
        scores = match.metric.scores(queries.units[query_indices], items.units)
        for pair_filter in match.where:
            np.putmask(
                scores,
                ~pair_filter(queries.rows.take(query_indices), items.rows),
                -np.inf,
            )
        if k is None:
            yield _filter_by_min_score(min_scores, query_indices, items, scores)
            continue
        min_scores[query_indices] = np.maximum(
            min_scores[query_indices], _kth_score_lower_bound(scores, k[query_indices])
        )
        buffer.append(_filter_by_min_score(min_scores, query_indices, items, scores))
        num_unsorted += len(buffer[-1])
        if num_unsorted > 2 * k.sum():
            buffer = [_prune_to_top_k(buffer, k, min_scores, match.item_id)]
            num_unsorted = 0
    if buffer:
        yield _prune_to_top_k(buffer, k, min_scores, match.item_id)


def _iter_candidate_blocks(
    queries: VectorBlock, batches: Iterable[VectorBlock], probe_column: str | None
) -> Iterator[tuple[np.ndarray, VectorBlock]]:
    """Yield query indices with the candidate items to score them against, in chunks of bounded size."""
    full_scan_queries, queries_by_probe = np.arange(len(queries.units)), {}
    if probe_column is not None:
        probes = queries.rows["probes"].combine_chunks()
        parent_indices = probes.value_parent_indices().to_numpy()
        queries_by_probe = {
            key: parent_indices[indices]
            for key, indices in group_indices_by_key(probes.flatten()).items()
        }
        full_scan_queries = np.flatnonzero(to_numeric_array(probes.is_null()))
    for items in batches:
        groups = (
            group_indices_by_key(items.rows[probe_column]) if queries_by_probe else {}
        )
        probed_blocks = (
            (queries_by_probe[key], items.take(rows))
            for key, rows in groups.items()
            if key in queries_by_probe
        )
        for query_indices, candidates in chain(
            [(full_scan_queries, items)], probed_blocks
        ):
            for chunk in row_chunks(len(query_indices), len(candidates.units)):
                yield query_indices[chunk], candidates


def _kth_score_lower_bound(scores: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Return a close lower bound on each row's k-th highest score: the k-th highest of its strided group maxima."""
    num_queries, num_items = scores.shape
    group_size = max(1, num_items // (8 * int(k.max())))
    num_groups = num_items // group_size
    group_maxima = np.sort(
        scores[:, : group_size * num_groups]
        .reshape(num_queries, group_size, num_groups)
        .max(axis=1)
    )
    return np.where(
        k <= num_groups,
        round_similarities(
            group_maxima[np.arange(num_queries), np.maximum(num_groups - k, 0)]
        ),
        -np.inf,
    )


def _filter_by_min_score(
    min_scores: np.ndarray,
    query_indices: np.ndarray,
    items: VectorBlock,
    scores: np.ndarray,
) -> pa.Table:
    """Return the pairs whose rounded score meets the query's minimum. Only scores near or above it are rounded."""
    candidate_idx = np.flatnonzero(
        scores >= min_scores[query_indices, None] - 10.0**-DECIMALS
    )
    row_idx, item_idx = np.divmod(candidate_idx, scores.shape[1])
    query_idx = query_indices[row_idx]
    similarity = round_similarities(scores.ravel()[candidate_idx])
    is_match = similarity >= min_scores[query_idx]
    pairs = items.rows.take(item_idx[is_match])
    return pairs.append_column(
        "similarity", pa.array(similarity[is_match])
    ).append_column("_query", pa.array(query_idx[is_match]))


def _prune_to_top_k(
    pair_tables: list[pa.Table], k: np.ndarray, min_scores: np.ndarray, item_id: str
) -> pa.Table:
    """Return the top k pairs per query, raising ``min_scores`` in place for queries that have k matches."""
    pairs = pa.concat_tables(pair_tables).combine_chunks()
    query_idx = to_numeric_array(pairs["_query"])
    similarity = to_numeric_array(pairs["similarity"])
    order = np.flatnonzero(similarity >= min_scores[query_idx])
    order = order[
        np.lexsort(
            (
                to_numeric_array(pairs[item_id])[order],
                -similarity[order],
                query_idx[order],
            )
        )
    ]
    query_idx = query_idx[order]
    rank = np.arange(1, len(order) + 1) - np.searchsorted(query_idx, query_idx)
    is_kth = rank == k[query_idx]
    min_scores[query_idx[is_kth]] = similarity[order[is_kth]]
    return pairs.take(order[rank <= k[query_idx]])

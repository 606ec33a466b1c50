"""Approximate nearest neighbour search with an inverted file (IVF) index (Jégou, Douze and Schmid, 2011).

Each product is assigned to the list of its nearest centroid, and a query scores only the lists with
the nearest centroids. Unlike a graph index, an IVF index is a set of plain tables that can be searched
with a join. ``n_probe``, the number of lists probed per query, trades compute for recall.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from nearshelf.defaults import DIM, MIN_PRICE, OVERFETCH, TOP_K
from nearshelf.functions.pair_filters import above_min_price, in_wanted_category
from nearshelf.functions.scalars import price_above
from nearshelf.functions.scoring import MatchCriteria
from nearshelf.functions.vectors import to_distance
from nearshelf.operators.block_search import (
    radius_search_in_blocks,
    top_k_search_in_blocks,
)
from nearshelf.operators.catalog import DETAIL_COLUMNS
from nearshelf.operators.clustering import Centroids, assign_nearest_lists
from nearshelf.operators.joins import lookup_join
from nearshelf.operators.search import (
    filter_then_limit,
    query_category,
    query_min_price,
    extract_query_vectors,
    top_matches_in_category,
)
from nearshelf.operators.similarity_join import top_matches
from nearshelf.operators.vectors import extract_product_vectors
from nearshelf.sources.storage import checkpoint, checkpoint_with_stats


@dataclass(frozen=True)
class ListIndex:
    """The tables of an IVF index, with default probe counts for vector and text queries.

    ``members``: ``row_id``, ``vector`` (not necessarily normalized), ``list_id`` and ``similarity``. The detail
    columns are denormalized here so that a search reads only the lists it probes.
    ``lookup``: ``row_id``, detail columns and the latest ``update_id`` of every product, searchable or not.
    ``radii``: ``list_id`` and ``similarity``; the minimum per list is a lower bound on member-to-centroid similarity.
    """

    centroids: Centroids
    members: DataFrame
    lookup: DataFrame
    radii: DataFrame
    n_probe: int = 4
    text_n_probe: int = 4


def compute_list_radii(members: DataFrame) -> DataFrame:
    """Return the minimum member-to-centroid ``similarity`` for each ``list_id``."""
    return members.groupBy("list_id").agg(F.min("similarity").alias("similarity"))


def build_list_index(
    products: DataFrame, centroids: Centroids, dim: int = DIM
) -> ListIndex:
    """Build an index by assigning each searchable product to its nearest centroid."""
    members = assign_nearest_lists(
        extract_product_vectors(products, *DETAIL_COLUMNS, dim=dim), centroids
    ).drop("probes")
    lookup = products.selectExpr("row_id", *DETAIL_COLUMNS, "bigint(NULL) AS update_id")
    return ListIndex(centroids, members, lookup, compute_list_radii(members))


def probe_lists(
    vectors: DataFrame,
    index: ListIndex,
    match: MatchCriteria,
    n_probe: int | None = None,
    keep: Sequence[str] = (),
    by: str = "query_id",
) -> DataFrame:
    """Return ranked matches for each query vector from its ``n_probe`` nearest lists."""
    n_probe = index.n_probe if n_probe is None else n_probe
    if n_probe < 1:
        raise ValueError(f"n_probe must be at least 1, not {n_probe}")
    query_probes = assign_nearest_lists(vectors, index.centroids, n_probe, by).drop(
        "list_id", "similarity"
    )
    members = index.members.select("row_id", "list_id", *keep, "vector")
    return top_matches(query_probes, members, replace(match, within="list_id"), by)


def retry_underfilled_queries(
    queries: DataFrame, k: int, searches: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Run progressively wider ``searches``, retrying only the queries that got fewer than ``k`` hits."""
    completed_hits = []
    for search in searches[:-1]:
        hits = checkpoint(search(queries))
        underfilled = checkpoint_with_stats(
            queries.select("query_id").join(
                hits.where(f"rank = {k}"), "query_id", "anti"
            )
        )
        if underfilled.count == 0:
            return reduce(DataFrame.unionByName, completed_hits, hits)
        completed_hits.append(hits.join(underfilled.rows, "query_id", "anti"))
        queries = lookup_join(queries, underfilled, ["query_id"])
    return reduce(DataFrame.unionByName, completed_hits, searches[-1](queries))


def build_probe_schedule(n_probe: int, num_lists: int) -> list[int]:
    """Return probe counts that start at ``n_probe`` and quadruple until they cover all lists."""
    return (
        [n_probe, *build_probe_schedule(4 * n_probe, num_lists)]
        if 0 < n_probe < num_lists
        else [n_probe]
    )


def ann_top_k(
    queries: DataFrame,
    index: ListIndex,
    k: int = TOP_K * OVERFETCH,
    n_probe: int | None = None,
    dim: int = DIM,
) -> DataFrame:
    """Return the approximate ``k`` nearest products for each query, with exact cosine distances.

    A query whose probed lists hold fewer than ``k`` products is retried with more lists.
    """
    schedule = build_probe_schedule(
        index.n_probe if n_probe is None else n_probe, index.centroids.count
    )
    searches = [
        partial(probe_lists, index=index, match=MatchCriteria(k), n_probe=probe_count)
        for probe_count in schedule
    ]
    hits = retry_underfilled_queries(
        extract_query_vectors(queries, dim=dim), k, searches
    )
    return hits.select(
        "query_id", "rank", "row_id", to_distance(col("similarity")).alias("distance")
    )


def _get_index_blocks(index: ListIndex) -> DataFrame:
    radii = compute_list_radii(index.radii).withColumnRenamed(
        "similarity", "least_similarity"
    )
    return index.centroids.table.join(radii, "list_id")


def _find_exact_matches(
    vectors: DataFrame, index: ListIndex, match: MatchCriteria, *keep: str
) -> DataFrame:
    query_probes = assign_nearest_lists(
        vectors, index.centroids, index.n_probe, "query_id"
    ).select(*vectors.columns, "probes")
    members = index.members.select("row_id", "list_id", *keep, "vector")
    return top_k_search_in_blocks(
        query_probes,
        _get_index_blocks(index),
        members,
        replace(match, within="list_id"),
    )


def indexed_exact_top_k(
    queries: DataFrame, index: ListIndex, k: int = TOP_K, dim: int = DIM
) -> DataFrame:
    """Return the exact ``k`` most similar products for each query, pruning lists that cannot contain one.

    Tighter clusters allow more pruning. The worst case is a small initial probe followed by a full scan.
    """
    hits = _find_exact_matches(
        extract_query_vectors(queries, dim=dim), index, MatchCriteria(k)
    )
    return hits.select("query_id", "rank", "row_id", "similarity")


def indexed_prefiltered_search(
    queries: DataFrame, index: ListIndex, dim: int = DIM
) -> DataFrame:
    """Run an exact search with list pruning, using each query's own ``top_k`` and ``min_price``.

    Only products that pass the price filter tighten the pruning bound, so a stricter filter reads more lists.
    """
    top_k_col = coalesce("top_k", lit(TOP_K)).alias("top_k")
    query_vectors = extract_query_vectors(
        queries, query_min_price(), top_k_col, dim=dim
    ).where("top_k >= 1")
    hits = _find_exact_matches(
        query_vectors, index, MatchCriteria("top_k", where=(above_min_price,)), "price"
    )
    return hits.select("query_id", "rank", "row_id", "price", "similarity")


def indexed_radius_search(
    queries: DataFrame, index: ListIndex, min_similarity: float = 0.6, dim: int = DIM
) -> DataFrame:
    """Rank all products with at least ``min_similarity`` to each query, pruning lists that cannot contain one."""
    match = MatchCriteria(at_least=min_similarity, within="list_id")
    members = index.members.select("row_id", "list_id", "vector")
    hits = radius_search_in_blocks(
        extract_query_vectors(queries, dim=dim),
        _get_index_blocks(index),
        members,
        match,
    )
    return hits.select("query_id", "row_id", "rank", "similarity")


def recommend_ann(
    queries: DataFrame,
    index: ListIndex,
    k: int = TOP_K,
    min_price: float = MIN_PRICE,
    overfetch: int = OVERFETCH,
    n_probe: int | None = None,
    by: str = "query_id",
    dim: int = DIM,
) -> DataFrame:
    """Fetch ``k * overfetch`` approximate neighbours once, filter them by price, and keep the top ``k``."""
    vectors = extract_query_vectors(queries, by=by, dim=dim)
    candidates = probe_lists(
        vectors, index, MatchCriteria(k * overfetch), n_probe, DETAIL_COLUMNS, by
    )
    hits = filter_then_limit(candidates, price_above(min_price), k, by)
    return hits.select(
        by, "rank", "candidate_rank", "row_id", *DETAIL_COLUMNS, "similarity"
    )


def ann_filtered_search(
    queries: DataFrame,
    index: ListIndex,
    k: int = TOP_K,
    n_probe: int | None = None,
    margin: int = 4,
    dim: int = DIM,
) -> DataFrame:
    """Search one index with per-query ``category`` and ``min_price`` filters, returning ``k`` hits where possible.

    Filters are applied during scoring. If a query's probed lists hold fewer than ``margin * k`` eligible
    products, they are a poor fit for its filter and their top hits are unreliable, so the query
    falls back to a full scan of its category.
    """
    vectors = extract_query_vectors(
        queries, query_category(), query_min_price(), dim=dim
    )
    match = MatchCriteria(margin * k, where=(in_wanted_category, above_min_price))

    def search_nearest_lists(query_vectors: DataFrame) -> DataFrame:
        return probe_lists(
            query_vectors, index, match, n_probe, ["category", "price"]
        ).drop("list_id")

    def search_full_category(query_vectors: DataFrame) -> DataFrame:
        members = index.members.select("row_id", "category", "price", "vector")
        return top_matches_in_category(
            query_vectors, members, MatchCriteria(k, where=(above_min_price,))
        )

    hits = retry_underfilled_queries(
        vectors, match.k, [search_nearest_lists, search_full_category]
    )
    return hits.where(f"rank <= {k}").select("query_id", "rank", "row_id", "similarity")

"""Diversity reranking and relevance feedback based on the vectors of the initial search results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nearshelf.defaults import DIM, MIN_PRICE, OVERFETCH, TOP_K
from nearshelf.functions.matrices import (
    round_similarities,
    to_matrix,
    to_numeric_array,
    unit_rows,
)
from nearshelf.functions.scoring import MatchCriteria
from nearshelf.functions.vectors import l2_normalize
from nearshelf.operators.catalog import filter_min_price
from nearshelf.operators.joins import lookup_join
from nearshelf.operators.search import exact_top_k, extract_query_vectors
from nearshelf.operators.similarity_join import top_matches
from nearshelf.operators.vectors import mean_unit_vectors, extract_product_vectors
from nearshelf.sources.storage import cached_if_small, checkpoint_with_stats


def diversify_recommendations(
    queries: DataFrame,
    products: DataFrame,
    k: int = TOP_K,
    penalty: float = 0.5,
    min_price: float = MIN_PRICE,
    overfetch: int = OVERFETCH,
    dim: int = DIM,
) -> DataFrame:
    """Select ``k`` relevant but diverse results from each query's sellable candidates.

    Uses maximal marginal relevance (MMR; Carbonell and Goldstein, 1998): each step selects the
    candidate that maximizes ``similarity - penalty * redundancy``, where ``redundancy`` is its highest
    similarity to an already selected result. Each query's group has at most ``k * overfetch`` rows.
    """

    def select_by_mmr(candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("row_id")
        relevance = to_numeric_array(candidates["similarity"])
        unit_vectors = unit_rows(to_matrix(candidates["vector"]))
        similarity_matrix = round_similarities(unit_vectors @ unit_vectors.T)
        selected = [int(relevance.argmax())]
        redundancies = [None]
        while len(selected) < min(k, len(unit_vectors)):
            redundancy = similarity_matrix[selected].max(axis=0)
            mmr_scores = relevance - penalty * redundancy
            mmr_scores[selected] = -np.inf
            selected.append(int(mmr_scores.argmax()))
            redundancies.append(redundancy[selected[-1]])
        return (
            candidates.select(["query_id", "row_id", "similarity"])
            .take(selected)
            .add_column(1, "rank", pa.array(range(1, len(selected) + 1), pa.int32()))
            .append_column("redundancy", pa.array(redundancies, pa.float64()))
        )

    hits = filter_min_price(
        exact_top_k(queries, products, k * overfetch, ["price"], dim=dim), min_price
    )
    return (
        lookup_join(
            extract_product_vectors(products, dim=dim),
            hits.select("query_id", "row_id", "similarity"),
            ["row_id"],
        )
        .groupBy("query_id")
        .applyInArrow(
            select_by_mmr,
            "query_id bigint, rank int, row_id bigint, similarity double, redundancy double",
        )
    )


def refine_queries(
    queries: DataFrame,
    products: DataFrame,
    passes: int = 3,
    k: int = TOP_K,
    dim: int = DIM,
) -> DataFrame:
    """Search, move each query vector towards its results, and search again (Rocchio relevance feedback).

    Each of the ``passes`` sets a query's vector to its original unit vector plus the mean unit
    vector of its top ``k`` results. ``is_new`` flags final results that the initial search missed.
    """
    query_vectors = extract_query_vectors(queries, dim=dim)
    normalized_queries = query_vectors.select(
        "query_id", l2_normalize("vector").alias("anchor")
    )
    with cached_if_small(
        extract_product_vectors(products, dim=dim), products.count()
    ) as product_vectors:
        initial_hits = hits = checkpoint_with_stats(
            top_matches(query_vectors, product_vectors, MatchCriteria(k))
        )
        for _ in range(passes):
            mean_vectors = mean_unit_vectors(
                lookup_join(product_vectors, hits, ["row_id"]), "query_id"
            )
            refined_queries = normalized_queries.join(
                mean_vectors, "query_id"
            ).selectExpr(
                "query_id", "zip_with(anchor, vector, (a, b) -> a + b) AS vector"
            )
            hits = checkpoint_with_stats(
                top_matches(refined_queries, product_vectors, MatchCriteria(k))
            )
    initial_ranks = initial_hits.rows.selectExpr(
        "query_id", "row_id", "rank AS first_rank"
    )
    return hits.rows.join(initial_ranks, ["query_id", "row_id"], "left").selectExpr(
        "query_id", "rank", "row_id", "similarity", "first_rank IS NULL AS is_new"
    )

"""Exact nearest-neighbour search of a product catalog for a table of query vectors.

``queries`` has a key column and ``query_vec``; ``products`` has ``row_id`` and ``embedding``. Rows
without a valid vector are ignored. Ties in similarity are broken by ``row_id``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    when,
)

from nearshelf.defaults import DIM, MIN_PRICE, OVERFETCH, TOP_K
from nearshelf.functions.matrices import to_numeric_array
from nearshelf.functions.pair_filters import above_min_price
from nearshelf.functions.scalars import price_above
from nearshelf.functions.scoring import MatchCriteria
from nearshelf.functions.vectors import to_distance
from nearshelf.operators.catalog import DETAIL_COLUMNS, filter_min_price
from nearshelf.operators.joins import keyed_join, lookup_join
from nearshelf.operators.ordering import top_k_per_group
from nearshelf.operators.similarity_join import similarity_join, top_matches
from nearshelf.operators.vectors import extract_vectors, extract_product_vectors
from nearshelf.sources.keyed import BucketedTable
from nearshelf.sources.storage import checkpoint


def extract_query_vectors(
    queries: DataFrame, *keep: Column | str, by: str = "query_id", dim: int = DIM
) -> DataFrame:
    """Select the key, the ``keep`` columns and ``vector`` from the queries that have a valid vector."""
    return extract_vectors(queries, "query_vec", by, *keep, dim=dim)


def query_min_price() -> Column:
    """Return a saved query's minimum price, falling back to the service default."""
    return coalesce("min_price", lit(MIN_PRICE)).alias("min_price")


def query_category() -> Column:
    """Return a saved query's category, aliased to avoid a clash with the product's ``category``."""
    return col("category").alias("wanted_category")


def score_all(queries: DataFrame, products: DataFrame, dim: int = DIM) -> DataFrame:
    """Compute the cosine similarity and distance for every query-product pair."""
    pairs = similarity_join(
        extract_query_vectors(queries, dim=dim),
        extract_product_vectors(products, dim=dim),
        MatchCriteria(),
    )
    return pairs.withColumn("distance", to_distance(col("similarity")))


def exact_top_k(
    queries: DataFrame,
    products: DataFrame,
    k: int = TOP_K,
    keep: Sequence[str] = (),
    by: str = "query_id",
    dim: int = DIM,
) -> DataFrame:
    """Return each query's ``k`` most similar products, with their ``keep`` columns."""
    hits = top_matches(
        extract_query_vectors(queries, by=by, dim=dim),
        extract_product_vectors(products, *keep, dim=dim),
        MatchCriteria(k),
        by,
    )
    return hits.select(by, "rank", "row_id", *keep, "similarity")


def enrich_products(hits: DataFrame, products: DataFrame | BucketedTable) -> DataFrame:
    """Join any missing product detail columns onto the hits. Embeddings are not read.

    A bucketed table is read selectively when there are few hits, and is never shuffled. A plain
    DataFrame is scanned in full and filtered to the matched products before the join.
    """
    missing_columns = [name for name in DETAIL_COLUMNS if name not in hits.columns]
    if isinstance(products, BucketedTable):
        return keyed_join(hits, products.select(*missing_columns))
    hits, details = checkpoint(hits), products.select("row_id", *missing_columns)
    return lookup_join(
        hits,
        lookup_join(details, hits.select("row_id").distinct(), ["row_id"]),
        ["row_id"],
    )


def rank_passing_candidates(
    candidates: DataFrame, condition: Column, k: int = TOP_K, by: str = "query_id"
) -> DataFrame:
    """Rank like ``filter_then_limit``, but keep the rejected candidates with a null ``rank``."""
    passing_count = (
        count_if(condition)
        .over(Window.partitionBy(by).orderBy("candidate_rank"))
        .cast("int")
    )
    renamed = candidates.withColumnRenamed("rank", "candidate_rank")
    return renamed.withColumn(
        "rank", when(condition & (passing_count <= k), passing_count)
    )


def filter_then_limit(
    candidates: DataFrame, condition: Column, k: int = TOP_K, by: str = "query_id"
) -> DataFrame:
    """Keep each query's first ``k`` ranked candidates that meet the condition.

    ``rank`` is renumbered without gaps; the original rank is kept as ``candidate_rank``.
    """
    passing = candidates.where(condition).withColumnRenamed("rank", "candidate_rank")
    ranked = passing.withColumn(
        "rank", row_number().over(Window.partitionBy(by).orderBy("candidate_rank"))
    )
    return ranked.where(f"rank <= {k}").select(
        by, "rank", *(name for name in passing.columns if name != by)
    )


def recommend_exact(
    queries: DataFrame,
    products: DataFrame,
    k: int = TOP_K,
    min_price: float = MIN_PRICE,
    overfetch: int = 1,
    by: str = "query_id",
    dim: int = DIM,
) -> DataFrame:
    """Fetch the ``k * overfetch`` nearest products and keep the top ``k`` priced above ``min_price``.

    This post-filters without backfilling, so a query can get fewer than ``k`` results. The detail
    columns are carried through the search to avoid a second catalog scan and a join.
    """
    candidates = exact_top_k(queries, products, k * overfetch, DETAIL_COLUMNS, by, dim)
    return filter_then_limit(candidates, price_above(min_price), k, by)


def recommend_prefiltered(
    queries: DataFrame, products: DataFrame, dim: int = DIM
) -> DataFrame:
    """Search with each query's own ``min_price`` and ``top_k``, pre-filtering to avoid short result lists."""
    top_k = coalesce("top_k", lit(TOP_K)).alias("top_k")
    query_vectors = extract_query_vectors(
        queries, query_min_price(), top_k, dim=dim
    ).where("top_k >= 1")
    hits = top_matches(
        query_vectors,
        extract_product_vectors(products, "price", dim=dim),
        MatchCriteria("top_k", where=(above_min_price,)),
    )
    return hits.select("query_id", "rank", "row_id", "price", "similarity")


def top_matches_in_category(
    vectors: DataFrame, items: DataFrame, match: MatchCriteria
) -> DataFrame:
    """Return each query's ranked matches, scoring only items in its ``wanted_category`` if one is set."""
    with_probes = vectors.withColumn(
        "probes", expr("IF(wanted_category IS NULL, NULL, array(wanted_category))")
    )
    return top_matches(with_probes, items, replace(match, within="category"))


def search_within_category(
    queries: DataFrame, products: DataFrame, k: int = TOP_K, dim: int = DIM
) -> DataFrame:
    """Search within each query's ``category``, or the whole catalog if it is null."""
    vectors = extract_query_vectors(queries, query_category(), dim=dim)
    items = extract_product_vectors(products, "category", dim=dim)
    hits = top_matches_in_category(vectors, items, MatchCriteria(k))
    return hits.select("query_id", "rank", "row_id", "category", "similarity")


def top_k_per_category(
    queries: DataFrame,
    products: DataFrame,
    k: int = 3,
    min_price: float = MIN_PRICE,
    dim: int = DIM,
) -> DataFrame:
    """Return the top ``k`` sellable products per query and category, ranking categories by their best match."""
    sellable = filter_min_price(products, min_price).where("category IS NOT NULL")
    hits = top_matches(
        extract_query_vectors(queries, dim=dim),
        extract_product_vectors(sellable, "category", dim=dim),
        MatchCriteria(k, per="category"),
    )
    hits_by_category = hits.groupBy("query_id", "category").agg(
        expr("collect_list((rank, row_id, similarity)) AS hits"),
        expr("max(similarity) AS best"),
        expr("min_by(row_id, rank) AS best_row_id"),
    )
    return (
        top_k_per_group(
            hits_by_category,
            ["query_id"],
            [desc("best"), "best_row_id"],
            None,
            "shelf_rank",
        )
        .selectExpr(
            "query_id", "category", "int(shelf_rank) AS shelf_rank", "inline(hits)"
        )
        .select("query_id", "category", "rank", "shelf_rank", "row_id", "similarity")
    )


def radius_search(
    queries: DataFrame, products: DataFrame, min_similarity: float = 0.6, dim: int = DIM
) -> DataFrame:
    """Rank all products whose similarity to a query is at least ``min_similarity``, with no result limit."""
    hits = top_matches(
        extract_query_vectors(queries, dim=dim),
        extract_product_vectors(products, dim=dim),
        MatchCriteria(at_least=min_similarity),
    )
    return hits.select("query_id", "row_id", "rank", "similarity")


def find_matching_updates(
    queries: DataFrame, updates: DataFrame, min_similarity: float = 0.6, dim: int = DIM
) -> DataFrame:
    """Return the upserts that are similar to a saved query and priced above its minimum price."""
    upserts = extract_product_vectors(
        updates.where("op = 'upsert'"), "update_id", "changed_at", "price", dim=dim
    )
    match = MatchCriteria(at_least=min_similarity, where=(above_min_price,))
    pairs = similarity_join(
        extract_query_vectors(queries, query_min_price(), dim=dim), upserts, match
    )
    return pairs.select(
        "query_id", "update_id", "row_id", "changed_at", "price", "similarity"
    )


def _compact_competitors(rivals: pa.Table) -> pa.Table:
    """Collapse a query's competitors that rank between the same two ``hurdles`` into one row.

    They affect the depths identically, so one row stands for the group, with the row count in ``places``.
    """
    threshold_lists = rivals["hurdles"].combine_chunks()
    parent_indices = to_numeric_array(threshold_lists.value_parent_indices())
    thresholds = threshold_lists.flatten()
    margin = to_numeric_array(rivals["similarity"])[parent_indices] - to_numeric_array(
        thresholds.field("similarity")
    )
    wins_tie = to_numeric_array(rivals["row_id"])[parent_indices] < to_numeric_array(
        thresholds.field("row_id")
    )
    outranked_counts = np.bincount(
        parent_indices[np.where(margin == 0, wins_tie, margin > 0)],
        minlength=len(rivals),
    )
    group_keys = pa.table(
        {
            "query_id": rivals["query_id"],
            "overtaken": outranked_counts,
            "row": np.arange(len(rivals)),
        }
    )
    group_stats = group_keys.group_by(
        ["query_id", "overtaken"], use_threads=False
    ).aggregate([("row", "min"), ("row", "count")])
    compacted = rivals.take(group_stats["row_min"])
    return compacted.set_column(
        compacted.column_names.index("places"), "places", group_stats["row_count"]
    )


def measure_filter_shortfall(
    queries: DataFrame,
    products: DataFrame,
    k: int = TOP_K,
    min_price: float = MIN_PRICE,
    overfetch: int = OVERFETCH,
    dim: int = DIM,
) -> DataFrame:
    """Report each query's result count per filtering strategy, and the fetch depth needed for ``k`` results.

    All metrics derive from the depths of the top ``k`` sellable products in the unfiltered ranking.
    A product's depth is its rank among sellable products plus the number of unsellable products
    ranked above it. Those are pre-aggregated in the tasks that score them.
    """
    query_vectors = extract_query_vectors(queries, dim=dim)
    is_sellable = price_above(min_price).eqNullSafe(True)
    top_sellable = checkpoint(
        top_matches(
            query_vectors,
            extract_product_vectors(products.where(is_sellable), dim=dim),
            MatchCriteria(k),
        )
    )
    thresholds = top_sellable.groupBy("query_id").agg(
        expr("min(similarity) AS lowest"),
        expr("collect_list((rank, row_id, similarity)) AS hurdles"),
    )
    unsellable = extract_product_vectors(
        products.where(~is_sellable), expr("1L AS places"), dim=dim
    )
    match = MatchCriteria(at_least="lowest", thin=_compact_competitors)
    competitors = similarity_join(
        query_vectors.join(thresholds, "query_id"), unsellable, match
    )
    outranked_sql = (
        "filter(hurdles, h -> (-similarity, row_id) < (-h.similarity, h.row_id)).rank"
    )
    depths = (
        competitors.selectExpr(
            "query_id", f"explode({outranked_sql}) AS rank", "places"
        )
        .unionByName(top_sellable.selectExpr("query_id", "rank", "rank AS places"))
        .groupBy("query_id", "rank")
        .agg(F.sum("places").alias("depth"))
    )
    return (
        query_vectors.join(depths, "query_id", "left")
        .groupBy("query_id")
        .agg(
            expr(f"int(count_if(depth <= {k})) AS after_top_k"),
            expr(f"int(count_if(depth <= {k * overfetch})) AS after_overfetch"),
            expr("int(count(depth)) AS prefiltered"),
            expr(f"max(IF(rank = {k}, depth, NULL)) AS depth_needed"),
        )
    )

"""Catalog similarity self-joins: similar products, cheaper alternatives and variants.

These jobs avoid all-pairs comparison. Each product is compared only with those in its few nearest lists
of an index trained on the fly, and identical vectors are deduplicated before searching.
"""

from __future__ import annotations

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
)

from nearshelf.defaults import DIM, MIN_PRICE, TOP_K
from nearshelf.functions.pair_filters import (
    below_max_price,
    higher_row_id,
    in_wanted_category,
)
from nearshelf.functions.scoring import MatchCriteria
from nearshelf.functions.vectors import is_nonzero_vector, is_valid_vector
from nearshelf.operators.catalog import filter_min_price
from nearshelf.operators.components import connected_components, label_local_components
from nearshelf.operators.joins import lookup_join
from nearshelf.operators.ordering import top_k_per_group
from nearshelf.operators.recall import count_true_matches
from nearshelf.operators.self_join import Effort, SelfJoin, collapse_copies
from nearshelf.operators.vectors import extract_nonzero_vectors
from nearshelf.session import get_task_count
from nearshelf.sources.storage import SizedCheckpoint, checkpoint, checkpoint_with_stats

MIN_VARIANT_SIMILARITY = 0.95

_COPIES_PER_CHUNK = 512


def similar_products(
    products: DataFrame, k: int = TOP_K, recall: float = 0.97, dim: int = DIM
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each product, excluding itself, with exact similarities."""
    deduped = collapse_copies(extract_nonzero_vectors(products, dim=dim))
    members = deduped.members
    # Use k + 1 throughout because each product matches itself and self-matches are removed last.
    hits = SelfJoin.of(deduped.leaders, dim=dim).best_matches(
        MatchCriteria(k + 1), recall
    )

    top_members_by_leader = top_k_per_group(
        members, ["leader"], ["row_id"], k + 1
    ).groupBy("leader")
    candidates = lookup_join(
        hits.withColumnRenamed("row_id", "leader"),
        top_members_by_leader.agg(collect_list("row_id").alias("copies")).where(
            "size(copies) > 1"
        ),
        ["leader"],
        "left",
    ).selectExpr(
        "query_id AS leader",
        "explode(coalesce(copies, array(leader))) AS other",
        "similarity",
    )
    neighbour_lists = (
        top_k_per_group(candidates, ["leader"], [desc("similarity"), "other"], k + 1)
        .groupBy("leader")
        .agg(expr("sort_array(collect_list((rank, other, similarity))) AS nearest"))
    )
    return (
        lookup_join(members, neighbour_lists, ["leader"])
        .selectExpr(
            "row_id",
            f"posexplode(slice(filter(nearest, hit -> hit.other != row_id), 1, {k}))",
        )
        .selectExpr(
            "row_id",
            "pos + 1 AS rank",
            "col.other AS neighbour_row_id",
            "col.similarity",
        )
    )


def cheaper_alternatives(
    products: DataFrame,
    min_price: float = MIN_PRICE,
    recall: float = 0.97,
    dim: int = DIM,
) -> DataFrame:
    """Find the approximate nearest cheaper product in the same category for each sellable product.

    A cheaper product with an identical vector is used if one exists. Otherwise the cheapest duplicate is
    used to query the nearest lists in its category, and the search widens until it finds an alternative.
    """
    sellable = filter_min_price(products, min_price).where("category IS NOT NULL")
    vectors = extract_nonzero_vectors(sellable, "category", "price", dim=dim)
    deduped = collapse_copies(vectors, by=["category"], order=["price", "row_id"])
    match = MatchCriteria(1, where=(in_wanted_category, below_max_price))
    query_exprs = ("category AS wanted_category", "price AS max_price")
    leaders = deduped.leaders.rows
    self_join = SelfJoin.of(deduped.leaders, query_exprs, "category", dim)
    min_prices = leaders.groupBy("category").agg(F.min("price").alias("lowest"))
    flagged_members = lookup_join(
        self_join.members, min_prices, ["category"]
    ).withColumn("asks", expr("price > lowest"))
    hits = self_join.best_matches(match, recall, flagged_members)

    alternatives = leaders.selectExpr(
        "row_id AS leader", "(row_id, price, 1d AS similarity) AS copy"
    ).join(
        hits.selectExpr("query_id AS leader", "(row_id, price, similarity) AS other"),
        "leader",
        "left",
    )
    return (
        lookup_join(deduped.members, alternatives, ["leader"])
        .withColumn("offer", expr("IF(copy.price < price, copy, other)"))
        .where("offer IS NOT NULL")
        .selectExpr(
            "row_id",
            "price",
            "offer.row_id AS alternative_row_id",
            "offer.price AS alternative_price",
            "offer.similarity",
        )
    )


def variant_pairs(
    products: DataFrame,
    min_similarity: float = MIN_VARIANT_SIMILARITY,
    recall: float = 0.995,
    dim: int = DIM,
) -> DataFrame:
    """Find nearly all product pairs with at least ``min_similarity``, including all pairs of identical vectors.

    Duplicate vectors are scored once and expanded into pairs last, in chunks distributed across tasks.
    The output is quadratic in the size of a variant group; for very large groups, use
    ``find_variant_groups``, which returns one row per product.
    """
    deduped = collapse_copies(extract_nonzero_vectors(products, "product_id", dim=dim))
    self_join = SelfJoin.of(deduped.leaders, dim=dim)
    match = MatchCriteria(at_least=min_similarity, where=(higher_row_id,))
    effort = Effort(
        *map(
            max,
            self_join.effort_for(match, recall),
            self_join.effort_at(min_similarity, recall),
        )
    )

    chunk_counts = deduped.members.groupBy("leader").agg(
        expr(f"ceil(count(*) / {_COPIES_PER_CHUNK}) AS chunks")
    )
    chunks = checkpoint(
        lookup_join(
            deduped.members, chunk_counts.where("chunks > 1"), ["leader"], "left"
        )
        .groupBy("leader", expr("pmod(xxhash64(row_id), chunks) AS chunk"))
        .agg(expr("collect_list((row_id, product_id)) AS copies"))
    )
    self_edges = (
        deduped.members.where("row_id != leader")
        .selectExpr("leader", "leader AS other", "1d")
        .distinct()
    )
    edges = (
        self_join.pairs(match, effort)
        .selectExpr("query_id AS a", "row_id AS b", "similarity")
        .union(self_edges)
    )
    for side in "ab":
        edges = lookup_join(
            edges, chunks.toDF(side, f"chunk_{side}", f"copies_{side}"), [side]
        )
    return (
        edges.repartition(
            get_task_count(products.sparkSession), "a", "b", "chunk_a", "chunk_b"
        )
        .withColumn("one", explode("copies_a"))
        .withColumn("other", explode("copies_b"))
        .where("a != b OR one.row_id < other.row_id")
        .selectExpr(
            "least(one.row_id, other.row_id) AS row_id_a",
            "greatest(one.row_id, other.row_id) AS row_id_b",
            "similarity",
            "one.product_id = other.product_id AS same_product_id",
        )
    )


def _reduce_to_spanning_forest(pairs: pa.Table) -> pa.Table:
    """Reduce a task's edges to one per non-root node, preserving the connected components."""
    nodes, roots = label_local_components(pairs["query_id"], pairs["row_id"])
    is_non_root = nodes != roots
    edges = pa.table({"query_id": nodes[is_non_root], "row_id": roots[is_non_root]})
    return pa.concat_tables([pairs.slice(0, 0), edges], promote_options="default")


def _estimate_link_recall(
    self_join: SelfJoin,
    components: SizedCheckpoint,
    match: MatchCriteria,
    recall: float,
) -> float:
    """Estimate the fraction of true edges with both ends in one component, using exact search on a sample."""
    members = lookup_join(
        self_join.members.withColumn("leader", col("row_id")),
        components,
        ["leader"],
        "left",
    )
    members = members.withColumn("component", coalesce("component", "row_id"))
    ground_truth = count_true_matches(
        self_join.pilots(recall, members, "component AS own"),
        members,
        match,
        "own",
        "component",
    )
    return ground_truth.selectExpr(
        "coalesce(sum(IF(own = component, matches, 0)) / sum(matches), 1)"
    ).first()[0]


def find_variant_groups(
    products: DataFrame,
    min_similarity: float = MIN_VARIANT_SIMILARITY,
    recall: float = 0.995,
    dim: int = DIM,
) -> DataFrame:
    """Group products into connected components of the similarity graph; ``group_id`` is the lowest row ID.

    The search widens until the estimated fraction of similar pairs that share a group reaches ``recall``.
    A large group reaches that target long before all of its edges are found.
    """
    deduped = collapse_copies(extract_nonzero_vectors(products, dim=dim))
    self_join = SelfJoin.of(deduped.leaders, dim=dim)
    match = MatchCriteria(at_least=min_similarity, where=(higher_row_id,))
    min_effort = self_join.effort_at(min_similarity, recall)
    for effort in (min_effort, *self_join.wider_than(min_effort)):
        edges = self_join.pairs(
            replace(match, thin=_reduce_to_spanning_forest), effort
        ).selectExpr("query_id AS a", "row_id AS b")
        components = checkpoint_with_stats(
            connected_components(edges).toDF("leader", "component")
        )
        if _estimate_link_recall(self_join, components, match, recall) >= recall:
            break
    member_components = lookup_join(deduped.members, components, ["leader"], "left")
    zero_vectors = products.where(
        ~is_nonzero_vector("embedding") & is_valid_vector("embedding", dim)
    )
    labelled = checkpoint(
        member_components.selectExpr(
            "row_id", "coalesce(component, leader) AS component"
        ).union(zero_vectors.select("row_id", "row_id"))
    )
    groups = labelled.groupBy("component").agg(
        F.min("row_id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(
        labelled, groups.where("group_size > 1"), ["component"], "left"
    ).selectExpr(
        "row_id",
        "coalesce(group_id, row_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )

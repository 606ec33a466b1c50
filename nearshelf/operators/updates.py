"""Apply a change feed of upserts and deletes, and measure its impact.

For each ``row_id``, the change with the latest ``changed_at`` wins, with ties broken by the highest
``update_id``. The result is therefore independent of arrival order and duplicate delivery.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, struct

from nearshelf.defaults import DIM, MIN_PRICE, TOP_K
from nearshelf.functions.scalars import price_above
from nearshelf.functions.scoring import MatchCriteria
from nearshelf.functions.vectors import cosine_distance, l2_normalize
from nearshelf.operators.catalog import details_hash, embedding_hash
from nearshelf.operators.clustering import Centroids, assign_nearest_lists
from nearshelf.operators.joins import lookup_join, null_safe_join
from nearshelf.operators.list_index import ListIndex
from nearshelf.operators.ordering import (
    first_row_per_group,
    top_k_per_group,
    add_preceding_aggregates,
)
from nearshelf.operators.search import filter_then_limit, extract_query_vectors
from nearshelf.operators.similarity_join import similarity_join
from nearshelf.operators.vectors import extract_vectors, extract_product_vectors
from nearshelf.sources.storage import SizedCheckpoint, checkpoint, checkpoint_with_stats

IS_KNOWN_OP = "op IN ('upsert', 'delete')"


def find_unknown_op_updates(updates: DataFrame) -> DataFrame:
    """Return the updates with an unsupported ``op``, deduplicated by ``update_id``."""
    return updates.where(f"NOT {IS_KNOWN_OP}").dropDuplicates(["update_id"])


def latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest upsert or delete for each ``row_id``."""
    return first_row_per_group(
        updates.where(IS_KNOWN_OP), ["row_id"], [desc("changed_at"), desc("update_id")]
    )


def filter_newer_updates(updates: DataFrame, applied: DataFrame) -> DataFrame:
    """Keep the updates newer than their row's ``applied`` change, if any (at most one per row)."""
    applied_versions = applied.selectExpr(
        "row_id", "(changed_at, update_id) AS applied"
    )
    joined = lookup_join(updates, applied_versions, ["row_id"], "left")
    return joined.where("applied IS NULL OR (changed_at, update_id) > applied").drop(
        "applied"
    )


def _get_updated_row_ids(updates: DataFrame) -> SizedCheckpoint:
    return checkpoint_with_stats(
        updates.where(IS_KNOWN_OP).selectExpr("row_id", "true AS touched").distinct()
    )


def _exclude_updated_rows(df: DataFrame, updated_ids: SizedCheckpoint) -> DataFrame:
    return (
        lookup_join(df, updated_ids, ["row_id"], "left")
        .where("touched IS NULL")
        .drop("touched")
    )


def snapshot_to_changes(products: DataFrame) -> DataFrame:
    """Convert a catalog snapshot to upserts that are older than any update."""
    return products.selectExpr(
        "*",
        "'upsert' AS op",
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "bigint(NULL) AS update_id",
    )


def merge_changes(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge a change feed into ``state``, keeping the latest change for each row.

    Deletes are kept as tombstones so that a late-arriving older upsert cannot restore a product. As
    long as the feed's ids can be broadcast, only the affected rows are shuffled.
    """
    updated_ids = _get_updated_row_ids(updates)
    # Any update supersedes a row from the initial snapshot, so those rows can skip deduplication.
    prior_changes = lookup_join(
        state.where("update_id IS NOT NULL"), updated_ids, ["row_id"]
    ).drop("touched")
    return _exclude_updated_rows(state, updated_ids).unionByName(
        latest_changes(prior_changes.unionByName(updates))
    )


def live_products(state: DataFrame) -> DataFrame:
    """Return the non-deleted products in ``state``, with each row's ``update_id``."""
    return state.where("op = 'upsert'").drop("op", "changed_at")


def diff_catalogs(old: DataFrame, new: DataFrame, dim: int = DIM) -> DataFrame:
    """Return the ``added``, ``removed``, ``reembedded`` or otherwise ``edited`` products, with old and new prices.

    Products are compared by hash to avoid shuffling vectors.
    """

    def select_fingerprints(products: DataFrame, alias: str) -> DataFrame:
        fingerprint = struct(
            "price",
            details_hash().alias("details"),
            embedding_hash(dim).alias("embedding"),
        )
        return products.select("row_id", fingerprint.alias(alias))

    change_expr = """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                     WHEN old.embedding != new.embedding THEN 'reembedded'
                     WHEN old.details != new.details THEN 'edited' END"""
    return (
        select_fingerprints(old, "old")
        .join(select_fingerprints(new, "new"), "row_id", "full")
        .selectExpr(
            "row_id",
            f"{change_expr} AS change",
            "old.price AS old_price",
            "new.price AS new_price",
        )
        .where("change IS NOT NULL")
    )


def compute_index_changes(
    updates: DataFrame, centroids: Centroids, dim: int = DIM
) -> DataFrame:
    """Return the latest change per row, with a unit vector and list assignment for searchable products."""
    latest = checkpoint(latest_changes(updates))
    assigned = assign_nearest_lists(
        extract_product_vectors(latest.where("op = 'upsert'"), dim=dim), centroids
    ).drop("probes")
    return latest.drop("embedding").join(
        assigned.withColumn("vector", l2_normalize("vector")), "row_id", "left"
    )


def apply_index_changes(index: ListIndex, changes: DataFrame) -> ListIndex:
    """Return the index with ``changes`` applied. Expects one change per row."""
    updated_ids = _get_updated_row_ids(changes)
    upserts = live_products(changes)
    searchable = upserts.where("list_id IS NOT NULL")
    return replace(
        index,
        members=_exclude_updated_rows(index.members, updated_ids).unionByName(
            searchable.select(*index.members.columns)
        ),
        lookup=_exclude_updated_rows(index.lookup, updated_ids).unionByName(
            upserts.select(*index.lookup.columns)
        ),
        radii=index.radii.unionByName(searchable.select(*index.radii.columns)),
    )


def compute_list_churn(before: ListIndex, after: ListIndex) -> DataFrame:
    """Return each list's size before and after, and the number of products added and removed."""
    memberships = (
        before.members.selectExpr("list_id", "row_id", "true AS was")
        .join(
            after.members.selectExpr("list_id", "row_id", "true AS now"),
            ["list_id", "row_id"],
            "full",
        )
        .unionByName(after.centroids.table.select("list_id"), allowMissingColumns=True)
    )
    return memberships.groupBy("list_id").agg(
        expr("count(was) AS size_before"),
        expr("count_if(now AND was IS NULL) AS added"),
        expr("count_if(was AND now IS NULL) AS removed"),
        expr("count(now) AS size_after"),
    )


def recommend_before_and_after(
    queries: DataFrame,
    products: DataFrame,
    updates: DataFrame,
    k: int = TOP_K,
    min_price: float = MIN_PRICE,
    dim: int = DIM,
) -> DataFrame:
    """Return each query's recommendations before and after the updates, with ``catalog`` set to ``old`` or ``new``.

    Products with no updates belong to both catalogs and are scored only once.
    """
    columns = ("row_id", "price", "embedding")
    flagged_products = lookup_join(
        products, _get_updated_row_ids(updates), ["row_id"], "left"
    )
    versions = flagged_products.selectExpr(
        *columns, "IF(touched, 'old', 'both') AS era"
    ).unionByName(
        live_products(latest_changes(updates)).selectExpr(*columns, "'new' AS era")
    )
    pairs = similarity_join(
        extract_query_vectors(queries, dim=dim),
        extract_product_vectors(versions, "price", "era", dim=dim),
        MatchCriteria(k, per="era"),
    )
    per_catalog = pairs.withColumn(
        "catalog", expr("explode(IF(era = 'both', array('old', 'new'), array(era)))")
    )
    keyed = per_catalog.selectExpr(
        "(query_id, catalog) AS list", "row_id", "price", "similarity"
    )
    nearest = top_k_per_group(keyed, ["list"], [desc("similarity"), "row_id"], k)
    recommendations = filter_then_limit(nearest, price_above(min_price), k, "list")
    return recommendations.select("list.*", "rank", "row_id", "similarity")


def compare_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the old rank, new rank and change type for each product in either of a query's result lists."""
    change_expr = """CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
                     WHEN old_rank = new_rank THEN 'same' ELSE 'moved' END"""
    return (
        old.selectExpr("query_id", "row_id", "rank AS old_rank")
        .join(
            new.selectExpr("query_id", "row_id", "rank AS new_rank"),
            ["query_id", "row_id"],
            "full",
        )
        .withColumn("change", expr(change_expr))
    )


def embedding_drift(
    products: DataFrame, updates: DataFrame, dim: int = DIM
) -> DataFrame:
    """Compute the cosine distance between each upsert's embedding and the previous valid version.

    Versions are ordered using only their keys. Vectors are then joined by version rather than by
    row, so a frequently updated product does not cause skew.
    """
    valid_upserts = extract_vectors(
        updates.where("op = 'upsert'"),
        "embedding",
        "row_id",
        "update_id",
        "changed_at",
        dim=dim,
    )
    upserts = checkpoint(valid_upserts.dropDuplicates(["update_id"]))
    previous_ids = add_preceding_aggregates(
        upserts.drop("vector"),
        ["row_id"],
        ["changed_at", "update_id"],
        previous=(F.max, struct("changed_at", "update_id")),
    ).selectExpr("update_id", "previous.update_id AS previous_update_id")
    updated_products = lookup_join(
        products, upserts.select("row_id").distinct(), ["row_id"]
    )
    snapshot_vectors = extract_vectors(updated_products, "embedding", "row_id", dim=dim)
    previous_vectors = upserts.unionByName(
        snapshot_vectors, allowMissingColumns=True
    ).selectExpr(
        "row_id", "update_id AS previous_update_id", "vector AS previous_vector"
    )
    pairs = null_safe_join(
        upserts.join(previous_ids, "update_id"),
        previous_vectors,
        ["row_id", "previous_update_id"],
    )
    return pairs.select(
        "update_id",
        "row_id",
        "previous_update_id",
        cosine_distance("vector", "previous_vector").alias("distance"),
    )

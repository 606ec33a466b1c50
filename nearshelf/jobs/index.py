"""Jobs that build, tune and maintain search indexes."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nearshelf.defaults import DIM, OVERFETCH, SEED, TOP_K
from nearshelf.functions.vectors import to_distance
from nearshelf.jobs import Results
from nearshelf.jobs.index_build import (
    BuildSettings,
    build_index,
    get_or_build_index,
    build_index_from_centroids,
    refresh_index,
)
from nearshelf.jobs.index_store import StoredIndex
from nearshelf.operators import clustering, list_index, updates
from nearshelf.operators.list_index import (
    ann_top_k,
    build_list_index,
    indexed_exact_top_k,
)
from nearshelf.operators.rebalancing import split_lists
from nearshelf.operators.search import enrich_products
from nearshelf.operators.tuning import tune_index
from nearshelf.operators.vectors import mean_unit_vectors, repartition_small_scan
from nearshelf.session import small_arrow_batches
from nearshelf.sources.ledger import SnapshotTable
from nearshelf.sources.retention import validate_keep, expire_steps
from nearshelf.sources.storage import (
    checkpoint_with_stats,
    write_new,
    write_sorted,
    write_table,
    write_tables,
)
from nearshelf.sources.tables import (
    LIST_CENTROIDS,
    PRODUCT_UPDATES,
    PRODUCTS,
    SAVED_QUERIES,
)


def _read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return repartition_small_scan(PRODUCTS.read(spark, path))


def _read_centroids(spark: SparkSession, path: str, dim: int) -> clustering.Centroids:
    return clustering.Centroids.of(LIST_CENTROIDS.read(spark, path), dim=dim)


def build_ann_index(
    spark: SparkSession,
    products_path: str,
    index_dir: str,
    n_lists: int | None = None,
    seed: int = SEED,
    recall: float = BuildSettings.recall,
    text_recall: float = BuildSettings.text_recall,
    folder_per_list: bool = False,
    dim: int = DIM,
    lists_per_cell: int = BuildSettings.lists_per_cell,
) -> StoredIndex:
    """Train centroids on the catalog and write an IVF index whose default probe counts meet the recall targets."""
    settings = BuildSettings(
        n_lists, seed, recall, text_recall, folder_per_list, dim, lists_per_cell
    )
    return build_index(PRODUCTS.read(spark, products_path), index_dir, settings)


def sync_ann_index(
    spark: SparkSession,
    products_path: str,
    queries_path: str,
    index_dir: str,
    settings: BuildSettings = BuildSettings(),
    k: int = TOP_K * OVERFETCH,
    reread: bool = False,
) -> Results:
    """Prepare a search service's index: reuse it if the catalog and settings are unchanged, else rebuild it.

    The saved queries are then run against the stored index and its product lookup, as originally built
    from this catalog; changes written by other jobs since then are ignored. ``reread`` checks every
    catalog file, even if its size and modification time are unchanged.
    """
    previous_index = StoredIndex.find(spark, index_dir)
    stored_index = get_or_build_index(
        PRODUCTS.read(spark, products_path), index_dir, settings, reread=reread
    )
    index = stored_index.first_of_build.as_built
    neighbors = ann_top_k(
        SAVED_QUERIES.read(spark, queries_path), index, k, dim=settings.dim
    )
    hits = enrich_products(neighbors, index.lookup).withColumn(
        "similarity", to_distance(col("distance"))
    )
    summary = spark.sql(
        "SELECT ? AS rebuilt, ? AS version",
        [stored_index != previous_index, stored_index.version],
    )
    return {"hits": hits.drop("distance"), "summary": summary}


def refresh_ann_index(
    spark: SparkSession, products_path: str, index_dir: str, max_changed: float = 0.05
) -> Results:
    """Incrementally refresh a stored index after a few catalog files were added, replaced or removed.

    Column data is read only from the changed files, and only their products are written, as a patch. Searches
    then see an up-to-date index and skip the rebuild. If more than the fraction ``max_changed`` of the catalog
    differs from the last full build, this job rebuilds the index instead. In both cases the catalog is the
    sole source of truth for the index contents, and a streaming upsert job reapplies its feed.
    """
    previous_index = StoredIndex.open(spark, index_dir)
    stored_index = refresh_index(
        PRODUCTS.read(spark, products_path), previous_index, max_changed
    )
    outcome = (
        "unchanged"
        if stored_index == previous_index
        else "patched" if stored_index.is_patch else "rebuilt"
    )
    return {
        "summary": spark.sql(
            "SELECT ? AS outcome, ? AS version", [outcome, stored_index.version]
        )
    }


def search_index_exactly(
    spark: SparkSession, queries_path: str, index_dir: str, out_dir: str, k: int = TOP_K
) -> Results:
    """Write each saved query's exact nearest neighbors, pruning index lists that cannot contain one."""
    stored_index = StoredIndex.open(spark, index_dir)
    queries = SAVED_QUERIES.read(spark, queries_path)
    dim = stored_index.notes["settings"]["dim"]
    return {
        "hits": write_new(
            indexed_exact_top_k(queries, stored_index.load(), k, dim), f"{out_dir}/hits"
        )
    }


def search_index_by_radius(
    spark: SparkSession,
    queries_path: str,
    index_dir: str,
    out_dir: str,
    min_similarity: float = 0.6,
) -> Results:
    """Write all products that meet ``min_similarity`` for each saved query, pruning lists outside that radius."""
    stored_index = StoredIndex.open(spark, index_dir)
    queries = SAVED_QUERIES.read(spark, queries_path)
    dim = stored_index.notes["settings"]["dim"]
    with small_arrow_batches(spark):
        hits = list_index.indexed_radius_search(
            queries, stored_index.load(), min_similarity, dim
        )
        return {"hits": write_new(hits, f"{out_dir}/hits")}


def search_index_prefiltered(
    spark: SparkSession, queries_path: str, index_dir: str, out_dir: str
) -> Results:
    """Write each saved query's exact top matches above its price floor, pruning lists that cannot contain one."""
    stored_index = StoredIndex.open(spark, index_dir)
    queries = SAVED_QUERIES.read(spark, queries_path)
    dim = stored_index.notes["settings"]["dim"]
    return {
        "hits": write_new(
            list_index.indexed_prefiltered_search(queries, stored_index.load(), dim),
            f"{out_dir}/hits",
        )
    }


def assign_index_lists(
    spark: SparkSession,
    products_path: str,
    centroids_path: str,
    index_dir: str,
    dim: int = DIM,
) -> StoredIndex:
    """Write an IVF index using the given centroids, with unit vectors partitioned by list."""
    return build_index_from_centroids(
        PRODUCTS.read(spark, products_path),
        _read_centroids(spark, centroids_path, dim),
        index_dir,
        dim,
    )


def update_index_lists(
    spark: SparkSession, updates_path: str, index_dir: str
) -> Results:
    """Apply a feed of catalog changes to a stored index, and report the churn of each list."""
    stored_index = StoredIndex.open(spark, index_dir)
    previous_index = stored_index.load()
    feed = PRODUCT_UPDATES.read(spark, updates_path)
    change_log = stored_index.merged_changes
    change_log.write(change_log.count(), stored_index.changes_from(feed))
    return write_tables(
        stored_index.changes_folder,
        churn=updates.compute_list_churn(previous_index, stored_index.load()),
    )


def compact_index(spark: SparkSession, index_dir: str) -> StoredIndex:
    """Compact an index's stored changes into a new version, so that searches no longer merge them on read."""
    return StoredIndex.open(spark, index_dir).compact()


def expire_index_versions(
    spark: SparkSession, index_dir: str, keep: int = 2
) -> Results:
    """Expire all but the newest ``keep`` versions of an IVF index, and list the reclaimable directories.

    Nothing is deleted. A retained version also retains its catalog manifest, its stored changes, and the
    versions that it compacts or patches.
    """
    validate_keep(keep)
    latest_index = StoredIndex.open(spark, index_dir)
    retained_indexes = (
        replace(latest_index, version=version)
        for version in range(latest_index.version + 1)[-keep:]
    )
    required_versions = {
        dependency.version
        for index in retained_indexes
        for dependency in (index.first_of_build, index.base)
    }
    return expire_steps(
        SnapshotTable(spark, index_dir),
        keep,
        lambda version: replace(latest_index, version=version).folders,
        required_versions,
    )


def refine_centroids(
    spark: SparkSession,
    products_path: str,
    centroids_path: str,
    out_dir: str,
    passes: int = 10,
    dim: int = DIM,
) -> Results:
    """Fit the given centroids to the catalog. The output can be passed to any job that takes centroids."""
    products = _read_catalog(spark, products_path)
    centroids = _read_centroids(spark, centroids_path, dim)
    return write_tables(
        out_dir, centroids=clustering.refine_centroids(products, centroids, passes, dim)
    )


def split_oversized_lists(
    spark: SparkSession,
    products_path: str,
    centroids_path: str,
    out_dir: str,
    dim: int = DIM,
) -> Results:
    """Split the given centroids' lists into sublists of at most average size, and write each with its own centroid."""
    centroids = _read_centroids(spark, centroids_path, dim)
    members = checkpoint_with_stats(
        build_list_index(_read_catalog(spark, products_path), centroids, dim).members
    )
    max_list_size = max(1, math.ceil(members.count / max(1, centroids.count)))
    sublists = write_sorted(
        split_lists(members.rows, max_list_size).drop("similarity"),
        f"{out_dir}/lists",
        "list_id",
        "sublist",
    )
    sublist_centroids = mean_unit_vectors(
        sublists, "list_id", "sublist"
    ).withColumnRenamed("vector", "centroid")
    return {"lists": sublists, **write_tables(out_dir, centroids=sublist_centroids)}


def tune_ann_index(
    spark: SparkSession,
    products_path: str,
    queries_path: str,
    out_dir: str,
    target_recall: float = 0.95,
    dim: int = DIM,
) -> Results:
    """Find the cheapest index size, probe count and over-fetch that reach ``target_recall`` on the saved queries."""
    queries = SAVED_QUERIES.read(spark, queries_path)
    products = _read_catalog(spark, products_path)
    trials = write_table(
        tune_index(queries, products, target_recall, dim=dim), f"{out_dir}/trials"
    )
    return {"trials": trials, "summary": trials.where("chosen")}

"""Build a stored inverted file (IVF) index and keep it in sync with its catalog."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from nearshelf.defaults import DIM, SEED
from nearshelf.functions.vectors import l2_normalize
from nearshelf.jobs.index_store import StoredIndex
from nearshelf.operators.catalog import product_hash
from nearshelf.operators.clustering import LISTS_PER_CELL, Centroids, train_centroids
from nearshelf.operators.list_index import ListIndex, build_list_index
from nearshelf.operators.recall import calibrate_probe_counts
from nearshelf.operators.updates import snapshot_to_changes
from nearshelf.operators.vectors import repartition_small_scan, extract_product_vectors
from nearshelf.session import small_arrow_batches
from nearshelf.sources.manifest import Manifest
from nearshelf.sources.storage import (
    run_concurrently,
    checkpoint_with_stats,
    generate_unique_name,
)


@dataclass(frozen=True)
class BuildSettings:
    """Parameters that, together with the catalog, determine a trained index.

    ``n_lists``: defaults to the square root of the number of products.
    ``recall``, ``text_recall``: target recall@20 at the default probe counts, for in-distribution
    and out-of-distribution query vectors respectively.
    ``folder_per_list``: partition by list, which pays off from a few thousand products per list;
    otherwise lists share sorted files.
    ``lists_per_cell``: centroids are trained in coarse cells of at least this many lists; with fewer than
    twice as many lists there is a single cell, which is plain k-means.
    """

    n_lists: int | None = None
    seed: int = SEED
    recall: float = 0.98
    text_recall: float = 0.92
    folder_per_list: bool = False
    dim: int = DIM
    lists_per_cell: int = LISTS_PER_CELL


def _write_catalog_manifest(
    products: DataFrame,
    index_dir: str,
    dim: int,
    previous_manifest: Manifest | None = None,
) -> dict:
    """Write a manifest of the catalog's source files next to the index, and return the metadata that references it."""
    relative_path = f"manifests/{generate_unique_name()}"
    manifest = Manifest(products.sparkSession, f"{index_dir}/{relative_path}")
    fingerprint = manifest.record(products, product_hash(dim), previous_manifest)
    # Patches are always relative to a full build, so only full builds need to record each product's source file.
    if previous_manifest is None:
        manifest.record_keys(products, "row_id")
    return {"manifest": relative_path, "catalog": fingerprint._asdict()}


def build_index(
    products: DataFrame, index_dir: str, settings: BuildSettings
) -> StoredIndex:
    """Train an index and write it as the next version in ``index_dir``, with a manifest of its catalog."""
    repartitioned = repartition_small_scan(products)
    dim = settings.dim
    vectors = extract_product_vectors(repartitioned, dim=dim)

    def calibrate(index: ListIndex) -> ListIndex:
        return calibrate_probe_counts(
            index,
            source_metadata["catalog"]["rows"],
            settings.recall,
            settings.text_recall,
            dim,
        )

    with small_arrow_batches(products.sparkSession):
        source_metadata, centroids = run_concurrently(
            products.sparkSession,
            origin=lambda: _write_catalog_manifest(products, index_dir, dim),
            centroids=lambda: train_centroids(
                vectors, settings.n_lists, settings.seed, dim, settings.lists_per_cell
            ),
        ).values()
        metadata = {**source_metadata, "settings": asdict(settings), "learnt": True}
        return StoredIndex.save(
            build_list_index(repartitioned, centroids, dim),
            index_dir,
            metadata,
            calibrate,
        )


def build_index_from_centroids(
    products: DataFrame, centroids: Centroids, index_dir: str, dim: int
) -> StoredIndex:
    """Like ``build_index``, but use the given centroids and write unit vectors partitioned by list."""
    settings = asdict(BuildSettings(folder_per_list=True, dim=dim))
    metadata = {
        **_write_catalog_manifest(products, index_dir, dim),
        "settings": settings,
        "learnt": False,
    }
    index = build_list_index(repartition_small_scan(products), centroids, dim)
    normalized_members = index.members.withColumn("vector", l2_normalize("vector"))
    return StoredIndex.save(
        replace(index, members=normalized_members), index_dir, metadata
    )


def get_or_build_index(
    products: DataFrame,
    index_dir: str,
    settings: BuildSettings | None = None,
    dim: int = DIM,
    reread: bool = False,
) -> StoredIndex:
    """Return the stored index if it was built from this catalog's current rows; otherwise build a new one.

    The check reads only new or changed catalog files, or all files if ``reread`` is set. If ``settings`` is given,
    the index must also have been trained with those settings. Otherwise it keeps its own, except for ``dim``.
    """
    stored_index = StoredIndex.find(products.sparkSession, index_dir)
    if stored_index is None:
        return build_index(products, index_dir, settings or BuildSettings(dim=dim))
    stored_settings = BuildSettings(**stored_index.notes["settings"])
    target_settings = settings or replace(stored_settings, dim=dim)
    is_compatible = (
        target_settings == stored_settings
        and (settings is None or stored_index.notes["learnt"])
        and "manifest" in stored_index.notes
    )
    if is_compatible and stored_index.manifest.matches(
        products, product_hash(target_settings.dim), reread
    ):
        return stored_index
    return build_index(products, index_dir, target_settings)


def refresh_index(
    products: DataFrame, stored_index: StoredIndex, max_changed: float
) -> StoredIndex:
    """Return the stored index if it matches the catalog; otherwise patch it, keeping the same centroids.

    Products in new or changed files are upserted, and ids no longer present in any file are deleted.
    Unchanged files have no columns read and no ids shuffled. Once the cumulative changes since the last
    full build exceed the fraction ``max_changed`` of that build's catalog, the index is fully rebuilt instead.
    """
    settings = BuildSettings(**stored_index.notes["settings"])
    if stored_index.manifest.matches(products, product_hash(settings.dim)):
        return stored_index
    base_index = stored_index.base
    upserts = base_index.manifest.unknown_rows(products)
    displaced_keys = base_index.manifest.displaced_keys(products)
    # If the index has no record of each product's source file, fall back to comparing all ids.
    delete_candidates, current_rows = (
        (base_index.table("lookup"), products)
        if displaced_keys is None
        else (displaced_keys, upserts)
    )
    deleted_ids = checkpoint_with_stats(
        delete_candidates.select("row_id").join(
            current_rows.select("row_id").hint("merge"), "row_id", "anti"
        )
    )
    if (
        upserts.count() + deleted_ids.count
        <= max_changed * base_index.notes["catalog"]["rows"]
    ):
        deletes = deleted_ids.rows.withColumn("op", lit("delete"))
        source_metadata = _write_catalog_manifest(
            products, stored_index.index_dir, settings.dim, stored_index.manifest
        )
        return stored_index.patch(
            snapshot_to_changes(upserts).unionByName(deletes, allowMissingColumns=True),
            source_metadata,
        )
    if stored_index.notes["learnt"]:
        return build_index(products, stored_index.index_dir, settings)
    return build_index_from_centroids(
        products, base_index.as_built.centroids, stored_index.index_dir, settings.dim
    )

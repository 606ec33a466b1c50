"""Jobs that create, publish and update the stored catalog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, expr, when

from nearshelf.defaults import CATALOG_SIZE, DIM, SEED
from nearshelf.functions.vectors import is_valid_vector, vector_status
from nearshelf.jobs import Results
from nearshelf.jobs.feeds import Feed
from nearshelf.jobs.release_store import ReleaseStore
from nearshelf.operators import catalog, packed, releases, updates
from nearshelf.operators.catalog import DETAIL_COLUMNS
from nearshelf.operators.search import enrich_products
from nearshelf.operators.vectors import repartition_small_scan, unit_vectors
from nearshelf.sources.buckets import ROWS_PER_BUCKET, BucketTable
from nearshelf.sources.keyed import BucketedTable
from nearshelf.sources.ledger import SnapshotTable
from nearshelf.sources.retention import expire_steps
from nearshelf.sources.storage import write_new, write_table, write_tables
from nearshelf.sources.tables import PRODUCT_UPDATES, PRODUCTS


def generate_catalog(
    spark: SparkSession,
    out_dir: str,
    count: int = CATALOG_SIZE,
    dim: int = DIM,
    seed: int = SEED,
) -> Results:
    """Generate a synthetic catalog, write it with its unit vectors, and report its size."""
    catalog_df = write_table(
        catalog.generate_catalog(spark, count, dim, seed), f"{out_dir}/catalog"
    )
    derived_tables = write_tables(
        out_dir,
        unit_vectors=unit_vectors(catalog_df, dim),
        summary=catalog.profile_catalog(catalog_df, dim),
    )
    return {"catalog": catalog_df, **derived_tables}


def write_catalog(
    spark: SparkSession, products_path: str, out_dir: str, by_category: bool = False
) -> Results:
    """Write a catalog unchanged, optionally partitioned by category."""
    products = PRODUCTS.read(spark, products_path)
    if by_category:
        products = products.withColumn("category_folder", catalog.category_folder())
    return {
        "catalog": write_table(
            products, f"{out_dir}/catalog", "category_folder" if by_category else None
        )
    }


def publish_catalog(
    spark: SparkSession, products_path: str, out_dir: str, dim: int = DIM
) -> Results:
    """Publish the searchable products with their unit vectors, and quarantine the rest with a reason.

    The three tables are committed atomically as the next version of the output directory.
    """
    products = PRODUCTS.read(spark, products_path)
    is_valid = is_valid_vector("embedding", dim)
    tables = {
        "catalog": products.where(is_valid),
        "unit_vectors": unit_vectors(repartition_small_scan(products), dim),
        "quarantine": products.where(~is_valid).withColumn(
            "status", vector_status("embedding", dim)
        ),
    }
    return SnapshotTable(spark, out_dir).publish(tables)


def materialize_unit_vectors(
    spark: SparkSession, products_path: str, out_dir: str, dim: int = DIM
) -> Results:
    """Write the unit vector and norm of every searchable product."""
    return write_tables(
        out_dir,
        unit_vectors=unit_vectors(
            repartition_small_scan(PRODUCTS.read(spark, products_path)), dim
        ),
    )


def build_serving_tables(
    spark: SparkSession, products_path: str, out_dir: str, dim: int = DIM
) -> Results:
    """Write the vector matrix, product lookup and category index that an exact-search server loads.

    They are committed atomically as the next version of the output directory, so their row positions always match.
    """
    return SnapshotTable(spark, out_dir).publish(
        vars(catalog.serving_tables(PRODUCTS.read(spark, products_path), dim))
    )


def pack_catalog(
    spark: SparkSession, products_path: str, packed_dir: str, dim: int = DIM
) -> Results:
    """Write the searchable products as a new version, in the packed format optimized for exact search.

    The format uses eight bytes per component, so it is larger than a catalog of rounded embeddings.
    """
    products = repartition_small_scan(PRODUCTS.read(spark, products_path))
    with SnapshotTable(spark, packed_dir).next_step(dim=dim) as (version_dir, _):
        return {
            "catalog": write_new(
                packed.pack_catalog(products, dim), f"{version_dir}/catalog"
            )
        }


def build_product_lookup(
    spark: SparkSession, products_path: str, lookup_dir: str
) -> Results:
    """Write the product details as a new version of the lookup table, in sorted hash buckets keyed by ``row_id``."""
    details = PRODUCTS.read(spark, products_path).select("row_id", *DETAIL_COLUMNS)
    with SnapshotTable(spark, lookup_dir).next_step() as (version_dir, _):
        return {
            "lookup": BucketedTable.write(
                details, f"{version_dir}/lookup", details.count()
            ).rows
        }


def enrich_hits(
    spark: SparkSession, hits_path: str, lookup_dir: str, out_dir: str
) -> Results:
    """Join any table with a ``row_id`` to a stored product lookup, and write the result as a new table."""
    version_dir, _ = SnapshotTable(spark, lookup_dir).last()
    enriched = enrich_products(
        spark.read.parquet(hits_path),
        BucketedTable.open(spark, f"{version_dir}/lookup"),
    )
    return {"hits": write_new(enriched, f"{out_dir}/enriched_hits")}


def publish_catalog_releases(
    spark: SparkSession,
    products_path: str,
    updates_path: str,
    release_dir: str,
    dim: int = DIM,
) -> Results:
    """Publish the snapshot and each day of updates as releases of the searchable catalog; the latest goes live.

    The snapshot is written once. A day is rewritten only if its updates changed, e.g. due to late-arriving data.
    Expired releases stay expired. Readers see the previous run's releases until this run completes.
    """
    store = ReleaseStore(spark, release_dir)
    edition = store.publish(
        PRODUCTS.read(spark, products_path),
        PRODUCT_UPDATES.read(spark, updates_path),
        dim,
    )
    return {"releases": store.report(edition, "releases"), **store.release()}


def expire_catalog_releases(
    spark: SparkSession, release_dir: str, keep: int = 3
) -> Results:
    """Expire all releases except the live one and the newest ``keep``, and list the reclaimable directories.

    Nothing is deleted. Retained releases are rewritten so that they no longer depend on expired data, which
    takes one pass over the catalog whenever the oldest retained release changes. ``releases`` reports each
    release's status and its ``lost`` count: products that appear in no retained release. ``lost_products``
    lists those products. Idempotent: a rerun completes an interrupted expiry and is otherwise a no-op.
    """
    store = ReleaseStore(spark, release_dir)
    expiry_results = store.expire(keep)
    edition, current_release = store.live()
    lost_products = releases.lost_products(
        store.report(edition, "at_risk"), edition.surviving
    )
    release_no = col("release_no")
    status = when(release_no == current_release, "current").when(
        release_no.isin(edition.surviving), "kept"
    )
    release_report = (
        releases.build_release_days(spark, edition.days)
        .join(lost_products.groupBy("release_no").count(), "release_no", "left")
        .select(
            "release_no",
            "day",
            status.otherwise("expired").alias("status"),
            expr("coalesce(count, 0) AS lost"),
        )
    )
    return {
        "releases": release_report,
        "lost_products": lost_products,
        **expiry_results,
    }


def make_release_current(
    spark: SparkSession, release_dir: str, release_no: int
) -> Results:
    """Roll the live catalog back or forward to any unexpired release."""
    store = ReleaseStore(spark, release_dir)
    store.make_current(release_no)
    return store.release()


def merge_product_updates(
    spark: SparkSession,
    products_path: str,
    updates_path: str,
    out_dir: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    since: date | None = None,
    before: date | None = None,
) -> Results:
    """Merge a change feed of upserts and deletes into a new version of the catalog in the output directory.

    The first run starts from the snapshot. Later runs start from the latest committed version, which stays
    readable even if the merge fails. They rewrite only hash buckets in which an update supersedes the stored
    state, so duplicate and stale updates cause no rewrites. ``since`` (inclusive) and ``before`` (exclusive)
    restrict a multi-day feed to a date range.
    """
    catalog_table = BucketTable(
        spark, f"{out_dir}/catalog", rows_per_bucket=rows_per_bucket
    )
    feed = PRODUCT_UPDATES.read(spark, updates_path)
    version = catalog_table.count()
    if since is not None:
        feed = feed.where(expr("date(changed_at)") >= since)
    if before is not None:
        feed = feed.where(expr("date(changed_at)") < before)
    quarantine = write_table(
        updates.find_unknown_op_updates(feed), f"{out_dir}/quarantine/version={version}"
    )
    if version == 0:
        snapshot = PRODUCTS.read(spark, products_path)
        catalog_table.replace(
            updates.merge_changes(updates.snapshot_to_changes(snapshot), feed),
            snapshot.count(),
        )
    else:
        effective_updates = Feed.for_catalog(catalog_table, feed).winners
        catalog_table.rewrite(
            effective_updates,
            lambda state: updates.merge_changes(state, effective_updates),
        )
    return {
        "catalog": updates.live_products(catalog_table.read()),
        "quarantine": quarantine,
    }


def restore_catalog_version(
    spark: SparkSession, merged_dir: str, version: int
) -> Results:
    """Roll a merged catalog back or forward to any unexpired version, without copying data.

    The restored version is committed as a new version, which preserves history. Updates merged after it
    are treated as unapplied, so merging a feed that still contains them reapplies them.
    """
    catalog_table = BucketTable(spark, f"{merged_dir}/catalog")
    catalog_table.restore(version)
    summary = spark.sql(
        "SELECT ? AS restored, ? AS version", [version, catalog_table.count() - 1]
    )
    return {"catalog": updates.live_products(catalog_table.read()), "summary": summary}


def enrich_hits_from_version(
    spark: SparkSession,
    hits_path: str,
    merged_dir: str,
    out_dir: str,
    version: int | None = None,
) -> Results:
    """Join any table with a ``row_id`` to one version of a merged catalog, and write the result as a new table.

    Only buckets matching the hits are read. Hits on products missing or deleted in that version are dropped.
    """
    hits = spark.read.parquet(hits_path)
    state = BucketTable(spark, f"{merged_dir}/catalog").around(
        hits.selectExpr("bigint(row_id) AS row_id"), version
    )
    return {
        "hits": write_new(
            enrich_products(hits, updates.live_products(state)),
            f"{out_dir}/enriched_hits",
        )
    }


def diff_catalog_versions(
    spark: SparkSession,
    merged_dir: str,
    out_dir: str,
    old: int | None = None,
    new: int | None = None,
    dim: int = DIM,
) -> Results:
    """Write the products that differ between two versions of a merged catalog, by default the latest two.

    The diff is what a server or index has to reload, and excludes the many no-op updates.
    Buckets shared by both versions are not read. The output directory must not contain a previous diff.
    """
    catalog_table = BucketTable(spark, f"{merged_dir}/catalog")
    new = catalog_table.count() - 1 if new is None else new
    snapshots = map(
        updates.live_products,
        catalog_table.unshared(new - 1 if old is None else old, new),
    )
    differences = write_new(
        updates.diff_catalogs(*snapshots, dim), f"{out_dir}/differences"
    )
    count_exprs = (
        f"count_if(change = '{change_type}') AS {change_type}"
        for change_type in ("added", "removed", "reembedded", "edited")
    )
    return {"differences": differences, "summary": differences.selectExpr(*count_exprs)}


def expire_catalog_versions(
    spark: SparkSession, out_dir: str, keep: int = 3
) -> Results:
    """Expire a merged catalog's older versions, and list the reclaimable buckets. Nothing is deleted."""
    return expire_steps(BucketTable(spark, f"{out_dir}/catalog"), keep)

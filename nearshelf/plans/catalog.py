"""Queries that read, publish, profile and update the product catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, lit, when

from nearshelf.defaults import DIM
from nearshelf.functions import vectors
from nearshelf.jobs import catalog as jobs
from nearshelf.jobs.release_store import ReleaseStore
from nearshelf.operators import catalog, updates
from nearshelf.operators import vectors as vector_tables
from nearshelf.operators.catalog import DETAIL_COLUMNS
from nearshelf.operators.joins import lookup_join
from nearshelf.sources.storage import new_scratch_dir
from nearshelf.sources.tables import PRODUCT_UPDATES, PRODUCTS


def _dim() -> Column:
    return array_size("embedding").alias("dim")


def _norm() -> Column:
    return vectors.l2_norm("embedding").alias("norm")


def _select_searchable(products: DataFrame, *keep_cols: str) -> DataFrame:
    return vector_tables.extract_vectors(products, "embedding", "row_id", *keep_cols)


def _describe_products(products: DataFrame) -> DataFrame:
    finite_count = vectors.count_finite_components("embedding").alias(
        "finite_components"
    )
    return products.select("row_id", *DETAIL_COLUMNS, _dim(), finite_count)


def generate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic catalog the size of the real one and return it with its stored vectors' norms."""
    outputs = jobs.generate_catalog(
        spark, new_scratch_dir(spark), PRODUCTS.load(spark, data_dir).count()
    )
    unit_norms = outputs["unit_vectors"].select(
        "row_id", vectors.l2_norm("unit").alias("unit_norm")
    )
    return (
        outputs["catalog"]
        .select("row_id", *DETAIL_COLUMNS, _dim(), _norm())
        .join(unit_norms, "row_id")
    )


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the products using the declared schema, with each embedding's length and finite component count."""
    return _describe_products(PRODUCTS.load(spark, data_dir))


def write_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog as Parquet and read it back."""
    return _describe_products(
        jobs.write_catalog(spark, PRODUCTS.path(data_dir), new_scratch_dir(spark))[
            "catalog"
        ]
    )


def write_catalog_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog partitioned by category and read it back."""
    outputs = jobs.write_catalog(
        spark, PRODUCTS.path(data_dir), new_scratch_dir(spark), by_category=True
    )
    return _describe_products(outputs["catalog"])


def publish_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog and return each product's status: ``ok`` or the reason it was quarantined."""
    outputs = jobs.publish_catalog(
        spark, PRODUCTS.path(data_dir), new_scratch_dir(spark)
    )
    published = outputs["catalog"].select(
        "row_id", "product_id", lit("ok").alias("status"), _dim(), _norm()
    )
    rejected = outputs["quarantine"].select("row_id", "product_id", "status", _dim())
    return published.unionByName(rejected, allowMissingColumns=True)


def materialize_unit_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the norm and unit vector of each searchable product."""
    return jobs.materialize_unit_vectors(
        spark, PRODUCTS.path(data_dir), new_scratch_dir(spark)
    )["unit_vectors"]


def build_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three serving tables and join them into one row per searchable product."""
    outputs = jobs.build_serving_tables(
        spark, PRODUCTS.path(data_dir), new_scratch_dir(spark)
    )
    return (
        outputs["lookup"]
        .join(outputs["vectors"].select("position", _norm()), "position")
        .join(outputs["category_index"].drop("category"), "position")
        .select("row_id", "position", *DETAIL_COLUMNS, "norm", "category_position")
    )


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's row counts, embedding dimensions and logical size."""
    return catalog.profile_catalog(PRODUCTS.load(spark, data_dir))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's row ids, in chunks."""
    return catalog.category_index(PRODUCTS.load(spark, data_dir))


def extract_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, fixed-length vectors used for search."""
    return _select_searchable(PRODUCTS.load(spark, data_dir))


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L2-normalized embedding of each searchable product."""
    searchable = _select_searchable(PRODUCTS.load(spark, data_dir))
    return searchable.select("row_id", vectors.l2_normalize("vector").alias("unit"))


def cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each searchable product's cosine similarity to its category centroid."""
    searchable = _select_searchable(PRODUCTS.load(spark, data_dir), "category")
    centroids = vector_tables.mean_unit_vectors(searchable, "category").selectExpr(
        "category", "vector AS centre"
    )
    joined = lookup_join(
        vector_tables.repartition_small_scan(searchable), centroids, ["category"]
    )
    similarity = vectors.cosine_similarity("vector", "centre").alias("similarity")
    return joined.select("row_id", "category", similarity)


def cosine_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine distance between each updated product's snapshot and latest embeddings."""
    before = _select_searchable(PRODUCTS.load(spark, data_dir))
    updated_products = updates.live_products(
        updates.latest_changes(PRODUCT_UPDATES.load(spark, data_dir))
    )
    after = _select_searchable(updated_products, "update_id").withColumnRenamed(
        "vector", "updated"
    )
    distance = vectors.cosine_distance("vector", "updated").alias("distance")
    return lookup_join(before, after, ["row_id"]).select(
        "row_id", "update_id", distance
    )


def filter_min_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that pass the minimum price filter for recommendations."""
    return catalog.filter_min_price(PRODUCTS.load(spark, data_dir)).select(
        "row_id", *DETAIL_COLUMNS
    )


def merge_product_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored catalog and return the result."""
    paths = PRODUCTS.path(data_dir), PRODUCT_UPDATES.path(data_dir)
    merged = jobs.merge_product_updates(spark, *paths, new_scratch_dir(spark))[
        "catalog"
    ]
    norm = when(
        vectors.is_valid_vector("embedding"), vectors.l2_norm("embedding")
    ).alias("norm")
    return merged.select("row_id", *DETAIL_COLUMNS, norm, "update_id")


def _build_two_version_catalog(spark: SparkSession, data_dir: str) -> str:
    """Write a merged catalog and return its path. Version 0 excludes the latest day's updates; version 1 adds them."""
    paths = (PRODUCTS.path(data_dir), PRODUCT_UPDATES.path(data_dir))
    catalog_dir = new_scratch_dir(spark)
    valid_updates = PRODUCT_UPDATES.load(spark, data_dir).where(updates.IS_KNOWN_OP)
    (latest_date,) = valid_updates.selectExpr("max(date(changed_at))").first()
    jobs.merge_product_updates(spark, *paths, catalog_dir, before=latest_date)
    jobs.merge_product_updates(spark, *paths, catalog_dir, since=latest_date)
    return catalog_dir


def diff_catalog_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the stored catalog before and after the latest day's updates, reading the rewritten buckets."""
    catalog_dir = _build_two_version_catalog(spark, data_dir)
    return jobs.diff_catalog_versions(spark, catalog_dir, catalog_dir)["differences"]


def restore_catalog_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the merge of the latest day's updates and return the restored catalog."""
    restored = jobs.restore_catalog_version(
        spark, _build_two_version_catalog(spark, data_dir), 0
    )["catalog"]
    return restored.select("row_id", *DETAIL_COLUMNS, "update_id")


def publish_catalog_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily catalog releases and summarize how each differs from the previous one."""
    paths = PRODUCTS.path(data_dir), PRODUCT_UPDATES.path(data_dir)
    return jobs.publish_catalog_releases(spark, *paths, new_scratch_dir(spark))[
        "releases"
    ]


def expire_catalog_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back to the first day's release, expire all but it and the latest three, and summarize each release."""
    store = ReleaseStore(spark, new_scratch_dir(spark))
    published = store.publish(
        PRODUCTS.load(spark, data_dir), PRODUCT_UPDATES.load(spark, data_dir), DIM
    )
    store.make_current(min(1, len(published.days) - 1))
    releases = jobs.expire_catalog_releases(spark, store.folder, keep=3)["releases"]

    def summarize_release(release_no: int) -> DataFrame:
        tables = store.release(release_no)
        norms = tables["vectors"].select(_norm())
        categories = (
            tables["category_index"]
            .select("category")
            .distinct()
            .selectExpr("true AS is_category")
        )
        return norms.unionByName(categories, allowMissingColumns=True).selectExpr(
            f"{release_no} AS release_no",
            "count(norm) AS size",
            "count(is_category) AS categories",
            "coalesce(sum(norm), 0d) AS norm_sum",
        )

    release_stats = reduce(
        DataFrame.union, map(summarize_release, store.live()[0].surviving)
    )
    joined = releases.join(release_stats, "release_no", "left")
    return joined.select(
        "release_no", "day", "status", "size", "categories", "norm_sum", "lost"
    )


def embedding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine distance between each upsert's embedding and the previous valid version."""
    return updates.embedding_drift(
        PRODUCTS.load(spark, data_dir), PRODUCT_UPDATES.load(spark, data_dir)
    )

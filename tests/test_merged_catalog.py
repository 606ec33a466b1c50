"""Tests for the merged catalog: streaming merges, zero-copy rollback and reads pruned to the search hits."""

import pytest

from nearshelf.jobs import catalog
from nearshelf.sources.tables import PRODUCT_UPDATES, PRODUCTS
from nearshelf.streaming.catalog import stream_catalog_merges
from tests.support import list_data_files, collect_sorted_tuples, write_rows
from tests.test_retention import (
    expected_catalog_on,
    product,
    delete_reclaimable_dirs,
    update,
)

SNAPSHOT = [product(row_id) for row_id in range(200)]
EARLY_UPDATES = [
    update(3, "delete", 1),
    update(3, "upsert", 2),
    update(3, "upsert", 200),
]
LATER_UPDATES = [update(5, "upsert", 1), update(5, "delete", 2), update(5, "upsert", 3)]


def collect_catalog(outputs):
    return collect_sorted_tuples(outputs["catalog"], "row_id", "category", "embedding")


def merge(spark, base_dir, updates):
    paths = (
        write_rows(base_dir, PRODUCTS, SNAPSHOT),
        write_rows(base_dir, PRODUCT_UPDATES, updates),
        f"{base_dir}/merged",
    )
    return catalog.merge_product_updates(spark, *paths, rows_per_bucket=10)


def test_rollback_is_zero_copy_survives_expiry_and_allows_replaying_updates(
    spark, tmp_path
):
    merged_dir = f"{tmp_path}/merged"
    merge(spark, tmp_path, EARLY_UPDATES)
    merge(spark, tmp_path, LATER_UPDATES)
    files = list_data_files(f"{merged_dir}/catalog")
    merge(spark, tmp_path, EARLY_UPDATES + LATER_UPDATES)
    restored = catalog.restore_catalog_version(spark, merged_dir, 0)
    assert list_data_files(f"{merged_dir}/catalog") == files and tuple(
        restored["summary"].first()
    ) == (0, 3)

    delete_reclaimable_dirs(catalog.expire_catalog_versions(spark, merged_dir, keep=1))
    assert collect_catalog(restored) == expected_catalog_on(3, SNAPSHOT, EARLY_UPDATES)
    for version in (-1, 1, 4):
        with pytest.raises(ValueError, match=f"does not hold version {version}"):
            catalog.restore_catalog_version(spark, merged_dir, version)
    assert collect_catalog(
        merge(spark, tmp_path, LATER_UPDATES)
    ) == expected_catalog_on(5, SNAPSHOT, EARLY_UPDATES + LATER_UPDATES)

"""Tests that the manifest keeps an index in sync with its catalog without rereading unchanged files."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from nearshelf.jobs import index, recommend
from nearshelf.operators.catalog import product_hash
from nearshelf.sources.manifest import Manifest
from nearshelf.sources.tables import (
    PRODUCT_UPDATES,
    PRODUCTS,
    SAVED_QUERIES,
    SEARCH_REQUESTS,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    load_catalog_vectors,
    get_file_mtimes,
    corrupt_parquet_columns,
    read_rows,
    collect_dicts,
    unnoticed,
    write_rows,
)


def make_products(*row_ids, component=1.0):
    return [{"row_id": row_id, "embedding": [component, 2.0]} for row_id in row_ids]


class ManifestFixture:
    """A catalog directory of three Parquet files (one with no rows) and its manifest."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = Path(folder, "a catalog's 100%")
        self.folder.mkdir()
        for name, rows in {
            "a": make_products(1, 2),
            "b": make_products(3, 4),
            "none": [],
        }.items():
            self.write(name, rows)
        self.manifest = Manifest(spark, f"{folder}/manifest")
        self.content = self.manifest.record(
            PRODUCTS.read(spark, str(self.folder)), product_hash(2)
        )

    def write(self, name, rows):
        pq.write_table(
            make_arrow_table(PRODUCTS, rows), self.folder / name, compression="none"
        )

    def matches(self, **options):
        return self.manifest.matches(
            PRODUCTS.read(self.spark, str(self.folder)), product_hash(2), **options
        )


@pytest.fixture
def catalog(spark, tmp_path):
    return ManifestFixture(spark, tmp_path)


def test_reads_only_new_or_changed_files_and_caches_matches(catalog):
    corrupt_parquet_columns(catalog.folder / "a")
    assert catalog.content.rows == 4 and catalog.matches()
    catalog.write("b", make_products(4))
    catalog.write("c", make_products(3))
    assert catalog.matches()
    corrupt_parquet_columns(catalog.folder / "c")
    assert catalog.matches()
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        catalog.matches(reread=True)


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("b", make_products(3, 4, component=1.5)),
        ("b", []),
        ("c", make_products(5)),
        ("c", make_products(4)),
    ],
)
def test_detects_changed_deleted_added_and_duplicate_rows(catalog, name, rows):
    catalog.write(name, rows)
    assert not catalog.matches()


def test_reread_detects_change_with_same_file_size_and_mtime(catalog):
    with unnoticed(catalog.folder / "a"):
        catalog.write("a", make_products(1, 2, component=1.5))
    assert catalog.matches() and not catalog.matches(reread=True)


def test_reads_all_changed_files_when_file_list_exceeds_broadcast_limit(
    catalog, limits
):
    catalog.write("b", make_products(4, 3))
    with limits(broadcast_bytes=0):
        assert catalog.matches()


def test_second_search_does_not_scan_catalog_or_rewrite_index(
    spark, small_dir, tmp_path
):
    products_path = write_rows(tmp_path, PRODUCTS, read_rows(small_dir, PRODUCTS))

    def run_search(out_name):
        dirs = f"{tmp_path}/index", f"{tmp_path}/{out_name}"
        return collect_dicts(
            recommend.recommend_ann(
                spark, SEARCH_REQUESTS.path(small_dir), products_path, *dirs
            )["hits"]
        )

    first_hits = run_search("first")
    index_mtimes = get_file_mtimes(tmp_path / "index")
    corrupt_parquet_columns(products_path)
    assert_same_rows(run_search("second"), first_hits)
    assert get_file_mtimes(tmp_path / "index") == index_mtimes


def test_sync_searches_input_catalog_and_ignores_later_index_updates(
    spark, small_dir, tmp_path
):
    index_dir = f"{tmp_path}/index"

    def sync_index():
        outputs = index.sync_ann_index(
            spark, PRODUCTS.path(small_dir), SAVED_QUERIES.path(small_dir), index_dir
        )
        return outputs["summary"].first().rebuilt, collect_dicts(outputs["hits"])

    (_, first_hits), upsert_fields = sync_index(), {
        "op": "upsert",
        "changed_at": datetime(2026, 2, 2),
    }
    upserts = [
        row | upsert_fields | {"row_id": -n, "update_id": n}
        for n, row in enumerate(load_catalog_vectors(small_dir).rows, 1)
    ]
    index.update_index_lists(
        spark, write_rows(tmp_path, PRODUCT_UPDATES, upserts[::2]), index_dir
    )
    index.compact_index(spark, index_dir)
    index.update_index_lists(
        spark, write_rows(tmp_path, PRODUCT_UPDATES, upserts[1::2]), index_dir
    )
    rebuilt, second_hits = sync_index()
    assert not rebuilt
    assert_same_rows(second_hits, first_hits)

"""Test that an incremental index refresh processes only changed catalog files and matches a full rebuild."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from nearshelf.functions.matrices import find_nearest_indices
from nearshelf.jobs import index
from nearshelf.jobs.index_build import get_or_build_index
from nearshelf.jobs.index_store import StoredIndex
from nearshelf.sources import manifest
from nearshelf.sources.tables import LIST_CENTROIDS, PRODUCT_UPDATES, PRODUCTS
from tests.support import (
    make_arrow_table,
    make_clustered_vectors,
    corrupt_parquet_columns,
    stopping_after,
    collect_sorted_tuples,
    normalize_rows,
    unnoticed,
    write_rows,
)
from tests.test_retention import delete_reclaimable_dirs

DIM = 8
CENTROIDS = make_clustered_vectors(4, topics=4, dim=DIM, noise=0)


def make_products(row_ids, seed=0):
    vectors = make_clustered_vectors(len(row_ids), 4, DIM, 0.3, seed).tolist()
    return [
        {"row_id": row_id, "price": float(seed), "embedding": vector}
        for row_id, vector in zip(row_ids, vectors)
    ]


class IndexedCatalogFixture:
    """A multi-file catalog and an index built from it with fixed centroids."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.files = {}
        self.catalog = folder / "catalog"
        self.index = f"{folder}/index"
        self.catalog.mkdir()
        self.publish(
            bulk=make_products(range(100)), small=make_products(range(100, 104))
        )
        centroids = [
            {"list_id": list_id, "centroid": centroid}
            for list_id, centroid in enumerate(CENTROIDS.tolist())
        ]
        paths = str(self.catalog), write_rows(folder, LIST_CENTROIDS, centroids)
        index.assign_index_lists(spark, *paths, self.index, DIM)

    def publish(self, **files):
        self.files |= files
        for file_name, rows in files.items():
            pq.write_table(
                make_arrow_table(PRODUCTS, rows),
                self.catalog / file_name,
                use_dictionary=False,
            )

    def spoil_embeddings(self, file_name):
        """Corrupt only the file's embedding column, so that a job fails only if it reads that column."""
        path = self.catalog / file_name
        column_chunk = (
            pq.read_metadata(path)
            .row_group(0)
            .column(PRODUCTS.names.index("embedding"))
        )
        with unnoticed(path), path.open("r+b") as file:
            file.seek(column_chunk.data_page_offset)
            file.write(b"\xff" * column_chunk.total_compressed_size)

    def refresh(self, max_changed=0.1):
        results = index.refresh_ann_index(
            self.spark, str(self.catalog), self.index, max_changed
        )
        return results["summary"].first().outcome

    @property
    def stored(self):
        return StoredIndex.open(self.spark, self.index)

    def check(self, ann_index, without=()):
        rows = [
            row
            for file_rows in self.files.values()
            for row in file_rows
            if row["row_id"] not in without
        ]
        searchable_rows = sorted(
            (row["row_id"], row["embedding"]) for row in rows if row["embedding"]
        )
        list_ids = find_nearest_indices(
            normalize_rows([vector for _, vector in searchable_rows]),
            normalize_rows(CENTROIDS),
        )[:, 0]
        assert collect_sorted_tuples(ann_index.members, "row_id", "list_id") == [
            (row[0], list_id) for row, list_id in zip(searchable_rows, list_ids)
        ]
        assert collect_sorted_tuples(ann_index.lookup, "row_id", "price") == sorted(
            (row["row_id"], row["price"]) for row in rows
        )


@pytest.fixture
def shop(spark, tmp_path):
    return IndexedCatalogFixture(spark, tmp_path)


def test_refresh_processes_only_changed_files_and_patched_index_is_reused(spark, shop):
    shop.spoil_embeddings("bulk")
    assert shop.refresh() == "unchanged"
    shop.publish(
        small=[
            *make_products([101, 200], seed=1),
            {"row_id": 102, "price": 1.0, "embedding": None},
        ]
    )
    with stopping_after(0):
        shop.refresh()
    assert shop.stored.version == 0 and shop.refresh() == "patched"
    shop.check(shop.stored.load())

    shop.publish(further=make_products([100, 300], seed=2))
    assert shop.refresh() == "patched" and shop.stored.base.version == 0
    shop.check(shop.stored.load())
    assert collect_sorted_tuples(shop.stored.table("patch"), "row_id") == [
        (n,) for n in (100, 101, 102, 103, 200, 300)
    ]
    assert (
        get_or_build_index(
            PRODUCTS.read(spark, str(shop.catalog)), shop.index, dim=DIM
        ).version
        == 2
    )


def test_patched_index_accepts_updates_and_retains_base_until_full_rebuild(
    spark, shop, tmp_path
):
    shop.publish(small=make_products([101, 200], seed=1))
    shop.refresh()
    delete_event = {
        "update_id": 1,
        "row_id": 200,
        "op": "delete",
        "changed_at": datetime(2026, 2, 2),
    }
    index.update_index_lists(
        spark, write_rows(tmp_path, PRODUCT_UPDATES, [delete_event]), shop.index
    )
    compacted_index = index.compact_index(spark, shop.index)
    assert index.expire_index_versions(spark, shop.index, keep=1)[
        "reclaimable"
    ].isEmpty()
    shop.check(compacted_index.load(), without=[200])

    shop.publish(further=make_products(range(300, 320), seed=2))
    assert shop.refresh() == "rebuilt"
    delete_reclaimable_dirs(index.expire_index_versions(spark, shop.index, keep=1))
    assert (
        not list(tmp_path.glob("index/patches/*"))
        and len(list(tmp_path.glob("index/version=*"))) == 1
    )
    shop.check(shop.stored.load())


@pytest.mark.parametrize("named_paths", [1000, 0])
def test_refresh_detects_deletes_without_reading_ids_from_unchanged_files(
    shop, monkeypatch, named_paths
):
    monkeypatch.setattr(manifest, "_NAMED_PATHS", named_paths)
    corrupt_parquet_columns(shop.catalog / "bulk")
    shop.publish(small=[], moved=make_products([103], seed=1))
    assert shop.refresh() == "patched"
    patch_rows = collect_sorted_tuples(shop.stored.table("patch"), "row_id", "op")
    assert patch_rows == [
        (100, "delete"),
        (101, "delete"),
        (102, "delete"),
        (103, "upsert"),
    ]


def test_refresh_compares_all_ids_when_manifest_has_no_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(manifest.Manifest, "record_keys", lambda *_: None)
    shop = IndexedCatalogFixture(spark, tmp_path)
    shop.publish(small=make_products([101, 200], seed=1))
    assert shop.refresh() == "patched"
    shop.check(shop.stored.load())

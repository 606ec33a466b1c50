"""Releases and versions are stored incrementally, and expiry reclaims exactly the data no retained version needs."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from nearshelf.jobs import catalog, index
from nearshelf.jobs.index_store import StoredIndex
from nearshelf.jobs.release_store import ReleaseStore
from nearshelf.jobs.versions import expire_versions
from nearshelf.sources.ledger import SnapshotTable
from nearshelf.sources.retention import expire_steps
from nearshelf.sources.tables import LIST_CENTROIDS, PRODUCT_UPDATES, PRODUCTS
from nearshelf.streaming.batches import expire_stream_batches
from nearshelf.streaming.requests import RESPONSES_OUTPUT, TOP_QUERIES_OUTPUT
from tests.support import (
    list_data_files,
    get_file_mtimes,
    corrupt_parquet_columns,
    stopping_after,
    collect_sorted_tuples,
    write_rows,
)


def product(row_id, component=0.0):
    return {
        "row_id": row_id,
        "product_id": f"p{row_id}",
        "category": f"c{component}",
        "embedding": [component],
    }


def update(day, op, row_id):
    change_fields = {
        "update_id": 10**6 * day + row_id,
        "op": op,
        "changed_at": datetime(2026, 2, day),
    }
    return product(row_id, float(day)) | change_fields


SNAPSHOT = [product(1), product(2), product(3)]
UPDATES = [
    update(2, "delete", 1),
    update(2, "upsert", 2),
    update(4, "upsert", 4),
    update(4, "upsert", 2),
    update(6, "delete", 4),
    update(6, "delete", 3),
    update(8, "upsert", 2),
]


def expected_catalog_on(day, snapshot, updates):
    rows_by_id = {row["row_id"]: row for row in snapshot}
    for change in sorted(updates, key=lambda change: change["changed_at"]):
        if change["changed_at"].day <= day:
            rows_by_id[change["row_id"]] = change
    active_rows = (row for row in rows_by_id.values() if row.get("op") != "delete")
    return sorted(
        (row["row_id"], row["category"], row["embedding"]) for row in active_rows
    )


def delete_reclaimable_dirs(results):
    """Delete the directories listed as reclaimable, simulating external storage cleanup."""
    reclaimable_dirs = (
        Path(results["summary"].first().listed_in).read_text().splitlines()
    )
    assert [(folder,) for folder in reclaimable_dirs] == collect_sorted_tuples(
        results["reclaimable"], "folder"
    )
    for folder in reclaimable_dirs:
        shutil.rmtree(folder)


class VersionedCatalogFixture:
    def __init__(self, spark, folder):
        self.spark = spark
        self.inputs = folder
        self.store = ReleaseStore(spark, f"{folder}/releases")
        self.snapshot = write_rows(folder, PRODUCTS, SNAPSHOT)

    def publish(self, updates):
        paths = (
            self.snapshot,
            write_rows(self.inputs, PRODUCT_UPDATES, updates),
            self.store.folder,
        )
        return sorted(
            catalog.publish_catalog_releases(self.spark, *paths, dim=1)[
                "releases"
            ].collect()
        )

    def expire(self, keep):
        return catalog.expire_catalog_releases(self.spark, self.store.folder, keep)

    def content(self, release_no=None):
        tables = self.store.release(release_no)
        joined_df = tables["lookup"].join(
            tables["category_index"], ["row_id", "category"], "full"
        )
        return collect_sorted_tuples(
            joined_df.join(tables["vectors"], "row_id", "full"),
            "row_id",
            "category",
            "embedding",
        )

    def vector_files(self):
        return set(Path(self.store.folder).glob("segments/*/changes/*/part-*"))

    def stored_vectors(self, files=None):
        rows = (
            row
            for path in files or self.vector_files()
            for row in pq.ParquetFile(path).read().to_pylist()
        )
        return sorted(
            (row["row_id"], *row["embedding"]) for row in rows if row["embedding"]
        )


@pytest.fixture
def releases(spark, tmp_path):
    return VersionedCatalogFixture(spark, tmp_path)


def test_rerun_writes_only_changed_days_without_reading_snapshot_columns(releases):
    initial_releases = releases.publish(UPDATES)
    initial_mtimes = get_file_mtimes(releases.store.folder)
    initial_vector_files = releases.vector_files()
    corrupt_parquet_columns(releases.snapshot)
    assert (
        releases.publish(UPDATES[::-1] + UPDATES[:2]) == initial_releases
        and get_file_mtimes(releases.store.folder) == initial_mtimes
    )

    extended_updates = [*UPDATES, update(3, "upsert", 7), update(8, "upsert", 8)]
    assert [row.size for row in releases.publish(extended_updates)] == [
        3,
        2,
        3,
        4,
        2,
        3,
    ]
    assert releases.stored_vectors(releases.vector_files() - initial_vector_files) == [
        (2, 8.0),
        (7, 3.0),
        (8, 8.0),
    ]
    assert releases.content(3) == expected_catalog_on(4, SNAPSHOT, extended_updates)

    write_rows(releases.inputs, PRODUCTS, [product(9)])
    releases.publish(extended_updates)
    assert releases.content() == expected_catalog_on(8, [product(9)], extended_updates)


def test_expiry_retains_current_and_latest_releases_and_reclaims_the_rest(releases):
    published = releases.publish(UPDATES)
    store = releases.store
    store.make_current(1)
    unmanaged_file = Path(store.folder, "segments", "notes.txt")
    unmanaged_file.write_text("mine")
    for steps in (0, 1):
        with stopping_after(steps):
            releases.expire(keep=1)
    assert releases.content(2) == expected_catalog_on(4, SNAPSHOT, UPDATES)

    mtimes_before = get_file_mtimes(store.folder)
    expired = releases.expire(keep=1)
    assert collect_sorted_tuples(
        expired["releases"], "release_no", "status", "lost"
    ) == [
        (0, "expired", 1),
        (1, "current", 0),
        (2, "expired", 1),
        (3, "expired", 0),
        (4, "kept", 0),
    ]
    assert collect_sorted_tuples(
        expired["lost_products"], "release_no", "product_id"
    ) == [(0, "p1"), (2, "p4")]
    mtimes_after = get_file_mtimes(store.folder)
    releases.expire(keep=1)
    assert (
        mtimes_before.items() <= mtimes_after.items()
        and get_file_mtimes(store.folder) == mtimes_after
    )

    delete_reclaimable_dirs(expired)
    referenced_files = {
        path
        for folder in store.live()[0].folders
        for path in list_data_files(f"{store.folder}/{folder}")
    }
    assert releases.stored_vectors(releases.vector_files() & referenced_files) == [
        (2, 2.0),
        (2, 8.0),
        (3, 0.0),
    ]
    assert (
        releases.content() == expected_catalog_on(2, SNAPSHOT, UPDATES)
        and unmanaged_file.exists()
    )
    for operation in (store.release, store.make_current):
        with pytest.raises(ValueError, match="release 2 .* has expired"):
            operation(2)

    existing_vector_files = releases.vector_files()
    extended_updates = [*UPDATES, update(9, "upsert", 4)]
    republished = releases.publish(extended_updates)
    assert republished[:5] == published and tuple(republished[5]) == (
        5,
        date(2026, 2, 9),
        2,
        2,
        1,
        0,
        0,
        0,
    )
    assert releases.stored_vectors(releases.vector_files() - existing_vector_files) == [
        (4, 9.0)
    ]
    expired = releases.expire(keep=2)
    assert collect_sorted_tuples(expired["lost_products"], "release_no", "row_id") == [
        (0, 1),
        (0, 3),
        (1, 3),
        (2, 3),
    ]
    delete_reclaimable_dirs(expired)
    store.make_current(4)
    assert (releases.content(), releases.content(5)) == (
        expected_catalog_on(8, SNAPSHOT, extended_updates),
        expected_catalog_on(9, SNAPSHOT, extended_updates),
    )


def test_expiry_rejects_zero_retention_and_empty_store(releases):
    with pytest.raises(ValueError, match="at least 1"):
        releases.expire(keep=0)
    with pytest.raises(FileNotFoundError, match="no live release"):
        releases.expire(keep=3)


def test_retained_index_version_keeps_its_build_changes_and_manifest(spark, tmp_path):
    centroids = [{"list_id": 0, "centroid": [1.0]}]
    paths = write_rows(tmp_path, PRODUCTS, SNAPSHOT), write_rows(
        tmp_path, LIST_CENTROIDS, centroids
    )
    folder = f"{tmp_path}/index"
    old_index, _ = (
        index.assign_index_lists(spark, *paths, folder, dim=1) for _ in range(2)
    )
    index.update_index_lists(
        spark, write_rows(tmp_path, PRODUCT_UPDATES, UPDATES), folder
    )
    index.compact_index(spark, folder)
    expired = index.expire_index_versions(spark, folder, keep=1)
    assert collect_sorted_tuples(expired["reclaimable"], "folder") == [
        (old_index.manifest.folder,),
        (old_index.folder,),
    ]
    delete_reclaimable_dirs(expired)
    stored_index = StoredIndex.open(spark, folder)
    assert (
        collect_sorted_tuples(stored_index.load().members, "row_id") == [(2,)]
        and stored_index.first_of_build.as_built.members.count() == 3
    )
    with pytest.raises(ValueError, match="expired"):
        old_index.table("lists")
    with pytest.raises(ValueError, match="share storage"):
        expire_versions(spark, folder)


def test_snapshot_versions_expire_and_next_run_completes_interrupted_expiry(
    spark, tmp_path
):
    versions = SnapshotTable(spark, str(tmp_path))
    for size in (1, 2, 3):
        versions.publish({"ids": spark.range(size, numPartitions=1)})
    (tmp_path / "version=notes").mkdir()
    with stopping_after(0):
        expire_versions(spark, versions.folder, keep=1)
    expired = expire_versions(spark, versions.folder, keep=2)
    assert collect_sorted_tuples(expired["reclaimable"], "folder") == [
        (versions.path(0),),
        (versions.path(1),),
    ]
    delete_reclaimable_dirs(expired)
    assert (
        versions.published()["ids"].count() == 3
        and (tmp_path / "version=notes").exists()
    )
    assert (
        expire_versions(spark, versions.folder)["summary"].first().reclaimable_folders
        == 0
    )


def test_expiry_inspects_only_new_steps_and_lists_no_paths_outside_table(
    spark, tmp_path
):
    original = SnapshotTable(spark, f"{tmp_path}/original")
    copy = SnapshotTable(spark, f"{tmp_path}/copy")
    inspected_steps = set()

    def add_step(table):
        with table.next_step() as (folder, _):
            Path(folder).mkdir(parents=True)

    for _ in range(5):
        add_step(original)
    expire_steps(original, 1)
    shutil.copytree(original.folder, copy.folder)
    add_step(copy)
    expired = expire_steps(
        copy, 1, lambda step: inspected_steps.add(step) or copy.folders(step)
    )
    assert inspected_steps == {4, 5} and collect_sorted_tuples(
        expired["reclaimable"], "folder"
    ) == [(copy.folder_of(n),) for n in range(5)]


def test_log_keeps_all_rows_and_continues_compacting_after_superseded_batches_are_deleted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("nearshelf.sources.ledger._STEPS_PER_FOLD", 2)
    log = RESPONSES_OUTPUT.ledger(spark, str(tmp_path))
    for step in range(5):
        log.write(step, spark.range(step, step + 1, numPartitions=1))
        delete_reclaimable_dirs(
            expire_stream_batches(spark, str(tmp_path), "responses", keep=1)
        )
    assert collect_sorted_tuples(RESPONSES_OUTPUT.read(spark, str(tmp_path)), "id") == [
        (step,) for step in range(5)
    ]
    assert sorted(path.parent.name for path in list_data_files(tmp_path)) == [
        "0-4",
        "batch=4",
    ]
    with pytest.raises(ValueError, match="no stream writes a table named answers"):
        expire_stream_batches(spark, str(tmp_path), "answers")


def test_expiry_reclaims_only_day_partitions_superseded_as_of_oldest_retained_batch(
    spark, tmp_path
):
    table = TOP_QUERIES_OUTPUT.ledger(spark, str(tmp_path))
    for step, days in enumerate([(2, 3), (3,), (3,)]):
        table.write(
            step,
            spark.createDataFrame(
                [(step, date(2026, 2, day)) for day in days], "step int, day date"
            ),
        )
    expired = expire_stream_batches(spark, str(tmp_path), "top_queries", keep=2)
    assert collect_sorted_tuples(expired["reclaimable"], "folder") == [
        (f"{table.path(0)}/day=2026-02-03",)
    ]
    delete_reclaimable_dirs(expired)
    assert collect_sorted_tuples(table.read(), "step", "day") == [
        (0, date(2026, 2, 2)),
        (2, date(2026, 2, 3)),
    ]

"""Versioned storage for a list (IVF) index, as a directory of tables.

Each build writes a new version that becomes visible only on commit, so readers see either the
previous index or the complete new one. The commit metadata records the source catalog and settings.
Catalog changes are appended to change logs alongside the versions and merged on read, so the cost
of an update is proportional to the changes. Compaction merges them into a new version of the same
build, which keeps using the same change logs. A build can also be a patch, which stores only the
delta between its catalog and that of an earlier build.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from nearshelf.operators.clustering import Centroids
from nearshelf.operators.list_index import ListIndex, compute_list_radii
from nearshelf.operators.updates import (
    apply_index_changes,
    compute_index_changes,
    latest_changes,
    filter_newer_updates,
)
from nearshelf.session import MAX_TILE_ROWS
from nearshelf.sources.ledger import SnapshotTable, AppendLog
from nearshelf.sources.manifest import Manifest
from nearshelf.sources.storage import (
    checkpoint,
    run_concurrently,
    generate_unique_name,
    write_range_partitioned,
    write_table,
    write_tables,
)

_PRODUCT_SCHEMA = (
    "row_id bigint, product_id string, name string, category string, price double"
)
_CHANGE_METADATA_COLUMNS = ("row_id", "op", "changed_at", "update_id")
_SCHEMAS = {
    "centroids": "list_id bigint, centroid array<double>",
    "lists": f"{_PRODUCT_SCHEMA}, vector array<double>, similarity double, list_id bigint",
    "lookup": f"{_PRODUCT_SCHEMA}, update_id bigint",
    "radii": "list_id bigint, similarity double",
    "patch": f"{_PRODUCT_SCHEMA}, op string, update_id bigint, vector array<double>, similarity double, list_id bigint",
    "folded_changes": "row_id bigint, op string, changed_at timestamp_ntz, update_id bigint",
}


@dataclass(frozen=True)
class StoredIndex:
    """A committed version of an index."""

    spark: SparkSession
    index_dir: str
    version: int

    @classmethod
    def save(
        cls,
        index: ListIndex,
        index_dir: str,
        metadata: dict,
        tune: Callable[[ListIndex], ListIndex] = lambda x: x,
        **extra_tables: DataFrame,
    ) -> StoredIndex:
        """Write an index as the next version, with the probe counts that ``tune`` selects for the written lists.

        ``metadata`` must contain the catalog's ``manifest`` path and the build ``settings``.
        """
        spark = index.members.sparkSession
        versions = SnapshotTable(spark, index_dir)
        version = versions.count()
        version_dir = versions.path(version)
        centroids = index.centroids.table.selectExpr("list_id", "vector AS centroid")

        def write_and_tune_lists() -> ListIndex:
            if metadata["settings"]["folder_per_list"]:
                members = write_table(index.members, f"{version_dir}/lists", "list_id")
            else:
                # Limit each task to sorting about one tile of vectors, regardless of catalog or list size.
                num_files = max(
                    1, math.ceil(index.lookup.count() / MAX_TILE_ROWS.of(spark))
                )
                members = write_range_partitioned(
                    index.members,
                    f"{version_dir}/lists",
                    num_files,
                    "list_id",
                    "row_id",
                )
            return run_concurrently(
                spark,
                tuned=lambda: tune(replace(index, members=members)),
                radii=lambda: write_table(
                    compute_list_radii(members), f"{version_dir}/radii"
                ),
            )["tuned"]

        tuned_index = run_concurrently(
            spark,
            lists=write_and_tune_lists,
            others=lambda: write_tables(
                version_dir, centroids=centroids, lookup=index.lookup, **extra_tables
            ),
        )["lists"]
        probe_counts = {
            "n_probe": tuned_index.n_probe,
            "text_n_probe": tuned_index.text_n_probe,
        }
        versions.finish(
            version,
            **{"build": version, "folded": [0, 0], **metadata, "efforts": probe_counts},
        )
        return cls(spark, index_dir, version)

    @classmethod
    def find(cls, spark: SparkSession, index_dir: str) -> StoredIndex | None:
        """Return the latest committed version in a directory, or None if there is none."""
        num_versions = SnapshotTable(spark, index_dir).count()
        return cls(spark, index_dir, num_versions - 1) if num_versions else None

    @classmethod
    def open(cls, spark: SparkSession, index_dir: str) -> StoredIndex:
        """Return the latest committed version in a directory, or raise ``FileNotFoundError``."""
        stored_index = cls.find(spark, index_dir)
        if stored_index is None:
            raise FileNotFoundError(f"{index_dir} holds no finished index")
        return stored_index

    @property
    def folder(self) -> str:
        if self.is_patch:
            return f"{self.index_dir}/{self.notes['patch']['folder']}"
        return SnapshotTable(self.spark, self.index_dir).path(self.version)

    @cached_property
    def notes(self) -> dict:
        return SnapshotTable(self.spark, self.index_dir).notes(self.version)

    @property
    def manifest(self) -> Manifest:
        """The manifest of the catalog files used for this version's build."""
        return Manifest(self.spark, f"{self.index_dir}/{self.notes['manifest']}")

    @property
    def first_of_build(self) -> StoredIndex:
        """The build's initial version, which matches the source catalog exactly and predates any compaction."""
        return replace(self, version=self.notes["build"])

    @property
    def base(self) -> StoredIndex:
        """The version that this build patches, or the build's initial version if it is not a patch."""
        initial = self.first_of_build
        return (
            replace(self, version=initial.notes["patch"]["of"])
            if initial.is_patch
            else initial
        )

    @property
    def is_patch(self) -> bool:
        return self.notes.get("patch") is not None

    @property
    def folders(self) -> list[str]:
        """All directories that this version references, excluding other versions."""
        return [self.folder, self.changes_folder, self.manifest.folder]

    def table(self, name: str) -> DataFrame:
        if SnapshotTable(self.spark, self.index_dir).is_expired(self.version):
            raise ValueError(f"version {self.version} of {self.index_dir} has expired")
        return self.spark.read.schema(_SCHEMAS[name]).parquet(f"{self.folder}/{name}")

    @property
    def changes_folder(self) -> str:
        """The change log directory, shared by all versions of a build because changes are assigned to its centroids."""
        return f"{self.index_dir}/changes/build={self.notes['build']}"

    @property
    def merged_changes(self) -> AppendLog:
        return AppendLog(
            self.spark, f"{self.changes_folder}/merged", "batch", latest_changes
        )

    @property
    def streamed_changes(self) -> AppendLog:
        return AppendLog(
            self.spark, f"{self.changes_folder}/streamed", "batch", latest_changes
        )

    def change_counts(self) -> list[int]:
        """Return the current number of batches in the merged and streamed change logs."""
        return [self.merged_changes.count(), self.streamed_changes.count()]

    @cached_property
    def as_built(self) -> ListIndex:
        """The index as of this version, without later changes."""
        if self.is_patch:
            return apply_index_changes(self.base.as_built, self.table("patch"))
        centroids = Centroids.of(
            self.table("centroids"), dim=self.notes["settings"]["dim"]
        )
        return ListIndex(
            centroids,
            *map(self.table, ("lists", "lookup", "radii")),
            **self.notes["efforts"],
        )

    def changes_from(self, updates: DataFrame) -> DataFrame:
        """Convert a feed of catalog updates to index change records."""
        return compute_index_changes(
            updates, self.as_built.centroids, self.notes["settings"]["dim"]
        )

    def load(self) -> ListIndex:
        """Load the index with all logged changes applied. The latest change per row is resolved once, at load time."""
        changes = self._unfolded_changes(self.change_counts())
        return (
            self.as_built
            if changes is None
            else apply_index_changes(self.as_built, changes)
        )

    def compact(self) -> StoredIndex:
        """Merge the logged changes into the index and write it as the next version. No similarities are recomputed."""
        batch_counts = self.change_counts()
        changes = self._unfolded_changes(batch_counts)
        if changes is None:
            return self
        change_metadata = changes.select(*_CHANGE_METADATA_COLUMNS)
        if any(self.notes["folded"]):
            change_metadata = latest_changes(
                change_metadata.union(self.table("folded_changes"))
            )
        index = apply_index_changes(self.as_built, changes)
        return self.save(
            index,
            self.index_dir,
            self.notes | {"folded": batch_counts, "patch": None},
            folded_changes=change_metadata,
        )

    def patch(self, delta: DataFrame, source_metadata: dict) -> StoredIndex:
        """Write a patch as the next build.

        ``delta`` holds the upserts and deletes that turn the base catalog into the one ``source_metadata`` describes.
        """
        base = self.base
        versions = SnapshotTable(self.spark, self.index_dir)
        patch_dir = f"patches/{generate_unique_name()}"
        changes = (
            base.changes_from(delta)
            .hint("rebalance", "list_id")
            .sortWithinPartitions("list_id")
        )
        changes.write.parquet(f"{self.index_dir}/{patch_dir}/patch")
        version = versions.count()
        patch_metadata = {
            "build": version,
            "patch": {"of": base.version, "folder": patch_dir},
        }
        versions.finish(version, **base.notes | source_metadata | patch_metadata)
        return replace(self, version=version)

    def _unfolded_changes(self, batch_counts: list[int]) -> DataFrame | None:
        """Return the latest uncompacted change per row, unless a newer change has already been compacted."""
        log_ranges = zip(
            (self.merged_changes, self.streamed_changes),
            self.notes["folded"],
            batch_counts,
        )
        batches = [
            log.read(start, end) for log, start, end in log_ranges if start < end
        ]
        if not batches:
            return None
        latest = latest_changes(reduce(DataFrame.unionByName, batches))
        return checkpoint(
            filter_newer_updates(latest, self.table("folded_changes"))
            if any(self.notes["folded"])
            else latest
        )

"""Storage for catalog releases: a directory of immutable segments and a pointer to the live release.

Each retained release has one segment, containing the changes since the previous retained release.
Segments are identified by a hash of their input, so a run writes only those that do not exist yet.
Each run commits a ``ReleaseManifest``, called an edition; a single pointer selects both the edition
and the release.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nearshelf.operators import releases
from nearshelf.operators.catalog import DETAIL_COLUMNS, product_hash
from nearshelf.operators.releases import SNAPSHOT_DAY
from nearshelf.sources.ledger import SnapshotTable
from nearshelf.sources.manifest import Manifest
from nearshelf.sources.retention import validate_keep, expire_steps
from nearshelf.sources.storage import (
    checkpoint,
    list_partition_values,
    read_parquet_dirs,
    generate_unique_name,
    write_table,
    write_tables,
)

_CHANGE_SCHEMA = "row_id bigint, as_of int, listed boolean"
_SCHEMAS = {
    "changes": f"""{_CHANGE_SCHEMA}, product_id string, name string, category string, price double,
                   embedding array<double>, details_hash bigint, embedding_hash bigint""",
    "categories": f"{_CHANGE_SCHEMA}, category string",
}


@dataclass(frozen=True)
class ReleaseManifest:
    """Metadata for all releases as committed by one run. Paths are relative to the store root.

    ``days`` and ``checksums`` have one entry per release, and ``expired`` lists the days of expired
    releases. ``segments`` maps each segment ID to the directory it was written to, or to None if it
    is empty. ``reports`` is the directory of the release report tables.
    """

    dim: int
    manifest: str
    days: list[int]
    checksums: list[int]
    expired: list[int]
    segments: dict[str, str | None] = field(default_factory=dict)
    reports: str | None = None

    @property
    def surviving(self) -> list[int]:
        expired_days = set(self.expired)
        return [
            release_no
            for release_no, day in enumerate(self.days)
            if day not in expired_days
        ]

    @property
    def spans(self) -> dict[str, list[int]]:
        """A mapping from segment ID to the days that the segment covers, in release order."""
        days_by_segment = {}
        for previous_no, release_no in pairwise([-1, *self.surviving]):
            release_range = slice(previous_no + 1, release_no + 1)
            hash_input = json.dumps(
                [self.dim, self.days[release_range], self.checksums[release_range]]
            )
            days_by_segment[hashlib.sha256(hash_input.encode()).hexdigest()] = (
                self.days[release_range]
            )
        return days_by_segment

    def segment_folders(self, table: str, release_no: int = -1) -> list[str]:
        """Return a table's partition directories for all segments up to and including a release."""
        locations = (
            (self.segments[segment_id], days[-1])
            for segment_id, days in self.spans.items()
        )
        return [
            f"{data_dir}/{table}/segment={day}"
            for data_dir, day in locations
            if data_dir and day <= self.days[release_no]
        ]

    @property
    def folders(self) -> list[str]:
        """All directories that this edition references."""
        return [
            self.manifest,
            self.reports,
            *(folder for table in _SCHEMAS for folder in self.segment_folders(table)),
        ]


@dataclass(frozen=True)
class ReleaseStore:
    """A directory of releases. Supports a single writer and any number of concurrent readers."""

    spark: SparkSession
    folder: str

    def live(self) -> tuple[ReleaseManifest, int]:
        """Return the edition visible to readers and its live release number."""
        if not (pointer := self._pointer.notes()):
            raise FileNotFoundError(f"{self.folder} holds no live release")
        return self._edition(pointer["edition"]), pointer["release_no"]

    def release(self, release_no: int | None = None) -> dict[str, DataFrame]:
        """Read the ``vectors``, ``lookup``, ``category_index`` and ``summary`` of a release (default: the live one)."""
        edition, live_release_no = self.live()
        release_no = self._checked(
            edition, live_release_no if release_no is None else release_no
        )
        changes, categories = (
            self._segments(edition, table, release_no) for table in _SCHEMAS
        )
        latest_days = releases.get_latest_change_days(
            categories, edition.days[edition.surviving[0]]
        )
        products, category_members = (
            releases.get_latest_changes(df, latest_days).where("listed")
            for df in (changes, categories)
        )
        return {
            "vectors": products.select("row_id", "embedding"),
            "lookup": products.select("row_id", *DETAIL_COLUMNS),
            "category_index": category_members.select("category", "row_id"),
            "summary": self.report(edition, "releases").where(
                f"release_no = {release_no}"
            ),
        }

    def report(self, edition: ReleaseManifest, name: str) -> DataFrame:
        """Read a report: ``releases`` summarises each release; ``at_risk`` lists product versions that expiry may drop."""
        return self.spark.read.parquet(f"{self.folder}/{edition.reports}/{name}")

    def make_current(self, release_no: int) -> None:
        """Atomically switch the live pointer to a retained release."""
        edition, _ = self.live()
        self._go_live(edition, self._checked(edition, release_no))

    def publish(
        self, products: DataFrame, updates: DataFrame, dim: int
    ) -> ReleaseManifest:
        """Sync the releases with a scanned catalog snapshot and its change feed, and make the latest one live."""
        known_editions = self._known_editions()
        manifest_path = self._manifest_of(products, dim, known_editions)
        content = Manifest(self.spark, f"{self.folder}/{manifest_path}").content()
        days, checksums = map(
            list,
            zip(
                (SNAPSHOT_DAY, content.checksum),
                *releases.compute_daily_checksums(updates, dim).items(),
            ),
        )
        expired_days = (
            sorted(set(known_editions[0].expired) & set(days[:-1]))
            if known_editions
            else []
        )

        changes = releases.build_catalog_changes(products, updates, dim)
        edition = self._with_segments(
            ReleaseManifest(dim, manifest_path, days, checksums, expired_days), changes
        )
        reports_dir = next(
            (
                previous.reports
                for previous in known_editions
                if (previous.dim, previous.checksums) == (dim, checksums)
            ),
            None,
        )
        if reports_dir is None:
            # Reading the segments avoids a vector scan, but only works until squashing loses their daily granularity.
            reports_dir = self._write_reports(
                changes if expired_days else self._segments(edition, "changes"), days
            )
        return self._go_live(replace(edition, reports=reports_dir), len(days) - 1)

    def expire(self, keep: int) -> dict[str, DataFrame]:
        """Expire all releases except the live one and the latest ``keep``, and list the reclaimable storage.

        Changes from expired releases that a retained release still depends on are first squashed into
        that release's segment. Readers use the old segments until the new ones are complete.
        """
        validate_keep(keep)
        live_edition, live_release_no = self.live()
        expired_days = sorted(
            {*live_edition.expired, *live_edition.days[:-keep]}
            - {live_edition.days[live_release_no]}
        )
        self._go_live(
            self._with_segments(
                replace(live_edition, expired=expired_days),
                self._segments(live_edition, "changes"),
            ),
            live_release_no,
        )

        def get_edition_dirs(edition_no: int) -> list[str]:
            return [
                f"{self.folder}/{folder}"
                for folder in self._edition(edition_no).folders
            ]

        return expire_steps(
            self._editions,
            1,
            get_edition_dirs,
            pinned=[self._pointer.notes()["edition"]],
        )

    @property
    def _editions(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self.folder, "edition")

    @property
    def _pointer(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.folder}/current")

    def _edition(self, edition_no: int) -> ReleaseManifest:
        return ReleaseManifest(**self._editions.notes(edition_no))

    def _known_steps(self) -> list[int]:
        """Return the live and latest committed edition numbers.

        They can differ after an interrupted run, but both editions are complete.
        """
        return [
            edition_no
            for edition_no in (
                self._pointer.notes().get("edition", -1),
                self._editions.count() - 1,
            )
            if edition_no >= 0
        ]

    def _known_editions(self) -> list[ReleaseManifest]:
        return list(map(self._edition, self._known_steps()))

    def _go_live(self, edition: ReleaseManifest, release_no: int) -> ReleaseManifest:
        edition_no = next(
            (
                edition_no
                for edition_no in self._known_steps()
                if self._edition(edition_no) == edition
            ),
            None,
        )
        if edition_no is None:
            edition_no = self._editions.count()
            self._editions.finish(edition_no, **asdict(edition))
        if self._pointer.notes() != (
            pointer := {"edition": edition_no, "release_no": release_no}
        ):
            self._pointer.finish(self._pointer.count(), **pointer)
        return edition

    def _checked(self, edition: ReleaseManifest, release_no: int) -> int:
        if not 0 <= release_no < len(edition.days):
            raise ValueError(f"{self.folder} holds no release {release_no}")
        if release_no not in edition.surviving:
            raise ValueError(f"release {release_no} of {self.folder} has expired")
        return release_no

    def _manifest_of(
        self, products: DataFrame, dim: int, known_editions: list[ReleaseManifest]
    ) -> str:
        for manifest_path in dict.fromkeys(
            edition.manifest for edition in known_editions if edition.dim == dim
        ):
            if Manifest(self.spark, f"{self.folder}/{manifest_path}").matches(
                products, product_hash(dim)
            ):
                return manifest_path
        manifest_path = f"manifests/{generate_unique_name()}"
        Manifest(self.spark, f"{self.folder}/{manifest_path}").record(
            products, product_hash(dim)
        )
        return manifest_path

    def _segments(
        self, edition: ReleaseManifest, table: str, release_no: int = -1
    ) -> DataFrame:
        segment_dirs = [
            f"{self.folder}/{folder}"
            for folder in edition.segment_folders(table, release_no)
        ]
        return read_parquet_dirs(self.spark, _SCHEMAS[table], segment_dirs)

    def _with_segments(
        self, edition: ReleaseManifest, changes: DataFrame
    ) -> ReleaseManifest:
        """Write any missing segments from ``changes`` and return the edition with its segment locations."""
        locations = {
            segment_id: data_dir
            for previous in reversed(self._known_editions())
            for segment_id, data_dir in previous.segments.items()
        }
        if missing := {
            segment_id: days
            for segment_id, days in edition.spans.items()
            if segment_id not in locations
        }:
            single_day_changes = changes.where(
                col("as_of").isin(
                    [days[0] for days in missing.values() if len(days) == 1]
                )
            )
            squashed_changes = (
                releases.squash_changes(changes, days[0], days[-1])
                for days in missing.values()
                if len(days) > 1
            )
            data_dir = f"segments/{generate_unique_name()}"
            written_days = self._write_segments(
                reduce(DataFrame.unionByName, squashed_changes, single_day_changes),
                f"{self.folder}/{data_dir}",
            )
            locations |= {
                segment_id: data_dir if days[-1] in written_days else None
                for segment_id, days in missing.items()
            }
        return replace(
            edition,
            segments={
                segment_id: locations[segment_id] for segment_id in edition.spans
            },
        )

    def _write_segments(self, changes: DataFrame, out_dir: str) -> list[int]:
        written_changes = write_table(
            changes.withColumn("segment", col("as_of")), f"{out_dir}/changes", "segment"
        )
        category_members = written_changes.select(
            "segment", "row_id", "as_of", "listed", "category"
        )
        sorted_members = category_members.hint(
            "rebalance", "segment", "category"
        ).sortWithinPartitions("segment", "category", "row_id")
        sorted_members.write.parquet(f"{out_dir}/categories", partitionBy="segment")
        return list_partition_values(self.spark, f"{out_dir}/changes")

    def _write_reports(self, changes: DataFrame, days: list[int]) -> str:
        reports_dir = f"reports/{generate_unique_name()}"
        release_days = releases.build_release_days(self.spark, days)
        versions = checkpoint(releases.build_product_versions(changes, release_days))
        summaries = releases.describe_releases(versions, release_days)
        write_tables(
            f"{self.folder}/{reports_dir}",
            releases=summaries,
            at_risk=releases.find_at_risk_versions(versions),
        )
        return reports_dir

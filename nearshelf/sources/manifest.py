"""Change detection for Parquet tables that avoids rereading unchanged files.

A manifest lists each file's size, modification time and row checksum. Checksums are sums of row
hashes, so the per-file checksums add up to the table checksum regardless of row order or how rows
are distributed across files.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    from_json,
    lit,
    xxhash64,
)

from nearshelf.sources.storage import (
    is_file,
    list_dir,
    checkpoint_with_stats,
    read_text,
    touch,
    write_text,
)

_FILE_METADATA_FIELDS = ("file_path", "file_size", "file_modification_time")
# Maximum paths to push down as an IN filter, which lets the scan skip the rest using Parquet statistics.
_NAMED_PATHS = 1000


class TableFingerprint(NamedTuple):
    """A table's row count and a checksum that changes when any value does."""

    rows: int
    checksum: int


def checksum(hashes: Column) -> Column:
    """Sum 64-bit hashes into an order-independent checksum, using decimals to avoid overflow."""
    return coalesce(F.sum(hashes.cast("decimal(38, 0)")), lit(0))


def _file_metadata_columns() -> list[Column]:
    return [col(f"_metadata.{name}").alias(name) for name in _FILE_METADATA_FIELDS]


def _list_scanned_files(scan_df: DataFrame) -> DataFrame:
    return scan_df.where("_metadata.row_index = 0").select(*_file_metadata_columns())


def _compute_file_checksums(scan_df: DataFrame, row_hash: Column) -> DataFrame:
    hashed_df = scan_df.select(*_file_metadata_columns(), row_hash.alias("row_hash"))
    return hashed_df.groupBy(*_FILE_METADATA_FIELDS).agg(
        count("*").alias("rows"), checksum(col("row_hash")).alias("checksum")
    )


def _fingerprint_aggregates() -> list[Column]:
    return [checksum(col(name)).alias(name) for name in TableFingerprint._fields]


@dataclass(frozen=True)
class Manifest:
    """A manifest stored in a directory. Methods take an unfiltered table scan and a row hash expression."""

    spark: SparkSession
    folder: str

    def record(
        self, scan_df: DataFrame, row_hash: Column, earlier: Manifest | None = None
    ) -> TableFingerprint:
        """Write the table's manifest to a new directory, reusing ``earlier`` checksums for unchanged files."""
        checksums_df = (
            earlier._refreshed(scan_df, row_hash)
            if earlier
            else _compute_file_checksums(scan_df, row_hash)
        )
        observation = Observation()
        listing_checksum = checksum(xxhash64(*_FILE_METADATA_FIELDS)).alias("listing")
        checksums_df.observe(
            observation, *_fingerprint_aggregates(), listing_checksum
        ).write.parquet(f"{self.folder}/files")
        fingerprint = TableFingerprint(
            *(int(observation.get[name]) for name in TableFingerprint._fields)
        )
        write_text(
            self.spark, f"{self.folder}/content.json", json.dumps(fingerprint._asdict())
        )
        touch(self.spark, self._marker(observation.get["listing"]))
        return fingerprint

    def record_keys(self, scan_df: DataFrame, key: str) -> None:
        """Map each value of the unique ``key`` to its file, so a deleted file's rows can still be identified."""
        scan_df.select("_metadata.file_path", key).write.parquet(f"{self.folder}/keys")

    def displaced_keys(self, scan_df: DataFrame) -> DataFrame | None:
        """Return the keys of recorded files since deleted or modified, or ``None`` if no keys were recorded."""
        if "keys" not in list_dir(self.spark, self.folder):
            return None
        recorded_df, keys_df = (
            self.spark.read.parquet(f"{self.folder}/{name}")
            for name in ("files", "keys")
        )
        stale_files = checkpoint_with_stats(
            recorded_df.join(
                _list_scanned_files(scan_df), list(_FILE_METADATA_FIELDS), "anti"
            ).select("file_path")
        )
        if stale_files.broadcastable and stale_files.count <= _NAMED_PATHS:
            stale_keys_df = keys_df.where(
                col("file_path").isin(
                    stale_files.rows.toArrow()["file_path"].to_pylist()
                )
            )
        else:
            stale_keys_df = keys_df.join(
                stale_files.rows.hint(
                    "broadcast" if stale_files.broadcastable else "merge"
                ),
                "file_path",
                "semi",
            )
        return stale_keys_df.drop("file_path")

    def content(self) -> TableFingerprint:
        return TableFingerprint(
            **json.loads(read_text(self.spark, f"{self.folder}/content.json"))
        )

    def matches(
        self, scan_df: DataFrame, row_hash: Column, reread: bool = False
    ) -> bool:
        """Check whether the table still holds the recorded rows, reading data only from new or modified files.

        Different files with the same rows (e.g. after compaction) also match, and the result is cached
        for that file listing. A file is assumed unchanged if its path, size and modification time match.
        If content can change without affecting those, set ``reread`` to recompute every checksum.
        """
        marker_path = self._marker(
            _list_scanned_files(scan_df)
            .select(checksum(xxhash64(*_FILE_METADATA_FIELDS)))
            .first()[0]
        )
        if not reread and is_file(self.spark, marker_path):
            return True
        checksums_df = (
            _compute_file_checksums(scan_df, row_hash)
            if reread
            else self._refreshed(scan_df, row_hash)
        )
        is_match = (
            TableFingerprint(
                *map(int, checksums_df.select(*_fingerprint_aggregates()).first())
            )
            == self.content()
        )
        if is_match:
            touch(self.spark, marker_path)
        return is_match

    def unknown_rows(self, scan_df: DataFrame) -> DataFrame:
        """Return the rows of new or modified files, or all rows if there are too many paths to collect."""
        return self._divided(scan_df)[1]

    def _refreshed(self, scan_df: DataFrame, row_hash: Column) -> DataFrame:
        known_checksums_df, changed_rows_df = self._divided(scan_df)
        return known_checksums_df.unionByName(
            _compute_file_checksums(changed_rows_df, row_hash)
        )

    def _divided(self, scan_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the recorded checksums of unchanged files and a scan of the remaining files."""
        files_df = _list_scanned_files(scan_df).join(
            self.spark.read.parquet(f"{self.folder}/files"),
            list(_FILE_METADATA_FIELDS),
            "left",
        )
        changed_files = checkpoint_with_stats(
            files_df.where("checksum IS NULL").select("file_path")
        )
        if not changed_files.broadcastable:
            return files_df.limit(0), scan_df
        # Spark evaluates a literal path filter during file listing, so pruned files are never opened.
        paths = from_json(
            lit(json.dumps(changed_files.rows.toArrow()["file_path"].to_pylist())),
            "array<string>",
        )
        return files_df.where("checksum IS NOT NULL"), scan_df.where(
            array_contains(paths, col("_metadata.file_path"))
        )

    def _marker(self, listing_checksum: int) -> str:
        """Return the path of the empty marker file indicating that a file listing holds the recorded rows."""
        return f"{self.folder}/listings/{int(listing_checksum)}"

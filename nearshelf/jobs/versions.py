"""Retention job for outputs whose versions consist of whole directories."""

from __future__ import annotations

from pyspark.sql import SparkSession

from nearshelf.jobs import Results
from nearshelf.sources.ledger import SnapshotTable
from nearshelf.sources.retention import expire_steps


def expire_versions(spark: SparkSession, out_dir: str, keep: int = 2) -> Results:
    """Expire all but the latest ``keep`` versions and list the reclaimable directories. Nothing is deleted.

    Supports published and packed catalogs, serving tables, product lookups, graph and code indexes,
    and text models. Layers that a retained version depends on are also retained. Merged catalogs,
    releases and list indexes have dedicated expiry jobs and are rejected.
    """
    versions = SnapshotTable(spark, out_dir)
    _, metadata = versions.last()
    if "folder" not in metadata:
        raise ValueError(
            f"the versions in {out_dir} share storage, so it takes their own job to expire them"
        )
    return expire_steps(versions, keep)

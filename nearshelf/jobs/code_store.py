"""Versioned storage for a product quantization (PQ) code index, where versions share their older layers.

A version's own directory is its newest layer, and its metadata lists the older ones. Every layer has ``codes``,
full ``vectors``, and an ``applied`` table of the updates it covers, including deletes. The base layer also has
the codebooks, plus the centroids if the index has inverted lists.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from nearshelf.jobs.feeds import Feed, applied_updates
from nearshelf.operators.clustering import Centroids
from nearshelf.operators.code_search import CodeIndex
from nearshelf.operators.code_updates import compute_code_changes
from nearshelf.operators.compression import collect_codebooks
from nearshelf.operators.joins import without
from nearshelf.operators.layers import Layers, count_layers_to_keep
from nearshelf.sources.keyed import BucketedTable
from nearshelf.sources.ledger import SnapshotTable
from nearshelf.sources.storage import run_concurrently, checkpoint_with_stats, write_new


def write_codes(codes: DataFrame, layer_dir: str) -> DataFrame:
    """Write a layer's codes, clustered by ``list_id`` if that column is present."""
    if "list_id" in codes.columns:
        codes = codes.hint("rebalance", "list_id").sortWithinPartitions("list_id")
    # Use zstd: every search scans this table, and ids and lengths would otherwise be a seventh of its size.
    return write_new(codes, f"{layer_dir}/codes", "zstd")


def _read_segments(
    spark: SparkSession, layer_dirs: list[str]
) -> tuple[Layers, dict[str, DataFrame]]:
    """Read consecutive layers, and return their layered full vectors and their merged tables."""
    applied = [applied_updates(spark, layer_dir) for layer_dir in layer_dirs]
    vectors = Layers.of(
        [BucketedTable.open(spark, f"{layer_dir}/vectors") for layer_dir in layer_dirs],
        applied,
    )
    codes = vectors.overlay(
        [spark.read.parquet(f"{layer_dir}/codes") for layer_dir in layer_dirs]
    )
    return vectors, {
        "codes": codes,
        "vectors": vectors.rows,
        "applied": vectors.overlay(applied),
    }


@dataclass(frozen=True)
class StoredCodeIndex:
    """The latest committed version of a code index. ``folders`` lists its layer directories, oldest first."""

    versions: SnapshotTable
    folders: list[str]
    notes: dict

    @classmethod
    def open(cls, spark: SparkSession, index_dir: str) -> StoredCodeIndex:
        versions = SnapshotTable(spark, index_dir)
        version_dir, metadata = versions.last()
        return cls(
            versions,
            [
                *(f"{index_dir}/{name}" for name in metadata.get("beneath", ())),
                version_dir,
            ],
            metadata,
        )

    @property
    def build(self) -> int:
        """The version number of the last full build, which all later versions update incrementally."""
        return self.notes.get("build", 0)

    @property
    def sizes(self) -> list[int]:
        """The product count of the base layer, followed by the number of updated ids in each later layer."""
        return self.notes.get("sizes", [self.notes["products"]])

    @cached_property
    def learnt(self) -> dict[str, DataFrame]:
        """The trained tables (codebooks and any centroids), which incremental updates never change."""
        table_names = (
            ("codebooks", "centroids") if "n_probe" in self.notes else ("codebooks",)
        )
        return {
            name: self.versions.spark.read.parquet(f"{self.folders[0]}/{name}")
            for name in table_names
        }

    @cached_property
    def _layers(self) -> tuple[Layers, dict[str, DataFrame]]:
        return _read_segments(self.versions.spark, self.folders)

    @property
    def tables(self) -> dict[str, DataFrame]:
        return self.learnt | self._layers[1]

    def load(self) -> CodeIndex:
        dim, tables = self.notes["dim"], self.tables
        codebooks = collect_codebooks(tables["codebooks"], self.notes["slices"], dim)
        index = CodeIndex(
            codebooks, tables["codes"], self._layers[0], self.notes["products"]
        )
        if "centroids" not in tables:
            return index
        return replace(
            index,
            centroids=Centroids.of(tables["centroids"], dim=dim),
            n_probe=self.notes["n_probe"],
        )

    def merge(self, updates: DataFrame) -> DataFrame:
        """Commit any unapplied updates as a new version, and return a report of the resulting changes."""
        feed = Feed.of(updates, self.tables["applied"])
        net_growth = expr("count_if(change = 'added') - count_if(change = 'removed')")
        changes = checkpoint_with_stats(
            compute_code_changes(feed.winners, self.load()), growth=net_growth
        )
        report = changes.rows.select("row_id", "change", "squared_error")
        if feed.ids.count:
            upserts = changes.rows.where("vector IS NOT NULL")
            sources = {"codes": upserts, "vectors": upserts, "applied": feed.winners}
            layer_tables = {
                name: df.select(*self.tables[name].columns)
                for name, df in sources.items()
            }
            num_kept_layers = count_layers_to_keep(self.sizes, feed.ids.count)
            if dirs_to_compact := self.folders[num_kept_layers:]:
                _, existing_tables = _read_segments(
                    self.versions.spark, dirs_to_compact
                )
                layer_tables = {
                    name: without(existing_tables[name], feed.ids).unionByName(df)
                    for name, df in layer_tables.items()
                }
            self._store(
                layer_tables,
                num_kept_layers,
                feed.ids.count,
                changes.aggregates["growth"],
                changes=report,
            )
        return report

    def compact(self) -> None:
        """Compact all layers into one. No-op if there is only one layer."""
        if len(self.folders) > 1:
            self._store(self.tables, kept=0, arriving=0, growth=0)

    def _store(
        self,
        layer_tables: dict[str, DataFrame],
        kept: int,
        arriving: int,
        growth: int,
        **reports: DataFrame,
    ) -> None:
        product_count = self.notes["products"] + growth
        kept_layers = [*self.notes.get("beneath", ()), self.notes["folder"]][:kept]
        estimated_rows = sum(self.sizes[kept:]) + arriving if kept else product_count
        with self.versions.next_step(
            **self.notes | {"beneath": kept_layers, "products": product_count}
        ) as (version_dir, metadata):
            for name, df in (reports if kept else reports | self.learnt).items():
                write_new(df, f"{version_dir}/{name}")
            applied_count = run_concurrently(
                self.versions.spark,
                codes=lambda: write_codes(layer_tables["codes"], version_dir),
                vectors=lambda: BucketedTable.write(
                    layer_tables["vectors"], f"{version_dir}/vectors", estimated_rows
                ),
                touched=lambda: write_new(
                    layer_tables["applied"].hint("rebalance"), f"{version_dir}/applied"
                ).count(),
            )["touched"]
            metadata["sizes"] = [
                *self.sizes[:kept],
                applied_count if kept else product_count,
            ]

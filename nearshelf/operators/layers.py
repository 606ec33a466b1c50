"""An LSM-style layered table, where the cost of an update is roughly proportional to its size.

A newer layer overrides every ``row_id`` it changed, even if it holds no row for that ID (a delete). Each new
layer is compacted with preceding layers that are not much larger (Bentley and Saxe, 1980). Layer sizes therefore
decrease geometrically, and both the layer count and write amplification grow only logarithmically.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from nearshelf.operators.joins import keyed_join, lookup_join
from nearshelf.sources.keyed import BucketedTable
from nearshelf.sources.storage import SizedCheckpoint, checkpoint, checkpoint_with_stats

# The size ratio between each layer and the next newer one always exceeds this factor.
LAYER_GROWTH_FACTOR = 4


def count_layers_to_keep(layer_sizes: Sequence[int], new_layer_size: int) -> int:
    """Return how many of the oldest layers are left uncompacted when ``new_layer_size`` changes are added."""
    num_kept = len(layer_sizes)
    while (
        num_kept and layer_sizes[num_kept - 1] <= LAYER_GROWTH_FACTOR * new_layer_size
    ):
        num_kept -= 1
        new_layer_size += layer_sizes[num_kept]
    return num_kept


def _union_layers(tables: Sequence[DataFrame], start: int = 0) -> DataFrame:
    tagged_dfs = (
        df.withColumn("_layer", lit(layer)) for layer, df in enumerate(tables, start)
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


@dataclass(frozen=True)
class Layers:
    """Layer ``tables``, oldest first. ``owners`` maps each ID changed after the base layer to its latest layer."""

    tables: Sequence[BucketedTable]
    owners: SizedCheckpoint | None = None

    @classmethod
    def of(
        cls, tables: Sequence[BucketedTable], changed_ids: Sequence[DataFrame]
    ) -> Layers:
        """Build from ``tables`` and the IDs each layer overrides. The base layer's ``changed_ids`` are not read."""
        if len(tables) == 1:
            return cls(tables)
        return cls(
            tables,
            checkpoint_with_stats(
                _union_layers(changed_ids[1:], 1)
                .groupBy("row_id")
                .agg(F.max("_layer").alias("_owner"))
            ),
        )

    @property
    def rows(self) -> DataFrame:
        return self.overlay([table.rows for table in self.tables])

    def overlay(self, tables: Sequence[DataFrame]) -> DataFrame:
        """Merge one table per layer, each with at most one row per ID, into the current snapshot.

        Filters are pushed down to the scans, and no shuffle is needed as long as ``owners`` can be broadcast.
        """
        if self.owners is None:
            return tables[0]
        owners = self.owners.rows.hint(
            "broadcast" if self.owners.broadcastable else "merge"
        )
        current = (
            _union_layers(tables)
            .join(owners, "row_id", "left")
            .where("_layer = coalesce(_owner, 0)")
        )
        return current.select(*tables[0].columns)

    def fetch(self, facts: DataFrame) -> DataFrame:
        """Join like ``keyed_join``, looking up each fact row only in the layer that owns its ID."""
        if self.owners is None:
            return keyed_join(facts, self.tables[0])
        routed = checkpoint(
            lookup_join(checkpoint(facts), self.owners, ["row_id"], "left").fillna(
                0, "_owner"
            )
        )
        facts_by_layer = (
            routed.where(col("_owner") == layer).drop("_owner")
            for layer in range(len(self.tables))
        )
        return reduce(
            DataFrame.unionByName, map(keyed_join, facts_by_layer, self.tables)
        )

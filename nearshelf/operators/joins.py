"""Skew-resistant joins between a large fact table and a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import NumericType

from nearshelf.session import MAX_TASK_ROWS
from nearshelf.sources.keyed import BucketedTable
from nearshelf.sources.storage import SizedCheckpoint, checkpoint_with_stats

# Maximum number of hot keys broadcast with their salt counts. At this limit, all other keys use the smallest of those counts.
_HOT_KEYS = 100_000
# Above this many keys per bucket, pushing down a key filter prunes almost nothing from the table scan.
_KEYS_PER_BUCKET = 16


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join using null-safe equality on the join keys."""
    right_keys = {key: f"_right_{key}" for key in on}
    condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), expr(condition), how).drop(
        *right_keys.values()
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | SizedCheckpoint,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join facts to a lookup table using null-safe equality on the join keys.

    The lookup is checkpointed to compute it once and measure its size. A small lookup is broadcast,
    which avoids shuffling the facts. Otherwise each hot key is salted across as many tasks as it
    needs, and only the lookup rows for those keys are replicated.
    """
    lookup = checkpoint_with_stats(lookup)
    if lookup.broadcastable:
        return null_safe_join(facts, broadcast(lookup.rows), on, how)

    key_hash = xxhash64(*on).alias("_key_hash")
    hot_keys = checkpoint_with_stats(
        facts.groupBy(key_hash)
        .agg(ceil(count("*") / MAX_TASK_ROWS.of(facts.sparkSession)).alias("_salts"))
        .where("_salts > 1")
        .orderBy(desc("_salts"))
        .limit(_HOT_KEYS),
        fewest=F.min("_salts"),
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.select("*", key_hash).join(
            broadcast(hot_keys.rows), "_key_hash", "left"
        )
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    num_salts = coalesce(
        "_salts",
        lit(hot_keys.aggregates["fewest"] if hot_keys.count == _HOT_KEYS else 1),
    )
    # Unlike a random salt, a hash is stable across task retries. Including the partition ID spreads out identical rows.
    numeric_cols = [
        field.name for field in facts.schema if isinstance(field.dataType, NumericType)
    ]
    salted_facts = add_salt(
        facts, pmod(xxhash64(spark_partition_id(), *numeric_cols), num_salts)
    )
    replicated_lookup = add_salt(lookup.rows, explode(sequence(lit(0), num_salts - 1)))
    # Force a sort-merge join so that Spark does not broadcast based on a size estimate known to be too low.
    return null_safe_join(
        salted_facts, replicated_lookup.hint("merge"), [*on, "_salt"], how
    ).drop("_salt")


def without(rows: DataFrame, ids: SizedCheckpoint, column: str = "row_id") -> DataFrame:
    """Anti-join ``rows`` on ``column`` against ``ids``, a single-column table."""
    return lookup_join(rows, replace(ids, rows=ids.rows.toDF(column)), [column], "anti")


def keyed_join(
    facts: DataFrame, table: BucketedTable, few_per_key: bool = False
) -> DataFrame:
    """Inner-join facts to a bucketed table on its key.

    The full table is never shuffled. With few keys, a pushed-down filter prunes buckets and pages. If the
    facts are too large to broadcast, only their distinct keys are shuffled to the buckets, which avoids skew.
    Set ``few_per_key`` if there are no hot keys: the facts are then shuffled directly, and no table rows are.
    """
    key, table_df = table.key, table.rows
    facts = checkpoint_with_stats(facts, keys=approx_count_distinct(key))
    if few_per_key and not facts.broadcastable:
        return (
            facts.rows.hint("shuffle_hash")
            .join(table_df, key)
            .select(*facts.rows.columns, *table_df.drop(key).columns)
        )
    if not facts.broadcastable:
        return lookup_join(
            facts.rows,
            table_df.join(facts.rows.select(key).distinct().hint("merge"), key),
            [key],
        )
    if facts.aggregates["keys"] <= min(
        _KEYS_PER_BUCKET * table.buckets, MAX_TASK_ROWS.of(table_df.sparkSession)
    ):
        key_values = (
            facts.rows.select(key).toArrow()[key].unique().drop_null().to_pylist()
        )
        table_df = table_df.where(
            f"{key} IN ({', '.join(f'{value}L' for value in key_values) or 'NULL'})"
        )
    return (
        broadcast(facts.rows)
        .join(table_df, key)
        .select(*facts.rows.columns, *table_df.drop(key).columns)
    )

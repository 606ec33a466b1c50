"""Skew-tolerant joins, group aggregations and sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftrightunsigned, xxhash64

from nearshelf.operators.joins import null_safe_join
from nearshelf.session import MAX_BROADCAST_BYTES, get_task_count
from nearshelf.sources.storage import SizedCheckpoint, checkpoint, checkpoint_with_stats

# Per-row overhead in a broadcast hash table, excluding the row's values.
_HASHED_ROW_BYTES = 48
# Oversample by this factor before truncating, so that a sample rarely falls short of the requested size.
_OVERSAMPLING_FACTOR = 1.25


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | SizedCheckpoint,
    on: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Null-safe join wide rows, such as texts, with a lookup table that has few rows per key.

    The lookup is checkpointed to measure its size. If it is small, it is broadcast and ``df`` is not
    shuffled. Otherwise a shuffle hash join avoids sorting, and Spark splits skewed partitions.
    """
    sized_lookup = checkpoint_with_stats(lookup)
    can_broadcast = (
        sized_lookup.size_bytes + _HASHED_ROW_BYTES * sized_lookup.count
        <= MAX_BROADCAST_BYTES.of(df.sparkSession)
    )
    return null_safe_join(
        df,
        sized_lookup.rows.hint("broadcast" if can_broadcast else "shuffle_hash"),
        on,
        how,
    )


def checkpoint_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete the shuffle files that computing it left on the executors.

    Spark would otherwise keep them until garbage collection, so disk usage would grow with each step of a job.
    """
    checkpointed_df = checkpoint(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed_df


def with_salt(df: DataFrame, *columns: str) -> DataFrame:
    """Add a ``_salt`` column, hashed from ``columns``, that spreads rows across tasks and is stable across retries."""
    return df.withColumn(
        "_salt", pmod(xxhash64(*columns), lit(4 * get_task_count(df.sparkSession)))
    )


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], size_expr: Column, threshold: int
) -> SizedCheckpoint:
    """Return the ``keys`` of the groups whose aggregate ``size_expr`` exceeds ``threshold``."""
    return checkpoint_with_stats(
        df.groupBy(*keys)
        .agg(size_expr.alias("_size"))
        .where(col("_size") > threshold)
        .drop("_size")
    )


def with_group_min_max(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Add the per-group minimum and maximum of ``value_column`` as ``lowest`` and ``highest``.

    A plain window would send a whole group to one task. Instead, groups are salted by value, the
    window runs over one partial aggregate per salt, and the result is joined back on the salted key.
    """
    salted_df = with_salt(df, value_column)
    group_window = Window.partitionBy(*keys)
    min_max_df = salted_df.groupBy(*keys, "_salt").agg(
        F.min(F.min(value_column)).over(group_window).alias("lowest"),
        F.max(F.max(value_column)).over(group_window).alias("highest"),
    )
    return salted_df.join(min_max_df.hint("merge"), [*keys, "_salt"]).drop("_salt")


def deterministic_rand(*columns: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on ``columns``, so it is stable across retries."""
    return shiftrightunsigned(xxhash64(lit("draw"), *columns), 11) / float(1 << 53)


def sampling_rate(sample_size: int, population_size: int) -> float:
    """Return the sampling fraction that yields at least ``sample_size`` rows with high probability."""
    return (_OVERSAMPLING_FACTOR * sample_size + 16) / max(population_size, 1)


def bounded_sample(
    df: DataFrame, key: str, sample_size: int, population_size: int
) -> DataFrame:
    """Sample at most ``sample_size`` distinct rows out of ``population_size``, independently of partitioning."""
    return (
        df.where(deterministic_rand(key) < sampling_rate(sample_size, population_size))
        .distinct()
        .orderBy(deterministic_rand(key))
        .limit(sample_size)
    )

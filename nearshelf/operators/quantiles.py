"""Exact order statistics and quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, sort_array

from nearshelf.operators.joins import lookup_join, null_safe_join
from nearshelf.operators.ordering import add_preceding_aggregates
from nearshelf.session import MAX_TASK_ROWS
from nearshelf.sources.storage import SizedCheckpoint, checkpoint_with_stats

# Order-preserving log-scale buckets, each about 2% wide. 140,000 buckets cover all doubles.
_BUCKET_SQL = "CAST(IF(_value = 0, 0, sign(_value) * floor(32 * (least(log2(abs(_value)), 1024) + 1080))) AS INT)"


def compute_order_statistics(
    rows: DataFrame | SizedCheckpoint,
    by: Sequence[str],
    value_col: str,
    positions: Sequence[str],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Find the values at the given sorted positions in each group, without sorting the whole group.

    ``value_col`` must not contain NaN; nulls are ignored. ``positions`` are 1-based SQL expressions in ``n``,
    the group's non-null count. The result has one row per group with ``n``, the map ``at`` from
    position to value, and any additional ``aggregates``.

    Values are first counted into a histogram of narrow buckets. Cumulative counts identify the few buckets
    that contain the requested positions, and only the rows in those buckets are fetched and sorted.
    """
    checkpointed = checkpoint_with_stats(rows)
    grouped = checkpointed.rows.groupBy(*by)
    count = F.count(value_col).alias("n")
    if checkpointed.fits_one_task:
        # The whole input fits in one task, so skip bucketing and sort directly.
        collected = grouped.agg(
            count, sort_array(collect_list(value_col)).alias("_sorted"), *aggregates
        )
        position_map = expr(
            f"map_from_entries(transform({_positions_in_range_expr(positions, '1', 'n')}, p -> (p, _sorted[int(p - 1)])))"
        )
        return collected.withColumn("at", position_map).drop("_sorted")

    non_null = checkpointed.rows.where(f"{value_col} IS NOT NULL").withColumn(
        "_value", col(value_col)
    )
    bucketed = non_null.withColumn("_cell", expr(_BUCKET_SQL))
    selected = _select_values_in_buckets(
        bucketed, _find_target_buckets(bucketed, by, positions), by
    )
    position_map = selected.groupBy(*by).agg(
        expr("map_from_entries(collect_list((_place, _value))) AS at")
    )
    return null_safe_join(grouped.agg(count, *aggregates), position_map, by, "left")


def _positions_in_range_expr(positions: Sequence[str], first: str, last: str) -> str:
    return f"array_distinct(filter(array({', '.join(positions)}), p -> p >= {first} AND p <= {last}))"


def _find_target_buckets(
    bucketed: DataFrame, by: Sequence[str], positions: Sequence[str]
) -> SizedCheckpoint:
    """Return the buckets containing a requested position, with those positions and the count of lower values."""
    group_window = Window.partitionBy(*by)
    buckets = (
        bucketed.groupBy(*by, "_cell")
        .agg(F.count("*").alias("_size"))
        .withColumns(
            {
                "n": F.sum("_size").over(group_window),
                "_below": F.sum("_size").over(group_window.orderBy("_cell"))
                - col("_size"),
            }
        )
        .where(
            " OR ".join(
                f"{position} - _below BETWEEN 1 AND _size" for position in positions
            )
        )
        .withColumn(
            "_places",
            expr(_positions_in_range_expr(positions, "_below + 1", "_below + _size")),
        )
        .drop("n")
    )
    return checkpoint_with_stats(buckets, largest=expr("coalesce(max(_size), 0)"))


def _select_values_in_buckets(
    bucketed: DataFrame, target_buckets: SizedCheckpoint, by: Sequence[str]
) -> DataFrame:
    """Return one row per group and requested position, with the value at that position."""
    bucket_key = [*by, "_cell"]
    target_rows = lookup_join(bucketed, target_buckets, bucket_key)
    if target_buckets.aggregates["largest"] <= MAX_TASK_ROWS.of(bucketed.sparkSession):
        return (
            target_rows.groupBy(*bucket_key, "_below", "_places")
            .agg(sort_array(collect_list("_value")).alias("_sorted"))
            .selectExpr(
                *by,
                "inline(transform(_places, p -> (p AS _place, _sorted[int(p - _below - 1)] AS _value)))",
            )
        )
    value_counts = target_rows.groupBy(*bucket_key, "_below", "_places", "_value").agg(
        F.count("*").alias("_copies")
    )
    return (
        add_preceding_aggregates(
            value_counts, bucket_key, ["_value"], _lower=(F.sum, "_copies")
        )
        .withColumn("_place", explode("_places"))
        .where("_place - _below - coalesce(_lower, 0) BETWEEN 1 AND _copies")
        .select(*by, "_place", "_value")
    )


def _lower_position_expr(percentile: int) -> str:
    return f"greatest(1, least({percentile} * (n + 1) div 100, n - 1))"


def _quantile_expr(percentile: int) -> str:
    position = _lower_position_expr(percentile)
    lower = f"at[{position}]"
    upper = f"at[{position} + 1]"
    if percentile == 50:
        interpolated = f"IF(n % 2 = 1, {lower}, ({lower} + {upper}) / 2)"
    else:
        interpolated = f"{lower} + ({percentile} * (n + 1) - 100 * {position}) / 100 * ({upper} - {lower})"
    return f"IF(n = 1, {lower}, {interpolated})"


def exact_quantiles(
    rows: DataFrame | SizedCheckpoint,
    by: Sequence[str],
    value_col: str,
    percentiles: dict[str, int],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute exact quantiles per group, named by the keys of ``percentiles``, plus any other ``aggregates``.

    Uses the exclusive method of ``statistics.quantiles``: quantile ``p`` of ``n`` values is at
    position ``p * (n + 1)``. It extrapolates for small groups, so the 99th percentile of 1 to 24
    is 24.75. Spark's ``percentile`` uses a different method and holds a whole group in one task.
    """
    positions = [
        f"{_lower_position_expr(percentile)} + {offset}"
        for percentile in percentiles.values()
        for offset in (0, 1)
    ]
    order_stats = compute_order_statistics(rows, by, value_col, positions, aggregates)
    return order_stats.withColumns(
        {
            name: expr(_quantile_expr(percentile))
            for name, percentile in percentiles.items()
        }
    ).drop("n", "at")

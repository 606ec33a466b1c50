"""Skew-resistant ranking and running aggregates over ordered groups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    row_number,
    spark_partition_id,
)

from nearshelf.operators.joins import null_safe_join
from nearshelf.sources.storage import SizedCheckpoint, checkpoint_with_stats

SortOrder = Sequence[Column | str]
# An aggregate function that can merge its own partial results (F.sum or F.max), and its input column.
RunningAggregate = tuple[Callable[[Column | str], Column], Column | str]


def deduplicate_log(
    log: DataFrame, key: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Select ``key`` and ``columns`` from a log and drop redelivered rows.

    Redeliveries are exact duplicates, so batch input can use a plain hash aggregation, which deduplicates
    within each task before the shuffle. Streaming input keeps only the keys in state.
    """
    rows = log.select(*key, *columns)
    return rows.dropDuplicates(list(key)) if rows.isStreaming else rows.distinct()


def add_preceding_aggregates(
    rows: DataFrame | SizedCheckpoint,
    by: Sequence[str],
    order: SortOrder,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group; the first row gets null.

    A plain window would process each group in a single task. Instead, rows are range-partitioned into
    equally sized slices regardless of group boundaries. Each slice is windowed separately, and a group that
    spans slices carries its partial aggregates forward. ``order`` must be unique within a group.
    """

    def preceding_window(
        partition_cols: Sequence[str], order_cols: SortOrder
    ) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def build_running_columns(partition_cols: Sequence[str]) -> dict[str, Column]:
        window = preceding_window(partition_cols, order)
        return {
            name: agg_fn(value).over(window)
            for name, (agg_fn, value) in aggregates.items()
        }

    if isinstance(rows, SizedCheckpoint):
        if by and rows.fits_one_task:
            return rows.rows.withColumns(build_running_columns(by))
        rows = rows.rows
    # Range boundaries are sampled, so checkpoint to ensure both downstream branches see the same slices.
    checkpointed = checkpoint_with_stats(
        rows.repartitionByRange(*by, *order).withColumn("_slice", spark_partition_id())
    )
    sliced = checkpointed.rows
    if by and checkpointed.fits_one_task:
        return sliced.drop("_slice").withColumns(build_running_columns(by))
    slice_totals = sliced.groupBy(*by, "_slice").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    preceding_slices = preceding_window(by, ["_slice"])
    # Only the first group in a slice can span earlier slices, so at most one row per slice remains.
    carryover = slice_totals.select(
        *by,
        "_slice",
        count("*").over(preceding_slices).alias("_slices_before"),
        *(
            agg_fn(name).over(preceding_slices).alias(f"_carried_{name}")
            for name, (agg_fn, _) in aggregates.items()
        ),
    ).where("_slices_before > 0")
    joined = null_safe_join(
        sliced.withColumns(build_running_columns([*by, "_slice"])),
        broadcast(carryover),
        [*by, "_slice"],
        "left",
    )
    return joined.select(
        *rows.columns,
        *(
            _merge_aggregates(agg_fn, f"_carried_{name}", name).alias(name)
            for name, (agg_fn, _) in aggregates.items()
        ),
    )


def _merge_aggregates(agg_fn: Callable, left: str, right: str) -> Column:
    merge_exprs = {
        F.sum: f"coalesce({left} + {right}, {left}, {right})",
        F.max: f"greatest({left}, {right})",
    }
    return expr(merge_exprs[agg_fn])


def add_row_numbers(
    rows: DataFrame | SizedCheckpoint,
    by: Sequence[str],
    order: SortOrder,
    name: str,
    start: int = 1,
) -> DataFrame:
    """Add consecutive ``bigint`` row numbers within each group, or globally if ``by`` is empty."""
    counted = add_preceding_aggregates(rows, by, order, **{name: (F.sum, lit(1))})
    return counted.withColumn(name, expr(f"coalesce({name}, 0) + {start}"))


def top_k_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    k: int | Column | None,
    name: str = "rank",
) -> DataFrame:
    """Rank rows within each group and keep the top ``k``, or all rows if ``k`` is ``None``.

    Spark pushes a small constant limit below the shuffle, which makes a window safe for groups of
    any size. Other limits are applied after numbering the rows with ``add_row_numbers``.
    """
    pushdown_threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if isinstance(k, int) and k <= pushdown_threshold:
        ranked = rows.withColumn(
            name, row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
        return ranked.where(f"{name} <= {k}")
    ranked = add_row_numbers(rows, by, order, name)
    if k is None:
        return ranked
    return ranked.where(col(name) <= k).withColumn(name, col(name).cast("int"))


def first_row_per_group(
    rows: DataFrame, by: Sequence[str], order: SortOrder
) -> DataFrame:
    """Keep the first row of each group."""
    return top_k_per_group(rows, by, order, 1, "_place").drop("_place")

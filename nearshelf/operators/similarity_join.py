"""The cosine similarity join used by all search operators.

Pairs are never produced by a Spark join. Vectors are grouped into blocks, each task multiplies its
blocks as matrices, and only the pairs that satisfy the ``MatchCriteria`` are materialized as rows. Both
sides hold vectors of the same dimension in a column named ``vector``, unless the metric specifies a
different column for the items. All other columns pass through.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    call_function,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    transform,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from nearshelf.functions.matrices import (
    coalesce_batches,
    group_consecutive_rows,
    to_numeric_array,
    unit_rows,
)
from nearshelf.functions.scoring import VectorBlock, MatchCriteria, find_matching_pairs
from nearshelf.functions.vectors import count_finite_components
from nearshelf.operators.joins import lookup_join
from nearshelf.operators.ordering import top_k_per_group
from nearshelf.operators.vectors import add_computed_columns
from nearshelf.session import (
    MAX_BROADCAST_BYTES,
    MAX_TILE_ROWS,
    get_task_count,
    get_max_zone_rows,
)
from nearshelf.sources.storage import SizedCheckpoint, checkpoint_with_stats

# A tiled join reads the items twice and shuffles them, which costs about as much as this many full scans.
_MAX_BROADCASTS = 4
# Tiles are hash-partitioned. With this many tasks per large tile, large tiles rarely share a task.
_TASKS_PER_ZONE = 16


def top_matches(
    queries: DataFrame | SizedCheckpoint,
    items: DataFrame,
    match: MatchCriteria,
    by: str = "query_id",
) -> DataFrame:
    """Return each query's matches across all items, with their ``rank``."""
    return rank_matches(similarity_join(queries, items, match), match, by)


def rank_matches(
    pairs: DataFrame, match: MatchCriteria, by: str = "query_id"
) -> DataFrame:
    """Merge the per-task results of a similarity join into one ranked list per query."""
    k = col(match.k) if isinstance(match.k, str) else match.k
    return top_k_per_group(
        pairs,
        [by, match.per] if match.per else [by],
        [desc("similarity"), match.item_id],
        k,
    )


def similarity_join(
    queries: DataFrame | SizedCheckpoint,
    items: DataFrame,
    match: MatchCriteria,
    count_items: bool = False,
) -> DataFrame:
    """Return the pairs that satisfy ``match``. If ``k`` is set, these are each task's top pairs, not yet ranked.

    The join strategy depends on the size of the queries. If they fit in a few broadcasts, the items
    are scored map-side, once per broadcast and without a shuffle. Otherwise both sides are split into
    tiles. ``count_items`` adds rows with only ``items`` set, which sum to the number of items with
    a finite vector; unlike an accumulator, these rows stay correct when a task is retried.
    """
    sized_queries = checkpoint_with_stats(queries)
    num_blocks = math.ceil(
        sized_queries.size_bytes / max(MAX_BROADCAST_BYTES.of(items.sparkSession), 1)
    )
    if num_blocks == 1:
        return _broadcast_join(sized_queries.rows, items, match, count_items)
    if num_blocks == 0:
        pairs = items.sparkSession.createDataFrame(
            [], _pair_schema(sized_queries.rows, items, match)
        ).limit(0)
    elif num_blocks <= _MAX_BROADCASTS:
        block_id = pmod(
            xxhash64(*sized_queries.rows.drop("vector").columns), lit(num_blocks)
        )
        block_pairs = (
            _broadcast_join(sized_queries.rows.where(block_id == i), items, match)
            for i in range(num_blocks)
        )
        pairs = reduce(DataFrame.union, block_pairs)
    else:
        pairs = _shuffle_join(sized_queries.rows, items, match)
    if not count_items:
        return pairs
    item_count_df = items.select(
        count_if(count_finite_components("vector") == array_size("vector")).alias(
            "items"
        )
    )
    return pairs.unionByName(item_count_df, allowMissingColumns=True)


def _is_list_id(items: DataFrame, column: str | None) -> bool:
    return column is not None and isinstance(
        items.schema[column].dataType, IntegralType
    )


def _filter_to_lists(items: DataFrame, column: str, list_ids: list[int]) -> DataFrame:
    """Filter the items to ``list_ids`` so that the scan of a stored index can prune unprobed lists."""
    return items.where(f"{column} IN ({', '.join(map(str, list_ids)) or 'NULL'})")


def _broadcast_join(
    queries: DataFrame,
    items: DataFrame,
    match: MatchCriteria,
    count_items: bool = False,
) -> DataFrame:
    query_block = VectorBlock.of(queries.toArrow().combine_chunks())
    if _is_list_id(items, match.within) and query_block.rows["probes"].null_count == 0:
        items = _filter_to_lists(
            items,
            match.within,
            pc.list_flatten(query_block.rows["probes"]).unique().to_pylist(),
        )
    broadcast_queries = items.sparkSession.sparkContext.broadcast(
        (query_block.rows, query_block.units)
    )
    schema = _pair_schema(queries, items, match).add("items", "long")

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_sizes = []

        def build_and_count_block(batch: pa.RecordBatch) -> VectorBlock:
            item_block = match.metric.block(batch)
            block_sizes.append(len(item_block.units))
            return item_block

        # Per-group top-k, list probing and compaction work one batch at a time, so they gain little on small batches.
        if match.per or match.within or match.thin:
            batches = coalesce_batches(batches)
        for pairs in find_matching_pairs(
            VectorBlock(*broadcast_queries.value),
            map(build_and_count_block, batches),
            match,
        ):
            yield pairs.append_column("items", pa.nulls(len(pairs), pa.int64()))
        if count_items:
            yield pa.RecordBatch.from_pylist(
                [{"items": sum(block_sizes)}], to_arrow_schema(schema)
            )

    joined = items.mapInArrow(score_partition, schema)
    return joined if count_items else joined.drop("items")


def _shuffle_join(
    queries: DataFrame, items: DataFrame, match: MatchCriteria
) -> DataFrame:
    if match.within is None:
        return tiled_similarity_join(queries, items, match)
    probed_items = items
    if _is_list_id(items, match.within):
        list_ids = checkpoint_with_stats(
            queries.selectExpr("explode(probes) AS list_id").distinct()
        )
        if list_ids.fits_one_task:
            probed_items = _filter_to_lists(
                items, match.within, list_ids.rows.toArrow()["list_id"].to_pylist()
            )
    pairs = tiled_similarity_join(queries, probed_items, match)
    unrestricted_queries = queries.where("probes IS NULL")
    if unrestricted_queries.isEmpty():
        return pairs
    return pairs.union(
        tiled_similarity_join(
            unrestricted_queries.drop("probes"), items, replace(match, within=None)
        )
    )


def tiled_similarity_join(
    queries: DataFrame, items: DataFrame, match: MatchCriteria, lists_per_zone: int = 1
) -> DataFrame:
    """Run a shuffle-based similarity join on inputs of any size. Each side is read twice.

    A zone is a group of rows that must be compared: all rows, or those sharing a value of the
    ``match.within`` column. Each zone is split into a grid of tiles based on its size, so a skewed zone
    is spread over many tasks and no task holds more than about ``MAX_TILE_ROWS`` vectors per side.
    If the column holds list ids and adjacent ids are similar lists, ``lists_per_zone`` of them can
    share a zone; a query is then shuffled once per zone instead of once per list.
    """
    spark = queries.sparkSession
    query_columns = queries.columns
    item_columns = items.columns

    def score_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        tile_queries = tile.select(query_columns).filter(tile["_is_query"])
        tile_items = tile.select(item_columns).filter(pc.invert(tile["_is_query"]))
        item_blocks = [match.metric.block(tile_items.combine_chunks())]
        yield from find_matching_pairs(
            VectorBlock.of(tile_queries.combine_chunks()), item_blocks, match
        )

    list_to_zone = (
        None
        if lists_per_zone == 1
        else lambda list_id: call_function("div", list_id, lit(lists_per_zone))
    )
    tiles = _assign_tiles(
        _assign_zones(queries, items, match.within, list_to_zone),
        MAX_TILE_ROWS.of(spark),
        MAX_TILE_ROWS.of(spark),
    )
    return tiles.groupBy("_zone", "_tile").applyInArrow(
        score_tile, _pair_schema(queries, items, match)
    )


def zoned_self_join(
    rows: DataFrame,
    item_columns: Sequence[str],
    match: MatchCriteria,
    list_to_zone: Callable[[Column], Column],
) -> DataFrame:
    """Self-join variant of ``tiled_similarity_join``, for items that each probe many lists.

    ``list_to_zone`` maps a list id to its zone. ``item_columns`` belong to the item side, the other columns
    to the query side, and ``vector`` to both. A task buffers only one tile's items, up to
    ``get_max_zone_rows`` of them. The buffered rows also act as local queries, while queries from other
    tiles are streamed in batches. Most vectors are therefore shuffled only once.
    """
    queries = rows.drop(*item_columns)
    items = rows.select(*item_columns, "vector")
    query_columns = queries.columns
    query_metadata_columns = queries.drop("vector").columns
    max_zone_rows = get_max_zone_rows(rows.sparkSession)

    def copy_to_block(batch: pa.RecordBatch) -> VectorBlock:
        block = VectorBlock.of(batch)
        # Copy the small columns; otherwise they keep the whole batch in memory.
        return VectorBlock(block.rows.take(np.arange(len(block.units))), block.units)

    def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_tile, buffered_blocks, item_blocks = None, [], []
        for (*tile, is_item), group_batches in group_consecutive_rows(
            batches, "_zone", "_tile", "_is_item"
        ):
            if is_item:
                buffered_tile, buffered_blocks, item_blocks = tile, [], []
                buffered_blocks.extend(
                    map(copy_to_block, coalesce_batches(group_batches))
                )
                item_blocks.extend(
                    VectorBlock(block.rows.select(item_columns), block.units)
                    for block in buffered_blocks
                )
                for block in buffered_blocks:
                    local_queries = block.take(
                        np.flatnonzero(to_numeric_array(block.rows["_is_query"]))
                    )
                    yield from find_matching_pairs(
                        VectorBlock(
                            local_queries.rows.select(query_metadata_columns),
                            local_queries.units,
                        ),
                        item_blocks,
                        match,
                    )
            elif tile == buffered_tile:
                for query_batch in coalesce_batches(
                    batch.select(query_columns) for batch in group_batches
                ):
                    yield from find_matching_pairs(
                        VectorBlock.of(query_batch), item_blocks, match
                    )

    item_zone = list_to_zone(col(match.within))
    probed_zones = array_distinct(transform("probes", list_to_zone))
    zoned = (
        rows.withColumns(
            {
                "_home": item_zone,
                "_probed": probed_zones,
                "_lot": xxhash64(*item_columns),
            }
        )
        .withColumn("_zone", expr("explode(array_union(_probed, array(_home)))"))
        .withColumns(
            {
                "_is_query": expr("array_contains(_probed, _zone)"),
                "_is_item": expr("_zone = _home"),
            }
        )
    )
    task_rows = 4 * MAX_TILE_ROWS.default // _TASKS_PER_ZONE
    tiles = _assign_tiles(
        zoned.drop("_home", "_probed"), 2 * max_zone_rows, max_zone_rows, task_rows
    )
    sorted_tiles = tiles.sortWithinPartitions(
        "_zone", "_tile", desc("_is_item"), match.within
    )
    return sorted_tiles.mapInArrow(score_tiles, _pair_schema(queries, items, match))


def add_top_items(
    queries: DataFrame, items: SizedCheckpoint, match: MatchCriteria
) -> DataFrame:
    """Add each query's top item ids within its ``probes`` as ``best``, with their ``similarities``, in rank order.

    The items must be small enough to broadcast. The queries are not shuffled.
    """
    return add_computed_columns(
        queries,
        make_top_items_finder(items, match),
        "best array<bigint>, similarities array<double>",
        "probes",
    )


def make_top_items_finder(
    items: SizedCheckpoint, match: MatchCriteria
) -> Callable[[np.ndarray, pa.Array], tuple]:
    """Return a function that computes the ``add_top_items`` columns from a batch's matrix and ``probes``."""
    item_block = VectorBlock.of(items.rows.toArrow().combine_chunks())
    broadcast_items = items.rows.sparkSession.sparkContext.broadcast(
        (item_block.rows, item_block.units)
    )
    schema = pa.schema(
        {"place": pa.int64(), match.item_id: pa.int64(), "similarity": pa.float64()}
    )

    def find_top_items(matrix: np.ndarray, probes: pa.Array) -> tuple:
        query_block = VectorBlock(
            pa.table({"place": np.arange(len(matrix)), "probes": probes}),
            unit_rows(matrix),
        )
        pair_batches = find_matching_pairs(
            query_block, [VectorBlock(*broadcast_items.value)], match
        )
        query_indices, *result_columns = pa.Table.from_batches(
            [pairs.select(schema.names).cast(schema) for pairs in pair_batches], schema
        )
        offsets = np.searchsorted(
            to_numeric_array(query_indices), np.arange(len(matrix) + 1)
        )
        return tuple(
            pa.ListArray.from_arrays(offsets, values.combine_chunks())
            for values in result_columns
        )

    return find_top_items


def _assign_zones(
    queries: DataFrame,
    items: DataFrame,
    within: str | None,
    list_to_zone: Callable[[Column], Column] | None,
) -> DataFrame:
    """Union both sides, emitting each row once per ``_zone`` with a row hash in ``_lot``."""

    def tag_side(rows: DataFrame, is_query: bool) -> DataFrame:
        side_flags = {"_is_query": lit(is_query), "_is_item": lit(not is_query)}
        return rows.withColumns(
            side_flags | {"_lot": xxhash64(*rows.drop("vector").columns)}
        )

    queries = tag_side(queries, True)
    items = tag_side(items, False)
    if within is None:
        queries = queries.withColumn("_zone", lit(0))
        items = items.withColumn("_zone", lit(0))
    elif list_to_zone is None:
        queries = queries.withColumn("_zone", explode("probes")).withColumn(
            "probes", array("_zone")
        )
        items = items.withColumn("_zone", col(within))
    else:
        queries = queries.withColumn(
            "_zone", explode(array_distinct(transform("probes", list_to_zone)))
        )
        items = items.withColumn("_zone", list_to_zone(col(within)))
    return queries.unionByName(items, allowMissingColumns=True)


def _assign_tiles(
    zoned: DataFrame,
    queries_per_tile: int,
    items_per_tile: int,
    task_rows: int = 2 * MAX_TILE_ROWS.default,
) -> DataFrame:
    """Replicate each query to every ``_tile`` in one row of its zone's grid, and each item to every tile in one column.

    A record that is both a query and an item is emitted only once for the tile where its row and column
    intersect. The result is repartitioned so that each tile is in a single partition.
    """
    spark = zoned.sparkSession
    grids = checkpoint_with_stats(
        zoned.groupBy("_zone")
        .agg(
            expr("count_if(_is_query) AS _queries"),
            expr("count_if(_is_item) AS _items"),
        )
        .selectExpr(
            "*",
            f"ceil(_queries / {queries_per_tile}) AS _height",
            f"ceil(_items / {items_per_tile}) AS _width",
        )
        .where("_height > 0 AND _width > 0"),
        sent=expr("coalesce(sum(_queries * _width + _items * _height), 0)"),
    )
    row_tiles_sql = (
        "sequence(pmod(_lot, _height) * _width, (pmod(_lot, _height) + 1) * _width - 1)"
    )
    column_tiles_sql = "sequence(pmod(_lot, _width), _height * _width - 1, _width)"
    with_grid = lookup_join(
        zoned, replace(grids, rows=grids.rows.drop("_queries", "_items")), ["_zone"]
    )
    # Tiles are few and expensive, so use several tasks per core and per full tile to make hash collisions unlikely.
    tasks_by_row_count = grids.aggregates["sent"] // task_rows
    num_partitions = max(
        get_task_count(spark),
        4 * spark.sparkContext.defaultParallelism,
        tasks_by_row_count,
    )
    tile_id = expr(
        f"explode(array_union(IF(_is_query, {row_tiles_sql}, array()), IF(_is_item, {column_tiles_sql}, array())))"
    )
    side_flags = {
        "_is_query": expr("_is_query AND _tile div _width = pmod(_lot, _height)"),
        "_is_item": expr("_is_item AND _tile % _width = pmod(_lot, _width)"),
    }
    tiles = (
        with_grid.withColumn("_tile", tile_id)
        .withColumns(side_flags)
        .drop("_lot", "_height", "_width")
    )
    return tiles.repartition(num_partitions, "_zone", "_tile")


def _pair_schema(
    queries: DataFrame, items: DataFrame, match: MatchCriteria
) -> StructType:
    excluded_columns = {"vector", "probes"} if match.within else {"vector"}
    fields = [field for field in queries.schema if field.name not in excluded_columns]
    fields += [field for field in items.schema if field.name != match.metric.column]
    return StructType(
        [StructField(field.name, field.dataType) for field in fields]
    ).add("similarity", "double")

"""Exact search that prunes blocks of items using each block's centroid and radius.

Each query first scans a few promising blocks to find its k-th best angle. By the triangle inequality,
another block can contain a better item only if the angle to its centroid is at most that angle plus
the block's radius. The second pass scans only those blocks, so the result matches a full scan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array

from nearshelf.defaults import DECIMALS
from nearshelf.functions.matrices import to_numeric_array, unit_rows
from nearshelf.functions.scoring import MatchCriteria
from nearshelf.operators.similarity_join import rank_matches, similarity_join
from nearshelf.operators.vectors import add_computed_columns
from nearshelf.sources.storage import checkpoint

_ROUNDING_TOLERANCE = 10.0**-DECIMALS


def _append_angle(df: DataFrame, cosine_column: str, sign: int) -> DataFrame:
    """Append an angle to each unit vector so that a single dot product tests the triangle inequality.

    The dot product of (q, cos a, sin a) and (c, -cos b, sin b) is cos(q, c) - cos(a + b). A non-acute
    angle prunes almost nothing, so such a row becomes a zero vector, which always passes the test.
    """

    def augment_vectors(matrix: np.ndarray, cosines: pa.Array) -> tuple:
        min_cosines = np.clip(to_numeric_array(cosines) - _ROUNDING_TOLERANCE, 0, 1)
        augmented = np.column_stack(
            [unit_rows(matrix), sign * min_cosines, np.sqrt(1 - min_cosines**2)]
        )
        return (augmented * (min_cosines > 0)[:, None],)

    augmented_df = add_computed_columns(
        df, augment_vectors, "extended array<double>", cosine_column
    )
    return augmented_df.drop("vector", cosine_column).withColumnRenamed(
        "extended", "vector"
    )


def find_candidate_blocks(queries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return query-block pairs where the block may contain an item with similarity of at least the query's ``floor``."""
    augmented_queries = _append_angle(queries, "floor", 1)
    augmented_blocks = _append_angle(blocks, "least_similarity", -1)
    # Checkpoint the blocks: computing their angles inside the join would need a second Python worker per task.
    return similarity_join(
        augmented_queries,
        checkpoint(augmented_blocks),
        MatchCriteria(at_least=-_ROUNDING_TOLERANCE),
    ).drop("similarity")


def _attach_candidate_blocks(
    queries: DataFrame, blocks: DataFrame, block_column: str, by: str
) -> DataFrame:
    """Add each query's candidate blocks as ``near``, dropping queries that have none."""
    candidate_blocks = find_candidate_blocks(
        queries.select(by, "vector", "floor"), blocks
    )
    return queries.join(
        candidate_blocks.groupBy(by)
        .agg(collect_list(block_column).alias("near"))
        .hint("shuffle_hash"),
        by,
    )


def radius_search_in_blocks(
    queries: DataFrame,
    blocks: DataFrame,
    items: DataFrame,
    match: MatchCriteria,
    by: str = "query_id",
) -> DataFrame:
    """Return each query's ranked items with a similarity of at least ``match.at_least``, across all blocks.

    The threshold is known up front, so a single pass over the candidate blocks is enough.
    """
    threshold = (
        col(match.at_least)
        if isinstance(match.at_least, str)
        else lit(float(match.at_least))
    )
    queries_with_blocks = _attach_candidate_blocks(
        checkpoint(queries.withColumn("floor", threshold)), blocks, match.within, by
    )
    queries_with_probes = queries_with_blocks.select(
        *queries.columns, sort_array("near").alias("probes")
    )
    return rank_matches(similarity_join(queries_with_probes, items, match), match, by)


def top_k_search_in_blocks(
    queries: DataFrame,
    blocks: DataFrame,
    items: DataFrame,
    match: MatchCriteria,
    by: str = "query_id",
    join_fn: Callable[
        [DataFrame, DataFrame, MatchCriteria], DataFrame
    ] = similarity_join,
) -> DataFrame:
    """Return each query's top ``match.k`` items across all blocks, ranked.

    ``match.within`` names the block id column of ``items``. ``queries`` needs ``by``, ``vector``, ``probes``
    (the blocks to scan first) and any columns used by the match filters. ``blocks`` needs the block id,
    the centroid as ``vector``, and ``least_similarity``, the minimum similarity of an item to that centroid.
    """
    queries = checkpoint(queries)
    block_column = match.within
    first_pass = checkpoint(rank_matches(join_fn(queries, items, match), match, by))
    thresholds = first_pass.where(f"rank = {match.k}").selectExpr(
        by, "similarity AS floor"
    )
    queries_with_threshold = checkpoint(
        queries.join(thresholds.hint("shuffle_hash"), by, "left").fillna(-1.0, "floor")
    )
    queries_with_blocks = _attach_candidate_blocks(
        queries_with_threshold, blocks, block_column, by
    )
    pending_queries = queries_with_blocks.withColumn(
        "probes", expr("sort_array(array_except(near, probes))")
    ).drop("near")
    second_pass = join_fn(
        pending_queries.where("size(probes) > 0"),
        items,
        replace(match, at_least="floor"),
    )
    return rank_matches(
        first_pass.drop("rank").unionByName(second_pass.drop("floor")), match, by
    )

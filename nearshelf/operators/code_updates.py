"""Incrementally update product quantization (PQ) codes without retraining the codebooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from nearshelf.functions.vectors import is_nonzero_vector
from nearshelf.operators.clustering import assign_nearest_lists
from nearshelf.operators.code_search import CodeIndex
from nearshelf.operators.compression import encode
from nearshelf.operators.vectors import extract_vectors

_CODES_TO_BINARY_SQL = (
    "unhex(array_join(transform(codes, code -> lpad(hex(code), 2, '0')), ''))"
)


def compute_code_changes(latest_updates: DataFrame, index: CodeIndex) -> DataFrame:
    """Classify the latest update for each ``row_id`` and compute the values to store in the index.

    ``change`` is ``added``, ``removed``, ``moved`` (vector changed), ``kept`` (vector unchanged) or
    ``ignored`` (no valid non-zero vector either before or after the update). The result also has
    ``vector``, ``codes``, their ``squared_error``, and ``list_id`` if the index has inverted lists.
    """
    valid_upserts = extract_vectors(
        latest_updates.where("op = 'upsert'"), "embedding", "row_id", dim=index.dim
    )
    incoming_vectors = valid_upserts.where(is_nonzero_vector("vector"))
    if index.books.size == 0 and not incoming_vectors.isEmpty():
        raise ValueError(
            "these codebooks were learnt from no product; build the index anew"
        )
    if index.centroids is not None:
        incoming_vectors = assign_nearest_lists(
            incoming_vectors, index.centroids
        ).select("row_id", "list_id", "vector")
    encoded = encode(
        incoming_vectors.withColumn("whole", col("vector")), index.books
    ).withColumn("codes", expr(_CODES_TO_BINARY_SQL))
    stored_vectors = index.vectors.fetch(
        latest_updates.select("row_id")
    ).withColumnRenamed("vector", "stored")
    change_type_sql = """CASE WHEN stored IS NULL THEN IF(vector IS NULL, 'ignored', 'added') WHEN vector IS NULL THEN 'removed'
                     WHEN vector != stored THEN 'moved' ELSE 'kept' END"""
    return (
        latest_updates.select("row_id")
        .join(stored_vectors.hint("merge"), "row_id", "left")
        .join(
            encoded.withColumnRenamed("whole", "vector").hint("merge"), "row_id", "left"
        )
        .withColumn("change", expr(change_type_sql))
        .drop("stored")
    )

"""Queries that replay input tables through the streaming jobs and return the stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearshelf.functions.vectors import l2_norm
from nearshelf.jobs.codes import build_code_index
from nearshelf.jobs.index import assign_index_lists
from nearshelf.operators.catalog import DETAIL_COLUMNS
from nearshelf.sources.storage import new_scratch_dir
from nearshelf.sources.tables import (
    LATENCY_SAMPLES,
    LIST_CENTROIDS,
    PRODUCT_UPDATES,
    PRODUCTS,
    RESPONSE_LOG,
    SAVED_QUERIES,
    SEARCH_REQUESTS,
)
from nearshelf.streaming import catalog, latency, requests


def stream_recommend_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations for each streamed request using exact search."""
    paths = SEARCH_REQUESTS.path(data_dir), PRODUCTS.path(data_dir)
    return requests.stream_recommend_exact(
        spark, *paths, new_scratch_dir(spark)
    ).selectExpr(
        "request_id",
        "query",
        "hits.product_id AS product_ids",
        "size(hits) AS num_results",
        "get(hits, 0).similarity AS top_similarity",
    )


def stream_recommend_ann(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations for each streamed request using a stored ANN index."""
    scratch_dir = new_scratch_dir(spark)
    paths = SEARCH_REQUESTS.path(data_dir), PRODUCTS.path(data_dir)
    responses_df = requests.stream_recommend_ann(
        spark, *paths, f"{scratch_dir}/index", scratch_dir
    )
    return responses_df.selectExpr(
        "request_id", "query", "hits.row_id AS row_ids", "size(hits) AS num_results"
    )


def stream_top_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent search queries per day."""
    return requests.stream_top_queries(
        spark, SEARCH_REQUESTS.path(data_dir), new_scratch_dir(spark)
    )


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's outcome: ok, error, or unanswered within 30 seconds."""
    paths = SEARCH_REQUESTS.path(data_dir), RESPONSE_LOG.path(data_dir)
    return requests.stream_request_outcomes(spark, *paths, new_scratch_dir(spark))


def stream_index_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream product updates into a stored index and return each active product with its list assignment."""
    scratch_dir = new_scratch_dir(spark)
    assign_index_lists(
        spark, PRODUCTS.path(data_dir), LIST_CENTROIDS.path(data_dir), scratch_dir
    )
    index = catalog.stream_index_upserts(
        spark, PRODUCT_UPDATES.path(data_dir), scratch_dir
    ).load()
    assignments_df = index.members.select("row_id", "list_id")
    return index.lookup.select("row_id", "price", "update_id").join(
        assignments_df, "row_id", "left"
    )


def stream_catalog_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream product updates into the stored catalog and return each active product with its latest update ID."""
    paths = PRODUCTS.path(data_dir), PRODUCT_UPDATES.path(data_dir)
    merged_df = catalog.stream_catalog_merges(spark, *paths, new_scratch_dir(spark))[
        "catalog"
    ]
    return merged_df.select("row_id", *DETAIL_COLUMNS, "update_id")


def stream_code_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream product updates into a code index and return each product's code size and full-vector L2 norm."""
    scratch_dir = new_scratch_dir(spark)
    build_code_index(spark, PRODUCTS.path(data_dir), scratch_dir)
    tables = catalog.stream_code_upserts(
        spark, PRODUCT_UPDATES.path(data_dir), scratch_dir
    )
    code_sizes_df = tables["codes"].selectExpr(
        "row_id", "octet_length(codes) AS code_bytes"
    )
    return code_sizes_df.join(
        tables["vectors"].select("row_id", l2_norm("vector").alias("norm")),
        "row_id",
        "full",
    )


def stream_running_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sellable products per saved query after streaming the full catalog."""
    paths = PRODUCTS.path(data_dir), SAVED_QUERIES.path(data_dir)
    return catalog.stream_running_top_k(spark, *paths, new_scratch_dir(spark))


def stream_query_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved-query alerts triggered by product updates."""
    paths = PRODUCT_UPDATES.path(data_dir), SAVED_QUERIES.path(data_dir)
    return catalog.stream_query_alerts(spark, *paths, new_scratch_dir(spark))


def stream_latency_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latency, failure counts and throughput per service in five-minute tumbling windows."""
    return latency.stream_latency_windows(
        spark, LATENCY_SAMPLES.path(data_dir), new_scratch_dir(spark)
    )


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bursts of three or more failures per endpoint, with at most a minute between consecutive failures."""
    return latency.stream_failure_bursts(
        spark, LATENCY_SAMPLES.path(data_dir), new_scratch_dir(spark)
    )

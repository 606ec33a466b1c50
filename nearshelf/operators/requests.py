"""Build responses for text requests, embedding and searching each distinct query text only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, size, struct, to_json

from nearshelf.defaults import DIM, MIN_PRICE, TOP_K
from nearshelf.functions.scalars import format_seconds, price_above
from nearshelf.functions.scoring import MatchCriteria
from nearshelf.functions.text import ModelLoader, load_stand_in_model, query_or_default
from nearshelf.operators.catalog import DETAIL_COLUMNS
from nearshelf.operators.embedding import embed_texts
from nearshelf.operators.joins import lookup_join
from nearshelf.operators.list_index import ListIndex, recommend_ann
from nearshelf.operators.ordering import deduplicate_log
from nearshelf.operators.search import (
    filter_then_limit,
    extract_query_vectors,
    recommend_exact,
)
from nearshelf.operators.similarity_join import rank_matches, similarity_join
from nearshelf.operators.vectors import extract_product_vectors
from nearshelf.sources.storage import SizedCheckpoint, checkpoint_with_stats

_RESULT_FIELDS = ", ".join(
    f"hit.{name} AS {name}" for name in (*DETAIL_COLUMNS, "similarity")
)
_RESULTS_SQL = f"transform(hits, hit -> struct({_RESULT_FIELDS}))"


def deduplicate_requests(requests: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per ``request_id``, with its search text as ``query``."""
    return deduplicate_log(
        requests, ["request_id"], query_or_default().alias("query"), *extra_cols
    )


def count_daily_texts(requests: DataFrame) -> DataFrame:
    """Count distinct ``requests`` per ``day`` and query text."""
    dated_requests = deduplicate_requests(requests, expr("date(requested_at) AS day"))
    return dated_requests.groupBy("day", "query").agg(count("*").alias("requests"))


def embed_queries(requests: DataFrame, dim: int = DIM) -> DataFrame:
    """Return each distinct query text with its request count and embedding."""
    return embed_texts(
        deduplicate_requests(requests)
        .groupBy("query")
        .agg(count("*").alias("requests")),
        dim=dim,
    )


def embed_distinct_texts(
    requests: DataFrame, load_model: ModelLoader = load_stand_in_model, dim: int = DIM
) -> DataFrame:
    """Return each distinct query text with its embedding."""
    return embed_texts(
        requests.select(query_or_default().alias("query")).distinct(), load_model, dim
    )


def collect_result_lists(hits: DataFrame, by: str = "query_id") -> SizedCheckpoint:
    """Collect each query's products into a ``hits`` array sorted by rank. Queries without hits have no row."""
    fields = ", ".join(("rank", "row_id", *DETAIL_COLUMNS, "similarity"))
    return checkpoint_with_stats(
        hits.groupBy(by).agg(expr(f"sort_array(collect_list(({fields}))) AS hits"))
    )


def exact_result_lists(
    embedded_texts: DataFrame,
    products: DataFrame,
    k: int = TOP_K,
    min_price: float = MIN_PRICE,
    dim: int = DIM,
) -> SizedCheckpoint:
    """Return the result list for each embedded text using exact search."""
    return collect_result_lists(
        recommend_exact(embedded_texts, products, k, min_price, by="query", dim=dim),
        "query",
    )


def exact_result_lists_with_count(
    embedded_texts: DataFrame,
    products: DataFrame,
    k: int = TOP_K,
    min_price: float = MIN_PRICE,
    dim: int = DIM,
) -> tuple[SizedCheckpoint, int]:
    """Like ``exact_result_lists``, but also count the searchable products in the same scan."""
    query_vectors = extract_query_vectors(embedded_texts, by="query", dim=dim)
    product_vectors = extract_product_vectors(products, *DETAIL_COLUMNS, dim=dim)
    joined = checkpoint_with_stats(
        similarity_join(
            query_vectors, product_vectors, MatchCriteria(k), count_items=True
        ),
        searched=F.sum("items"),
    )
    candidates = rank_matches(
        joined.rows.where("items IS NULL"), MatchCriteria(k), "query"
    )
    hits = filter_then_limit(candidates, price_above(min_price), k, "query")
    return collect_result_lists(hits, "query"), joined.aggregates["searched"] or 0


def approximate_result_lists(
    embedded_texts: DataFrame,
    index: ListIndex,
    k: int = TOP_K,
    min_price: float = MIN_PRICE,
    n_probe: int | None = None,
    dim: int = DIM,
) -> SizedCheckpoint:
    """Return the result list for each embedded text using approximate search on ``index``."""
    n_probe = index.text_n_probe if n_probe is None else n_probe
    return collect_result_lists(
        recommend_ann(
            embedded_texts, index, k, min_price, n_probe=n_probe, by="query", dim=dim
        ),
        "query",
    )


def attach_result_lists(
    queries: DataFrame, result_lists: SizedCheckpoint, by: str = "query"
) -> DataFrame:
    """Add each query's ``hits``, defaulting to an empty array if it has no result list."""
    return lookup_join(queries, result_lists, [by], "left").withColumn(
        "hits", expr("coalesce(hits, array())")
    )


def _build_metadata(
    num_results_sql: str, optimization: str | None, elapsed: str | None = None
) -> Column:
    return struct(
        "query",
        (format_seconds(elapsed) if elapsed else expr("string(NULL)")).alias(
            "total_time"
        ),
        expr(f"bigint({num_results_sql}) AS num_results"),
        lit(optimization).cast("string").alias("optimization"),
    )


def build_responses(
    query_hits: DataFrame,
    *extra_cols: str,
    optimization: str | None = None,
    elapsed: str | None = None,
) -> DataFrame:
    """Convert rows with ``query`` and ``hits`` to the service's response schema: ``results`` and ``metadata``.

    A batch has no per-query latency, so ``total_time`` is null unless ``elapsed`` names a column of seconds.
    """
    metadata = _build_metadata("size(hits)", optimization, elapsed)
    return query_hits.select(
        *extra_cols, expr(_RESULTS_SQL).alias("results"), metadata.alias("metadata")
    )


def render_response_lines(
    requests: DataFrame, result_lists: SizedCheckpoint, optimization: str | None = None
) -> DataFrame:
    """Serialize each distinct request's response as a JSON line. Results are serialized once per query, not per request."""
    json_options = {"ignoreNullFields": "false"}
    results_json = to_json(expr(_RESULTS_SQL), json_options)
    serialized_lists = result_lists.rows.select(
        "query", results_json.alias("results"), size("hits").alias("n")
    )
    metadata_json = to_json(
        _build_metadata("coalesce(n, 0)", optimization), json_options
    )
    line_sql = """concat(
        '{"request_id":', request_id, ',"results":', coalesce(results, '[]'), ',"metadata":', metadata, '}')"""
    return (
        lookup_join(requests, serialized_lists, ["query"], "left")
        .withColumn("metadata", metadata_json)
        .selectExpr(line_sql)
    )


def recommendation_coverage(
    requests: DataFrame,
    products: DataFrame,
    k: int = TOP_K,
    min_price: float = MIN_PRICE,
    dim: int = DIM,
) -> DataFrame:
    """Compute the product coverage and impressions per category that exact search would give these requests."""
    # Carry the request count in the query key to avoid expanding result lists per request.
    embedded_texts = embed_queries(requests, dim).selectExpr(
        "(query, requests) AS text", "query_vec"
    )
    recommended = (
        recommend_exact(embedded_texts, products, k, min_price, by="text", dim=dim)
        .groupBy("category", "row_id")
        .agg(F.sum("text.requests").alias("impressions"))
        .selectExpr("category", "0 AS products", "1 AS recommended", "impressions")
    )
    return (
        products.selectExpr(
            "category", "1 AS products", "0 AS recommended", "0L AS impressions"
        )
        .unionByName(recommended)
        .groupBy("category")
        .agg(
            expr("sum(products) AS products"),
            expr("sum(recommended) AS recommended"),
            expr("sum(recommended) / sum(products) AS coverage"),
            expr("sum(impressions) AS impressions"),
        )
    )

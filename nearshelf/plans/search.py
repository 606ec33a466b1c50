"""Exact catalog search queries for text requests and saved query vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from nearshelf.defaults import OVERFETCH, TOP_K
from nearshelf.jobs import catalog as catalog_jobs
from nearshelf.jobs import embeddings as embedding_jobs
from nearshelf.jobs import recommend as jobs
from nearshelf.operators import requests, reranking, search
from nearshelf.operators.text_embedder import load_latest_model
from nearshelf.sources.storage import new_scratch_dir, write_new
from nearshelf.sources.tables import (
    PRODUCT_UPDATES,
    PRODUCTS,
    SAVED_QUERIES,
    SEARCH_REQUESTS,
)


def _load_queries_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return SAVED_QUERIES.load(spark, data_dir), PRODUCTS.load(spark, data_dir)


def recommend_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each text request's ten nearest products, then keep those above the price floor."""
    paths = SEARCH_REQUESTS.path(data_dir), PRODUCTS.path(data_dir)
    return jobs.recommend_exact(spark, *paths, new_scratch_dir(spark))["hits"]


def recommend_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact results for each text request from a catalog of validated, normalized and packed vectors."""
    scratch_dir = new_scratch_dir(spark)
    catalog_jobs.pack_catalog(spark, PRODUCTS.path(data_dir), f"{scratch_dir}/packed")
    return jobs.recommend_packed(
        spark, SEARCH_REQUESTS.path(data_dir), f"{scratch_dir}/packed", scratch_dir
    )["hits"]


def backfill_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill responses to past requests and return daily counts of results and of total, short and empty responses."""
    paths = SEARCH_REQUESTS.path(data_dir), PRODUCTS.path(data_dir)
    responses = jobs.backfill_responses(spark, *paths, new_scratch_dir(spark))[
        "responses"
    ]
    return responses.groupBy("day").agg(
        expr("count(*) AS responses"),
        expr("sum(metadata.num_results) AS results"),
        expr(
            f"count_if(metadata.num_results BETWEEN 1 AND {TOP_K - 1}) AS short_responses"
        ),
        expr("count_if(metadata.num_results = 0) AS empty_responses"),
    )


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each category's products recommended for at least one request."""
    return requests.recommendation_coverage(
        SEARCH_REQUESTS.load(spark, data_dir), PRODUCTS.load(spark, data_dir)
    )


def embed_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct query text with its placeholder embedding."""
    return requests.embed_queries(SEARCH_REQUESTS.load(spark, data_dir))


def update_embedding_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the query embedding cache and return its daily size and hit rate."""
    return embedding_jobs.update_embedding_cache(
        spark, SEARCH_REQUESTS.path(data_dir), new_scratch_dir(spark)
    )["days"]


def embed_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each distinct query text and product name with a model trained on the catalog."""
    paths = (SEARCH_REQUESTS.path(data_dir), PRODUCTS.path(data_dir))
    scratch_dir = new_scratch_dir(spark)
    embedding_jobs.train_text_embedder(
        spark, PRODUCTS.path(data_dir), f"{scratch_dir}/model"
    )
    return embedding_jobs.embed_with_model(
        spark, *paths, scratch_dir, load_latest_model(spark, f"{scratch_dir}/model")
    )["embeddings"]


def train_text_embedder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a text model and return each product's name embedding with its similarity to the catalog embedding."""
    return embedding_jobs.train_text_embedder(
        spark, PRODUCTS.path(data_dir), new_scratch_dir(spark)
    )["names"]


def score_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity and distance between every saved query and every product."""
    return search.score_all(*_load_queries_and_products(spark, data_dir))


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar products for each saved query."""
    return search.exact_top_k(*_load_queries_and_products(spark, data_dir))


def enrich_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved query's ten most similar products, enriched from a stored product lookup table."""
    scratch_dir = new_scratch_dir(spark)
    catalog_jobs.build_product_lookup(
        spark, PRODUCTS.path(data_dir), f"{scratch_dir}/lookup"
    )
    write_new(exact_top_k(spark, data_dir), f"{scratch_dir}/hits")
    return catalog_jobs.enrich_hits(
        spark, f"{scratch_dir}/hits", f"{scratch_dir}/lookup", scratch_dir
    )["hits"]


def filter_then_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results the over-fetching service would produce at perfect recall."""
    return search.recommend_exact(
        *_load_queries_and_products(spark, data_dir), overfetch=OVERFETCH
    )


def nest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved query's response with nested results and metadata, as exported to JSON."""
    paths = SAVED_QUERIES.path(data_dir), PRODUCTS.path(data_dir)
    return jobs.answer_saved_queries(spark, *paths, new_scratch_dir(spark))["responses"]


def recommend_prefiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefilter products by each saved query's price floor, then return that query's ``top_k`` results."""
    return search.recommend_prefiltered(*_load_queries_and_products(spark, data_dir))


def search_within_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar products in each saved query's requested category."""
    return search.search_within_category(*_load_queries_and_products(spark, data_dir))


def best_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved query's top three products per category, ranking categories by their best match."""
    return search.top_k_per_category(*_load_queries_and_products(spark, data_dir))


def radius_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products with a similarity of at least 0.6 for each saved query."""
    return search.radius_search(*_load_queries_and_products(spark, data_dir))


def filter_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the price filter reduces each saved query's result count."""
    return search.measure_filter_shortfall(*_load_queries_and_products(spark, data_dir))


def diversify_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten relevant products for each saved query, reranked for diversity."""
    return reranking.diversify_recommendations(
        *_load_queries_and_products(spark, data_dir)
    )


def refine_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved query's results after three rounds of pseudo-relevance feedback."""
    return reranking.refine_queries(*_load_queries_and_products(spark, data_dir))


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved query's recommendations before and after applying the catalog updates."""
    paths = (
        SAVED_QUERIES.path(data_dir),
        PRODUCTS.path(data_dir),
        PRODUCT_UPDATES.path(data_dir),
    )
    return jobs.refresh_recommendations(spark, *paths, new_scratch_dir(spark))[
        "changes"
    ]


def replay_request_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each request against the point-in-time catalog and count differences from the snapshot's results."""
    paths = (
        SEARCH_REQUESTS.path(data_dir),
        PRODUCTS.path(data_dir),
        PRODUCT_UPDATES.path(data_dir),
    )
    return jobs.replay_request_history(spark, *paths, new_scratch_dir(spark))[
        "replayed"
    ]

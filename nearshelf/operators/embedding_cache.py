"""Find the texts that need embedding and report embedding cache metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearshelf.operators.ordering import add_preceding_aggregates
from nearshelf.operators.requests import deduplicate_requests


def collect_texts_to_embed(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return each distinct query and product name as ``text``, with its request and product counts."""
    query_texts = deduplicate_requests(requests).selectExpr(
        "query AS text", "1 AS requests", "0 AS products"
    )
    product_names = products.where("name IS NOT NULL").selectExpr(
        "name AS text", "0 AS requests", "1 AS products"
    )
    return (
        query_texts.union(product_names)
        .groupBy("text")
        .agg(*(F.sum(name).alias(name) for name in ("requests", "products")))
    )


def find_uncached_texts(daily_queries: DataFrame, cache: DataFrame | None) -> DataFrame:
    """Return the query texts missing from the cache, with the day each was first requested as ``added_on``."""
    texts = daily_queries.groupBy("query").agg(F.min("day").alias("added_on"))
    return texts if cache is None else texts.join(cache, "query", "anti")


def build_cache_report(daily_queries: DataFrame, cache: DataFrame) -> DataFrame:
    """Report daily cache growth and hit rate. A request is a hit if its text was cached on an earlier day."""
    traffic = daily_queries.join(cache.select("query", "added_on"), "query").selectExpr(
        "day",
        "requests",
        "1 AS texts",
        "IF(added_on < day, requests, 0) AS hits",
        "0 AS embedded",
    )
    daily_totals = (
        traffic.unionByName(
            cache.selectExpr("added_on AS day", "1 AS embedded"),
            allowMissingColumns=True,
        )
        .groupBy("day")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("requests", "texts", "hits", "embedded")
            )
        )
    )
    return (
        add_preceding_aggregates(daily_totals, [], ["day"], stored=(F.sum, "embedded"))
        .where("requests > 0")
        .selectExpr(
            "day",
            "requests",
            "texts",
            "embedded",
            "coalesce(stored, 0) + embedded AS cache_size",
            "hits / requests AS hit_rate",
        )
    )

"""Jobs that embed texts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import avg, count, expr, lit

from nearshelf.defaults import DIM
from nearshelf.functions.text import ModelLoader, load_stand_in_model, model_name
from nearshelf.functions.vectors import cosine_similarity
from nearshelf.jobs import Results
from nearshelf.operators import embedding
from nearshelf.operators.embedding_cache import (
    build_cache_report,
    collect_texts_to_embed,
    find_uncached_texts,
)
from nearshelf.operators.requests import count_daily_texts
from nearshelf.operators.text_embedder import (
    prepare_training_vectors,
    train_word_vectors,
    build_word_model,
)
from nearshelf.session import small_arrow_batches
from nearshelf.sources.ledger import SnapshotTable, AppendLog
from nearshelf.sources.storage import checkpoint, write_new, write_table, write_tables
from nearshelf.sources.tables import PRODUCTS, SEARCH_REQUESTS


def update_embedding_cache(
    spark: SparkSession,
    requests_path: str,
    out_dir: str,
    through: date | None = None,
    load_model: ModelLoader = load_stand_in_model,
    dim: int = DIM,
) -> Results:
    """Embed and cache the uncached request texts up to and including ``through``, and report daily cache usage.

    Incremental: a cached text is never embedded again. Each text is recorded under the first day it was
    requested, so a multi-day backfill produces the same cache as one run per day.
    Raises ``ValueError`` if the cache was populated with a different model or dimension.
    """
    cache_log = AppendLog(spark, f"{out_dir}/cache", "run")
    model_metadata = {"model": model_name(load_model), "dim": dim}
    if (cache_metadata := cache_log.notes() or model_metadata) != model_metadata:
        raise ValueError(
            f"the cache in {out_dir} holds vectors of {cache_metadata}, not of {model_metadata}"
        )
    requests = SEARCH_REQUESTS.read(spark, requests_path)
    if through is not None:
        requests = requests.where(expr("date(requested_at)") <= through)
    daily_counts = checkpoint(count_daily_texts(requests))
    new_embeddings = embedding.embed_texts(
        find_uncached_texts(daily_counts, cache_log.read()), load_model, dim
    )
    cache_log.write(cache_log.count(), new_embeddings, **model_metadata)
    cache = cache_log.read()
    return {
        "cache": cache,
        **write_tables(out_dir, days=build_cache_report(daily_counts, cache)),
    }


def embed_with_model(
    spark: SparkSession,
    requests_path: str,
    products_path: str,
    out_dir: str,
    load_model: ModelLoader,
    dim: int = DIM,
    batch_size: int = 256,
    attempts: int = 4,
) -> Results:
    """Embed every distinct request text and product name once, with the model that ``load_model`` returns.

    Every row records its ``model``. Texts that the model rejects keep their row, with an error instead of a vector.
    """
    texts = collect_texts_to_embed(
        SEARCH_REQUESTS.read(spark, requests_path), PRODUCTS.read(spark, products_path)
    )
    embedded = embedding.embed_with_model(texts, load_model, dim, batch_size, attempts)
    with small_arrow_batches(spark):
        embeddings = write_table(
            embedded.withColumn("model", lit(model_name(load_model))),
            f"{out_dir}/embeddings",
        )
    return {
        "embeddings": embeddings,
        "summary": embeddings.selectExpr(
            "count(*) AS texts", "count(error) AS refused"
        ),
    }


def train_text_embedder(
    spark: SparkSession, products_path: str, model_dir: str, dim: int = DIM
) -> Results:
    """Train a text model on product names and embeddings, save it, and evaluate it on held-out names.

    Any job that takes a model can use it through ``load_latest_model``, or ``--model-dir`` on the command line.
    """
    examples = prepare_training_vectors(PRODUCTS.read(spark, products_path), dim)
    with small_arrow_batches(spark), SnapshotTable(spark, model_dir).next_step(
        dim=dim
    ) as (version_dir, metadata):
        model = build_word_model(
            write_new(
                train_word_vectors(examples.where("NOT held_out")),
                f"{version_dir}/words",
            ),
            dim,
        )
        embedded = embedding.embed_with_model(examples, model, dim).withColumnRenamed(
            "vector", "name_vec"
        )
        similarity = cosine_similarity("name_vec", "embedding").alias("similarity")
        scored_names = write_new(
            embedded.select("row_id", "held_out", "name_vec", similarity),
            f"{version_dir}/names",
        )
        metadata["model"] = model.model_name
    summary = scored_names.where("held_out").select(
        lit(model.model_name).alias("model"),
        count("*").alias("held_out"),
        avg("similarity").alias("mean_similarity"),
    )
    return {"names": scored_names, "summary": summary}

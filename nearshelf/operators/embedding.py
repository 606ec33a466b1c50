"""Batch text embedding with a pluggable model."""

from __future__ import annotations

import math
import time
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nearshelf.defaults import DIM
from nearshelf.functions.matrices import from_matrix, unit_rows
from nearshelf.functions.text import Model, ModelLoader, TableModel, load_stand_in_model
from nearshelf.sources.storage import checkpoint_with_stats


def embed_with_model(
    texts: DataFrame,
    load_model: ModelLoader,
    dim: int = DIM,
    batch_size: int = 256,
    attempts: int = 4,
    backoff_s: float = 0.5,
    texts_per_task: int = 20_000,
) -> DataFrame:
    """Add a normalized embedding ``vector`` for each ``text``, or an ``error`` if the model rejects it.

    ``load_model`` is called once per task, and a retried task re-embeds at most about ``texts_per_task``
    texts. A model rejects input by raising ``ValueError``; the batch is then bisected to isolate the
    invalid texts. Any other exception is treated as transient: the call is retried with exponential
    backoff, and the task fails after ``attempts`` tries.
    """
    if batch_size < 1 or attempts < 1:
        raise ValueError("batch_size and attempts must be at least 1")
    if isinstance(load_model, TableModel):
        if load_model.dim != dim:
            raise TypeError(
                f"the model gives {load_model.dim} components instead of {dim}"
            )
        return load_model.embed(texts)

    def call_with_retry(model: Model, batch: list[str]) -> np.ndarray:
        for attempt in range(attempts - 1):
            try:
                return model(batch)
            except ValueError:
                raise
            except Exception:
                time.sleep(backoff_s * 2**attempt)
        return model(batch)

    def embed_batch(model: Model, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        vectors = pa.nulls(len(batch), pa.list_(pa.float64()))
        errors = pa.nulls(len(batch), pa.string())
        try:
            matrix = np.asarray(
                call_with_retry(model, batch["text"].to_pylist()), np.float64
            )
            if matrix.shape != (len(batch), dim):
                raise TypeError(
                    f"the model returned shape {matrix.shape} instead of {(len(batch), dim)}"
                )
            vectors = from_matrix(unit_rows(np.asarray_chkfinite(matrix)))
        except ValueError as exc:
            if len(batch) > 1:
                yield from embed_batch(model, batch[: len(batch) // 2])
                yield from embed_batch(model, batch[len(batch) // 2 :])
                return
            errors = pa.array([str(exc)])
        yield batch.append_column("vector", vectors).append_column("error", errors)

    def embed_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(dim)
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                yield from embed_batch(model, batch.slice(start, batch_size))

    # Texts are small but expensive to embed, so Spark's size-based partitioning would create too few tasks.
    checkpointed = checkpoint_with_stats(texts)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(checkpointed.count / texts_per_task),
        min(checkpointed.count, parallelism),
        1,
    )
    # Spark's round-robin repartition first sorts each partition in memory. Checkpointed rows already have a stable order.
    partition_id = expr(
        f"int(pmod(monotonically_increasing_id() % {1 << 33} + spark_partition_id(), {num_partitions}))"
    )
    repartitioned = (
        checkpointed.rows.withColumn("_turn", partition_id)
        .repartitionById(num_partitions, "_turn")
        .drop("_turn")
    )
    return repartitioned.mapInArrow(
        embed_partition, f"{texts.schema.toDDL()}, vector array<double>, error string"
    )


def embed_texts(
    texts: DataFrame, load_model: ModelLoader = load_stand_in_model, dim: int = DIM
) -> DataFrame:
    """Add ``query_vec``, the embedding of ``query``. It is null if the model rejects the text."""
    embedded = embed_with_model(
        texts.withColumnRenamed("query", "text"), load_model, dim
    )
    return embedded.drop("error").withColumnsRenamed(
        {"text": "query", "vector": "query_vec"}
    )

"""A text embedding model, trained on product names, that maps any text into the catalog's embedding space.

A word's vector is the mean normalized embedding of the products whose name contains it, shrunk towards
zero for rare words. A text's vector is the sum over its distinct words. Every word has its own vector, so
the vocabulary table can be any size: it is broadcast when small and joined with the texts otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from nearshelf.defaults import DIM
from nearshelf.functions.matrices import to_matrix, unit_rows
from nearshelf.functions.text import Model, ModelLoader, TableModel
from nearshelf.functions.vectors import is_nonzero_vector, is_valid_vector, l2_normalize
from nearshelf.operators.joins import lookup_join
from nearshelf.operators.vectors import sum_vectors
from nearshelf.sources.ledger import SnapshotTable
from nearshelf.sources.storage import SizedCheckpoint, checkpoint, checkpoint_with_stats

# Smoothing pseudo-count: each word's mean includes this many extra zero vectors.
_PRIOR_PRODUCT_COUNT = 5

_TOKENIZE_SQL = "sort_array(array_remove(array_distinct(split(lower(text), ' ')), ''))"


def prepare_training_vectors(products: DataFrame, dim: int = DIM) -> DataFrame:
    """Select products with a valid, non-zero embedding, with their name as ``text`` and a ``held_out`` flag."""
    valid_products = products.where(
        is_valid_vector("embedding", dim) & is_nonzero_vector("embedding")
    )
    return valid_products.selectExpr(
        "row_id",
        "row_id % 5 = 0 AS held_out",
        "coalesce(name, '') AS text",
        "embedding",
    )


def train_word_vectors(training_df: DataFrame) -> DataFrame:
    """Learn a ``vector`` for each ``word`` from the ``text`` and ``embedding`` of all input rows."""
    word_occurrences = training_df.selectExpr(
        f"explode({_TOKENIZE_SQL}) AS word", "embedding AS vector"
    )
    smoothed_mean_sql = f"transform(vector, x -> float(x / (members + {_PRIOR_PRODUCT_COUNT}))) AS vector"
    return sum_vectors(word_occurrences, "word", unit_rows).selectExpr(
        "word", smoothed_mean_sql
    )


@dataclass(frozen=True)
class BroadcastWordVectors:
    """A ``ModelLoader`` for word vectors that are small enough to broadcast."""

    model_name: str
    shared: Broadcast[tuple[dict[str, int], np.ndarray]]

    def __call__(self, dim: int) -> Model:
        word_to_index, vectors = self.shared.value

        def embed_texts(texts: list[str]) -> np.ndarray:
            indices_per_text = (
                sorted(
                    {
                        word_to_index[word]
                        for word in text.lower().split(" ")
                        if word in word_to_index
                    }
                )
                for text in texts
            )
            return np.array(
                [
                    vectors[indices].sum(axis=0, dtype=np.float64)
                    for indices in indices_per_text
                ]
            )

        return embed_texts


@dataclass(frozen=True)
class JoinedWordVectors(TableModel):
    """Word vectors applied with a join. Texts with the same words are embedded once, and skewed words are salted."""

    model_name: str
    words: SizedCheckpoint
    dim: int

    def embed(self, texts: DataFrame) -> DataFrame:
        keyed_texts = checkpoint(
            texts.withColumn(
                "wording", expr(f"sha2(array_join({_TOKENIZE_SQL}, ' '), 256)")
            )
        )
        tokens = keyed_texts.selectExpr(
            "wording", f"explode({_TOKENIZE_SQL}) AS word"
        ).distinct()
        vector_sums = sum_vectors(lookup_join(tokens, self.words, ["word"]), "wording")
        unit_vectors = vector_sums.select(
            "wording", l2_normalize("vector").alias("vector")
        )
        embedded = lookup_join(keyed_texts, unit_vectors, ["wording"], "left")
        vector_sql = f"coalesce(vector, array_repeat(0d, {self.dim})) AS vector"
        return embedded.selectExpr(*texts.columns, vector_sql, "string(NULL) AS error")


def build_word_model(word_vectors: DataFrame, dim: int = DIM) -> ModelLoader:
    """Build a model from trained word vectors. Its ``model_name`` includes a hash of their content."""
    words = checkpoint_with_stats(
        word_vectors, digest=expr("coalesce(bit_xor(xxhash64(word, vector)), 0)")
    )
    model_name = f"word-vectors-{words.aggregates['digest'] % 2**64:016x}"
    if not words.broadcastable:
        return JoinedWordVectors(model_name, words, dim)
    table = words.rows.toArrow().sort_by("word")
    word_to_index = {
        word: index for index, word in enumerate(table["word"].to_pylist())
    }
    payload = word_to_index, to_matrix(table["vector"]).reshape(len(table), dim)
    return BroadcastWordVectors(
        model_name, word_vectors.sparkSession.sparkContext.broadcast(payload)
    )


def load_latest_model(spark: SparkSession, model_dir: str) -> ModelLoader:
    """Load the most recent model snapshot from ``model_dir``."""
    snapshot_dir, metadata = SnapshotTable(spark, model_dir).last()
    return build_word_model(
        spark.read.parquet(f"{snapshot_dir}/words"), metadata["dim"]
    )

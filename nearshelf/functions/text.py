"""Query text helpers and the embedding model interfaces used by jobs."""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from nearshelf.defaults import DEFAULT_QUERY, DIM
from nearshelf.functions.matrices import standard_normal


class TableModel(ABC):
    """A ``dim``-dimensional embedding model that is too large to load in a task, so it embeds a DataFrame using joins."""

    dim: int

    @abstractmethod
    def embed(self, texts: DataFrame) -> DataFrame:
        """Add a unit ``vector`` for each ``text``, and an ``error`` for texts that cannot be embedded."""


# A model maps a list of texts to a matrix with one row per text. Its loader takes the embedding dimension.
Model = Callable[[list[str]], np.ndarray]
ModelLoader = Callable[[int], Model] | TableModel


def query_or_default(query: Column | str = "query") -> Column:
    """Return the request's query text unchanged, or the default query if it is null."""
    return coalesce(query, lit(DEFAULT_QUERY))


def load_stand_in_model(dim: int = DIM) -> Model:
    """Return a deterministic, hash-based placeholder model whose embeddings have no semantic meaning.

    Component ``i`` is a normal sample derived from the first two 32-bit words of the MD5 of
    ``<text>:<i>``, so a text's vector is the same in every process and engine.
    """
    suffixes = [b":%d" % component for component in range(dim)]

    def embed_texts(texts: list[str]) -> np.ndarray:
        digests = bytearray()
        for text in texts:
            prefix_hash = hashlib.md5(text.encode(), usedforsecurity=False)
            for suffix in suffixes:
                component_hash = prefix_hash.copy()
                component_hash.update(suffix)
                digests += component_hash.digest()
        words = np.frombuffer(digests, ">u4").reshape(len(texts), dim, 4)
        return standard_normal(words[..., 0], words[..., 1])

    return embed_texts


def model_name(load_model: ModelLoader) -> str:
    """Return the model identifier stored with embeddings: the loader's ``model_name``, or else its qualified name."""
    if isinstance(load_model, partial):
        return f"{model_name(load_model.func)}{load_model.args, load_model.keywords}"
    func_or_class = (
        load_model if hasattr(load_model, "__qualname__") else type(load_model)
    )
    return getattr(
        load_model,
        "model_name",
        f"{func_or_class.__module__}:{func_or_class.__qualname__}",
    )

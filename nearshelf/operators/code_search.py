"""Two-stage search: build a shortlist from product quantization (PQ) codes, then rerank it by exact similarity.

The dot product of a query and an encoded vector is the sum of the dot products of the query's subvectors
with the codewords, so it needs one small lookup table per query and one lookup per byte (asymmetric
distance computation; Jégou, Douze and Schmid, 2011). The scan therefore reads 48 bytes per product instead
of 3,072. If the codes are partitioned into inverted lists, only each query's nearest lists are scanned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from nearshelf.defaults import SEED, TOP_K
from nearshelf.functions.scoring import (
    VectorBlock,
    CosineScorer,
    MatchCriteria,
    validate_k,
)
from nearshelf.functions.vectors import cosine_similarity
from nearshelf.operators.clustering import Centroids, lot, assign_nearest_lists
from nearshelf.operators.joins import lookup_join
from nearshelf.operators.layers import Layers
from nearshelf.operators.list_index import (
    retry_underfilled_queries,
    build_probe_schedule,
)
from nearshelf.operators.ordering import top_k_per_group
from nearshelf.operators.search import extract_query_vectors
from nearshelf.operators.similarity_join import top_matches
from nearshelf.sources.storage import SizedCheckpoint, checkpoint_with_stats

_MIN_DEFAULT_SHORTLIST = 100
_PRODUCTS_PER_CANDIDATE = 100
# Up to this length, every task keeps a full shortlist per query.
_MAX_DIRECT_SHORTLIST = 1000
# For longer shortlists: the expected number of shortlist entries in a sample, and a high-probability upper bound.
_SAMPLED, _SAMPLED_AT_MOST = 400, 500


@dataclass(frozen=True)
class CodeIndex:
    """A PQ index of ``size`` products, storing binary ``codes`` and the full ``vector`` for each ``row_id``.

    ``books`` holds the codebooks, indexed by subspace, code and component. If ``centroids`` is set, each
    code also has a ``list_id``, and a query scans ``n_probe`` lists.
    """

    books: np.ndarray
    codes: DataFrame
    vectors: Layers
    size: int
    centroids: Centroids | None = None
    n_probe: int = 1

    def __post_init__(self) -> None:
        if self.n_probe < 1:
            raise ValueError(f"n_probe must be at least 1, not {self.n_probe}")

    @property
    def dim(self) -> int:
        return self.books.shape[0] * self.books.shape[2]

    @property
    def scanned(self) -> float:
        """Estimated number of codes scanned per query."""
        return (
            self.size
            * self.n_probe
            / max(self.centroids.count if self.centroids else 0, self.n_probe)
        )


@dataclass(frozen=True, kw_only=True)
class QuantizedCosine(CosineScorer):
    """Cosine similarity between a query and the vector reconstructed from an item's PQ codes."""

    books: np.ndarray

    def block(self, rows: pa.Table | pa.RecordBatch) -> VectorBlock:
        codes = np.frombuffer(
            b"".join(rows[self.column].to_pylist()), np.uint8
        ).reshape(-1, len(self.books))
        return VectorBlock(pa.table(rows).drop_columns(self.column), codes)

    def scores(self, units: np.ndarray, codes: np.ndarray) -> np.ndarray:
        lookup_tables = np.einsum(
            "swc,qsc->swq",
            self.books,
            units.reshape(len(units), len(self.books), -1),
            order="C",
        )
        dot_products = np.zeros((len(codes), len(units)))
        squared_norms = np.zeros(len(codes))
        for lookup_table, codeword_squared_norms, subspace_codes in zip(
            lookup_tables, (self.books**2).sum(axis=2), codes.T
        ):
            dot_products += lookup_table[subspace_codes]
            squared_norms += codeword_squared_norms[subspace_codes]
        return np.ascontiguousarray(dot_products.T) / np.sqrt(
            np.where(squared_norms > 0, squared_norms, 1)
        )


def _top_matches_by_codes(
    queries: DataFrame | SizedCheckpoint, codes: DataFrame, match: MatchCriteria
) -> DataFrame:
    """Return the same result as ``top_matches`` without every task buffering a long shortlist per query.

    A sample is used to estimate a similarity threshold that slightly more than ``k`` codes reach, and the
    full scan keeps only those. Queries left with too few matches are retried without the threshold.
    """
    if match.k <= _MAX_DIRECT_SHORTLIST:
        return top_matches(queries, codes, match)

    def search_with_threshold(pending_queries: DataFrame) -> DataFrame:
        sample_matches = top_matches(
            pending_queries,
            codes.where(lot(match.k, SEED) < _SAMPLED),
            replace(match, k=_SAMPLED_AT_MOST),
        )
        thresholds = sample_matches.where(f"rank = {_SAMPLED_AT_MOST}").selectExpr(
            "query_id", "similarity AS floor"
        )
        queries_with_threshold = lookup_join(
            pending_queries, thresholds, ["query_id"], "left"
        ).fillna(match.at_least, "floor")
        return top_matches(
            queries_with_threshold, codes, replace(match, at_least="floor")
        ).drop("floor")

    search_fns = [search_with_threshold, partial(top_matches, items=codes, match=match)]
    return retry_underfilled_queries(
        checkpoint_with_stats(queries).rows, match.k, search_fns
    )


def build_shortlists(
    vectors: SizedCheckpoint, index: CodeIndex, shortlist_size: int, fewest: int = 1
) -> DataFrame:
    """Return each query's top ``shortlist_size`` products scored by PQ codes alone, with their ``shortlist_rank``.

    Queries with fewer than ``fewest`` matches in their probed lists are retried with more probes.
    """
    match = MatchCriteria(
        shortlist_size, metric=QuantizedCosine("codes", books=index.books)
    )

    def search_nearest_lists(n_probe: int, pending_queries: DataFrame) -> DataFrame:
        queries_with_probes = assign_nearest_lists(
            pending_queries, index.centroids, n_probe, "query_id"
        ).drop("list_id", "similarity")
        return _top_matches_by_codes(
            queries_with_probes, index.codes, replace(match, within="list_id")
        )

    if index.centroids is None:
        ranked_matches = _top_matches_by_codes(vectors, index.codes, match)
    else:
        search_fns = [
            partial(search_nearest_lists, n_probe)
            for n_probe in build_probe_schedule(index.n_probe, index.centroids.count)
        ]
        ranked_matches = retry_underfilled_queries(vectors.rows, fewest, search_fns)
    return ranked_matches.selectExpr("query_id", "row_id", "rank AS shortlist_rank")


def search_codes(
    queries: DataFrame, index: CodeIndex, k: int = TOP_K, shortlist: int | None = None
) -> DataFrame:
    """Return each query's top ``k`` products by reranking ``shortlist`` candidates on exact similarity.

    ``shortlist`` defaults to 1% of the codes scanned, but at least 100 and at least ``k``.
    """
    validate_k(k)
    if shortlist is None:
        shortlist = max(
            k,
            _MIN_DEFAULT_SHORTLIST,
            math.ceil(index.scanned / _PRODUCTS_PER_CANDIDATE),
        )
    if shortlist < k:
        raise ValueError(f"a shortlist of {shortlist} cannot give {k} products")
    query_vectors = checkpoint_with_stats(extract_query_vectors(queries, dim=index.dim))
    candidates = index.vectors.fetch(
        build_shortlists(query_vectors, index, shortlist, k)
    ).withColumnRenamed("vector", "product")
    scored = lookup_join(candidates, query_vectors, ["query_id"]).select(
        "query_id",
        "row_id",
        "shortlist_rank",
        cosine_similarity("vector", "product").alias("similarity"),
    )
    reranked = top_k_per_group(scored, ["query_id"], [desc("similarity"), "row_id"], k)
    return reranked.select("query_id", "rank", "row_id", "shortlist_rank", "similarity")

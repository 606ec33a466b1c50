"""A catalog format for repeated exact searches, with each unit vector serialized as one binary value.

Every search of a plain catalog transfers its arrays to the workers element by element, then validates and
normalizes them. Packing does that work once. Each packed vector is transferred as a single value, and a batch
can be read directly as a matrix. Search results are the same as for the plain catalog.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nearshelf.defaults import DIM, MIN_PRICE, TOP_K
from nearshelf.functions.matrices import unit_rows
from nearshelf.functions.scalars import price_above
from nearshelf.functions.scoring import VectorBlock, CosineScorer, MatchCriteria
from nearshelf.operators.catalog import DETAIL_COLUMNS
from nearshelf.operators.search import filter_then_limit, extract_query_vectors
from nearshelf.operators.similarity_join import top_matches
from nearshelf.operators.vectors import extract_product_vectors, add_computed_columns

_COMPONENT_DTYPE = np.dtype("<f8")


def pack_catalog(products: DataFrame, dim: int = DIM) -> DataFrame:
    """Return ``row_id``, detail columns and a ``packed`` unit vector (little-endian doubles) per searchable product."""

    def to_bytes(matrix: np.ndarray) -> tuple:
        return (
            [
                row.tobytes()
                for row in unit_rows(matrix).astype(_COMPONENT_DTYPE, copy=False)
            ],
        )

    return add_computed_columns(
        extract_product_vectors(products, *DETAIL_COLUMNS, dim=dim),
        to_bytes,
        "packed binary",
    ).drop("vector")


@dataclass(frozen=True, kw_only=True)
class PackedCosine(CosineScorer):
    """Cosine scorer for packed unit vectors of ``dim`` components. Any other length raises an error."""

    dim: int

    def block(self, rows: pa.Table | pa.RecordBatch) -> VectorBlock:
        rows = pa.table(rows)
        values = rows[self.column].cast(pa.binary(self.dim * _COMPONENT_DTYPE.itemsize))
        values = values.chunk(0) if values.num_chunks == 1 else values.combine_chunks()
        unit_vectors = np.frombuffer(
            values.buffers()[1] or b"",
            _COMPONENT_DTYPE,
            (values.offset + len(values)) * self.dim,
        )
        return VectorBlock(
            rows.drop_columns(self.column),
            unit_vectors.reshape(-1, self.dim)[values.offset :],
        )


def recommend_packed(
    queries: DataFrame,
    packed_catalog: DataFrame,
    k: int = TOP_K,
    min_price: float = MIN_PRICE,
    overfetch: int = 1,
    by: str = "query_id",
    dim: int = DIM,
) -> DataFrame:
    """Search the output of ``pack_catalog``, returning the same results as ``recommend_exact`` on the original."""
    match = MatchCriteria(k * overfetch, metric=PackedCosine("packed", dim=dim))
    hits = top_matches(
        extract_query_vectors(queries, by=by, dim=dim), packed_catalog, match, by
    )
    return filter_then_limit(
        hits.select(by, "rank", "row_id", *DETAIL_COLUMNS, "similarity"),
        price_above(min_price),
        k,
        by,
    )

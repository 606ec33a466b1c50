"""Product quantization to one byte per subvector, using equal-average search (Guan and Kamel, 1992).

Two d-dimensional subvectors whose sums differ by g have a squared distance of at least g^2 / d. With
a codebook sorted by centroid sum, the search therefore starts at the subvector's own sum, expands
outwards, and stops once that lower bound exceeds the best distance so far. All arithmetic is on
integers, so codebooks and codes are deterministic across partitionings and retries.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    arrow_udf,
    asc_nulls_last,
    col,
    inline_outer,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from nearshelf.functions.matrices import from_matrix
from nearshelf.llm.vector_tiles import to_padded_matrix
from nearshelf.operators.ordering import top_k_per_group
from nearshelf.sources.storage import cached

NUM_SUBVECTORS = 8
CODEBOOK_SIZE = 16
NUM_ITERATIONS = 6
QUANTIZATION_SCALE = 4096

_MAX_DISTANCE = np.iinfo(np.int64).max
_CODEBOOK_SCHEMA = "shape array<int>, components array<bigint>, steps bigint"
# Per partition and subspace: the centroids in use, and the highest-error subvectors, each prefixed with its negated squared distance.
_PARTITION_STATS_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "used": pa.list_(pa.int64()),
        "worst": pa.list_(pa.list_(pa.int64())),
    }
)


class NearestEntries(NamedTuple):
    """Each subvector's nearest centroid index and squared distance, and the total number of distance computations."""

    entries: np.ndarray
    distances: np.ndarray
    compared: int


def equal_average_search(parts: np.ndarray, book: np.ndarray) -> NearestEntries:
    """Find the nearest row of the codebook ``book`` for each subvector in ``parts``; ties go to the lower index.

    The search is vectorized across subvectors. In each iteration, every active subvector is compared
    with the unvisited centroid whose sum is closest to its own.
    """
    order = np.argsort(book.sum(axis=1), kind="stable")
    centroid_sums = book.sum(axis=1)[order]
    subvector_sums = parts.sum(axis=1)
    dimension = book.shape[1]
    above = np.searchsorted(centroid_sums, subvector_sums)
    below = above - 1
    nearest = np.zeros(len(parts), np.int64)
    min_dists = np.full(len(parts), _MAX_DISTANCE // dimension)

    def squared_gaps(rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        gaps = centroid_sums.take(positions, mode="clip") - subvector_sums[rows]
        return np.where(
            (positions >= 0) & (positions < len(book)), gaps * gaps, _MAX_DISTANCE
        )

    active, num_comparisons = np.arange(len(parts)), 0
    for _ in range(len(book)):
        gap_below = squared_gaps(active, below[active])
        gap_above = squared_gaps(active, above[active])
        # The bound is inclusive: a centroid exactly on it may tie with the best and have a lower index.
        within_bound = np.minimum(gap_below, gap_above) <= dimension * min_dists[active]
        active = active[within_bound]
        step_down = (gap_below < gap_above)[within_bound]
        if len(active) == 0:
            break
        candidates = order[np.where(step_down, below[active], above[active])]
        below[active] -= step_down
        above[active] += ~step_down
        differences = parts[active] - book[candidates]
        distances = np.einsum("ij,ij->i", differences, differences)
        is_better = (distances < min_dists[active]) | (
            (distances == min_dists[active]) & (candidates < nearest[active])
        )
        nearest[active[is_better]], min_dists[active[is_better]] = (
            candidates[is_better],
            distances[is_better],
        )
        num_comparisons += len(active)
    return NearestEntries(nearest, min_dists, num_comparisons)


def _is_finite(vector: Column) -> Column:
    # NaN sorts above infinity, and array_contains returns null if there is no match and the array contains a null.
    return (size(vector) == 0) | (
        (array_max(vector) < math.inf) & ~array_contains(vector, -math.inf)
    )


def _quantize_subvectors(
    vectors: pa.Array, parts: int, sub_dim: int, steps: int
) -> np.ndarray:
    """Quantize finite vectors to an integer array of shape ``(parts, num_vectors, sub_dim)``."""
    dimension = parts * sub_dim
    scaled = np.floor(to_padded_matrix(vectors, dimension).astype(np.float64) * steps)
    if scaled.shape[1] > dimension:
        raise ValueError(
            f"the codebooks are for vectors of at most {dimension} components, not {scaled.shape[1]}"
        )
    if np.abs(scaled).max(initial=0) * dimension >= 2**30:
        raise OverflowError(
            f"with {steps} steps, squared distances between these vectors may exceed 64 bits"
        )
    return (
        scaled.reshape(-1, parts, sub_dim)
        .transpose(1, 0, 2)
        .astype(np.int64, order="C")
    )


@dataclass(frozen=True)
class Codebooks:
    """Product quantization codebooks. ``entries`` is indexed by subspace, centroid and component, in units of ``1 / steps``."""

    entries: np.ndarray
    steps: int

    @classmethod
    def train(
        cls,
        df: DataFrame,
        parts: int = NUM_SUBVECTORS,
        entries: int = CODEBOOK_SIZE,
        rounds: int = NUM_ITERATIONS,
        steps: int = QUANTIZATION_SCALE,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> Codebooks:
        """Train on all vectors with ``rounds`` k-means iterations, seeded from the vectors with the smallest ids.

        A component x is quantized to floor(steps * x). Each iteration moves a centroid to the floor of its
        cluster's mean; centroids of empty clusters are unchanged. Only per-partition sums are shuffled.

        Vectors that are null or contain a null or non-finite component are skipped. Shorter vectors,
        including empty ones, are zero-padded to the maximum length, rounded up to a multiple of ``parts``.
        Duplicate rows all count; ties on id are broken by vector, and null ids sort last. With fewer
        vectors than ``entries`` there is one centroid per vector, so empty input yields none. Other columns
        are ignored. Values large enough that a squared distance could overflow 64 bits raise an error.
        """
        if parts < 1 or not 1 <= entries <= 256 or rounds < 0 or steps < 1:
            raise ValueError(
                "parts and steps must be at least 1, entries from 1 to 256, and rounds at least 0"
            )
        input_df = df.select(
            col(id_column).alias("id"), col(vector_column).alias("vector")
        )
        with cached(input_df.where(_is_finite(col("vector")))) as vectors:
            sub_dim = math.ceil(
                (vectors.select(F.max(size("vector"))).first()[0] or 1) / parts
            )
            seed_rows = vectors.orderBy(asc_nulls_last("id"), "vector").take(entries)
            seed_vectors = pa.array(
                [row.vector for row in seed_rows], pa.list_(pa.float64())
            )
            return cls(
                _quantize_subvectors(seed_vectors, parts, sub_dim, steps), steps
            )._after(rounds, vectors)

    def refined(
        self,
        df: DataFrame,
        rounds: int = NUM_ITERATIONS,
        vector_column: str = "embedding",
    ) -> Codebooks:
        """Return the codebooks after ``rounds`` more k-means iterations, to resume training or adapt to new data.

        Rows are handled as in ``train``. This is a no-op if there are no vectors or no centroids. A vector
        longer than the codebook dimension raises an error.
        """
        if rounds < 0:
            raise ValueError(f"rounds must be at least 0, not {rounds}")
        vector = col(vector_column)
        with cached(
            df.where(_is_finite(vector)).select(vector.alias("vector"))
        ) as vectors:
            return self._after(rounds, vectors)

    def revived(self, df: DataFrame, vector_column: str = "embedding") -> Codebooks:
        """Return the codebooks with unused centroids reinitialized to the subvectors with the highest quantization error.

        Training leaves unused centroids when its seed vectors contain duplicates. Reinitializing them never
        increases a vector's error, and stored codes for these vectors remain valid. Centroids are replaced in
        index order with distinct subvectors, breaking ties on error lexicographically. Once no subvector with
        a nonzero error is left, the remaining centroids are unchanged. Rows are handled as in ``refined``.
        """
        parts, entries, sub_dim = self.entries.shape

        def compute_partition_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            used = np.zeros((parts, entries), bool)
            worst = [np.empty((0, sub_dim + 1), np.int64)] * parts
            for batch in batches:
                for part, (subvectors, nearest) in enumerate(
                    zip(*self._search(batch["vector"]))
                ):
                    used[part, nearest.entries] = True
                    inexact = np.column_stack([-nearest.distances, subvectors])[
                        nearest.distances > 0
                    ]
                    worst[part] = np.unique(np.vstack([worst[part], inexact]), axis=0)[
                        :entries
                    ]
            stats = {
                "part": range(parts),
                "used": map(np.flatnonzero, used),
                "worst": map(np.ndarray.tolist, worst),
            }
            yield pa.record_batch(
                {name: list(values) for name, values in stats.items()},
                _PARTITION_STATS_SCHEMA,
            )

        if entries == 0:
            return self
        vector = col(vector_column)
        vectors = df.where(_is_finite(vector)).select(vector.alias("vector"))
        centroids = self.entries.copy()
        with cached(
            vectors.mapInArrow(
                compute_partition_stats, from_arrow_schema(_PARTITION_STATS_SCHEMA)
            )
        ) as partition_stats:
            used = set(
                map(
                    tuple,
                    partition_stats.selectExpr("part", "explode(used)")
                    .distinct()
                    .collect(),
                )
            )
            candidates = partition_stats.selectExpr(
                "part", "explode(worst) AS flaw"
            ).distinct()
            replacements = top_k_per_group(
                candidates, ["part"], ["flaw"], entries
            ).collect()
        unused = [
            [entry for entry in range(entries) if (part, entry) not in used]
            for part in range(parts)
        ]
        for row in replacements:
            if row.rank <= len(unused[row.part]):
                centroids[row.part, unused[row.part][row.rank - 1]] = row.flaw[1:]
        return replace(self, entries=centroids)

    def _after(self, rounds: int, vectors: DataFrame) -> Codebooks:
        codebooks = self
        for _ in range(rounds if self.entries.size else 0):
            codebooks, previous = codebooks._recentred(vectors), codebooks
            # Converged: an iteration depends only on the centroids, so later ones would not change them either.
            if np.array_equal(codebooks.entries, previous.entries):
                break
        return codebooks

    def _search(self, vectors: pa.Array) -> tuple[np.ndarray, list[NearestEntries]]:
        parts, _, sub_dim = self.entries.shape
        subvectors = _quantize_subvectors(vectors, parts, sub_dim, self.steps)
        return subvectors, list(map(equal_average_search, subvectors, self.entries))

    def _recentred(self, vectors: DataFrame) -> Codebooks:
        parts, entries, sub_dim = self.entries.shape
        # Per centroid: the component-wise sums of its assigned subvectors, followed by their count.
        shape = (parts, entries, sub_dim + 1)

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(shape, np.int64)
            for batch in batches:
                for codebook_totals, subvectors, nearest in zip(
                    totals, *self._search(batch["vector"])
                ):
                    np.add.at(
                        codebook_totals,
                        nearest.entries,
                        np.pad(subvectors, ((0, 0), (0, 1)), constant_values=1),
                    )
            nonzero_indices = np.flatnonzero(totals)
            yield pa.record_batch(
                {"cell": nonzero_indices, "total": totals.ravel()[nonzero_indices]}
            )

        partial_sums = vectors.select("vector").mapInArrow(
            compute_partial_sums, "cell bigint, total bigint"
        )
        aggregated = (
            partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        )
        totals = np.zeros(shape, np.int64)
        totals.flat[aggregated["cell"].to_numpy()] = aggregated["total"].to_numpy()
        sums, counts = totals[..., :-1], totals[..., -1:]
        return replace(
            self,
            entries=np.where(counts > 0, sums // np.maximum(counts, 1), self.entries),
        )

    @property
    def sha256(self) -> str:
        """Digest of all centroid components in decimal, which lets stored codes identify their codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks as a single-row Parquet table. Fails if the path already exists."""
        row = list(self.entries.shape), self.entries.ravel().tolist(), self.steps
        spark.createDataFrame([row], _CODEBOOK_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebooks:
        """Load saved codebooks, to decode existing codes or encode new vectors consistently."""
        shape, components, steps = (
            spark.read.schema(_CODEBOOK_SCHEMA).parquet(path).first()
        )
        return cls(np.array(components, np.int64).reshape(shape), steps)

    def encode(self, df: DataFrame, vector_column: str = "embedding") -> DataFrame:
        """Add ``code`` (one byte per subvector) and its squared quantization ``error``, without a shuffle.

        Rows whose vector ``train`` would skip are dropped; all others are kept, including duplicates. Existing
        ``code`` or ``error`` columns are replaced. A vector longer than the codebook dimension raises an error.
        """

        # Used as a generator's input, the UDF is evaluated once however often its results are referenced.
        @arrow_udf("array<struct<code: binary, error: bigint>>")
        def encode_vectors(vectors: pa.Array) -> pa.Array:
            if self.entries.size == 0:
                raise ValueError("these codebooks were learnt from no vector")
            _, assignments = self._search(vectors)
            codes = np.column_stack(
                [nearest.entries for nearest in assignments]
            ).astype(np.uint8)
            fields = [
                pa.array(map(bytes, codes), pa.binary()),
                sum(nearest.distances for nearest in assignments),
            ]
            structs = pa.StructArray.from_arrays(fields, ["code", "error"])
            return pa.ListArray.from_arrays(np.arange(len(vectors) + 1), structs)

        vector = col(vector_column)
        encoded_df = df.where(_is_finite(vector)).select(
            struct("*").alias("row"), inline_outer(encode_vectors(vector))
        )
        output_row = (
            col("row").withField("code", col("code")).withField("error", col("error"))
        )
        return encoded_df.select(output_row.alias("row")).select("row.*")

    def decode(self, code: Column | str = "code") -> Column:
        """Reconstruct the quantized integer vector from a code. Returns null for a null code."""

        @arrow_udf("array<bigint>")
        def decode_codes(codes: pa.Array) -> pa.Array:
            parts, _, sub_dim = self.entries.shape
            dict_encoded = codes.dictionary_encode()
            centroid_indices = np.frombuffer(
                b"".join(dict_encoded.dictionary.to_pylist()), np.uint8
            ).reshape(-1, parts)
            vectors = self.entries[np.arange(parts), centroid_indices].reshape(
                -1, parts * sub_dim
            )
            return from_matrix(vectors).take(dict_encoded.indices)

        return decode_codes(code)

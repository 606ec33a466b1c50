"""Vector compression: int8 scalar quantization, product quantization (PQ) and PCA."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nearshelf.defaults import DIM, SEED, TOP_K
from nearshelf.functions.matrices import from_matrix, to_matrix, unit_rows
from nearshelf.functions.scoring import CosineScorer, MatchCriteria
from nearshelf.operators.clustering import sample_initial_centroids
from nearshelf.operators.search import extract_query_vectors
from nearshelf.operators.similarity_join import top_matches
from nearshelf.operators.vectors import sum_over_unit_vectors, add_computed_columns
from nearshelf.sources.storage import cached_if_small

NUM_CODEWORDS = 256

# Rounding error in a matrix product depends on the row's position in its batch and must not affect codeword assignment.
_TIE_TOLERANCE = 1e-13


def quantize(vectors: DataFrame) -> DataFrame:
    """Replace ``vector`` with int8 ``codes``, scaled so that the largest absolute value is 127.

    The scale factor is not stored because cosine similarity is scale-invariant.
    """

    def quantize_batch(matrix: np.ndarray) -> tuple:
        max_abs = np.abs(matrix).max(axis=1, keepdims=True)
        codes = np.rint(matrix / np.where(max_abs > 0, max_abs, 1) * 127).astype(
            np.int8
        )
        return ([row.tobytes() for row in codes],)

    return add_computed_columns(vectors, quantize_batch, "codes binary").drop("vector")


def quantized_search(
    queries: DataFrame, quantized_vectors: DataFrame, k: int = TOP_K, dim: int = DIM
) -> DataFrame:
    """Return the ``k`` nearest products for each query, scored against the output of ``quantize``."""
    criteria = MatchCriteria(k, metric=CosineScorer("codes"))
    matches = top_matches(
        extract_query_vectors(queries, dim=dim),
        quantized_vectors.select("row_id", "codes"),
        criteria,
    )
    return matches.selectExpr(
        "query_id", "rank", "row_id", "similarity AS estimated_similarity"
    )


def _nearest_codewords(
    unit_vectors: np.ndarray, codebooks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the subvectors (row, subspace, component) and their nearest codes, breaking ties by lowest code."""
    subvectors = unit_vectors.reshape(len(unit_vectors), len(codebooks), -1)
    codes = np.empty(subvectors.shape[:2], np.int32)
    for subspace, codebook in enumerate(codebooks):
        scores = subvectors[:, subspace] @ codebook.T
        scores -= (codebook**2).sum(axis=1) / 2
        codes[:, subspace] = (
            scores >= scores.max(axis=1, keepdims=True) - _TIE_TOLERANCE
        ).argmax(axis=1)
    return subvectors, codes


def _update_codebooks(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    codebooks_bc = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def compute_sums_and_counts(unit_vectors: np.ndarray) -> np.ndarray:
        num_subspaces, num_codewords, subspace_dim = codebooks_bc.value.shape
        subvectors, codes = _nearest_codewords(unit_vectors, codebooks_bc.value)
        flat_indices = (codes + num_codewords * np.arange(num_subspaces)).ravel()
        weights = [*subvectors.reshape(-1, subspace_dim).T, None]
        totals = [
            np.bincount(flat_indices, weight, num_subspaces * num_codewords)
            for weight in weights
        ]
        return np.stack(totals, axis=1).reshape(
            num_subspaces, num_codewords, subspace_dim + 1
        )

    totals = sum_over_unit_vectors(vectors, compute_sums_and_counts)
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums / np.maximum(counts, 1), codebooks)


def train_codebooks(
    vectors: DataFrame,
    num_subspaces: int = 48,
    num_iterations: int = 5,
    seed: int = SEED,
    dim: int = DIM,
) -> DataFrame:
    """Train product quantization codebooks on the unit vectors, with up to 256 codewords per subspace.

    Each k-means iteration updates all subspaces in a single pass over the vectors. The result has
    the columns ``position`` (the subspace index), ``code`` and ``codeword``.
    """
    if dim % num_subspaces:
        raise ValueError(
            f"{dim} components cannot be cut into {num_subspaces} equal slices"
        )
    codebooks = np.empty((num_subspaces, 0, dim // num_subspaces))
    num_vectors = vectors.count()
    with cached_if_small(vectors, num_vectors):
        initial_centroids = sample_initial_centroids(
            vectors, num_vectors, NUM_CODEWORDS, seed, dim
        )
        if len(initial_centroids):
            codebooks = initial_centroids.reshape(
                len(initial_centroids), num_subspaces, -1
            ).transpose(1, 0, 2)
            for _ in range(num_iterations):
                codebooks = _update_codebooks(vectors, codebooks)
    position, code = np.indices(codebooks.shape[:2], np.int32).reshape(2, -1)
    table = pa.table(
        {
            "position": position,
            "code": code,
            "codeword": from_matrix(codebooks.reshape(-1, dim // num_subspaces)),
        }
    )
    return vectors.sparkSession.createDataFrame(table)


def collect_codebooks(
    codebooks: DataFrame, num_subspaces: int, dim: int = DIM
) -> np.ndarray:
    """Collect the output of ``train_codebooks`` into an array indexed by (subspace, code, component)."""
    table = codebooks.toArrow().sort_by(
        [("position", "ascending"), ("code", "ascending")]
    )
    return to_matrix(table["codeword"]).reshape(
        num_subspaces, len(table) // num_subspaces, dim // num_subspaces
    )


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Replace ``vector`` with its PQ ``codes`` and the ``squared_error`` of their reconstruction."""
    codebooks_bc = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def encode_batch(matrix: np.ndarray) -> tuple:
        subvectors, codes = _nearest_codewords(unit_rows(matrix), codebooks_bc.value)
        return codes, (
            (subvectors - codebooks_bc.value[np.arange(codes.shape[1]), codes]) ** 2
        ).sum(axis=(1, 2))

    return add_computed_columns(
        vectors, encode_batch, "codes array<int>, squared_error double"
    ).drop("vector")


def pack_codes(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Replace ``vector`` with its PQ ``codes``, packed into a binary value with one byte per subspace."""
    codebooks_bc = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def pack_batch(matrix: np.ndarray) -> tuple:
        _, codes = _nearest_codewords(unit_rows(matrix), codebooks_bc.value)
        return ([row.tobytes() for row in codes.astype(np.uint8)],)

    return add_computed_columns(vectors, pack_batch, "codes binary").drop("vector")


def fit_projection(
    vectors: DataFrame, dimensions: int = 48, dim: int = DIM
) -> DataFrame:
    """Fit PCA on the unit vectors in one pass and return one row with the ``mean`` and principal ``directions``."""
    if not 1 <= dimensions <= dim:
        raise ValueError(f"dimensions must be from 1 to {dim}")

    def compute_moments(unit_vectors: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([unit_vectors, np.ones(len(unit_vectors))])
        return augmented.T @ augmented

    moments = sum_over_unit_vectors(vectors, compute_moments)
    moments = np.eye(dim + 1) if moments is None else moments / moments[-1, -1]
    mean = moments[-1, :-1]
    directions = np.linalg.eigh(
        moments[:-1, :-1] - np.outer(mean, mean)
    ).eigenvectors.T[::-1][:dimensions]
    # Eigenvector signs are arbitrary, so normalize them to make the result deterministic.
    directions = directions * np.sign(
        np.take_along_axis(directions, np.abs(directions).argmax(1, keepdims=True), 1)
    )
    return vectors.sparkSession.createDataFrame(
        pa.table({"mean": [mean], "directions": [directions.tolist()]})
    )


def project(vectors: DataFrame, projection: DataFrame) -> DataFrame:
    """Replace ``vector`` with its ``reduced`` PCA coordinates and ``residual``, the squared reconstruction error."""
    model = projection.first()
    model_bc = vectors.sparkSession.sparkContext.broadcast(
        (np.array(model["mean"]), np.array(model["directions"]))
    )

    def project_batch(matrix: np.ndarray) -> tuple:
        mean, directions = model_bc.value
        centered = unit_rows(matrix) - mean
        # Unlike a blocked matrix product, einsum gives bit-identical results for equal vectors in any batch.
        reduced = np.einsum("ij,kj->ik", centered, directions)
        return reduced, np.maximum(
            (centered**2).sum(axis=1) - (reduced**2).sum(axis=1), 0
        )

    return add_computed_columns(
        vectors, project_batch, "reduced array<double>, residual double"
    ).drop("vector")

"""Executor-side conversions between Arrow vector columns and NumPy matrices."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from nearshelf.defaults import DECIMALS

_CHUNK_CELLS = 2_000_000
_GATHERED_ROWS, _GATHERED_BYTES = 8192, 1 << 25


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge small batches into larger ones, preserving row order, to reduce per-batch overhead or output."""
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        num_rows = num_rows + len(batch)
        num_bytes = num_bytes + batch.nbytes
        if num_rows >= _GATHERED_ROWS or num_bytes >= _GATHERED_BYTES:
            merged = batch if len(buffer) == 1 else pa.concat_batches(buffer)
            buffer = []
            num_rows = 0
            num_bytes = 0
            yield merged
    if buffer:
        yield buffer[0] if len(buffer) == 1 else pa.concat_batches(buffer)


def group_consecutive_rows(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by non-null numeric ``keys``, yielding each key and its batches without buffering."""

    def split_on_key_change(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        key_columns = [to_numeric_array(batch[key]) for key in keys]
        boundaries = (
            np.flatnonzero(
                np.any([values[1:] != values[:-1] for values in key_columns], axis=0)
            )
            + 1
        )
        return (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )

    segments = (
        segment
        for batch in batches
        if len(batch)
        for segment in split_on_key_change(batch)
    )
    return groupby(
        segments, lambda segment: tuple(segment[key][0].as_py() for key in keys)
    )


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to the rows of a matrix. Binary values are decoded as int8."""
    if len(column) == 0:
        return np.empty((0, 0))
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        components = np.frombuffer(b"".join(column.to_pylist()), np.int8).astype(
            np.float64
        )
    else:
        components = column.flatten().to_numpy(zero_copy_only=False)
    return components.reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_numeric_array(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric column to a NumPy array, mapping null to NaN."""
    return column.to_numpy(zero_copy_only=False)


def finite_rows(
    rows: pa.Table | pa.RecordBatch, column: str = "vector"
) -> tuple[pa.Table, np.ndarray]:
    """Return the non-vector columns and the vector matrix, dropping rows with a null, NaN or infinite component."""
    attributes = pa.table(rows).drop_columns(column)
    matrix = to_matrix(rows[column])
    is_finite = np.isfinite(matrix).all(axis=1)
    return (
        (attributes, matrix)
        if is_finite.all()
        else (attributes.filter(is_finite), matrix[is_finite])
    )


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Zero rows stay zero."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    # Squaring very large or very small components overflows or underflows a double.
    is_extreme = (norms < 1e-140) | (norms > 1e140)
    norms[is_extreme] = np.hypot.reduce(matrix[is_extreme], axis=1, initial=0.0)
    return matrix / np.where(norms > 0, norms, 1.0)[:, None]


def round_similarities(similarities: np.ndarray) -> np.ndarray:
    """Round similarities to the comparison precision and convert negative zeros to positive."""
    return np.round(similarities, DECIMALS) + 0.0


def row_chunks(num_rows: int, num_cols: int) -> list[slice]:
    """Return row slices for computing a matrix of the given shape in chunks that fit in memory."""
    if num_cols == 0:
        return []
    chunk_size = max(1, _CHUNK_CELLS // num_cols)
    return [
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    ]


def group_indices_by_key(
    column: pa.Array | pa.ChunkedArray,
) -> dict[Hashable, np.ndarray]:
    """Map each distinct value in a column, including null, to its row indices."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    encoded = column.dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    end_offsets = np.cumsum(np.bincount(codes))
    return dict(
        zip(
            encoded.dictionary.to_pylist(),
            np.split(np.argsort(codes, kind="stable"), end_offsets[:-1]),
        )
    )


def find_nearest_indices(
    unit_vectors: np.ndarray, targets: np.ndarray, n: int = 1
) -> np.ndarray:
    """Return the indices of the ``n`` most similar targets per unit vector, breaking ties by lowest index."""
    num_targets = len(targets)
    n = min(n, len(targets))
    nearest = np.empty((len(unit_vectors), n), np.int64)
    for chunk in row_chunks(len(unit_vectors), num_targets):
        sort_keys = np.rint((unit_vectors[chunk] @ targets.T) * -(10.0**DECIMALS))
        if n == 1:
            nearest[chunk, 0] = sort_keys.argmin(axis=1)
        else:
            sort_keys = sort_keys.astype(np.int64) * num_targets + np.arange(
                num_targets
            )
            nearest[chunk] = (
                np.sort(np.partition(sort_keys, n - 1)[:, :n]) % num_targets
            )
    return nearest


def standard_normal(u1: np.ndarray, u2: np.ndarray) -> np.ndarray:
    """Convert two arrays of uniform 32-bit words to standard normal samples (Box and Muller, 1958)."""
    return np.sqrt(-2 * np.log((u1 + 0.5) / 2**32)) * np.cos(
        2 * np.pi * ((u2 + 0.5) / 2**32)
    )

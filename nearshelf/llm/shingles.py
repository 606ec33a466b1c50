"""Shingle (word n-gram) sets, stored as sorted 64-bit hashes and range-partitioned into fragments."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, inline_outer

from nearshelf.llm.batches import (
    SMALL_CHUNK_BYTES,
    mix64,
    lengths_to_offsets,
    slice_by_size,
    sanitize_text,
)

NUM_FRAGMENTS = 32
SIGNATURE_WORDS = 16

_FRAGMENT_STARTS = np.arange(NUM_FRAGMENTS, dtype=np.uint64) * np.uint64(
    2**64 // NUM_FRAGMENTS
)
_SHINGLE_SET_SCHEMA = "array<struct<set_id: bigint, size: bigint, segments: array<array<bigint>>, signature: array<bigint>>>"


def iter_shingle_hashes(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded_tokens = tokens.dictionary_encode()
    vocabulary = encoded_tokens.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded_tokens.indices.to_numpy()[is_word]
    ]

    padded = np.pad(word_hashes, (0, shingle_size))
    shingles = np.zeros_like(word_hashes)
    for offset in range(shingle_size):
        shingles = (
            shingles * np.uint64(0x9E3779B97F4A7C15)
            + padded[offset : offset + len(word_hashes)]
        )
    shingles = mix64(shingles)
    for start, end in pairwise(
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()].tolist()
    ):
        if end - start >= shingle_size:
            sorted_shingles = np.sort(shingles[start : end - shingle_size + 1])
            yield sorted_shingles[
                np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
            ]
        else:
            yield np.array(
                (
                    [xxhash.xxh3_64_intdigest(word_hashes[start:end])]
                    if end > start
                    else []
                ),
                np.uint64,
            )


def _compute_parity_signature(shingles: np.ndarray) -> np.ndarray:
    num_bits = 64 * SIGNATURE_WORDS
    return np.packbits(
        np.bincount(shingles.view(np.int64) & (num_bits - 1), minlength=num_bits) & 1
    ).view(np.int64)


def _describe(shingle_sets: list[np.ndarray], fragments: int) -> pa.StructArray:
    def to_list_array(arrays: list[np.ndarray], lengths: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.concatenate(arrays).view(np.int64)
        )

    boundaries = np.array(
        [
            np.append(shingles.searchsorted(_FRAGMENT_STARTS), len(shingles))
            for shingles in shingle_sets
        ]
    )
    boundaries = boundaries[:, : fragments + 1]
    segments = to_list_array(
        [shingles[:end] for shingles, end in zip(shingle_sets, boundaries[:, -1])],
        np.diff(boundaries).ravel(),
    )
    signatures = [
        (
            _compute_parity_signature(shingles)
            if fragments == NUM_FRAGMENTS
            else shingles[:0]
        )
        for shingles in shingle_sets
    ]
    columns = {
        "set_id": np.fromiter(
            map(xxhash.xxh3_64_intdigest, shingle_sets), np.uint64
        ).view(np.int64),
        "size": np.fromiter(map(len, shingle_sets), np.int64),
        "segments": pa.ListArray.from_arrays(
            fragments * np.arange(len(shingle_sets) + 1), segments
        ),
        "signature": to_list_array(
            signatures, np.fromiter(map(len, signatures), np.int64)
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def compute_shingle_sets(
    df: DataFrame, shingle_size: int, fragments: int = NUM_FRAGMENTS
) -> DataFrame:
    """Replace ``text`` with columns that describe its shingle set.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A text with fewer than
    ``shingle_size`` words produces one shingle, and a text with no words produces none.

    ``set_id`` is a hash of the set and ``size`` is its cardinality. ``segments`` holds its shingles in
    each of the first ``fragments`` fragments. ``signature`` is populated only when all fragments are
    requested. Each shingle flips one bit of it, so the Hamming distance between two signatures is a
    lower bound on the size of the sets' symmetric difference.
    """

    @arrow_udf(_SHINGLE_SET_SCHEMA)
    def shingle_sets_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_by_size(
                pc.binary_length(batch).to_numpy(), SMALL_CHUNK_BYTES
            ):
                shingle_sets = _describe(
                    list(iter_shingle_hashes(batch[chunk], shingle_size)), fragments
                )
                yield pa.ListArray.from_arrays(
                    np.arange(len(shingle_sets) + 1), shingle_sets
                )

    return df.select(
        *df.drop("text").columns, inline_outer(shingle_sets_udf(sanitize_text("text")))
    )

"""Helpers for processing batches of text inside Spark tasks."""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from nearshelf.session import default_settings

# Working memory is a few dozen times the chunk size or the longest text, whichever is larger.
_CHUNK_BYTES = 1 << 21
# For operations that do not benefit from large batches.
SMALL_CHUNK_BYTES = 1 << 18

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "2000k"


def configure_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about one chunk, unless the session already sets a batch size.

    Workers retain the memory of their largest batch, even while later stages fill the executor heap.
    Spark reads the setting at execution time, so it must stay set; use ``small_batches`` to limit its scope.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Context manager version of ``configure_small_batches`` that restores the session config on exit."""
    return default_settings(spark, {_BATCH_SETTING: _BATCH_SIZE})


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and malformed UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def broadcast_per_worker[Value](
    spark: SparkSession, value: Value
) -> Callable[[], Value]:
    """Broadcast a value and return a getter. Each worker process gets one copy, whose caches persist across tasks."""
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_worker_copy() -> Value:
        state = broadcast.value
        if "value" not in state:
            # Caches from a previous job's broadcast value may still be using this worker's memory.
            gc.collect()
            state["value"] = pickle.loads(state.pop("pickled"))
        return state["value"]

    return get_worker_copy


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices whose item sizes sum to about ``target_size``. Items are never split."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def iter_text_chunks(
    arrays: Iterable[pa.Array], chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[list[str]]:
    """Yield the texts of null-free Arrow arrays, in order, in lists of about ``chunk_bytes`` bytes."""
    for array in arrays:
        for chunk_slice in slice_by_size(
            pc.binary_length(array).to_numpy(), chunk_bytes
        ):
            yield array[chunk_slice].to_pylist()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item in their concatenation, followed by the total length."""
    lengths = (
        lengths if isinstance(lengths, np.ndarray) else np.fromiter(lengths, np.int64)
    )
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class CharacterPropertyCache:
    """A lookup table of a character property, computed lazily for each code point."""

    def __init__(self, property_fn: Callable[[str], int], dtype: type) -> None:
        self._describe = property_fn
        self._values = np.empty(0, dtype)

    def of(self, code_points: np.ndarray) -> np.ndarray:
        pad_size = int(code_points.max(initial=0)) + 1 - len(self._values)
        if pad_size > 0:
            self._values = np.pad(self._values, (0, pad_size), constant_values=-1)
        values = self._values.take(code_points)
        if values.min(initial=0) >= 0:
            return values
        for code_point in np.unique(code_points[values < 0]).tolist():
            self._values[code_point] = self._describe(chr(code_point))
        return self._values.take(code_points)

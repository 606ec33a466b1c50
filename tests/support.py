"""Helpers for building small tables and comparing results."""

import hashlib
import math
import os
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nearshelf.sources.ledger import SnapshotTable
from nearshelf.sources.tables import PRODUCTS, SAVED_QUERIES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(table, rows):
    """Build an Arrow table from dicts using the table's declared schema. Missing columns are null."""
    fields = [column.split() for column in table.columns]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, ARROW_TYPES[sql_type]) for name, sql_type in fields])
    )


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_rows(data_dir, table, rows):
    """Write dicts to the table's Parquet file under ``data_dir`` and return its path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), table.path(data_dir))
    return table.path(data_dir)


def read_rows(data_dir, table):
    return pq.read_table(table.path(data_dir)).to_pylist()


def append_stream_file(data_dir, table, rows):
    """Write dicts as a new part file in the table's streaming source directory and return that directory."""
    source_dir = Path(table.path(data_dir))
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        source_dir / f"part-{len(list_data_files(source_dir))}.parquet",
    )
    return str(source_dir)


def list_data_files(directory):
    return set(Path(directory).rglob("part-*"))


def get_file_mtimes(directory):
    """Map every file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def unnoticed(path):
    """Restore the file's access and modification times after the block completes."""
    original_stat = os.stat(path)
    yield
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def corrupt_parquet_columns(path):
    """Corrupt all column data in a Parquet file while preserving its footer, size and modification time."""
    content = Path(path).read_bytes()
    footer_size = pq.read_metadata(path).serialized_size + 8
    with unnoticed(path):
        Path(path).write_bytes(
            content[:4].ljust(len(content) - footer_size, b"\xff")
            + content[-footer_size:]
        )


def make_clustered_vectors(count, topics, dim, noise, seed=0):
    """Generate vectors around topic centroids that do not depend on ``seed``. Row n belongs to topic ``n % topics``."""
    centroids = np.random.default_rng(topics).standard_normal((topics, dim))
    return centroids[np.arange(count) % topics] + noise * np.random.default_rng(
        seed
    ).standard_normal((count, dim))


@contextmanager
def stopping_after(steps, marked=False):
    """Let the job commit ``steps`` steps, then fail it just before the next commit (just after, if ``marked``)."""
    original_finish = SnapshotTable.finish
    remaining_steps = iter(range(steps))

    def finish_or_fail(snapshot_table, step, **metadata):
        should_succeed = next(remaining_steps, None) is not None
        if should_succeed or marked:
            original_finish(snapshot_table, step, **metadata)
        if not should_succeed:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(SnapshotTable, "finish", finish_or_fail)
        yield


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns of a DataFrame as a sorted list of tuples."""
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=_sort_key)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    if isinstance(value, dict):
        # Compare floats last so that rounding error cannot reorder rows that differ in other columns.
        return (
            2,
            [
                _sort_key(item)
                for item in sorted(
                    value.values(), key=lambda item: isinstance(item, float)
                )
            ],
        )
    if isinstance(value, list | tuple):
        return (2, [_sort_key(item) for item in value])
    if value is None or value != value:
        return (0, value is None)
    return (1, type(value).__name__, value)


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-11) or (
            left != left and right != right
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _values_equal(
            list(left.values()), list(right.values())
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, tolerating floating-point error from summation order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_equal(
            actual_row, expected_row
        ), f"{str(actual_row)[:600]} instead of {str(expected_row)[:600]}"


def normalize_rows(matrix):
    norms = np.linalg.norm(matrix, axis=-1, keepdims=True)
    return matrix / np.where(norms == 0, 1, norms)


class ReferenceVectors:
    """A table's valid vectors in NumPy, sorted by its first column, for computing brute-force reference results."""

    def __init__(self, data_dir, table, column, zeros=True):
        def should_include(vector):
            is_valid = (
                vector is not None
                and len(vector) == 384
                and None not in vector
                and np.isfinite(vector).all()
            )
            return is_valid and (zeros or any(vector))

        key = table.names[0]
        self.rows = sorted(
            (row for row in read_rows(data_dir, table) if should_include(row[column])),
            key=lambda row: row[key],
        )
        self.ids = [row[key] for row in self.rows]
        self.position = {value: position for position, value in enumerate(self.ids)}
        self.units = normalize_rows(np.array([row[column] for row in self.rows]))

    def column(self, name, dtype=object):
        return np.array([row[name] for row in self.rows], dtype)

    def similarities(self, unit_vectors):
        """Return rounded cosine similarities, with one row per input unit vector and one column per reference vector."""
        return np.round(unit_vectors @ self.units.T, 9)


def load_catalog_vectors(data_dir, zeros=True):
    return ReferenceVectors(data_dir, PRODUCTS, "embedding", zeros)


def load_query_vectors(data_dir):
    return ReferenceVectors(data_dir, SAVED_QUERIES, "query_vec")


def reference_text_embedding(text):
    """Compute the unnormalized mock embedding of a text, one component at a time."""
    digests = (
        hashlib.md5(f"{text}:{component}".encode()).hexdigest()
        for component in range(384)
    )
    uniform_pairs = (
        ((int(digest[:8], 16) + 0.5) / 2**32, (int(digest[8:16], 16) + 0.5) / 2**32)
        for digest in digests
    )
    return np.array(
        [
            math.sqrt(-2 * math.log(u)) * math.cos(2 * math.pi * v)
            for u, v in uniform_pairs
        ]
    )


def deduplicate_rows(rows, key):
    return list({row[key]: row for row in rows}.values())


def rank_by_similarity(similarities):
    """Return indices sorted by descending similarity, breaking ties by lowest index."""
    return np.argsort(-similarities, axis=-1, kind="stable")


def group_rows(rows, key, order_by=None):
    groups = {}
    for row in sorted(rows, key=lambda row: row[order_by]) if order_by else rows:
        groups.setdefault(row[key], []).append(row)
    return groups

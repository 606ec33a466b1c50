"""Shared storage utilities: reliable checkpoints, scratch directories, and output writers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, closing, contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial
from urllib.parse import urlparse

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from nearshelf.session import (
    MAX_BROADCAST_BYTES,
    MAX_CACHED_ROWS,
    MAX_TASK_ROWS,
    default_settings,
)

_ITERATIONS_PER_WRITE = 4


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as configured by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="nearshelf-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def generate_unique_name() -> str:
    """Generate a directory name that cannot collide with files left by an earlier or interrupted run."""
    return uuid.uuid4().hex


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a new, unused path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/nearshelf-{generate_unique_name()}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the checkpoint directory and truncate the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each step's shuffle files as soon as its result is stored.

    Spark otherwise keeps them until the driver runs garbage collection, so they accumulate in long jobs.
    """
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def prepare_for_checkpoint(rows: DataFrame, iteration: int) -> DataFrame:
    """Periodically reset the size estimate of ``rows`` before a loop checkpoints it. ``iteration`` is 1-based.

    A checkpoint retains Spark's size estimate, and a join's estimate is the product of those of its inputs.
    When a loop joins a table with one derived from it, the number of digits in the estimate doubles on every
    iteration, and query planning hangs after about twenty. Writing to Parquet and reading back every few
    iterations resets the estimate to the actual size.
    """
    return (
        rows
        if iteration % _ITERATIONS_PER_WRITE
        else write_new(rows, new_scratch_dir(rows.sparkSession))
    )


@dataclass(frozen=True)
class SizedCheckpoint:
    """A checkpointed DataFrame with its measured size, rather than the query plan's estimate."""

    rows: DataFrame
    count: int
    size_bytes: int
    aggregates: dict

    @property
    def broadcastable(self) -> bool:
        return self.size_bytes <= MAX_BROADCAST_BYTES.of(self.rows.sparkSession)

    @property
    def fits_one_task(self) -> bool:
        return self.count <= MAX_TASK_ROWS.of(self.rows.sparkSession)


def checkpoint_with_stats(
    rows: DataFrame | SizedCheckpoint, **aggregates: Column
) -> SizedCheckpoint:
    """Checkpoint ``rows``, collecting the row count, byte size and any extra ``aggregates`` in the same pass."""
    if isinstance(rows, SizedCheckpoint):
        return rows
    observation = Observation()
    observed_df = rows.observe(
        observation,
        expr("count(*) AS count"),
        expr(
            f"coalesce(sum({' + '.join(map(_size_in_bytes_expr, rows.schema))}), 0) AS size_bytes"
        ),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    checkpointed_df = checkpoint(observed_df)
    metrics = observation.get
    return SizedCheckpoint(
        checkpointed_df, metrics.pop("count"), metrics.pop("size_bytes"), metrics
    )


def _size_in_bytes_expr(field: StructField) -> str:
    match field.dataType:
        case StringType() | BinaryType():
            size_expr = f"octet_length({field.name})"
        case ArrayType(elementType=NumericType()):
            size_expr = f"8L * array_size({field.name})"
        case ArrayType() | MapType() | StructType():
            size_expr = f"octet_length(to_json({field.name}))"
        case _:
            return "8L"
    return f"8L + coalesce({size_expr}, 0)"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within the context. Lost blocks are recomputed."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def cached_if_small(
    vectors: DataFrame, row_count: int
) -> AbstractContextManager[DataFrame]:
    """Cache vectors from a scan or checkpoint if ``row_count`` is small enough; otherwise each pass rereads them."""
    spark = vectors.sparkSession
    fits_in_cache = (
        row_count <= MAX_CACHED_ROWS.of(spark) * spark.sparkContext.defaultParallelism
    )
    return cached(vectors) if fits_in_cache else nullcontext(vectors)


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and return the written table.

    Partitioned output is rebalanced first, so small partitions get one file each and skewed
    partitions are split across tasks.
    """
    if _reads_from(rows, path):
        raise ValueError(
            f"{path} is an input of the table that would replace it; choose another output folder"
        )
    if partition_by is None:
        rows.write.parquet(path, mode="overwrite")
    else:
        rows.hint("rebalance", partition_by).write.option(
            "partitionOverwriteMode", "static"
        ).parquet(path, mode="overwrite", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_new(rows: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write a new Parquet table and return it. Fails if ``path`` already exists."""
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_sorted(rows: DataFrame, path: str, *keys: str) -> DataFrame:
    """Write a table clustered by ``keys``, for keys with too few rows each to justify directory partitioning.

    Readers that filter on the keys can skip data using Parquet page statistics.
    """
    return write_table(rows.hint("rebalance", *keys).sortWithinPartitions(*keys), path)


def write_range_partitioned(
    rows: DataFrame, path: str, num_files: int, *keys: str
) -> DataFrame:
    """Like ``write_sorted``, but range-partition into ``num_files`` evenly sized files. Reads ``rows`` twice.

    A skewed leading key is split by the remaining keys, and no session setting can increase the task size.
    """
    return write_table(
        rows.repartitionByRange(num_files, *keys).sortWithinPartitions(*keys), path
    )


def run_concurrently[Result](
    spark: SparkSession, **steps: Callable[[], Result]
) -> dict[str, Result]:
    """Run independent steps concurrently, so each can use cores that the others leave idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write independent tables concurrently to ``<folder>/<name>`` and return them by name."""
    spark = next(iter(tables.values())).sparkSession
    writers = {
        name: partial(write_table, df, f"{folder}/{name}")
        for name, df in tables.items()
    }
    return run_concurrently(spark, **writers)


def write_json_lines(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as JSON Lines, including null fields, and return the written table."""
    rows.write.json(path, mode="overwrite", ignoreNullFields=False)
    return rows.sparkSession.read.schema(rows.schema).json(path)


def read_parquet_dirs(
    spark: SparkSession, schema: str, paths: Sequence[str]
) -> DataFrame:
    """Read the Parquet files under zero or more directories as one DataFrame, without partition discovery."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _reads_from(rows: DataFrame, folder: str) -> bool:
    fs, hadoop_path = _locate(rows.sparkSession, folder)
    if not fs.exists(hadoop_path):
        return False
    target_uri = urlparse(fs.makeQualified(hadoop_path).toUri().toString())
    input_uris = map(urlparse, rows.inputFiles())
    return any(
        uri.netloc == target_uri.netloc and uri.path.startswith(f"{target_uri.path}/")
        for uri in input_uris
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_partition_values(spark: SparkSession, path: str) -> list[int]:
    """Return the sorted partition values of a table partitioned by a single integer column."""
    return sorted(
        int(name.partition("=")[2]) for name in list_dir(spark, path) if "=" in name
    )


def get_dir_size(spark: SparkSession, path: str) -> int | None:
    """Return the total size in bytes of all files under a directory, or ``None`` if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength()
        if fs.exists(hadoop_path)
        else None
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    fs, hadoop_path = _locate(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file, creating any missing parent directories."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()

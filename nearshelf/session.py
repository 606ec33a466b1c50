"""SparkSession setup and the size limits that operators use to choose an execution strategy."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigurableLimit:
    """A size limit that can be overridden through the session's Spark config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum bytes to collect or broadcast. Larger inputs are shuffled.
MAX_BROADCAST_BYTES = ConfigurableLimit(
    "spark.nearshelf.broadcastBytes", 64 * 1024 * 1024
)
# Maximum narrow rows per key in a single task. Larger groups are split.
MAX_TASK_ROWS = ConfigurableLimit("spark.nearshelf.taskRows", 250_000)
# Number of vectors on each side of a tile in a shuffled similarity join.
MAX_TILE_ROWS = ConfigurableLimit("spark.nearshelf.tileRows", 16_384)
# Maximum vectors per core to cache in memory between passes.
MAX_CACHED_ROWS = ConfigurableLimit("spark.nearshelf.cachedRows", 16_384)


def get_max_zone_rows(spark: SparkSession) -> int:
    """Return the vector limit for a task that holds a single copy of only one side of a join."""
    return 4 * MAX_TILE_ROWS.of(spark)


def get_task_count(spark: SparkSession) -> int:
    """Return the task count to use where Spark's size-based partitioning would be a poor fit."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _load_default_settings() -> dict[str, str]:
    lines = (
        resources.files(__package__)
        .joinpath("spark-defaults.conf")
        .read_text()
        .splitlines()
    )
    return dict(
        line.split(maxsplit=1) for line in lines if line and not line.startswith("#")
    )


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply this package's Arrow batch size, unless the session already sets one.

    By default Spark sends 10,000 vectors per batch, and a Python worker retains memory for several batches.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    return default_settings(spark, {key: _load_default_settings()[key]})


def start_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session using this package's ``spark-defaults.conf``. Any other session also works."""
    builder = SparkSession.builder.appName("nearshelf")
    return builder.config(
        map={**_load_default_settings(), **(settings or {})}
    ).getOrCreate()

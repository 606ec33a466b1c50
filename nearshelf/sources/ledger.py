"""Versioned output tables written in numbered steps, each with a commit marker.

A step is committed only once its marker file exists, and the marker is created after the data. Readers
therefore never see a partial write, and a restart simply rewrites the uncommitted step. Steps are
committed sequentially from 0, and no operation here needs a directory listing of all steps.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nearshelf.sources.keyed import read_stored_table
from nearshelf.sources.storage import (
    is_file,
    list_dir,
    read_text,
    touch,
    generate_unique_name,
    write_table,
    write_tables,
    write_text,
)

_STEPS_PER_FOLD = 16


@dataclass(frozen=True)
class SnapshotTable:
    """A table that stores a full snapshot at each step, such as a version or a micro-batch."""

    spark: SparkSession
    folder: str
    column: str = "version"

    def path(self, step: int) -> str:
        return f"{self.folder}/{self.column}={step}"

    def is_finished(self, step: int) -> bool:
        return is_file(self.spark, f"{self.folder}/_finished/{step}")

    def count(self) -> int:
        """Return the number of committed steps, which is also the next step number."""
        upper_bound = 1
        while self.is_finished(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            upper_bound // 2,
            key=lambda step: not self.is_finished(step),
        )

    def finish(self, step: int, **metadata: object) -> None:
        """Commit a step with JSON-serializable ``metadata``."""
        write_text(
            self.spark, f"{self.folder}/_notes/{step}.json", json.dumps(metadata)
        )
        touch(self.spark, f"{self.folder}/_finished/{step}")

    def notes(self, step: int | None = None) -> dict:
        """Return a committed step's metadata (the latest by default), or an empty dict before the first commit."""
        step = self.count() - 1 if step is None else step
        return (
            json.loads(read_text(self.spark, f"{self.folder}/_notes/{step}.json"))
            if step >= 0
            else {}
        )

    def expire(self, step: int) -> None:
        """Mark a step as expired, meaning it must no longer be read."""
        touch(self.spark, f"{self.folder}/_expired/{step}")

    def is_expired(self, step: int) -> bool:
        return is_file(self.spark, f"{self.folder}/_expired/{step}")

    @contextmanager
    def next_step(self, **metadata: object) -> Iterator[tuple[str, dict]]:
        """Yield a new directory and the metadata for the next step, then commit it if the block succeeds."""
        step = self.count()
        metadata["folder"] = f"{self.column}={step}-{generate_unique_name()}"
        yield f"{self.folder}/{metadata['folder']}", metadata
        self.finish(step, **metadata)

    def last(self) -> tuple[str, dict]:
        """Return the directory and metadata of the latest committed step."""
        num_steps = self.count()
        if num_steps == 0:
            raise FileNotFoundError(f"{self.folder} holds no finished {self.column}")
        return self.folder_of(num_steps - 1), self.notes(num_steps - 1)

    def folder_of(self, step: int) -> str:
        """Return the directory containing a committed step's tables."""
        dir_name = self.notes(step).get("folder")
        return f"{self.folder}/{dir_name}" if dir_name else self.path(step)

    def folders(self, step: int) -> list[str]:
        """Return all directories written by a committed step or needed to read the table as of that step."""
        return [
            *(f"{self.folder}/{name}" for name in self.notes(step).get("beneath", ())),
            self.folder_of(step),
        ]

    def write(self, step: int, rows: DataFrame, **metadata: object) -> None:
        """Write ``rows`` as the given step and commit it."""
        rows.write.parquet(self.path(step), mode="overwrite")
        self.finish(step, **metadata)

    def publish(
        self, tables: dict[str, DataFrame], **metadata: object
    ) -> dict[str, DataFrame]:
        """Atomically publish related tables as the next step."""
        step = self.count()
        written_tables = write_tables(self.path(step), **tables)
        self.finish(step, folder=f"{self.column}={step}", **metadata)
        return written_tables

    def read(self) -> DataFrame | None:
        """Read the latest committed snapshot, or return ``None`` before the first commit."""
        num_steps = self.count()
        return self.spark.read.parquet(self.path(num_steps - 1)) if num_steps else None

    def published(self) -> dict[str, DataFrame]:
        """Read the tables of the latest step committed by ``publish`` or ``next_step``."""
        step_dir, _ = self.last()
        return {
            name: read_stored_table(self.spark, f"{step_dir}/{name}")
            for name in list_dir(self.spark, step_dir)
        }


@dataclass(frozen=True)
class AppendLog(SnapshotTable):
    """An append-only table in which each step adds rows.

    Every 16 steps are also compacted into one segment, every 16 segments into a larger one, and so on, so a
    reader opens only a few dozen directories even for a long log. ``condense`` may drop superseded rows.
    """

    condense: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def write(self, step: int, rows: DataFrame, **metadata: object) -> None:
        super().write(step, rows, **metadata)
        end = step + 1
        if span := max(self._spans(end, end), default=0):
            segment_path = self._folded(end - span, end)
            self.condense(self.read(end - span, end)).hint("rebalance").write.parquet(
                segment_path, mode="overwrite"
            )
            touch(self.spark, f"{segment_path}/_finished")

    def read(self, start: int = 0, end: int | None = None) -> DataFrame | None:
        """Read the committed steps in ``[start, end)`` with their step column, or return ``None`` if there are none."""
        segment_paths, step_paths = self._covering(
            start, self.count() if end is None else end
        )
        dfs = [self.spark.read.parquet(*segment_paths)] if segment_paths else []
        dfs += (
            [self.spark.read.option("basePath", self.folder).parquet(*step_paths)]
            if step_paths
            else []
        )
        return reduce(DataFrame.unionByName, dfs) if dfs else None

    def folders(self, step: int) -> list[str]:
        segment_paths, step_paths = self._covering(0, step + 1)
        return sorted({*segment_paths, *step_paths, self.path(step)})

    def _covering(self, start: int, end: int) -> tuple[list[str], list[str]]:
        """Return the fewest compacted segment paths and single-step paths that cover ``[start, end)``."""
        segment_paths, step_paths = [], []
        while start < end:
            span = max(
                (
                    n
                    for n in self._spans(start, end - start)
                    if self._is_folded(start, start + n)
                ),
                default=0,
            )
            if span:
                segment_paths.append(self._folded(start, start + span))
            else:
                step_paths.append(self.path(start))
            start += span or 1
        return segment_paths, step_paths

    def _folded(self, start: int, end: int) -> str:
        return f"{self.folder}/_folded/{start}-{end}"

    def _is_folded(self, start: int, end: int) -> bool:
        return is_file(self.spark, f"{self._folded(start, end)}/_finished")

    @staticmethod
    def _spans(boundary: int, max_span: int) -> Iterator[int]:
        """Yield the possible sizes, in steps, of a compacted segment that starts or ends at ``boundary``."""
        span = _STEPS_PER_FOLD
        while span <= max_span and boundary % span == 0:
            yield span
            span *= _STEPS_PER_FOLD


@dataclass(frozen=True)
class DayPartitionedTable(SnapshotTable):
    """A table partitioned by ``day`` in which each step replaces only the partitions present in its rows.

    Each step's metadata maps every day to the step that holds its current rows.
    """

    def write(self, step: int, rows: DataFrame, **metadata: object) -> None:
        write_table(rows, self.path(step), "day")
        written_days = (
            name.partition("day=")[2] for name in list_dir(self.spark, self.path(step))
        )
        step_by_day = self.notes(step - 1).get("days", {}) | {
            day: step for day in written_days if day
        }
        self.finish(step, days=step_by_day, schema=rows.schema.jsonValue(), **metadata)

    def read(self, days: Collection[date] | None = None) -> DataFrame | None:
        """Read the current rows for ``days`` (all by default), or return ``None`` before the first commit."""
        if not (metadata := self.notes()):
            return None
        selected_days = (
            metadata["days"].keys()
            if days is None
            else metadata["days"].keys() & map(str, days)
        )
        paths = [
            f"{self.path(metadata['days'][day])}/day={day}"
            for day in sorted(selected_days)
        ]
        schema = StructType.fromJson(metadata["schema"])
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
            .select(*schema.names)
        )

    def folders(self, step: int) -> list[str]:
        return [
            f"{self.path(source_step)}/day={day}"
            for day, source_step in self.notes(step)["days"].items()
        ]

    def with_stored_days(self, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the stored rows of the same day partitions. ``rows`` is evaluated twice."""
        stored_df = self.read(count_rows_per_day(rows)) if self.is_finished(0) else None
        return (
            rows
            if stored_df is None
            else rows.unionByName(stored_df, allowMissingColumns=True)
        )


def count_rows_per_day(rows: DataFrame, column: str = "day") -> dict[date, int]:
    """Return the row count per day, sorted by day."""
    return dict(sorted(rows.groupBy(column).count().collect()))

"""Maintenance of streaming output tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from nearshelf.jobs import Results
from nearshelf.sources.retention import expire_steps
from nearshelf.streaming.catalog import ALERTS_OUTPUT, TOP_PRODUCTS_OUTPUT
from nearshelf.streaming.latency import BURSTS_OUTPUT, WINDOWS_OUTPUT
from nearshelf.streaming.requests import (
    OUTCOMES_OUTPUT,
    RESPONSES_OUTPUT,
    TOP_QUERIES_OUTPUT,
)

_OUTPUTS = {
    output.name: output
    for output in (
        ALERTS_OUTPUT,
        TOP_PRODUCTS_OUTPUT,
        BURSTS_OUTPUT,
        OUTCOMES_OUTPUT,
        RESPONSES_OUTPUT,
        TOP_QUERIES_OUTPUT,
        WINDOWS_OUTPUT,
    )
}


def expire_stream_batches(
    spark: SparkSession, out_dir: str, table: str, keep: int = 100
) -> Results:
    """List the directories of a streaming output table superseded by later micro-batches. Nothing is deleted.

    These are compacted batches, rewritten day partitions and old snapshots, so removing them loses
    no rows. This is safe while the stream is running, and for readers that started within its last
    ``keep`` micro-batches.
    """
    if table not in _OUTPUTS:
        raise ValueError(
            f"no stream writes a table named {table}; there are {', '.join(_OUTPUTS)}"
        )
    return expire_steps(_OUTPUTS[table].ledger(spark, out_dir), keep)

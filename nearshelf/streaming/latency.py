"""Streaming jobs over latency samples."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from nearshelf.functions.scalars import finite_or_null
from nearshelf.operators.latency import prepare_samples
from nearshelf.operators.latency_timeline import (
    merge_daily_bursts,
    aggregate_failure_spans,
    latency_windows,
    merge_bursts_across_days,
)
from nearshelf.operators.ordering import first_row_per_group
from nearshelf.sources.ledger import DayPartitionedTable, AppendLog
from nearshelf.sources.storage import checkpoint
from nearshelf.sources.tables import LATENCY_SAMPLES
from nearshelf.streaming.runner import StreamOutput, TriggerConfig, run_stream


def _get_latest_windows(rows: DataFrame) -> DataFrame:
    return first_row_per_group(rows, ["service", "window_start"], [desc("batch")])


WINDOWS_OUTPUT = StreamOutput(
    "windows", partial(AppendLog, condense=_get_latest_windows), _get_latest_windows
)
BURSTS_OUTPUT = StreamOutput(
    "bursts",
    DayPartitionedTable,
    lambda daily_df: merge_bursts_across_days(daily_df).where("failures >= 3"),
)


def stream_latency_windows(
    spark: SparkSession,
    samples_path: str,
    out_dir: str,
    minutes: int = 5,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame | None:
    """Maintain latency, failure and throughput metrics per service and time window.

    Each batch writes only the windows it updated; readers take the latest row for each window.
    """
    windows_df = latency_windows(
        pace.read(spark, LATENCY_SAMPLES, samples_path), minutes
    )
    run_stream(
        windows_df,
        WINDOWS_OUTPUT.ledger(spark, out_dir),
        lambda batch_df, _: batch_df,
        pace,
        "update",
    )
    return WINDOWS_OUTPUT.read(spark, out_dir)


def stream_failure_bursts(
    spark: SparkSession,
    samples_path: str,
    out_dir: str,
    gap_s: int = 60,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame | None:
    """Track bursts of three or more failures per endpoint.

    Smaller bursts are also stored, since a late failure may connect two of them. Bursts are partitioned
    by day and merged across midnight on read, so a batch rewrites only the days in which it has failures.
    """
    table = BURSTS_OUTPUT.ledger(spark, out_dir)

    def merge_batch(batch_df: DataFrame, _: int) -> DataFrame:
        return merge_daily_bursts(
            table.with_stored_days(checkpoint(aggregate_failure_spans(batch_df, gap_s)))
        )

    samples_df = pace.read(spark, LATENCY_SAMPLES, samples_path)
    failures_df = prepare_samples(
        samples_df.where(finite_or_null("latency_s").isNull()), "endpoint", "started_at"
    )
    run_stream(failures_df, table, merge_batch, pace)
    return BURSTS_OUTPUT.read(spark, out_dir)

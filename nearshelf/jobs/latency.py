"""Jobs that write latency reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, collect_set, expr

from nearshelf.defaults import BASELINE_SERVICE
from nearshelf.jobs import Results
from nearshelf.operators import latency, latency_models, latency_timeline, sketches
from nearshelf.sources.ledger import DayPartitionedTable, count_rows_per_day
from nearshelf.sources.storage import (
    checkpoint,
    run_concurrently,
    write_table,
    write_tables,
)
from nearshelf.sources.tables import LATENCY_SAMPLES, LOAD_RUNS


def service_report(
    spark: SparkSession,
    samples_path: str,
    out_dir: str,
    baseline: str = BASELINE_SERVICE,
) -> Results:
    """Write per-service latency statistics over the full log, compared with the baseline service."""
    return write_tables(
        out_dir,
        report=latency.service_report(
            LATENCY_SAMPLES.read(spark, samples_path), baseline
        ),
    )


def run_report(
    spark: SparkSession, samples_path: str, runs_path: str, out_dir: str
) -> Results:
    """Write latency statistics per load test and service, along with the underlying raw latencies."""
    samples = LATENCY_SAMPLES.read(spark, samples_path)
    runs = LOAD_RUNS.read(spark, runs_path)
    return run_concurrently(
        spark,
        report=lambda: write_table(
            latency.run_report(samples, runs), f"{out_dir}/report"
        ),
        raw_latencies=lambda: write_table(
            latency.valid_latencies(samples), f"{out_dir}/raw_latencies"
        ),
    )


def merge_daily_latency(
    spark: SparkSession, samples_path: str, out_dir: str, through: date | None = None
) -> Results:
    """Incrementally merge daily deliveries of samples into a daily latency table, skipping those already merged.

    Pending deliveries are aggregated in one pass. Each is then upserted and committed separately, in
    order, rewriting only the affected day partitions. A delivery that has gained rows since it was
    merged is reprocessed, replacing its previous contribution.
    """
    table = DayPartitionedTable(spark, f"{out_dir}/daily_latency", "merge")
    samples = LATENCY_SAMPLES.read(spark, samples_path).withColumn(
        "delivery", expr("date(received_at)")
    )
    row_counts = count_rows_per_day(
        samples if through is None else samples.where(col("delivery") <= through),
        "delivery",
    )
    merged_counts = table.notes().get("deliveries", {})
    pending = [
        delivery
        for delivery, row_count in row_counts.items()
        if row_count > merged_counts.get(str(delivery), 0)
    ]
    totals = checkpoint(
        latency_timeline.aggregate_delivery_totals(
            samples.where(col("delivery").isin(pending))
        )
    )
    for delivery, affected_days in sorted(
        totals.groupBy("delivery").agg(collect_set("day")).collect()
    ):
        merged_counts[str(delivery)] = row_counts[delivery]
        upserted = latency_timeline.upsert_delivery(
            table.read(affected_days), totals, delivery
        )
        table.write(table.count(), upserted, deliveries=merged_counts)
    return {
        "daily_latency": (table.read() or latency_timeline.daily_latency(totals)).drop(
            "contributions"
        )
    }


def sketch_latencies(spark: SparkSession, samples_path: str, out_dir: str) -> Results:
    """Write a quantile sketch per service and day, for estimating quantiles over any date range."""
    return write_tables(
        out_dir,
        sketches=sketches.daily_latency_sketches(
            LATENCY_SAMPLES.read(spark, samples_path)
        ),
    )


def fit_latency_model(
    spark: SparkSession, samples_path: str, runs_path: str, out_dir: str
) -> Results:
    """Fit each service's latency against concurrency and catalog size, and write the coefficients."""
    samples = LATENCY_SAMPLES.read(spark, samples_path)
    runs = LOAD_RUNS.read(spark, runs_path)
    return write_tables(
        out_dir, coefficients=latency_models.fit_latency_model(samples, runs)
    )

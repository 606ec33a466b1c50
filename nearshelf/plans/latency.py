"""Queries over load test latency samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearshelf.jobs import latency as jobs
from nearshelf.operators import (
    latency,
    latency_diagnosis,
    latency_models,
    latency_timeline,
    sketches,
)
from nearshelf.sources.storage import new_scratch_dir
from nearshelf.sources.tables import LATENCY_SAMPLES, LOAD_RUNS


def service_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's latency statistics across all samples and its speedup over the baseline."""
    return jobs.service_report(
        spark, LATENCY_SAMPLES.path(data_dir), new_scratch_dir(spark)
    )["report"]


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latency statistics per load test and service."""
    paths = LATENCY_SAMPLES.path(data_dir), LOAD_RUNS.path(data_dir)
    return jobs.run_report(spark, *paths, new_scratch_dir(spark))["report"]


def compare_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate search service's speedup over the baseline for each load test."""
    return latency.compare_services(LATENCY_SAMPLES.load(spark, data_dir))


def valid_latencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latencies of successful requests per load test and service, in request order."""
    return latency.valid_latencies(LATENCY_SAMPLES.load(spark, data_dir))


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize latency and throughput per endpoint and concurrency level."""
    return latency.latency_summary(
        LATENCY_SAMPLES.load(spark, data_dir), LOAD_RUNS.load(spark, data_dir)
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median, p95 and p99 latency per service and endpoint."""
    return latency.latency_percentiles(LATENCY_SAMPLES.load(spark, data_dir))


def latency_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return success counts, failure counts and throughput per service and endpoint."""
    return latency.latency_throughput(LATENCY_SAMPLES.load(spark, data_dir))


def load_test_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wall-clock duration, request rate and transfer rate per load test and service."""
    return latency.load_test_totals(
        LATENCY_SAMPLES.load(spark, data_dir), LOAD_RUNS.load(spark, data_dir)
    )


def connection_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize connect, wait and processing times per service."""
    return latency.connection_times(LATENCY_SAMPLES.load(spark, data_dir))


def percentile_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latency at a fixed set of percentiles per load test and service."""
    return latency.percentile_ladder(LATENCY_SAMPLES.load(spark, data_dir))


def latency_by_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latency and speedup per service and query text."""
    return latency.latency_by_query(LATENCY_SAMPLES.load(spark, data_dir))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a latency histogram with power-of-two buckets for each service."""
    return latency.latency_histogram(LATENCY_SAMPLES.load(spark, data_dir))


def false_success_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find load tests that recorded error responses as successes."""
    return latency_diagnosis.audit_false_successes(
        LATENCY_SAMPLES.load(spark, data_dir)
    )


def build_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each build's median latency with the previous build's and flag regressions above 20%."""
    return latency_diagnosis.detect_build_regressions(
        LATENCY_SAMPLES.load(spark, data_dir), LOAD_RUNS.load(spark, data_dir)
    )


def warmup_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much slower each service is in the first iteration of a load test."""
    return latency_diagnosis.measure_warmup_effect(
        LATENCY_SAMPLES.load(spark, data_dir)
    )


def latency_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests whose latency exceeds three times the median for their load test and service."""
    return latency_diagnosis.find_latency_outliers(
        LATENCY_SAMPLES.load(spark, data_dir)
    )


def merge_daily_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every batch of samples into the daily latency table and return the result."""
    return jobs.merge_daily_latency(
        spark, LATENCY_SAMPLES.path(data_dir), new_scratch_dir(spark)
    )["daily_latency"]


def rolling_tail_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact p95 and p99 latency per service and hour over a rolling six-hour window."""
    return latency_timeline.rolling_tail_latency(LATENCY_SAMPLES.load(spark, data_dir))


def peak_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak and mean number of in-flight requests per service and hour."""
    return latency_timeline.peak_in_flight(LATENCY_SAMPLES.load(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages of three or more consecutive failures and when the service recovered."""
    return latency_timeline.find_failure_streaks(LATENCY_SAMPLES.load(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's latency percentiles from stored daily sketches, per day and across all days."""
    daily_sketches = jobs.sketch_latencies(
        spark, LATENCY_SAMPLES.path(data_dir), new_scratch_dir(spark)
    )["sketches"]
    return sketches.estimate_percentiles(
        daily_sketches.unionByName(
            sketches.merge_sketches(daily_sketches), allowMissingColumns=True
        )
    )


def speedup_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's speedup over the baseline with a 95% bootstrap confidence interval."""
    return latency_models.bootstrap_speedup_interval(
        LATENCY_SAMPLES.load(spark, data_dir)
    )


def fit_latency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each service's latency as a function of concurrency and catalog size, and return the coefficients."""
    paths = LATENCY_SAMPLES.path(data_dir), LOAD_RUNS.path(data_dir)
    return jobs.fit_latency_model(spark, *paths, new_scratch_dir(spark))["coefficients"]

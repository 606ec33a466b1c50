"""Latency statistics for load tests, and comparisons between services.

A sample is successful if its ``latency_s`` is finite, regardless of HTTP status. ``total_requests``
counts only successful samples. ``throughput`` is that count divided by total latency, i.e. the reciprocal
of the mean; it ignores concurrency, unlike the wall-clock rate from ``load_test_totals``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    expr,
    stddev_samp,
    when,
)

from nearshelf.defaults import (
    ALL_FAILED_MESSAGE,
    APPROXIMATE_SERVICE,
    BASELINE_SERVICE,
    REPORT_PERCENTILES,
)
from nearshelf.functions.scalars import (
    to_epoch_micros,
    finite_or_null,
    seconds_to_micros,
)
from nearshelf.operators.joins import lookup_join, null_safe_join
from nearshelf.operators.ordering import deduplicate_log, add_row_numbers
from nearshelf.operators.quantiles import compute_order_statistics, exact_quantiles
from nearshelf.sources.storage import checkpoint

_STATISTIC_EXPRS = {
    "total_requests": "count(latency_s)",
    "failed_requests": "count_if(latency_s IS NULL)",
    "mean_latency": "avg(latency_s)",
    "min_latency": "min(latency_s)",
    "max_latency": "max(latency_s)",
    "throughput": "try_divide(count(latency_s), sum(latency_s))",
    "error": f"IF(count(latency_s) = 0, '{ALL_FAILED_MESSAGE}', NULL)",
    "endpoint": "min(endpoint)",
}
_COUNT_COLUMNS = ("total_requests", "failed_requests")
_PERCENTILES = {"median_latency": 50, "p95_latency": 95, "p99_latency": 99}
_REPORT_COLUMNS = (
    "total_requests",
    "mean_latency",
    *_PERCENTILES,
    "min_latency",
    "max_latency",
    "throughput",
    "error",
)


def prepare_samples(samples: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Deduplicate samples, keeping ``extra_cols`` and setting ``latency_s`` to null for failures."""
    return deduplicate_log(
        samples,
        ["sample_id"],
        *extra_cols,
        finite_or_null("latency_s").alias("latency_s"),
    )


def get_successful_samples(samples: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return the deduplicated successful samples."""
    return prepare_samples(samples, *extra_cols).where("latency_s IS NOT NULL")


def build_statistic_columns(*stat_names: str) -> list[Column]:
    """Build the named aggregate expressions over prepared samples, aliased to their report column names."""
    return [expr(f"{_STATISTIC_EXPRS[name]} AS {name}") for name in stat_names]


def summarize_samples(
    prepared_samples: DataFrame, group_cols: Sequence[str], stat_names: Sequence[str]
) -> DataFrame:
    """Compute the named statistics and exact quantiles for each group of prepared samples."""
    percentiles = {
        name: _PERCENTILES[name] for name in stat_names if name in _PERCENTILES
    }
    aggregates = build_statistic_columns(
        *(name for name in stat_names if name not in percentiles)
    )
    if not percentiles:
        return prepared_samples.groupBy(*group_cols).agg(*aggregates)
    return exact_quantiles(
        prepared_samples.drop("sample_id"),
        group_cols,
        "latency_s",
        percentiles,
        aggregates,
    ).select(*group_cols, *stat_names)


def valid_latencies(samples: DataFrame) -> DataFrame:
    """Return the successful latencies, numbered in request order within each run and service."""
    group_cols = ["run_id", "service"]
    numbered = add_row_numbers(
        get_successful_samples(samples, *group_cols, "started_at"),
        group_cols,
        ["started_at", "sample_id"],
        "position",
    )
    return numbered.select("sample_id", "run_id", "service", "position", "latency_s")


def latency_percentiles(
    samples: DataFrame, group_cols: Sequence[str] = ("service", "endpoint")
) -> DataFrame:
    """Compute the exact median, p95 and p99 latency for each group."""
    return summarize_samples(
        prepare_samples(samples, *group_cols),
        group_cols,
        ("total_requests", *_PERCENTILES),
    )


def latency_throughput(
    samples: DataFrame, group_cols: Sequence[str] = ("service", "endpoint")
) -> DataFrame:
    """Compute the success count, failure count and throughput for each group."""
    return summarize_samples(
        prepare_samples(samples, *group_cols),
        group_cols,
        (*_COUNT_COLUMNS, "throughput"),
    )


def latency_summary(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize latency and throughput per endpoint and concurrency level across all runs."""
    prepared_samples = prepare_samples(samples, "run_id", "endpoint")
    return summarize_samples(
        lookup_join(
            prepared_samples,
            runs.select("run_id", "concurrent_requests"),
            ["run_id"],
            "left",
        ).drop("run_id"),
        ["endpoint", "concurrent_requests"],
        (
            *_COUNT_COLUMNS,
            "mean_latency",
            "median_latency",
            "min_latency",
            "max_latency",
            "throughput",
        ),
    )


def _speedup_exprs(baseline_col: str, latency_col: str) -> tuple[str, str]:
    return (
        f"try_divide({baseline_col} - {latency_col}, {baseline_col}) * 100 AS improvement_pct",
        f"try_divide({baseline_col}, {latency_col}) AS speedup",
    )


def compare_to_baseline(
    summary: DataFrame, baseline: str = BASELINE_SERVICE, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each service's latency reduction and speedup relative to the baseline in the same group."""
    summary = checkpoint(summary)
    baseline_means = summary.where(col("service") == baseline).selectExpr(
        *group_cols, "mean_latency AS baseline"
    )
    with_baseline = (
        null_safe_join(summary, baseline_means, group_cols, "left")
        if group_cols
        else summary.withColumn("baseline", baseline_means.scalar())
    )
    return with_baseline.selectExpr(
        *summary.columns, *_speedup_exprs("baseline", "mean_latency")
    )


def service_report(samples: DataFrame, baseline: str = BASELINE_SERVICE) -> DataFrame:
    """Report latency statistics per service across all runs, with the speedup over the baseline."""
    return compare_to_baseline(
        summarize_samples(
            prepare_samples(samples, "service"), ["service"], _REPORT_COLUMNS
        ),
        baseline,
    )


def run_report(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Report latency statistics per run and service. Concurrency is null for runs missing from ``runs``."""
    group_cols = ["run_id", "service"]
    report = summarize_samples(
        prepare_samples(samples, *group_cols, "endpoint"),
        group_cols,
        ("endpoint", *_REPORT_COLUMNS),
    )
    with_concurrency = report.join(
        runs.select("run_id", "concurrent_requests"), "run_id", "left"
    )
    return with_concurrency.select(
        *group_cols, "endpoint", "concurrent_requests", *_REPORT_COLUMNS
    )


def compare_services(
    samples: DataFrame,
    slow_service: str = BASELINE_SERVICE,
    fast_service: str = APPROXIMATE_SERVICE,
) -> DataFrame:
    """Compare the mean latencies of two services in each run and compute the speedup of ``fast_service``."""

    def mean_latency(service: str) -> Column:
        return avg(when(col("service") == service, col("latency_s")))

    samples_by_run = prepare_samples(samples, "run_id", "service").groupBy("run_id")
    means = samples_by_run.agg(
        mean_latency(slow_service).alias("slow_latency"),
        mean_latency(fast_service).alias("fast_latency"),
    )
    return means.selectExpr("*", *_speedup_exprs("slow_latency", "fast_latency"))


def latency_by_query(samples: DataFrame, baseline: str = BASELINE_SERVICE) -> DataFrame:
    """Compute latency and speedup per query text and service."""
    group_cols = ["query", "service"]
    summary = summarize_samples(
        get_successful_samples(samples, *group_cols),
        group_cols,
        ("total_requests", "mean_latency", "p95_latency"),
    )
    return compare_to_baseline(summary, baseline, ["query"]).drop("improvement_pct")


def load_test_totals(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the wall-clock duration, request rate and transfer rate per run and service."""
    prepared_samples = prepare_samples(
        samples, "run_id", "service", "started_at", "body_bytes"
    ).withColumns(
        {
            "start": to_epoch_micros("started_at"),
            "duration": seconds_to_micros("coalesce(latency_s, 0)"),
        }
    )
    # End times use exact microseconds, falling back to floating-point seconds for durations that would overflow.
    fallback_end = "max(start / 1e6 + latency_s) FILTER (WHERE duration IS NULL)"
    totals = prepared_samples.groupBy("run_id", "service").agg(
        expr("count(latency_s) AS complete_requests"),
        *build_statistic_columns("failed_requests"),
        expr(
            f"greatest((max(start + duration) - min(start)) / 1e6, {fallback_end} - min(start) / 1e6) AS time_taken_s"
        ),
        expr(
            "coalesce(sum(body_bytes) FILTER (WHERE latency_s IS NOT NULL), 0) AS body_bytes"
        ),
    )
    return totals.join(
        runs.select("run_id", "concurrent_requests"), "run_id", "left"
    ).selectExpr(
        "run_id",
        "service",
        "complete_requests",
        "failed_requests",
        "time_taken_s",
        "try_divide(complete_requests, time_taken_s) AS requests_per_s",
        "try_divide(1e3 * concurrent_requests * time_taken_s, complete_requests) AS time_per_request_ms",
        "body_bytes",
        "try_divide(body_bytes / 1024, time_taken_s) AS kib_per_s",
    )


def connection_times(samples: DataFrame) -> DataFrame:
    """Summarize connect, waiting, processing and total times per service, in milliseconds."""
    unpivot_expr = """stack(4,
        'connect', double(connect_ms),
        'waiting', double(wait_ms),
        'processing', coalesce((micros - 1000L * connect_ms) / 1000, 1000 * latency_s - connect_ms),
        'total', coalesce(micros / 1000, 1000 * latency_s)) AS (phase, ms)"""
    successful_samples = get_successful_samples(
        samples, "service", "connect_ms", "wait_ms"
    ).withColumn("micros", seconds_to_micros("latency_s"))
    timings = successful_samples.selectExpr("service", unpivot_expr).where(
        "ms IS NOT NULL"
    )
    aggregates = [
        count("*").alias("samples"),
        F.min("ms").alias("min_ms"),
        avg("ms").alias("mean_ms"),
        stddev_samp("ms").alias("sd_ms"),
        F.max("ms").alias("max_ms"),
    ]
    phase_stats = exact_quantiles(
        timings, ["service", "phase"], "ms", {"median_ms": 50}, aggregates
    )
    return phase_stats.select(
        "service",
        "phase",
        "samples",
        "min_ms",
        "mean_ms",
        "sd_ms",
        "median_ms",
        "max_ms",
    )


def percentile_ladder(
    samples: DataFrame, percentiles: Sequence[int] = REPORT_PERCENTILES
) -> DataFrame:
    """Return the observed (non-interpolated) latency at each percentile, per run and service."""
    group_cols = ["run_id", "service"]
    rank_exprs = {pct: f"least(n * {pct} div 100 + 1, n)" for pct in percentiles}
    order_stats = compute_order_statistics(
        get_successful_samples(samples, *group_cols).drop("sample_id"),
        group_cols,
        "latency_s",
        list(rank_exprs.values()),
    )
    percentile_structs = ", ".join(
        f"({pct} AS pct, at[{rank_expr}] AS within_s)"
        for pct, rank_expr in rank_exprs.items()
    )
    return order_stats.selectExpr(*group_cols, f"inline(array({percentile_structs}))")


def latency_histogram(samples: DataFrame, lowest_bucket: int = -10) -> DataFrame:
    """Count each service's successes in power-of-two latency buckets, with the cumulative share of all requests."""
    # Round log2 to the nearest integer so that floating-point error cannot move a power of two into the wrong bucket.
    nearest_exponent = f"rint(log2(greatest(latency_s, pow(2, {lowest_bucket}))))"
    bucket = expr(
        f"int({nearest_exponent}) + int(latency_s > pow(2, {nearest_exponent})) AS bucket"
    )
    service_window = Window.partitionBy("service")
    cumulative_share = F.sum("requests").over(
        service_window.orderBy(asc_nulls_last("bucket"))
    ) / F.sum("requests").over(service_window)
    return (
        prepare_samples(samples, "service")
        .groupBy("service", bucket)
        .agg(count("*").alias("requests"))
        .select(
            "service",
            "bucket",
            expr("pow(2, bucket) AS upper_s"),
            "requests",
            cumulative_share.alias("served_share"),
        )
        .where("bucket IS NOT NULL")
    )

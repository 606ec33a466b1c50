"""Time-series metrics for latency, concurrency and failures."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from nearshelf.functions.scalars import (
    to_epoch_micros,
    floor_divide,
    truncate_to_hour,
    seconds_to_micros,
)
from nearshelf.operators.latency import (
    build_statistic_columns,
    get_successful_samples,
    prepare_samples,
)
from nearshelf.operators.ordering import add_preceding_aggregates
from nearshelf.operators.quantiles import exact_quantiles
from nearshelf.sources.storage import checkpoint_with_stats

# Per-delivery partial aggregates stored in each row of the daily table.
_CONTRIBUTION_FIELDS = "delivery, total_requests, failed_requests, latency_sum, min_latency, max_latency, late_samples"
_GAP_INTERVAL_SQL = "make_dt_interval(0, 0, 0, gap_s)"


def rolling_tail_latency(samples: DataFrame, hours: int = 6) -> DataFrame:
    """Compute exact p95 and p99 latency over a rolling window of ``hours`` hours.

    Returns one row per service and clock hour that has at least one successful request.
    """
    successes = checkpoint_with_stats(
        get_successful_samples(
            samples, "service", truncate_to_hour("started_at").alias("hour")
        ).drop("sample_id")
    )
    # The exploded rows stay within each task because they are aggregated before any shuffle.
    windowed = successes.rows.withColumn(
        "age", expr(f"explode(sequence(0, {hours - 1}))")
    ).selectExpr(
        "service", "hour + make_dt_interval(0, age) AS hour_start", "age", "latency_s"
    )
    tail_latencies = exact_quantiles(
        replace(successes, rows=windowed, count=successes.count * hours),
        ["service", "hour_start"],
        "latency_s",
        {"p95_latency": 95, "p99_latency": 99},
        [*build_statistic_columns("total_requests"), F.min("age").alias("youngest")],
    )
    return tail_latencies.where("youngest = 0").drop("youngest")


def peak_in_flight(samples: DataFrame) -> DataFrame:
    """Compute peak and mean concurrency per service and clock hour, measured at each request start.

    Concurrency is a running sum over start and end events, which avoids a self-join.
    A request whose end time overflows is treated as never ending.
    """
    events = (
        get_successful_samples(samples, "service", "started_at")
        .withColumns(
            {
                "start": to_epoch_micros("started_at"),
                "duration": seconds_to_micros("latency_s"),
            }
        )
        .where("coalesce(duration, latency_s) > 0")
        .selectExpr(
            "service",
            "stack(2, start, started_at, 1, start + duration, NULL, -1) AS (instant, started_at, change)",
        )
        .where("instant IS NOT NULL")
        .groupBy("service", "instant")
        .agg(
            expr("max(started_at) AS started_at"),
            expr("count(started_at) AS starts"),
            expr("sum(change) AS change"),
        )
    )
    return (
        add_preceding_aggregates(
            events, ["service"], ["instant"], earlier=(F.sum, "change")
        )
        .where("starts > 0")
        .withColumn("load", expr("coalesce(earlier, 0) + change"))
        .groupBy("service", truncate_to_hour("started_at").alias("hour_start"))
        .agg(
            expr("sum(starts) AS requests"),
            expr("max(load) AS peak_load"),
            expr("sum(double(load) * starts) / sum(starts) AS mean_load"),
        )
    )


def find_failure_streaks(samples: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find streaks of consecutive failures per load test and service, with their recovery times.

    This is a gaps-and-islands query: the failures in a streak and the success that ends it share
    the same count of preceding successes, so that count serves as the grouping key.
    """
    group_cols = ["run_id", "service"]
    prepared = prepare_samples(samples, *group_cols, "started_at")
    outcomes = prepared.selectExpr(
        *group_cols, "started_at", "sample_id", "latency_s IS NULL AS failed"
    )
    return (
        add_preceding_aggregates(
            outcomes,
            group_cols,
            ["started_at", "sample_id"],
            successes=(F.sum, expr("int(NOT failed)")),
        )
        .groupBy(*group_cols, expr("coalesce(successes, 0)"))
        .agg(
            expr("min((started_at, sample_id)) AS opening"),
            expr("count_if(failed) AS failures"),
            expr("max(started_at) FILTER (WHERE failed) AS ended_at"),
            expr("max(started_at) FILTER (WHERE NOT failed) AS recovered_at"),
        )
        .where(f"failures >= {min_failures}")
        .selectExpr(
            "opening.sample_id AS first_sample_id",
            *group_cols,
            "failures",
            "opening.started_at AS began_at",
            "ended_at",
            "recovered_at",
        )
    )


def _span_aggregates() -> list[Column]:
    return [
        agg_fn(name).alias(name)
        for agg_fn, name in (
            (F.min, "began_at"),
            (F.max, "ended_at"),
            (F.sum, "failures"),
        )
    ]


def _sessionize_spans(spans: DataFrame, by: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*by).orderBy("began_at", "ended_at")
    return (
        spans.withColumn(
            "reach",
            F.max("ended_at").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn(
            "burst",
            count_if(expr(f"began_at > reach + {_GAP_INTERVAL_SQL}")).over(window),
        )
        .groupBy(*by, "burst")
        .agg(*_span_aggregates())
        .drop("burst")
    )


def aggregate_failure_spans(failures: DataFrame, gap_s: int = 60) -> DataFrame:
    """Pre-aggregate failures by ``endpoint``, ``day`` and time bucket of ``gap_s`` seconds.

    Failures in the same bucket always belong to the same burst.
    """
    return (
        failures.selectExpr(
            "endpoint",
            "started_at AS began_at",
            "started_at AS ended_at",
            "1L AS failures",
        )
        .withColumns(
            {
                "start": to_epoch_micros("began_at"),
                "day": expr("date(began_at)"),
                "gap_s": lit(gap_s),
            }
        )
        .groupBy(
            "endpoint",
            "day",
            "gap_s",
            floor_divide("start", gap_s * 1_000_000).alias("slot"),
        )
        .agg(*_span_aggregates())
        .drop("slot")
    )


def merge_daily_bursts(spans: DataFrame) -> DataFrame:
    """Merge spans or existing bursts that are at most ``gap_s`` apart within a day.

    Each window partition holds at most two rows per time bucket, regardless of the failure count.
    """
    return _sessionize_spans(spans, ["endpoint", "day", "gap_s"])


def merge_bursts_across_days(daily_bursts: DataFrame) -> DataFrame:
    """Merge bursts across midnight. Only each day's first and last can qualify; the rest pass through."""
    near_midnight = expr(
        f"date(began_at - {_GAP_INTERVAL_SQL}) < day OR date(ended_at + {_GAP_INTERVAL_SQL}) > day"
    )
    merged = _sessionize_spans(daily_bursts.where(near_midnight), ["endpoint", "gap_s"])
    return merged.unionByName(daily_bursts.where(~near_midnight).drop("day")).drop(
        "gap_s"
    )


def latency_windows(samples: DataFrame, minutes: int = 5) -> DataFrame:
    """Aggregate latency, failures and throughput per service and tumbling window. Supports streaming input."""
    metric_names = (
        "total_requests",
        "failed_requests",
        "mean_latency",
        "max_latency",
        "throughput",
    )
    return (
        prepare_samples(samples, "service", "started_at")
        .groupBy("service", F.window("started_at", f"{minutes} minutes"))
        .agg(*build_statistic_columns(*metric_names))
        .selectExpr("service", "window.start AS window_start", *metric_names)
    )


def aggregate_delivery_totals(samples: DataFrame) -> DataFrame:
    """Compute partial aggregates per ``delivery`` date, service and day in a single pass over the samples."""
    return (
        prepare_samples(
            samples,
            "service",
            expr("date(started_at) AS day"),
            expr("date(received_at) AS delivery"),
        )
        .groupBy("delivery", "service", "day")
        .agg(
            *build_statistic_columns(
                "total_requests", "failed_requests", "min_latency", "max_latency"
            ),
            expr("sum(latency_s) AS latency_sum"),
            expr("count_if(delivery > day) AS late_samples"),
        )
    )


def daily_latency(totals: DataFrame) -> DataFrame:
    """Roll up delivery totals into daily rows, retaining ``contributions`` so a delivery can be replaced later."""
    return totals.groupBy("service", "day").agg(
        expr("sum(total_requests) AS total_requests"),
        expr("sum(failed_requests) AS failed_requests"),
        expr("try_divide(sum(latency_sum), sum(total_requests)) AS mean_latency"),
        expr("min(min_latency) AS min_latency"),
        expr("max(max_latency) AS max_latency"),
        expr("sum(late_samples) AS late_samples"),
        expr("count(*) AS deliveries"),
        expr(f"collect_list(({_CONTRIBUTION_FIELDS})) AS contributions"),
    )


def upsert_delivery(
    existing: DataFrame | None, totals: DataFrame, delivery: date
) -> DataFrame:
    """Recompute the daily rows, replacing any previous contribution from ``delivery`` with its new ``totals``."""
    is_target_delivery = col("delivery") == delivery
    if existing is None:
        return daily_latency(totals.where(is_target_delivery))
    other_deliveries = existing.selectExpr(
        "service", "day", "inline(contributions)"
    ).where(~is_target_delivery)
    return daily_latency(totals.where(is_target_delivery).unionByName(other_deliveries))

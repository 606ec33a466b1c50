"""Load test diagnostics: error responses, build regressions, cold starts and latency outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, try_divide

from nearshelf.operators.joins import lookup_join
from nearshelf.operators.latency import get_successful_samples, summarize_samples
from nearshelf.operators.quantiles import exact_quantiles
from nearshelf.sources.storage import checkpoint_with_stats


def audit_false_successes(samples: DataFrame) -> DataFrame:
    """Find runs that counted non-2xx responses as successes, and report mean latency with and without them."""
    error_status = expr(
        "IF(http_status BETWEEN 200 AND 299, NULL, http_status) AS error_status"
    )
    return (
        get_successful_samples(samples, "run_id", "service", error_status)
        .groupBy("run_id", "service", "error_status")
        .agg(count("*").alias("n"), F.sum("latency_s").alias("seconds"))
        .groupBy("run_id", "service")
        .agg(
            expr("sum(n) AS successes"),
            expr("sum(n) FILTER (WHERE error_status IS NOT NULL) AS false_successes"),
            expr(
                "min_by(error_status, (error_status IS NULL, -n, error_status)) AS commonest_status"
            ),
            expr("sum(seconds) / sum(n) AS reported_mean"),
            expr(
                "max(seconds / n) FILTER (WHERE error_status IS NULL) AS corrected_mean"
            ),
        )
        .where("false_successes > 0")
    )


def detect_build_regressions(
    samples: DataFrame, runs: DataFrame, tolerance: float = 1.2
) -> DataFrame:
    """Compare each build's median latency with that of the previous build tested with the same configuration."""
    config_cols = ["service", "concurrent_requests", "catalog_size"]
    run_configs = runs.select(
        "run_id", "concurrent_requests", "catalog_size", "build"
    ).dropna()
    enriched_samples = lookup_join(
        get_successful_samples(samples, "run_id", "service"), run_configs, ["run_id"]
    ).drop("run_id")
    releases = runs.groupBy("build").agg(F.min("started_at").alias("released_at"))
    release_window = Window.partitionBy(*config_cols).orderBy("released_at", "build")
    return (
        summarize_samples(
            enriched_samples,
            [*config_cols, "build"],
            ("total_requests", "median_latency"),
        )
        .join(releases, "build")
        .select(
            *config_cols,
            "build",
            "total_requests",
            "median_latency",
            lag("build").over(release_window).alias("previous_build"),
            try_divide(
                "median_latency", lag("median_latency").over(release_window)
            ).alias("ratio"),
        )
        .withColumn("regressed", (col("ratio") > tolerance).eqNullSafe(True))
    )


def measure_warmup_effect(samples: DataFrame) -> DataFrame:
    """Compare cold (first iteration) and warm (later iterations) latency within runs, summarized per service."""
    warmup_ratios = (
        get_successful_samples(
            samples.where("iteration >= 1"), "run_id", "service", "iteration"
        )
        .groupBy("run_id", "service")
        .agg(
            expr("avg(latency_s) FILTER (WHERE iteration = 1) AS cold"),
            expr("avg(latency_s) FILTER (WHERE iteration > 1) AS warm"),
        )
        .where("cold IS NOT NULL AND warm > 0")
        .selectExpr("service", "cold", "warm", "cold / warm AS ratio")
    )
    aggregates = (
        "count(*) AS runs",
        "avg(cold) AS mean_cold_s",
        "avg(warm) AS mean_warm_s",
    )
    return exact_quantiles(
        warmup_ratios,
        ["service"],
        "ratio",
        {"median_ratio": 50},
        list(map(expr, aggregates)),
    )


def find_latency_outliers(samples: DataFrame, factor: float = 3.0) -> DataFrame:
    """Return successful samples whose latency exceeds ``factor`` times the median for their run and service."""
    group_cols = ["run_id", "service"]
    successful_samples = checkpoint_with_stats(
        get_successful_samples(samples, *group_cols)
    )
    medians = exact_quantiles(
        successful_samples, group_cols, "latency_s", {"median_latency": 50}
    ).where("median_latency > 0")
    return (
        lookup_join(successful_samples.rows, medians, group_cols)
        .where(col("latency_s") > factor * col("median_latency"))
        .withColumn("ratio", expr("latency_s / median_latency"))
    )

"""Statistical latency models: speedup confidence intervals, and scaling with concurrency and catalog size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, ln, percentile

from nearshelf.defaults import BASELINE_SERVICE, SEED
from nearshelf.functions.matrices import to_numeric_array
from nearshelf.operators.joins import lookup_join
from nearshelf.operators.latency import get_successful_samples
from nearshelf.operators.ordering import add_row_numbers
from nearshelf.sources.storage import checkpoint, checkpoint_with_stats

_RUNS_PER_BLOCK = 1024


def bootstrap_speedup_interval(
    samples: DataFrame,
    baseline: str = BASELINE_SERVICE,
    confidence_level: float = 0.95,
    num_resamples: int = 2000,
    seed: int = SEED,
) -> DataFrame:
    """Estimate each service's speedup with a bootstrap confidence interval, using runs that include the baseline.

    Each resample has exactly as many draws as there are runs. Runs are processed one block at a time:
    every task uses the seed to derive the same allocation of draws across blocks.
    """

    def resample_block(block_runs: pa.Table) -> pa.Table:
        block_runs = block_runs.sort_by("place")
        block_id = block_runs["block"][0].as_py()
        num_runs = block_runs["runs"][0].as_py()
        draw_counts = _count_draws_in_block(block_id, num_runs, num_resamples, seed)
        sampled_indices = np.random.default_rng([seed, block_id]).integers(
            len(block_runs), size=draw_counts.sum()
        )
        resample_ids = np.repeat(np.arange(num_resamples), draw_counts)
        sums = {
            name: np.bincount(
                resample_ids,
                to_numeric_array(block_runs[name])[sampled_indices],
                num_resamples,
            )
            for name in ("base", "own")
        }
        return pa.table(
            {
                "service": pa.repeat(block_runs["service"][0], num_resamples),
                "resample": np.arange(num_resamples),
                **sums,
            }
        )

    means = (
        get_successful_samples(samples, "run_id", "service")
        .groupBy("run_id", "service")
        .agg(avg("latency_s").alias("own"))
    )
    means = checkpoint(means.where("own > 0"))
    is_baseline = col("service") == baseline
    baseline_means = means.where(is_baseline).selectExpr("run_id", "own AS base")
    paired_runs = checkpoint_with_stats(
        means.where(~is_baseline).join(baseline_means, "run_id")
    )
    point_estimates = checkpoint_with_stats(
        paired_runs.rows.groupBy("service").agg(
            expr("count(*) AS runs"), expr("sum(base) / sum(own) AS speedup")
        )
    )
    intervals = (
        lookup_join(
            add_row_numbers(paired_runs, ["service"], ["run_id"], "place", start=0),
            point_estimates,
            ["service"],
        )
        .withColumn("block", expr(f"place div {_RUNS_PER_BLOCK}"))
        .groupBy("service", "block")
        .applyInArrow(
            resample_block, "service string, resample bigint, base double, own double"
        )
        .groupBy("service", "resample")
        .agg(expr("sum(base) / sum(own) AS speedup"))
        .groupBy("service")
        .agg(
            percentile("speedup", (1 - confidence_level) / 2).alias("ci_low"),
            percentile("speedup", (1 + confidence_level) / 2).alias("ci_high"),
        )
    )
    return point_estimates.rows.join(intervals, "service")


def _count_draws_in_block(
    block_id: int, num_runs: int, num_resamples: int, seed: int
) -> np.ndarray:
    """Return the number of draws per resample that fall in the given block, using repeated binomial splits."""
    draw_counts = np.full(num_resamples, num_runs)
    start, end = 0, -(-num_runs // _RUNS_PER_BLOCK)
    while end - start > 1:
        mid = (start + end) // 2
        left_prob = (
            (mid - start)
            * _RUNS_PER_BLOCK
            / (min(end * _RUNS_PER_BLOCK, num_runs) - start * _RUNS_PER_BLOCK)
        )
        left_counts = np.random.default_rng([seed, start, end]).binomial(
            draw_counts, left_prob
        )
        start, end, draw_counts = (
            (start, mid, left_counts)
            if block_id < mid
            else (mid, end, draw_counts - left_counts)
        )
    return draw_counts


def fit_latency_model(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Fit ``ln(latency) = a + b * ln(concurrency) + c * ln(catalog size)`` per service by least squares.

    The covariances are computed in a single aggregation and the normal equations are solved in closed form.
    The coefficients are null if either predictor is constant or the two are collinear.
    """
    predictors = runs.where("concurrent_requests > 0 AND catalog_size > 0").selectExpr(
        "run_id", "ln(concurrent_requests) AS u", "ln(catalog_size) AS v"
    )
    log_latencies = (
        get_successful_samples(samples, "run_id", "service")
        .where("latency_s > 0")
        .withColumn("y", ln("latency_s"))
    )
    moments = (
        lookup_join(log_latencies, predictors, ["run_id"])
        .groupBy("service")
        .agg(
            count("*").alias("samples"),
            *(expr(f"avg({name}) AS mean_{name}") for name in "uvy"),
            *(expr(f"min({name}) < max({name}) AS {name}_varies") for name in "uvy"),
            *(
                expr(f"covar_pop({a}, {b}) AS {a}{b}")
                for a, b in ("uu", "uv", "vv", "uy", "vy", "yy")
            ),
        )
    )
    # Use a tolerance, since rounding error can leave the determinant slightly above zero for collinear predictors.
    determinant = "IF(u_varies AND v_varies AND uv * uv < (1 - 1e-11) * uu * vv, uu * vv - uv * uv, NULL)"
    coefficients = moments.withColumn("determinant", expr(determinant)).selectExpr(
        "*",
        "(uy * vv - vy * uv) / determinant AS b",
        "(vy * uu - uy * uv) / determinant AS c",
    )
    return coefficients.selectExpr(
        "service",
        "samples",
        "mean_y - b * mean_u - c * mean_v AS intercept",
        "b AS concurrency_exponent",
        "c AS size_exponent",
        "IF(y_varies, try_divide(b * uy + c * vy, yy), NULL) AS r_squared",
    )

"""Approximate percentiles and distinct counts from sketches that can be merged across days and services."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    xxhash64,
)

from nearshelf.functions.text import query_or_default
from nearshelf.operators.latency import get_successful_samples
from nearshelf.operators.ordering import deduplicate_log

# A KLL sketch of this size has a rank error of about 0.04% and takes at most 200 KB.
_KLL_SIZE = 8192
# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_HLL_BITS = 14


def daily_latency_sketches(samples: DataFrame) -> DataFrame:
    """Build a quantile ``sketch`` of successful request latencies per service and day."""
    daily_groups = get_successful_samples(
        samples, "service", expr("date(started_at) AS day")
    ).groupBy("service", "day")
    return daily_groups.agg(
        kll_sketch_agg_double("latency_s", _KLL_SIZE).alias("sketch")
    )


def merge_sketches(sketches: DataFrame, by: Sequence[str] = ("service",)) -> DataFrame:
    """Merge the sketches into one per group. Filter the daily sketches first to select a date range."""
    return sketches.groupBy(*by).agg(
        kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch")
    )


def estimate_percentiles(
    sketches: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Replace each ``sketch`` with its exact count and its estimated percentiles."""
    estimates = (
        f"kll_sketch_get_quantile_double(sketch, {percentile}e-2) AS p{percentile}_latency"
        for percentile in percentiles
    )
    return sketches.selectExpr(
        "* EXCEPT (sketch)",
        "kll_sketch_get_n_double(sketch) AS total_requests",
        *estimates,
    )


def approx_traffic_counts(requests: DataFrame) -> DataFrame:
    """Count requests and estimate distinct texts and callers per service and day, per service, and overall."""
    # Hash the text to keep long strings out of the shuffle, and because the sketch ignores empty strings.
    text_hash = xxhash64(query_or_default()).alias("text")
    daily_sketches = (
        deduplicate_log(
            requests,
            ["request_id"],
            "service",
            expr("date(requested_at) AS day"),
            text_hash,
            "caller_id",
        )
        .groupBy("service", "day")
        .agg(
            count("*").alias("requests"),
            hll_sketch_agg("text", _HLL_BITS).alias("texts"),
            hll_sketch_agg("caller_id", _HLL_BITS).alias("callers"),
        )
    )
    aggregations = [
        expr("coalesce(sum(requests), 0) AS requests"),
        *(
            expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
            for name in ("texts", "callers")
        ),
    ]
    per_service = daily_sketches.groupingSets(
        [["service", "day"], ["service"]], "service", "day"
    ).agg(*aggregations)
    return per_service.unionByName(
        daily_sketches.agg(*aggregations), allowMissingColumns=True
    )

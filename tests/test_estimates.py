"""Test sketches and statistical models against exact reference values."""

import math
from collections import defaultdict

import numpy as np
import pytest

from nearshelf.operators.latency_models import (
    fit_latency_model,
    bootstrap_speedup_interval,
)
from nearshelf.operators.sketches import (
    daily_latency_sketches,
    estimate_percentiles,
    merge_sketches,
)
from nearshelf.plans import latency, logs
from nearshelf.sources.tables import LATENCY_SAMPLES, LOAD_RUNS, SEARCH_REQUESTS
from tests.support import (
    assert_same_rows,
    make_df,
    deduplicate_rows,
    read_rows,
    collect_dicts,
)


def read_successful_samples(data_dir):
    samples = deduplicate_rows(read_rows(data_dir, LATENCY_SAMPLES), "sample_id")
    return [
        row
        for row in samples
        if row["latency_s"] is not None and math.isfinite(row["latency_s"])
    ]


def assert_percentiles_within_tolerance(row, sorted_latencies):
    assert row["total_requests"] == len(sorted_latencies)
    for percentile in (50, 95, 99):
        min_rank = max(
            1, math.floor((percentile / 100 - 0.002) * len(sorted_latencies))
        )
        max_rank = min(
            len(sorted_latencies),
            math.ceil((percentile / 100 + 0.002) * len(sorted_latencies)) + 1,
        )
        assert (
            sorted_latencies[min_rank - 1]
            <= row[f"p{percentile}_latency"]
            <= sorted_latencies[max_rank - 1]
        )


def test_approx_latency_percentiles(spark, data_dir):
    groups = defaultdict(list)
    for sample in read_successful_samples(data_dir):
        for day in (sample["started_at"].date(), None):
            groups[sample["service"], day].append(sample["latency_s"])
    for row in collect_dicts(latency.approx_latency_percentiles(spark, data_dir)):
        assert_percentiles_within_tolerance(
            row, sorted(groups.pop((row["service"], row["day"])))
        )
    assert not groups


def test_merged_sketches_stay_accurate_after_compaction(spark):
    samples_df = spark.range(1_000_000).selectExpr(
        "id AS sample_id",
        "'a' AS service",
        "double(id) AS latency_s",
        "make_timestamp_ntz(2026, 1, 1 + id % 9, 0, 0, 0) AS started_at",
    )
    (row,) = collect_dicts(
        estimate_percentiles(merge_sketches(daily_latency_sketches(samples_df)))
    )
    assert_percentiles_within_tolerance(row, range(1_000_000))


def test_approx_traffic_counts(spark, data_dir):
    groups = defaultdict(list)
    for request in deduplicate_rows(read_rows(data_dir, SEARCH_REQUESTS), "request_id"):
        for key in (
            (request["service"], request["requested_at"].date()),
            (request["service"], None),
            (None, None),
        ):
            groups[key].append(request)
    for row in collect_dicts(logs.approx_traffic_counts(spark, data_dir)):
        requests = groups.pop((row["service"], row["day"]))
        texts = {
            "electronics" if request["query"] is None else request["query"]
            for request in requests
        }
        callers = {request["caller_id"] for request in requests} - {None}
        assert row["requests"] == len(requests)
        assert (row["texts"], row["callers"]) == pytest.approx(
            (len(texts), len(callers)), rel=0.05, abs=2
        )
    assert not groups


def test_approx_traffic_counts_returns_grand_total_for_empty_input(spark, empty_dir):
    assert [
        tuple(row) for row in logs.approx_traffic_counts(spark, empty_dir).collect()
    ] == [(None, None, 0, 0, 0)]


def assert_valid_confidence_intervals(rows, samples):
    latencies = defaultdict(list)
    paired_means = defaultdict(list)
    for sample in samples:
        latencies[sample["run_id"], sample["service"]].append(sample["latency_s"])
    means = {
        key: np.mean(values) for key, values in latencies.items() if np.mean(values) > 0
    }
    for (run_id, service), mean in means.items():
        if service != "slow" and (run_id, "slow") in means:
            paired_means[service].append((means[run_id, "slow"], mean))
    assert sorted(row["service"] for row in rows) == sorted(paired_means)
    rng = np.random.default_rng(3)
    for row in rows:
        runs = np.array(paired_means[row["service"]])
        assert (row["runs"], row["speedup"]) == (
            len(runs),
            pytest.approx(np.divide(*runs.sum(axis=0))),
        )
        speedups = [
            np.divide(*rng.choice(runs, len(runs)).sum(axis=0)) for _ in range(10_000)
        ]
        bounds = np.percentile(speedups, [0.5, 5, 95, 99.5]) + [
            -1e-9,
            1e-9,
            -1e-9,
            1e-9,
        ]
        assert (
            bounds[0] <= row["ci_low"] <= bounds[1]
            and bounds[2] <= row["ci_high"] <= bounds[3]
        )


def test_speedup_confidence_intervals(spark, data_dir):
    assert_valid_confidence_intervals(
        collect_dicts(latency.speedup_confidence_intervals(spark, data_dir)),
        read_successful_samples(data_dir),
    )


@pytest.mark.parametrize("runs", [1, 4, 2500])
def test_bootstrap_speedup_interval_with_few_runs_and_multiple_blocks(spark, runs):
    rng = np.random.default_rng(runs)
    samples = [
        {
            "sample_id": 2 * run_id + service_index,
            "run_id": run_id,
            "service": service,
            "latency_s": (1 + service_index * run_id) * rng.lognormal(),
        }
        for run_id in range(runs)
        for service_index, service in enumerate(("fast", "slow"))
    ]
    samples_df = make_df(spark, LATENCY_SAMPLES, samples)
    (row,) = collect_dicts(bootstrap_speedup_interval(samples_df))
    assert_valid_confidence_intervals([row], samples)
    assert_same_rows(
        collect_dicts(bootstrap_speedup_interval(samples_df.repartition(3))), [row]
    )


def test_fit_latency_model(spark, data_dir):
    settings_by_run = {
        run["run_id"]: (run["concurrent_requests"], run["catalog_size"] or 0)
        for run in read_rows(data_dir, LOAD_RUNS)
    }
    points = defaultdict(list)
    for sample in read_successful_samples(data_dir):
        point = (
            math.e,
            *settings_by_run.get(sample["run_id"], (0, 0)),
            sample["latency_s"],
        )
        if min(point) > 0:
            points[sample["service"]].append(np.log(point))
    for row in collect_dicts(latency.fit_latency_model(spark, data_dir)):
        data = np.array(points.pop(row["service"]))
        coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
            data[:, :3], data[:, 3]
        )
        expected = [
            len(data),
            *coefficients,
            1 - residual_sum_squares / (data[:, 3].var() * len(data)),
        ]
        assert list(row.values())[1:] == pytest.approx(expected, abs=1e-9)
    assert not points


@pytest.mark.parametrize(
    ("settings", "latencies", "expected"),
    [
        ([(5, 10), (5, 100), (5, 1000)], [1.0, 2.0, 5.0], [None] * 4),
        ([(2, 30), (4, 90), (8, 270)], [1.0, 2.0, 5.0], [None] * 4),
        ([(1, 10), (2, 10), (1, 100)], [math.e] * 3, [1, 0, 0, None]),
        ([(1, 1), (2, 1), (1, 4)], [1.0, 4.0, 2.0], [0, 2, 0.5, 1]),
    ],
    ids=["one concurrency", "settings on a line", "constant latency", "perfect fit"],
)
def test_degenerate_latency_models(spark, settings, latencies, expected):
    runs = [
        {"run_id": run_id, "concurrent_requests": concurrency, "catalog_size": size}
        for run_id, (concurrency, size) in enumerate(settings)
    ]
    samples = [
        {"sample_id": n, "run_id": n % 3, "service": "a", "latency_s": latencies[n % 3]}
        for n in range(31)
    ]
    (row,) = fit_latency_model(
        make_df(spark, LATENCY_SAMPLES, samples), make_df(spark, LOAD_RUNS, runs)
    ).collect()
    assert list(row[2:]) == pytest.approx(expected, abs=1e-9)

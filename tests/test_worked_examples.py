"""Small test cases with hand-computed expected rows. All response bodies and log lines are synthetic."""

import json
from datetime import date, datetime, timedelta
from math import inf

import pytest

from nearshelf.operators import (
    console_log,
    latency,
    latency_diagnosis,
    latency_timeline,
    response_log,
)
from nearshelf.operators.requests import exact_result_lists_with_count
from nearshelf.sources.tables import (
    CONSOLE_LINES,
    LATENCY_SAMPLES,
    LOAD_RUNS,
    PRODUCT_UPDATES,
    PRODUCTS,
    RESPONSE_LOG,
    SEARCH_REQUESTS,
)
from tests.support import make_df, collect_sorted_tuples

NOON = datetime(2026, 2, 2, 12)
DAY = date(2026, 2, 2)


def collect_all_columns(df):
    return collect_sorted_tuples(df, *df.columns)


def body(*hits, **metadata):
    results = [dict(zip(("product_id", "price", "similarity"), hit)) for hit in hits]
    return json.dumps({"results": results, "metadata": metadata})


@pytest.fixture(scope="module")
def responses(spark):
    bodies = [
        (
            "optimized-v1",
            body(
                ("a", 30, 0.9),
                ("b", 25.5, 0.8),
                query="tea",
                total_time="0.250s",
                num_results=2,
            ),
        ),
        ("optimized-v2", '{"results": [{"product_id": "b"'),
        (
            "optimized-v2",
            body(
                ("a", 30, 0.5),
                ("a", 20, 0.7),
                ("c", "9", 0.1),
                total_time="soon",
                optimization="v2",
            ),
        ),
        (
            "optimized-v2",
            '{"results": [{"product_id": "x", "product_id": "b", "price": 40}], "x": 1, "x": 2}',
        ),
        ("optimized-v2", '{"x": 1, "x": 2, "results": []} and more'),
        ("optimized-v2", None),
    ]
    rows = [
        {
            "response_id": response_id,
            "request_id": 7,
            "served_at": NOON,
            "service": service,
            "body": text,
        }
        for response_id, (service, text) in enumerate(bodies, 1)
    ]
    return make_df(spark, RESPONSE_LOG, rows + rows[:1])


def test_parse_responses_keeps_hits_from_body_with_duplicate_keys(responses):
    hits, malformed = response_log.parse_responses(responses)
    assert collect_all_columns(hits.drop("name", "category")) == [
        (1, 1, "a", 30.0, 0.9, "tea", None, 0.25),
        (1, 2, "b", 25.5, 0.8, "tea", None, 0.25),
        (3, 1, "a", 30.0, 0.5, None, "v2", None),
        (3, 2, "a", 20.0, 0.7, None, "v2", None),
        (3, 3, "c", None, 0.1, None, "v2", None),
        (4, 1, "b", 40.0, None, None, None, None),
    ]
    assert collect_sorted_tuples(malformed, "response_id") == [(2,), (5,)]


def test_audit_responses_counts_violations_per_service(responses):
    assert collect_all_columns(response_log.audit_responses(responses)) == [
        ("optimized-v1", 1, 0, 0, 1, 0, 0, 0, 0, 0),
        ("optimized-v2", 4, 2, 0, 2, 0, 2, 1, 1, 1),
    ]


def test_mirrored_recall_uses_first_parseable_response_per_service(spark, responses):
    requests = make_df(
        spark,
        SEARCH_REQUESTS,
        [{"request_id": n, "requested_at": NOON} for n in (7, 7, 8)],
    )
    assert collect_all_columns(response_log.mirrored_recall(requests, responses)) == [
        (DAY, 1, 2, 1, 0.5, 0)
    ]


def test_product_exposure_joins_latest_listing(spark, responses):
    products = make_df(
        spark,
        PRODUCTS,
        [{"row_id": n, "product_id": pid} for n, pid in enumerate("aabz")],
    )
    exposure = response_log.served_product_exposure(responses, products)
    assert collect_sorted_tuples(
        exposure, "product_id", "impressions", "responses", "mean_rank", "row_id"
    ) == [
        ("a", 3, 2, 4 / 3, 1),
        ("b", 2, 2, 1.5, 2),
        ("c", 1, 1, 3.0, None),
    ]


def test_stale_price_audit_uses_latest_update_as_of_serving_time(spark, responses):
    changes = [
        ("a", "upsert", 99.0, -2),
        ("a", "upsert", 30.0, 0),
        ("b", "delete", None, 1),
        ("c", "delete", None, -1),
    ]
    updates = [
        {
            "update_id": n,
            "product_id": pid,
            "op": op,
            "price": price,
            "changed_at": NOON + timedelta(hours=hours),
        }
        for n, (pid, op, price, hours) in enumerate(changes)
    ]
    assert collect_all_columns(
        response_log.audit_stale_prices(
            responses, make_df(spark, PRODUCT_UPDATES, updates)
        )
    ) == [
        (3, 2, "a", "repriced", 20.0, 30.0, 1),
        (3, 3, "c", "deleted", None, None, 3),
    ]


@pytest.fixture(scope="module")
def console(spark):
    messages = {
        1: "  Step 1 (Stray): 9.0s",
        2: "Fast breakdown:",
        3: "  Step 1 (Embed):   0.25s",
        4: "  Step 2 (Search): 0.50s",
        5: "  Total time: 0.875s",
        6: "Fast breakdown:",
        8: "  Step 2 (Search): 0.25s",
        9: None,
        10: "Total time: 1.0s",
        11: "Slow breakdown:",
    }
    rows = [
        {"process_id": 1, "line_no": n, "logged_at": NOON, "message": text}
        for n, text in messages.items()
    ]
    return make_df(spark, CONSOLE_LINES, rows + rows[:4])


def test_complete_trace_requires_total_and_no_missing_lines(console):
    assert collect_all_columns(console_log.parse_step_traces(console)) == [
        (1, 2, "Fast", 2, 0.75, "Search", 0.875, True),
        (1, 6, "Fast", 1, 0.25, "Search", 1.0, False),
        (1, 11, "Slow", 0, None, None, None, False),
    ]


def test_bottlenecks_report_each_step_share_of_variant_time(console):
    assert collect_all_columns(console_log.find_step_bottlenecks(console)) == [
        (DAY, "Fast", "Embed", 1, 0.25, 0.25, 0.25, 0.25),
        (DAY, "Fast", "Search", 2, 0.375, 0.375, 0.5, 0.75),
    ]


def make_samples_df(spark, timings):
    columns = ("run_id", "iteration", "latency_s", "http_status")
    defaults = {"service": "slow", "started_at": NOON, "connect_ms": 1000}
    rows = [
        defaults | {"sample_id": n} | dict(zip(columns, timing))
        for n, timing in enumerate(timings)
    ]
    return make_df(spark, LATENCY_SAMPLES, rows + rows[:1])


@pytest.fixture(scope="module")
def samples(spark):
    first_run = [
        (1, 1, 8.0, 200),
        (1, 2, 1.0, 500),
        (1, 2, 1.0, 404),
        (1, 3, 4.0, None),
        (1, 3, inf, 500),
    ]
    return make_samples_df(spark, [*first_run, (2, 1, 3.0, 200), (2, 2, 6.0, 200)])


def test_false_successes_are_excluded_from_mean_latency(samples):
    assert collect_all_columns(latency_diagnosis.audit_false_successes(samples)) == [
        (1, "slow", 4, 2, 404, 3.5, 6.0)
    ]


def test_builds_are_compared_in_release_order(spark, samples):
    runs = [
        {
            "run_id": n,
            "build": build,
            "started_at": NOON + timedelta(n),
            "concurrent_requests": 5,
            "catalog_size": 100,
        }
        for n, build in ((1, "2.9.0"), (2, "2.10.0"))
    ]
    assert collect_all_columns(
        latency_diagnosis.detect_build_regressions(
            samples, make_df(spark, LOAD_RUNS, runs)
        )
    ) == [
        ("slow", 5, 100, "2.10.0", 2, 4.5, "2.9.0", 1.8, True),
        ("slow", 5, 100, "2.9.0", 4, 2.5, None, None, False),
    ]


def test_warmup_effect_weights_runs_equally(samples):
    assert collect_all_columns(latency_diagnosis.measure_warmup_effect(samples)) == [
        ("slow", 2, 5.5, 4.0, 2.25)
    ]


def test_outliers_exceed_three_times_the_median(samples):
    assert collect_all_columns(latency_diagnosis.find_latency_outliers(samples)) == [
        (0, 1, "slow", 8.0, 2.5, 3.2)
    ]


def test_extreme_latencies_are_preserved(spark):
    samples = make_samples_df(spark, [(1, 1, 1e13, 200), (1, 1, 2.0, 200)])
    assert collect_sorted_tuples(
        latency.connection_times(samples), "phase", "max_ms"
    ) == [
        ("connect", 1000.0),
        ("processing", 1e16 - 1000),
        ("total", 1e16),
    ]
    assert collect_sorted_tuples(
        latency.load_test_totals(samples, make_df(spark, LOAD_RUNS, [])), "time_taken_s"
    ) == [(1e13,)]
    assert collect_all_columns(latency_timeline.peak_in_flight(samples)) == [
        ("slow", NOON, 2, 2, 2.0)
    ]


@pytest.mark.parametrize(
    ("texts", "broadcast_bytes"), [(["tea"], 10**6), (["tea"], 0), ([], 10**6)]
)
def test_exact_search_returns_searchable_product_count(
    spark, limits, texts, broadcast_bytes
):
    vectors = [[1.0, 0.0], [0.0, 0.0], [0.0, 2.0], [1.0], None, [1.0, None], [inf, 1.0]]
    products = make_df(
        spark,
        PRODUCTS,
        [{"row_id": n, "price": 30.0, "embedding": v} for n, v in enumerate(vectors)],
    )
    queries = spark.createDataFrame(
        [(text, [0.0, 1.0]) for text in texts], "query string, query_vec array<double>"
    )
    with limits(broadcast_bytes=broadcast_bytes):
        results, searchable_count = exact_result_lists_with_count(
            queries, products, k=1, dim=2
        )
    assert searchable_count == 3 and collect_sorted_tuples(
        results.rows, "query", "hits.row_id"
    ) == [(text, [2]) for text in texts]

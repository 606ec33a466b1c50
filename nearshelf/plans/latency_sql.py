"""DuckDB SQL reference implementations of the latency queries."""

from nearshelf.plans.shared_sql import SAMPLES, THROUGHPUT, quantile

_SORTED_LATENCIES = (
    "list(latency_s ORDER BY latency_s) FILTER (latency_s IS NOT NULL) AS ordered"
)
_TAIL_PERCENTILES = f"{quantile('ordered', 0.95)} AS p95_latency, {quantile('ordered', 0.99)} AS p99_latency"
_REQUEST_COUNTS = (
    "count(latency_s) AS total_requests, count(*) - count(latency_s) AS failed_requests"
)
_STATISTICS = f"""{_REQUEST_COUNTS}, avg(latency_s) AS mean_latency, median(latency_s) AS median_latency,
    min(latency_s) AS min_latency, max(latency_s) AS max_latency, {THROUGHPUT}"""
_REPORT_COLUMNS = f"""total_requests, mean_latency, median_latency, {_TAIL_PERCENTILES}, min_latency, max_latency, throughput,
    if(total_requests = 0, 'All requests failed', NULL) AS error"""

SERVICE_REPORT = f"""
WITH {SAMPLES},
services AS (SELECT service, {_STATISTICS}, {_SORTED_LATENCIES} FROM samples GROUP BY service),
baseline AS (SELECT avg(latency_s) AS base FROM samples WHERE service = 'slow')
SELECT service, {_REPORT_COLUMNS},
       (base - mean_latency) / nullif(base, 0) * 100 AS improvement_pct, base / nullif(mean_latency, 0) AS speedup
FROM services, baseline
"""

RUN_REPORT = f"""
WITH {SAMPLES},
tests AS (SELECT run_id, service, min(endpoint) AS endpoint, {_STATISTICS}, {_SORTED_LATENCIES} FROM samples GROUP BY ALL)
SELECT run_id, service, endpoint, concurrent_requests, {_REPORT_COLUMNS} FROM tests LEFT JOIN load_runs USING (run_id)
"""

RUN_COMPARISONS = f"""
WITH {SAMPLES}
SELECT run_id, avg(latency_s) FILTER (service = 'slow') AS slow_latency,
       avg(latency_s) FILTER (service = 'optimized-v2') AS fast_latency,
       (slow_latency - fast_latency) / nullif(slow_latency, 0) * 100 AS improvement_pct,
       slow_latency / nullif(fast_latency, 0) AS speedup
FROM samples GROUP BY run_id
"""

VALID_LATENCIES = f"""
WITH {SAMPLES}
SELECT sample_id, run_id, service,
       row_number() OVER (PARTITION BY run_id, service ORDER BY started_at, sample_id) AS position, latency_s
FROM successes
"""

LATENCY_BY_CONCURRENCY = f"""
WITH {SAMPLES}
SELECT endpoint, concurrent_requests, {_STATISTICS} FROM samples LEFT JOIN load_runs USING (run_id) GROUP BY ALL
"""

ENDPOINT_PERCENTILES = f"""
WITH {SAMPLES}
SELECT service, endpoint, total_requests, median_latency, {_TAIL_PERCENTILES}
FROM (SELECT service, endpoint, {_STATISTICS}, {_SORTED_LATENCIES} FROM samples GROUP BY ALL)
"""

ENDPOINT_THROUGHPUT = f"WITH {SAMPLES} SELECT service, endpoint, {_REQUEST_COUNTS}, {THROUGHPUT} FROM samples GROUP BY ALL"

LOAD_TEST_TOTALS = f"""
WITH {SAMPLES},
tests AS (
    SELECT run_id, service, {_REQUEST_COUNTS},
           (max(epoch_us(started_at) + coalesce(round(latency_s * 1e6)::BIGINT, 0)) - min(epoch_us(started_at))) / 1e6
               AS time_taken_s,
           coalesce(sum(body_bytes) FILTER (latency_s IS NOT NULL), 0)::BIGINT AS body_bytes
    FROM samples GROUP BY run_id, service
)
SELECT run_id, service, total_requests AS complete_requests, failed_requests, time_taken_s,
       total_requests / nullif(time_taken_s, 0) AS requests_per_s,
       1e3 * concurrent_requests * time_taken_s / nullif(total_requests, 0) AS time_per_request_ms,
       body_bytes, body_bytes / 1024 / nullif(time_taken_s, 0) AS kib_per_s
FROM tests LEFT JOIN load_runs USING (run_id)
"""

CONNECTION_TIMES = f"""
WITH {SAMPLES},
phases AS (
    SELECT service, unnest(['connect', 'waiting', 'processing', 'total']) AS phase,
           unnest([connect_ms, wait_ms, round(1000 * latency_s - connect_ms, 3), round(1000 * latency_s, 3)]) AS ms
    FROM successes
)
SELECT service, phase, count(*) AS samples, min(ms) AS min_ms, avg(ms) AS mean_ms, stddev_samp(ms) AS sd_ms,
       median(ms) AS median_ms, max(ms) AS max_ms
FROM phases WHERE ms IS NOT NULL GROUP BY ALL
"""

RUN_PERCENTILES = f"""
WITH {SAMPLES}
SELECT run_id, service, pct, ordered[least(len(ordered) * pct // 100 + 1, len(ordered))] AS within_s
FROM (SELECT run_id, service, {_SORTED_LATENCIES} FROM successes GROUP BY ALL),
     (SELECT unnest([50, 66, 75, 80, 90, 95, 98, 99, 100]) AS pct)
"""

LATENCY_BY_QUERY = f"""
WITH {SAMPLES}
SELECT query, service, total_requests, mean_latency, {quantile("ordered", 0.95)} AS p95_latency,
       max(if(service = 'slow', mean_latency, NULL)) OVER (PARTITION BY query) / nullif(mean_latency, 0) AS speedup
FROM (SELECT query, service, {_STATISTICS}, {_SORTED_LATENCIES} FROM successes GROUP BY ALL)
"""

LATENCY_HISTOGRAM = f"""
WITH {SAMPLES},
bounds AS (SELECT range::INT AS bucket, pow(2, range) AS upper_s FROM range(-10, 1024)),
buckets AS (
    SELECT service, bucket, upper_s, count(*) AS requests FROM successes ASOF JOIN bounds ON latency_s <= upper_s
    GROUP BY ALL
)
SELECT service, bucket, upper_s, requests, sum(requests) OVER (PARTITION BY service ORDER BY bucket) / n AS served_share
FROM buckets JOIN (SELECT service, count(*) AS n FROM samples GROUP BY service) USING (service)
"""

FALSE_SUCCESSES = f"""
WITH {SAMPLES},
judged AS (SELECT *, coalesce(http_status NOT BETWEEN 200 AND 299, false) AS is_false FROM successes),
commonest AS (
    SELECT run_id, service, http_status AS commonest_status FROM judged WHERE is_false GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY run_id, service ORDER BY count(*) DESC, http_status) = 1
)
SELECT run_id, service, count(*) AS successes, count(*) FILTER (is_false) AS false_successes, commonest_status,
       avg(latency_s) AS reported_mean, avg(latency_s) FILTER (NOT is_false) AS corrected_mean
FROM judged JOIN commonest USING (run_id, service) GROUP BY ALL
"""

BUILD_REGRESSIONS = f"""
WITH {SAMPLES},
runs AS (SELECT *, min(started_at) OVER (PARTITION BY build) AS released_at FROM load_runs),
builds AS (
    SELECT service, concurrent_requests, catalog_size, build, released_at, {_STATISTICS}
    FROM successes JOIN runs USING (run_id) WHERE build IS NOT NULL AND catalog_size IS NOT NULL GROUP BY ALL
)
SELECT service, concurrent_requests, catalog_size, build, total_requests, median_latency,
       lag(build) OVER setting AS previous_build, median_latency / nullif(lag(median_latency) OVER setting, 0) AS ratio,
       coalesce(ratio > 1.2, false) AS regressed
FROM builds WINDOW setting AS (PARTITION BY service, concurrent_requests, catalog_size ORDER BY released_at, build)
"""

WARMUP_EFFECT = f"""
WITH {SAMPLES},
tests AS (
    SELECT run_id, service, avg(latency_s) FILTER (iteration = 1) AS cold, avg(latency_s) FILTER (iteration > 1) AS warm
    FROM successes GROUP BY ALL
)
SELECT service, count(*) AS runs, avg(cold) AS mean_cold_s, avg(warm) AS mean_warm_s,
       median(cold / warm) AS median_ratio
FROM tests WHERE cold IS NOT NULL AND warm > 0 GROUP BY service
"""

LATENCY_OUTLIERS = f"""
WITH {SAMPLES}
SELECT sample_id, run_id, service, latency_s, median_latency, latency_s / median_latency AS ratio
FROM successes JOIN (SELECT run_id, service, {_STATISTICS} FROM successes GROUP BY ALL) USING (run_id, service)
WHERE median_latency > 0 AND latency_s > 3 * median_latency
"""

DAILY_LATENCY = f"""
WITH {SAMPLES}
SELECT service, started_at::DATE AS day, {_REQUEST_COUNTS},
       avg(latency_s) AS mean_latency, min(latency_s) AS min_latency, max(latency_s) AS max_latency,
       count(*) FILTER (received_at::DATE > started_at::DATE) AS late_samples,
       count(DISTINCT received_at::DATE) AS deliveries
FROM samples GROUP BY ALL
"""

ROLLING_TAIL_LATENCY = f"""
WITH {SAMPLES},
windows AS (
    SELECT h.service, hour_start, count(*) AS total_requests, {_SORTED_LATENCIES}
    FROM (SELECT DISTINCT service, date_trunc('hour', started_at) AS hour_start FROM successes) h
    JOIN successes s ON h.service = s.service
        AND started_at >= hour_start - INTERVAL 5 HOUR AND started_at < hour_start + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT service, hour_start, total_requests, {_TAIL_PERCENTILES} FROM windows
"""

PEAK_CONCURRENCY = f"""
WITH {SAMPLES},
flights AS MATERIALIZED (
    SELECT sample_id, service, started_at, started_at + to_microseconds(round(latency_s * 1e6)::BIGINT) AS ended_at
    FROM successes WHERE ended_at > started_at
),
loads AS (
    SELECT own.sample_id, own.service, date_trunc('hour', own.started_at) AS hour_start, count(*) AS in_flight
    FROM flights own JOIN flights other
        ON own.service = other.service AND own.started_at >= other.started_at AND own.started_at < other.ended_at
    GROUP BY ALL
)
SELECT service, hour_start, count(*) AS requests, max(in_flight) AS peak_load, avg(in_flight) AS mean_load
FROM loads GROUP BY ALL
"""

FAILURE_STREAKS = f"""
WITH {SAMPLES},
ordered AS (
    SELECT *, row_number() OVER test AS place, lead(started_at) OVER test AS next_at
    FROM samples WINDOW test AS (PARTITION BY run_id, service ORDER BY started_at, sample_id)
),
failed AS (
    SELECT *, place - row_number() OVER (PARTITION BY run_id, service ORDER BY place) AS streak
    FROM ordered WHERE latency_s IS NULL
)
SELECT first(sample_id ORDER BY place) AS first_sample_id, run_id, service, count(*) AS failures,
       min(started_at) AS began_at, max(started_at) AS ended_at, last(next_at ORDER BY place) AS recovered_at
FROM failed GROUP BY run_id, service, streak HAVING failures >= 3
"""

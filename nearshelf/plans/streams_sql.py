"""DuckDB SQL for the expected output of the streaming jobs after all input has been processed."""

from nearshelf.plans.shared_sql import (
    VALID_QUERIES,
    OLD_AND_NEW_LIST_ASSIGNMENTS,
    MERGED_CATALOG,
    PRICE_NOT_NAN,
    REQUESTS,
    SAMPLES,
    SCORES,
    IS_SELLABLE,
    RECOMMENDATIONS_BY_TEXT,
    THROUGHPUT,
    cosine,
    norm,
    is_valid_vector,
)

REQUEST_RESPONSES = f"""
WITH {RECOMMENDATIONS_BY_TEXT},
answers AS (
    SELECT query, list(product_id ORDER BY rank) AS ids, max(similarity) AS top_similarity
    FROM text_lists GROUP BY query
)
SELECT request_id, query, coalesce(ids, []) AS product_ids, len(product_ids)::INT AS num_results, top_similarity
FROM requests LEFT JOIN answers USING (query)
"""

DAILY_TOP_QUERIES = f"""
WITH {REQUESTS}
SELECT day, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, query)::INT AS rank, query, count(*) AS requests
FROM requests GROUP BY day, query QUALIFY rank <= 10
"""

REQUEST_OUTCOMES = f"""
WITH {REQUESTS}
SELECT q.request_id, q.service,
       CASE WHEN response_id IS NULL THEN 'unanswered' WHEN http_status BETWEEN 200 AND 299 THEN 'ok'
            ELSE 'error' END AS outcome,
       response_id, (epoch_us(served_at) - epoch_us(requested_at)) / 1e6 AS delay_s
FROM requests q LEFT JOIN response_log r ON q.request_id = r.request_id AND q.service = r.service
    AND served_at BETWEEN requested_at AND requested_at + INTERVAL 30 SECOND
QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY served_at, response_id) = 1
"""

INDEXED_PRODUCTS = f"""
WITH {OLD_AND_NEW_LIST_ASSIGNMENTS}
SELECT row_id, price, update_id, list_id FROM merged LEFT JOIN (SELECT * FROM filed WHERE era = 'new') USING (row_id)
"""

ACTIVE_PRODUCTS = f"""
WITH {MERGED_CATALOG} SELECT row_id, product_id, name, category, price, update_id FROM merged
"""

ENCODED_PRODUCTS = f"""
WITH {MERGED_CATALOG}
SELECT row_id, 48 AS code_bytes, {norm("embedding")} AS norm
FROM merged WHERE {is_valid_vector("embedding")} AND len(list_filter(embedding, lambda x: x != 0)) > 0
"""

TOP_SELLABLE_PRODUCTS = f"""
WITH {SCORES}
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY place)::INT AS rank, row_id, product_id, similarity
FROM scores WHERE {IS_SELLABLE} QUALIFY rank <= 10
"""

QUERY_ALERTS = f"""
WITH {VALID_QUERIES},
upserts AS MATERIALIZED (SELECT DISTINCT * FROM product_updates WHERE op = 'upsert' AND {is_valid_vector("embedding")})
SELECT query_id, update_id, row_id, changed_at, price, {cosine("query_vec", "embedding")} AS similarity
FROM asking, upserts WHERE similarity >= 0.6 AND price > coalesce(min_price, 20) AND {PRICE_NOT_NAN}
"""

LATENCY_WINDOWS = f"""
WITH {SAMPLES}
SELECT service, time_bucket(INTERVAL 5 MINUTE, started_at) AS window_start, count(latency_s) AS total_requests,
       count(*) - count(latency_s) AS failed_requests, avg(latency_s) AS mean_latency, max(latency_s) AS max_latency,
       {THROUGHPUT}
FROM samples GROUP BY ALL
"""

FAILURE_BURSTS = f"""
WITH {SAMPLES},
gaps AS (
    SELECT *, started_at - lag(started_at) OVER (PARTITION BY endpoint ORDER BY started_at) AS gap
    FROM samples WHERE latency_s IS NULL
),
bursts AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 SECOND) OVER (PARTITION BY endpoint ORDER BY started_at) AS burst
    FROM gaps
)
SELECT endpoint, min(started_at) AS began_at, max(started_at) AS ended_at, count(*) AS failures
FROM bursts GROUP BY endpoint, burst HAVING failures >= 3
"""

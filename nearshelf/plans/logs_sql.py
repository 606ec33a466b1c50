"""DuckDB SQL reference implementations of the log queries."""

from nearshelf.plans.shared_sql import REQUESTS


def _json_string(json_expr: str, path: str) -> str:
    return f"if(json_type({json_expr}, '$.{path}') = 'VARCHAR', json_extract_string({json_expr}, '$.{path}'), NULL)"


def _json_number(json_expr: str, path: str) -> str:
    is_number = f"json_type({json_expr}, '$.{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"if({is_number}, TRY_CAST(json_extract_string({json_expr}, '$.{path}') AS DOUBLE), NULL)"


_HITS = f"""responses AS MATERIALIZED (SELECT DISTINCT *, if(json_valid(body), body, NULL) AS valid FROM response_log),
readable AS MATERIALIZED (
    SELECT *, json_extract(valid, '$.results[*]') AS results
    FROM responses WHERE json_type(valid, '$.results') = 'ARRAY'
),
hits AS MATERIALIZED (
    SELECT response_id, rank::INT AS rank, {_json_string("hit", "product_id")} AS product_id, {_json_string("hit", "name")} AS name,
           {_json_string("hit", "category")} AS category, {_json_number("hit", "price")} AS price,
           {_json_number("hit", "similarity")} AS similarity
    FROM (SELECT response_id, unnest(results) AS hit, generate_subscripts(results, 1) AS rank FROM readable)
)"""

_STEP_PATTERN = r"'(?s)^ *Step \d+ \((.*)\): *(\d+\.\d+)s$'"
_PARSED_LINES = rf"""lines AS MATERIALIZED (
    SELECT *, if(suffix(message, ' breakdown:'), left(message, -11), NULL) AS opens,
           regexp_extract(message, {_STEP_PATTERN}, 1) AS label,
           nullif(regexp_extract(message, {_STEP_PATTERN}, 2), '')::DOUBLE AS seconds,
           nullif(regexp_extract(message, '^ *Total time: *(\d+\.\d+)s$', 1), '')::DOUBLE AS total
    FROM (SELECT DISTINCT * FROM console_lines)
),
headed AS MATERIALIZED (
    SELECT l.*, h.line_no AS header, h.opens AS variant
    FROM lines l ASOF JOIN (SELECT * FROM lines WHERE opens IS NOT NULL) h
        ON l.process_id = h.process_id AND l.line_no >= h.line_no
)"""

SERVED_HITS = rf"""
WITH {_HITS}
SELECT hits.*, {_json_string("valid", "metadata.query")} AS query, {_json_string("valid", "metadata.optimization")} AS optimization,
       nullif(regexp_extract({_json_string("valid", "metadata.total_time")}, '^([-+]?(\d+\.?\d*|\.\d+))s$', 1), '')::DOUBLE
           AS total_time_s
FROM hits JOIN readable USING (response_id)
"""

RESPONSE_VIOLATIONS = f"""
WITH {_HITS},
lists AS (SELECT response_id, len(results) AS n, {_json_number("valid", "metadata.num_results")} AS claimed FROM readable),
faults AS (
    SELECT response_id, bool_or(price IS NULL OR price <= 20) AS cheap, bool_or(similarity > previous) AS rising,
           count(product_id) > count(DISTINCT product_id) AS repeats
    FROM (SELECT *, lag(similarity) OVER (PARTITION BY response_id ORDER BY rank) AS previous FROM hits)
    GROUP BY response_id
)
SELECT service, count(body) AS bodies, count(body) - count(n) AS unreadable, count(*) FILTER (n = 0) AS empty_lists,
       count(*) FILTER (n BETWEEN 1 AND 9) AS short_lists, count(*) FILTER (n > 10) AS long_lists,
       count(n) FILTER (claimed IS DISTINCT FROM n) AS miscounted, count(*) FILTER (cheap) AS underpriced,
       count(*) FILTER (rising) AS unordered, count(*) FILTER (repeats) AS repeating
FROM responses LEFT JOIN lists USING (response_id) LEFT JOIN faults USING (response_id) GROUP BY service
"""

MIRRORED_REQUEST_RECALL = f"""
WITH {_HITS}, {REQUESTS},
mirrors AS (
    SELECT request_id, min(response_id) FILTER (service = 'optimized-v1') AS exact_id,
           min(response_id) FILTER (service = 'optimized-v2') AS approximate_id
    FROM readable GROUP BY request_id HAVING exact_id IS NOT NULL AND approximate_id IS NOT NULL
),
offered AS (SELECT DISTINCT response_id, product_id FROM hits),
overlap AS (
    SELECT request_id, count(e.product_id) AS n_wanted, count(a.product_id) AS n_found
    FROM mirrors LEFT JOIN offered e ON e.response_id = exact_id
    LEFT JOIN offered a ON a.response_id = approximate_id AND a.product_id = e.product_id
    GROUP BY request_id
)
SELECT day, count(*) AS mirrored, sum(n_wanted)::BIGINT AS wanted, sum(n_found)::BIGINT AS found,
       found / nullif(wanted, 0) AS recall, count(*) FILTER (n_found = n_wanted) AS perfect
FROM requests JOIN overlap USING (request_id) GROUP BY day
"""

PRODUCT_EXPOSURE = f"""
WITH {_HITS},
exposure AS (
    SELECT product_id, count(*) AS impressions, count(DISTINCT response_id) AS responses, avg(rank) AS mean_rank
    FROM hits WHERE product_id IS NOT NULL GROUP BY product_id
),
listings AS (SELECT * FROM products QUALIFY row_id = max(row_id) OVER (PARTITION BY product_id))
SELECT exposure.*, row_id, name, category, price FROM exposure LEFT JOIN listings USING (product_id)
"""

STALE_HITS = f"""
WITH {_HITS},
known AS (
    SELECT response_id, rank, h.product_id, op, h.price AS served_price, u.price AS update_price, update_id
    FROM hits h JOIN readable USING (response_id)
    JOIN product_updates u ON h.product_id = u.product_id AND changed_at <= served_at AND op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY response_id, rank ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT response_id, rank, product_id, if(op = 'delete', 'deleted', 'repriced') AS reason, served_price,
       if(op = 'delete', NULL, update_price) AS current_price, update_id
FROM known WHERE op = 'delete' OR served_price IS DISTINCT FROM update_price
"""

STEP_TRACES = f"""
WITH {_PARSED_LINES},
traces AS (
    SELECT *, min(line_no) FILTER (total IS NOT NULL) OVER (PARTITION BY process_id, header) AS closing FROM headed
    QUALIFY closing IS NULL OR line_no <= closing
)
SELECT process_id, header AS line_no, variant, count(seconds)::INT AS steps, sum(seconds) AS steps_s,
       first(label ORDER BY seconds DESC, traces.line_no) FILTER (seconds IS NOT NULL) AS slowest_step,
       max(total) AS total_s, coalesce(count(*) = closing - header + 1, false) AS complete
FROM traces GROUP BY process_id, header, variant, closing
"""

STEP_BOTTLENECKS = f"""
WITH {_PARSED_LINES}
SELECT day, variant, label, count(*) AS timings, avg(seconds) AS mean_s, median(seconds) AS median_s,
       max(seconds) AS max_s, sum(seconds) / nullif(sum(sum(seconds)) OVER (PARTITION BY day, variant), 0) AS time_share
FROM (SELECT *, logged_at::DATE AS day FROM headed WHERE seconds IS NOT NULL) GROUP BY day, variant, label
"""

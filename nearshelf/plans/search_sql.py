"""Brute-force DuckDB SQL reference implementations of the exact search queries."""

from nearshelf.plans.shared_sql import (
    VALID_QUERIES,
    OLD_AND_NEW_CATALOGS,
    PRICE_NOT_NAN,
    REQUESTS,
    SCORES,
    IS_SELLABLE,
    RECOMMENDATIONS_BY_TEXT,
    QUERY_TEXTS,
    cosine,
    norm,
    unit,
    is_valid_vector,
)

_RANK = "row_number() OVER (PARTITION BY query_id ORDER BY place)::INT AS rank"

REQUEST_RECOMMENDATIONS = f"""
WITH {RECOMMENDATIONS_BY_TEXT}
SELECT request_id, rank, row_id, product_id, name, category, price, similarity
FROM requests JOIN text_lists USING (query)
"""

DAILY_RESPONSES = f"""
WITH {RECOMMENDATIONS_BY_TEXT},
lengths AS (SELECT request_id, day, count(rank) AS n FROM requests LEFT JOIN text_lists USING (query) GROUP BY ALL)
SELECT day, count(*) AS responses, sum(n)::BIGINT AS results,
       count(*) FILTER (n BETWEEN 1 AND 9) AS short_responses, count(*) FILTER (n = 0) AS empty_responses
FROM lengths GROUP BY day
"""

RECOMMENDATION_COVERAGE = f"""
WITH {RECOMMENDATIONS_BY_TEXT},
shown AS (SELECT row_id, count(*) AS times FROM requests JOIN text_lists USING (query) GROUP BY row_id)
SELECT category, count(*) AS products, count(times) AS recommended, count(times) / count(*) AS coverage,
       coalesce(sum(times), 0)::BIGINT AS impressions
FROM products LEFT JOIN shown USING (row_id) GROUP BY category
"""

TEXT_VECTORS = f"""
WITH {QUERY_TEXTS}
SELECT query, requests, {unit("draws", "length")} AS query_vec FROM (SELECT *, {norm("draws")} AS length FROM texts)
"""

DAILY_CACHE_USAGE = f"""
WITH {REQUESTS},
days AS (
    SELECT day, count(*) AS requests, count(DISTINCT query) AS texts,
           count(DISTINCT query) FILTER (first_day = day) AS embedded, avg((first_day < day)::INT) AS hit_rate
    FROM (SELECT *, min(day) OVER (PARTITION BY query) AS first_day FROM requests) GROUP BY day
)
SELECT day, requests, texts, embedded, sum(embedded) OVER (ORDER BY day)::BIGINT AS cache_size, hit_rate FROM days
"""

ALL_SCORES = f"WITH {SCORES} SELECT query_id, row_id, similarity, round(1 - similarity, 9) AS distance FROM scores"

NEAREST_PRODUCTS = f"""
WITH {SCORES} SELECT query_id, place::INT AS rank, row_id, similarity FROM scores WHERE place <= 10
"""

NEAREST_PRODUCTS_WITH_DETAILS = f"""
WITH {SCORES}
SELECT query_id, place::INT AS rank, row_id, similarity, product_id, name, category, price FROM scores WHERE place <= 10
"""

OVERFETCHED_RECOMMENDATIONS = f"""
WITH {SCORES}
SELECT query_id, {_RANK}, place::INT AS candidate_rank, row_id, product_id, name, category, price, similarity
FROM scores WHERE place <= 20 AND {IS_SELLABLE} QUALIFY rank <= 10
"""

NESTED_RESPONSES = f"""
WITH {SCORES},
lists AS (
    SELECT query_id, list(struct_pack(product_id, name, category, price, similarity) ORDER BY place) AS hits
    FROM scores WHERE place <= 10 AND {IS_SELLABLE} GROUP BY query_id
)
SELECT query_id, coalesce(hits, []) AS results,
       struct_pack(query, total_time := NULL::VARCHAR, num_results := len(results), optimization := 'v1') AS metadata
FROM saved_queries LEFT JOIN lists USING (query_id)
"""

PREFILTERED_RECOMMENDATIONS = f"""
WITH {SCORES}
SELECT query_id, {_RANK}, row_id, price, similarity
FROM scores WHERE price > coalesce(min_price, 20) AND {PRICE_NOT_NAN} QUALIFY rank <= coalesce(top_k, 10)
"""

NEAREST_WITHIN_CATEGORY = f"""
WITH {SCORES}
SELECT query_id, {_RANK}, row_id, category, similarity
FROM scores WHERE wanted_category IS NULL OR wanted_category = category QUALIFY rank <= 10
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
WITH {SCORES},
shelves AS (
    SELECT *, row_number() OVER shelf::INT AS rank, min(place) OVER shelf AS best_place
    FROM scores WHERE category IS NOT NULL AND {IS_SELLABLE}
    WINDOW shelf AS (PARTITION BY query_id, category ORDER BY place)
)
SELECT query_id, category, rank, dense_rank() OVER (PARTITION BY query_id ORDER BY best_place)::INT AS shelf_rank,
       row_id, similarity
FROM shelves WHERE rank <= 3
"""

PRODUCTS_WITHIN_RADIUS = f"""
WITH {SCORES} SELECT query_id, row_id, place AS rank, similarity FROM scores WHERE similarity >= 0.6
"""

FILTER_SHORTFALL = f"""
WITH {SCORES}
SELECT query_id, count(*) FILTER (passes AND place <= 10)::INT AS after_top_k,
       least(count(*) FILTER (passes AND place <= 20), 10)::INT AS after_overfetch,
       least(count(*) FILTER (passes), 10)::INT AS prefiltered,
       (list(place ORDER BY place) FILTER (passes))[10] AS depth_needed
FROM (SELECT *, {IS_SELLABLE} AS passes FROM scores) RIGHT JOIN asking USING (query_id) GROUP BY query_id
"""

RECOMMENDATION_CHANGES = f"""
WITH {VALID_QUERIES}, {OLD_AND_NEW_CATALOGS},
scores AS MATERIALIZED (
    SELECT era, query_id, row_id, price,
           {cosine("query_vec", "embedding")} AS similarity,
           row_number() OVER (PARTITION BY era, query_id ORDER BY similarity DESC, row_id) AS place
    FROM asking, catalogs
),
lists AS (
    SELECT *, row_number() OVER (PARTITION BY era, query_id ORDER BY place)::INT AS rank
    FROM scores WHERE place <= 10 AND {IS_SELLABLE}
)
SELECT query_id, row_id, max(rank) FILTER (era = 'old') AS old_rank, max(rank) FILTER (era = 'new') AS new_rank,
       CASE WHEN old_rank = new_rank THEN 'same' WHEN old_rank != new_rank THEN 'moved'
            WHEN old_rank IS NULL THEN 'entered' ELSE 'left' END AS change
FROM lists GROUP BY query_id, row_id
"""

REPLAYED_REQUESTS = f"""
WITH {RECOMMENDATIONS_BY_TEXT},
versions AS MATERIALIZED (
    SELECT *, lead(changed_at, 1, TIMESTAMP 'infinity') OVER history AS until
    FROM (
        SELECT *, 'upsert' AS op, TIMESTAMP '-infinity' AS changed_at FROM products
        UNION ALL BY NAME
        SELECT * FROM product_updates WHERE op IN ('upsert', 'delete')
    )
    WINDOW history AS (PARTITION BY row_id ORDER BY changed_at, update_id)
    QUALIFY op = 'upsert' AND {is_valid_vector("embedding")}
),
version_scores AS MATERIALIZED (
    SELECT query, row_id, price, changed_at, until, {cosine("draws", "embedding")} AS similarity FROM texts, versions
),
nearest_then AS MATERIALIZED (
    SELECT * FROM requests JOIN version_scores USING (query)
    WHERE changed_at <= requested_at AND requested_at < until
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, row_id) <= 10
),
both_lists AS (
    SELECT request_id, coalesce(fresh, []) AS row_ids, coalesce(stale, []) AS stale_ids
    FROM requests
    LEFT JOIN (
        SELECT request_id, list(row_id ORDER BY similarity DESC, row_id) AS fresh
        FROM nearest_then WHERE {IS_SELLABLE} GROUP BY request_id
    ) USING (request_id)
    LEFT JOIN (SELECT query, list(row_id) AS stale FROM text_lists GROUP BY query) USING (query)
)
SELECT request_id, row_ids,
       len([id FOR id IN row_ids IF NOT list_contains(stale_ids, id)])::INT AS missed,
       len([id FOR id IN stale_ids IF NOT list_contains(row_ids, id)])::INT AS outdated
FROM both_lists
"""

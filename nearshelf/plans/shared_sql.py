"""DuckDB expressions and common table expressions shared by the ``*_sql`` modules."""


def is_valid_vector(vector: str) -> str:
    return f"coalesce(len({vector}) = 384 AND len(list_filter({vector}, lambda x: isfinite(x))) = 384, false)"


def norm(vector: str) -> str:
    return f"sqrt(list_sum(list_transform({vector}, lambda x: x * x)))"


def unit(vector: str, vector_norm: str) -> str:
    return f"list_transform({vector}, lambda x: if({vector_norm} = 0, 0, x / {vector_norm}))"


def cosine(left: str, right: str) -> str:
    norm_product = f"sqrt(list_dot_product({left}, {left})) * sqrt(list_dot_product({right}, {right}))"
    return f"coalesce(round(list_dot_product({left}, {right}) / nullif({norm_product}, 0), 9), 0)"


def quantile(sorted_list: str, q: float) -> str:
    """Return a SQL expression for quantile ``q`` of a sorted list, using the exclusive method."""
    position = f"({q} * (len({sorted_list}) + 1))"
    lower = f"greatest(1, least(floor({position}), len({sorted_list}) - 1))::BIGINT"
    interpolated = f"{sorted_list}[{lower}] + ({position} - {lower}) * ({sorted_list}[{lower} + 1] - {sorted_list}[{lower}])"
    return f"if(len({sorted_list}) = 1, {sorted_list}[1], {interpolated})"


# Compare as a string: Parquet statistics exclude NaN, so DuckDB can optimise isnan(price) away.
PRICE_NOT_NAN = "price::VARCHAR NOT LIKE '%nan'"
IS_SELLABLE = f"coalesce(price > 20 AND {PRICE_NOT_NAN}, false)"

SEARCHABLE_PRODUCTS = f"searchable AS MATERIALIZED (SELECT * FROM products WHERE {is_valid_vector('embedding')})"

VALID_QUERIES = f"asking AS MATERIALIZED (SELECT * FROM saved_queries WHERE {is_valid_vector('query_vec')})"

SCORES = f"""{SEARCHABLE_PRODUCTS}, {VALID_QUERIES},
scores AS MATERIALIZED (
    SELECT query_id, q.category AS wanted_category, min_price, top_k, row_id, product_id, name, p.category, price,
           {cosine("query_vec", "embedding")} AS similarity,
           row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, row_id) AS place
    FROM asking q, searchable p
)"""

REQUESTS = """requests AS MATERIALIZED (
    SELECT DISTINCT request_id, requested_at, requested_at::DATE AS day, service,
           coalesce(query, 'electronics') AS query
    FROM search_requests
)"""

QUERY_TEXTS = f"""{REQUESTS},
texts AS MATERIALIZED (
    SELECT query, count(*) AS requests,
           list_transform(
               list_transform(range(384), lambda i: md5(query || ':' || i)),
               lambda h: sqrt(-2 * ln((('0x' || h[1:8])::BIGINT + 0.5) / 4294967296))
                         * cos(2 * pi() * ((('0x' || h[9:16])::BIGINT + 0.5) / 4294967296))
           ) AS draws
    FROM requests GROUP BY query
)"""

RECOMMENDATIONS_BY_TEXT = f"""{SEARCHABLE_PRODUCTS}, {QUERY_TEXTS},
nearest AS MATERIALIZED (
    SELECT query, row_id, product_id, name, category, price, {cosine("draws", "embedding")} AS similarity
    FROM texts, searchable
    QUALIFY row_number() OVER (PARTITION BY query ORDER BY similarity DESC, row_id) <= 10
),
text_lists AS (
    SELECT *, row_number() OVER (PARTITION BY query ORDER BY similarity DESC, row_id)::INT AS rank
    FROM nearest WHERE {IS_SELLABLE}
)"""

MERGED_CATALOG = """winners AS MATERIALIZED (
    SELECT * FROM product_updates WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, update_id DESC) = 1
),
merged AS MATERIALIZED (
    SELECT row_id, product_id, name, category, price, embedding, NULL::BIGINT AS update_id
    FROM products WHERE row_id NOT IN (SELECT row_id FROM winners)
    UNION ALL
    SELECT row_id, product_id, name, category, price, embedding, update_id FROM winners WHERE op = 'upsert'
)"""

OLD_AND_NEW_CATALOGS = f"""{MERGED_CATALOG},
catalogs AS MATERIALIZED (
    SELECT 'old' AS era, row_id, price, embedding FROM products WHERE {is_valid_vector("embedding")}
    UNION ALL
    SELECT 'new', row_id, price, embedding FROM merged WHERE {is_valid_vector("embedding")}
)"""

CENTROIDS = f"centroids AS MATERIALIZED (SELECT * FROM list_centroids WHERE {is_valid_vector('centroid')})"

OLD_AND_NEW_LIST_ASSIGNMENTS = f"""{OLD_AND_NEW_CATALOGS}, {CENTROIDS},
filed AS MATERIALIZED (
    SELECT era, row_id, list_id FROM catalogs, centroids
    QUALIFY row_number() OVER (PARTITION BY era, row_id ORDER BY {cosine("embedding", "centroid")} DESC, list_id) = 1
)"""


def category_centroids(source_table: str) -> str:
    return f"""components AS (
    SELECT category, unnest({unit("embedding", "length")}) AS component, unnest(range(384)) AS i
    FROM (SELECT *, {norm("embedding")} AS length FROM {source_table})
),
centres AS MATERIALIZED (
    SELECT category, list(mean ORDER BY i) AS centre, max(members) AS members
    FROM (SELECT category, i, avg(component) AS mean, count(*) AS members FROM components GROUP BY ALL)
    GROUP BY category
)"""


SAMPLES = """samples AS MATERIALIZED (
    SELECT DISTINCT * REPLACE (if(isfinite(latency_s), latency_s, NULL) AS latency_s) FROM latency_samples
),
successes AS (SELECT * FROM samples WHERE latency_s IS NOT NULL)"""

THROUGHPUT = "count(latency_s) / nullif(sum(latency_s), 0) AS throughput"

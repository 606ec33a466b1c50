"""Brute-force DuckDB SQL reference implementations of the deterministic index queries."""

from nearshelf.plans.shared_sql import (
    OLD_AND_NEW_CATALOGS,
    CENTROIDS,
    OLD_AND_NEW_LIST_ASSIGNMENTS,
    MERGED_CATALOG,
    SCORES,
    SEARCHABLE_PRODUCTS,
    cosine,
    is_valid_vector,
)

_ASSIGNMENT_CTE = f"""{CENTROIDS},
filed AS MATERIALIZED (
    SELECT row_id, list_id, {cosine("embedding", "centroid")} AS closeness FROM searchable, centroids
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY closeness DESC, list_id) = 1
)"""

_CANDIDATES_CTE = f"""{SCORES}, {_ASSIGNMENT_CTE},
probes AS (
    SELECT query_id, list_id,
           row_number() OVER (PARTITION BY query_id ORDER BY {cosine("query_vec", "centroid")} DESC, list_id) AS probe
    FROM asking, centroids
),
candidates AS (SELECT * FROM scores JOIN filed USING (row_id) JOIN probes USING (query_id, list_id))"""

LIST_ASSIGNMENT = f"""
WITH {SEARCHABLE_PRODUCTS}, {_ASSIGNMENT_CTE}
SELECT row_id, list_id, closeness AS similarity, count(*) OVER (PARTITION BY list_id) AS list_size FROM filed
"""

NEAREST_IN_PROBED_LISTS = f"""
WITH {_CANDIDATES_CTE}
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY place)::INT AS rank, row_id, list_id, similarity
FROM candidates WHERE probe <= 4 QUALIFY rank <= 10
"""

RECALL_BY_PROBE_COUNT = f"""
WITH {_CANDIDATES_CTE}
SELECT n_probe, count(*) FILTER (place <= 10) AS wanted, count(*) FILTER (place <= 10 AND probe <= n_probe) AS found,
       count(*) FILTER (probe <= n_probe) AS scanned, found / nullif(wanted, 0) AS recall
FROM (SELECT unnest([1, 2, 4, 8, 16, 32, 64]) AS n_probe) LEFT JOIN candidates ON true GROUP BY n_probe
"""

INDEX_LIST_CHURN = f"""
WITH {OLD_AND_NEW_LIST_ASSIGNMENTS},
places AS (SELECT list_id, row_id, bool_or(era = 'old') AS was, bool_or(era = 'new') AS stays FROM filed GROUP BY ALL)
SELECT list_id, count(*) FILTER (was) AS size_before, count(*) FILTER (NOT was) AS added,
       count(*) FILTER (NOT stays) AS removed, count(*) FILTER (stays) AS size_after
FROM centroids LEFT JOIN places USING (list_id) GROUP BY list_id
"""

UPDATED_GRAPH_PRODUCTS = f"""
WITH {MERGED_CATALOG}
SELECT row_id, product_id, price, true AS in_reach FROM merged WHERE {is_valid_vector("embedding")}
"""

CODE_CHANGES = f"""
WITH {OLD_AND_NEW_CATALOGS},
directed AS (SELECT * FROM catalogs WHERE len(list_filter(embedding, lambda x: x != 0)) > 0),
earlier AS (SELECT row_id, embedding AS was FROM directed WHERE era = 'old'),
later AS (SELECT row_id, embedding AS stays FROM directed WHERE era = 'new')
SELECT row_id,
       CASE WHEN op IS NULL THEN NULL WHEN was IS NULL THEN if(stays IS NULL, 'ignored', 'added')
            WHEN stays IS NULL THEN 'removed' WHEN was != stays THEN 'moved' ELSE 'kept' END AS change,
       if(stays IS NULL, NULL, 48) AS code_bytes
FROM later FULL JOIN winners USING (row_id) LEFT JOIN earlier USING (row_id)
"""

"""DuckDB SQL reference implementations of the catalog queries."""

from nearshelf.plans.shared_sql import (
    MERGED_CATALOG,
    SEARCHABLE_PRODUCTS,
    IS_SELLABLE,
    category_centroids,
    cosine,
    norm,
    unit,
    is_valid_vector,
)

DESCRIBED_PRODUCTS = """
SELECT row_id, product_id, name, category, price, len(embedding)::INT AS dim,
       len(list_filter(embedding, lambda x: isfinite(x)))::INT AS finite_components
FROM products
"""

PUBLICATION_STATUS = f"""
WITH {SEARCHABLE_PRODUCTS}
SELECT row_id, product_id, 'ok' AS status, len(embedding)::INT AS dim, {norm("embedding")} AS norm FROM searchable
UNION ALL
SELECT row_id, product_id,
       CASE WHEN embedding IS NULL THEN 'null_vector' WHEN len(embedding) != 384 THEN 'wrong_length'
            ELSE 'not_finite' END,
       len(embedding)::INT, NULL
FROM products WHERE NOT {is_valid_vector("embedding")}
"""

UNIT_VECTORS_WITH_NORMS = f"""
WITH {SEARCHABLE_PRODUCTS}
SELECT row_id, norm, {unit("embedding", "norm")} AS unit FROM (SELECT *, {norm("embedding")} AS norm FROM searchable)
"""

UNIT_VECTORS = f"SELECT row_id, unit FROM ({UNIT_VECTORS_WITH_NORMS})"

SEARCHABLE_VECTORS = f"SELECT row_id, embedding AS vector FROM products WHERE {is_valid_vector('embedding')}"

SELLABLE_PRODUCTS = f"SELECT row_id, product_id, name, category, price FROM products WHERE {IS_SELLABLE}"

SERVING_POSITIONS = f"""
WITH {SEARCHABLE_PRODUCTS}
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS position, product_id, name, category, price,
       {norm("embedding")} AS norm, row_number() OVER (PARTITION BY category ORDER BY row_id) - 1 AS category_position
FROM searchable
"""

CATALOG_PROFILE = f"""
SELECT count(*) AS products, count(*) FILTER ({is_valid_vector("embedding")}) AS usable,
       min(len(embedding))::INT AS min_dim, max(len(embedding))::INT AS max_dim,
       8 * coalesce(sum(len(embedding)), 0) / 1048576 AS vector_mib,
       vector_mib + (8 * count(*) + 8 * count(price) + coalesce(sum(strlen(concat(product_id, name, category))), 0))
                    / 1048576 AS table_mib
FROM products
"""

CATEGORY_INDEX = """
SELECT category, row_id >> 12 AS chunk, count(*) AS products, list(row_id ORDER BY row_id) AS row_ids
FROM products GROUP BY ALL
"""

SIMILARITY_TO_CATEGORY = f"""
WITH {SEARCHABLE_PRODUCTS}, {category_centroids("searchable")}
SELECT row_id, p.category, {cosine("embedding", "centre")} AS similarity
FROM searchable p JOIN centres c ON p.category IS NOT DISTINCT FROM c.category
"""

DISTANCE_FROM_SNAPSHOT = f"""
WITH {SEARCHABLE_PRODUCTS}, {MERGED_CATALOG},
changed AS MATERIALIZED (SELECT * FROM merged WHERE update_id IS NOT NULL AND {is_valid_vector("embedding")})
SELECT row_id, update_id, round(1 - {cosine("p.embedding", "c.embedding")}, 9) AS distance
FROM searchable p JOIN changed c USING (row_id)
"""

MERGED_PRODUCTS = f"""
WITH {MERGED_CATALOG}
SELECT row_id, product_id, name, category, price,
       if({is_valid_vector("embedding")}, {norm("embedding")}, NULL) AS norm, update_id
FROM merged
"""

PRODUCTS_BEFORE_NEWEST_DAY = """
WITH known AS (SELECT * FROM product_updates WHERE op IN ('upsert', 'delete')),
winners AS (
    SELECT * FROM known WHERE changed_at::DATE < (SELECT max(changed_at::DATE) FROM known)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT row_id, product_id, name, category, price, NULL::BIGINT AS update_id
FROM products WHERE row_id NOT IN (SELECT row_id FROM winners)
UNION ALL
SELECT row_id, product_id, name, category, price, update_id FROM winners WHERE op = 'upsert'
"""

EMBEDDING_DRIFT = f"""
WITH versions AS MATERIALIZED (
    SELECT row_id, NULL AS changed_at, NULL AS update_id, embedding FROM products WHERE {is_valid_vector("embedding")}
    UNION
    SELECT row_id, changed_at, update_id, embedding FROM product_updates WHERE op = 'upsert' AND {is_valid_vector("embedding")}
),
steps AS MATERIALIZED (
    SELECT *, lag(update_id) OVER history AS previous_update_id, lag(embedding) OVER history AS previous
    FROM versions WINDOW history AS (PARTITION BY row_id ORDER BY changed_at NULLS FIRST, update_id)
    QUALIFY previous IS NOT NULL
)
SELECT update_id, row_id, previous_update_id, round(1 - {cosine("embedding", "previous")}, 9) AS distance FROM steps
"""

_CHANGES_CTE = """changes AS MATERIALIZED (
    SELECT *, 'upsert' AS op, TIMESTAMP '-infinity' AS changed_at FROM products
    UNION ALL BY NAME
    SELECT * FROM product_updates WHERE op IN ('upsert', 'delete')
)"""

NEWEST_DAY_DIFFERENCES = f"""
WITH {_CHANGES_CTE},
newest AS (SELECT max(changed_at::DATE) AS day FROM changes WHERE update_id NOTNULL),
versions AS MATERIALIZED (
    SELECT is_new, row_id, op, price, (product_id, name, category, price) AS details, embedding
    FROM changes, newest, (VALUES (false), (true)) sides(is_new)
    WHERE is_new OR changed_at::DATE IS DISTINCT FROM day
    QUALIFY row_number() OVER (PARTITION BY is_new, row_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT row_id,
       CASE WHEN old.op ISNULL THEN 'added' WHEN new.op ISNULL THEN 'removed'
            WHEN old.embedding IS DISTINCT FROM new.embedding THEN 'reembedded'
            WHEN old.details IS DISTINCT FROM new.details THEN 'edited' END AS change,
       old.price AS old_price, new.price AS new_price
FROM (SELECT * FROM versions WHERE op = 'upsert' AND NOT is_new) old
FULL JOIN (SELECT * FROM versions WHERE op = 'upsert' AND is_new) new USING (row_id)
WHERE change NOTNULL
"""

_RELEASES_CTE = f"""{_CHANGES_CTE},
releases AS MATERIALIZED (
    SELECT (row_number() OVER (ORDER BY day) - 1)::INT AS release_no, day
    FROM (SELECT changed_at::DATE AS day FROM changes UNION SELECT DATE '-infinity')
),
released AS MATERIALIZED (
    SELECT release_no, row_id, category, (product_id, name, category, price) AS details, embedding
    FROM (
        SELECT * FROM releases JOIN changes ON changed_at::DATE <= day
        QUALIFY row_number() OVER (PARTITION BY release_no, row_id ORDER BY changed_at DESC, update_id DESC) = 1
    )
    WHERE op = 'upsert' AND {is_valid_vector("embedding")}
)"""

CATALOG_RELEASES = f"""
WITH {_RELEASES_CTE},
compared AS (
    SELECT release_no, count(new.row_id) AS size,
           count(DISTINCT [new.category]) FILTER (new.row_id NOTNULL) AS categories,
           count(*) FILTER (old.row_id ISNULL) AS added, count(*) FILTER (new.row_id ISNULL) AS removed,
           count(*) FILTER (old.row_id = new.row_id AND old.embedding <> new.embedding) AS reembedded,
           count(*) FILTER (old.row_id = new.row_id AND old.details IS DISTINCT FROM new.details) AS edited
    FROM released new FULL JOIN (SELECT * REPLACE (release_no + 1 AS release_no) FROM released) old
    USING (release_no, row_id)
    GROUP BY ALL
)
SELECT release_no, if(release_no > 0, day, NULL) AS day,
       coalesce(COLUMNS(['size', 'categories', 'added', 'removed', 'reembedded', 'edited']), 0)
FROM releases LEFT JOIN compared USING (release_no)
"""

RELEASES_AFTER_EXPIRY = f"""
WITH {_RELEASES_CTE},
judged AS MATERIALIZED (
    SELECT release_no, if(release_no > 0, day, NULL) AS day,
           CASE WHEN release_no = least(1, max(release_no) OVER ()) THEN 'current'
                WHEN release_no > max(release_no) OVER () - 3 THEN 'kept' ELSE 'expired' END AS status
    FROM releases
),
restorable AS (
    SELECT DISTINCT row_id, true AS held FROM released JOIN judged USING (release_no) WHERE status <> 'expired'
)
SELECT release_no, day, status,
       if(status <> 'expired', count(row_id), NULL) AS size,
       if(status <> 'expired', count(DISTINCT [category]) FILTER (row_id NOTNULL), NULL) AS categories,
       if(status <> 'expired', coalesce(sum({norm("embedding")}), 0), NULL) AS norm_sum,
       count(row_id) - count(held) AS lost
FROM judged LEFT JOIN released USING (release_no) LEFT JOIN restorable USING (row_id)
GROUP BY release_no, day, status
"""

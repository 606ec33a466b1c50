"""DuckDB SQL reference implementations of the deterministic product queries."""

from nearshelf.plans.shared_sql import SEARCHABLE_PRODUCTS, category_centroids, cosine

CATEGORY_OUTLIERS = f"""
WITH {SEARCHABLE_PRODUCTS},
filed AS MATERIALIZED (
    SELECT * FROM searchable WHERE category IS NOT NULL AND (list_max(embedding) != 0 OR list_min(embedding) != 0)
),
{category_centroids("filed")},
fits AS (
    SELECT category, row_id, {cosine("embedding", "centre")} AS similarity, members
    FROM filed JOIN centres USING (category)
)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY similarity, row_id)::INT AS rank,
       row_id, similarity, members
FROM fits QUALIFY rank <= 10
"""

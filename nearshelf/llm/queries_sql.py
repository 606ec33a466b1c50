"""Brute-force DuckDB reference implementations of selected queries."""

HIGHEST_INNER_PRODUCTS = """
WITH quantised AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
    FROM quantised q JOIN quantised c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def _build_components_sql(words: int) -> str:
    return rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + {words - 1}], ' ') FOR i IN range(1, greatest(len(words) - {words - 2}, 2))]
    ) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlapping AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM overlapping JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""


NEAR_DUPLICATE_COMPONENTS = _build_components_sql(words=5)

WORD_PAIR_COMPONENTS = (
    f"SELECT *, doc_id = component_id AS kept FROM ({_build_components_sql(words=2)})"
)


def _build_assignment_cte(iteration: int) -> str:
    return f"""assigned_{iteration} AS MATERIALIZED (
    SELECT vec_id, part, entry, sum((c.value - b.value) * (c.value - b.value))::BIGINT AS distance
    FROM components c JOIN books_{iteration} b USING (part, place)
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
)"""


def _recentred(iteration: int) -> str:
    return f"""books_{iteration + 1} AS MATERIALIZED (
    SELECT part, entry, place, coalesce(mean, value) AS value
    FROM books_{iteration} LEFT JOIN (
        SELECT part, entry, place, floor(sum(value) / count(*))::BIGINT AS mean
        FROM assigned_{iteration} JOIN components USING (vec_id, part) GROUP BY ALL
    ) USING (part, entry, place)
)"""


EMBEDDING_CODES = f"""
WITH finite AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY vec_id) - 1 AS position
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), components AS MATERIALIZED (
    SELECT vec_id, position, place // (len(embedding) // 8) AS part, place,
           floor(4096 * embedding[place + 1]::DOUBLE)::BIGINT AS value
    FROM (SELECT *, unnest(range(len(embedding))) AS place FROM finite)
), books_0 AS MATERIALIZED (
    SELECT part, position AS entry, place, value FROM components WHERE position < 16
), {", ".join(f"{_build_assignment_cte(iteration)}, {_recentred(iteration)}" for iteration in range(6))}, {_build_assignment_cte(6)}
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error,
       (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(value::VARCHAR, ',' ORDER BY part, entry, place)) FROM books_6) AS codebooks_sha256
FROM assigned_6 JOIN finite USING (vec_id)
GROUP BY vec_id, label
"""

FILTER_INTERACTIONS = r"""
WITH worded AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 50, 'A', ''),
        if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM worded
), kinds AS (
    SELECT part, failed, quality = 1 AS good, toxic = 1 AS bad, count(*) AS n
    FROM judged LEFT JOIN labels USING (doc_id) GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), fates AS (
    SELECT *, instr(filter_order, letter)::INT AS step,
           coalesce(list_min([i FOR i IN range(1, 6) IF contains(failed, filter_order[i])]), 6) AS removed_at
    FROM kinds, orders, letters
), steps AS (
    SELECT part, filter_order, step, letter,
           sum(if(removed_at > step, n, 0))::BIGINT AS kept,
           sum(if(removed_at = step, n, 0))::BIGINT AS removed,
           sum(if(removed_at < step AND contains(failed, letter), n, 0))::BIGINT AS redundant,
           sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
           sum(if(removed_at = step AND good, n, 0))::BIGINT AS good_lost,
           sum(if(removed_at = step AND bad, n, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM steps
"""

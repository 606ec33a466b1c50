"""Compare the queries that can be expressed in SQL with reference results from DuckDB."""

import pytest

from nearshelf.llm import queries, queries_sql
from tests.support import assert_same_rows, collect_dicts, run_sql

REFERENCE_SQL = {
    queries.exact_neighbours: queries_sql.HIGHEST_INNER_PRODUCTS,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.compressed_embeddings: queries_sql.EMBEDDING_CODES,
    queries.minhash_duplicate_groups: queries_sql.WORD_PAIR_COMPONENTS,
    queries.filter_interactions: queries_sql.FILTER_INTERACTIONS,
}


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, tables, query):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        collect_dicts(query(spark, data_dir)),
        run_sql(REFERENCE_SQL[query], data_dir).to_pylist(),
    )

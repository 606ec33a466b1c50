"""Tests for search semantics on a catalog small enough to check by hand, and for per-task scoring."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearshelf.functions.matrices import from_matrix
from nearshelf.functions.pair_filters import above_min_price
from nearshelf.functions.scoring import VectorBlock, MatchCriteria, find_matching_pairs
from nearshelf.operators import search
from nearshelf.operators.requests import (
    attach_result_lists,
    build_responses,
    collect_result_lists,
)
from nearshelf.operators.similarity_join import similarity_join
from nearshelf.sources.tables import PRODUCTS, SAVED_QUERIES
from tests.support import make_df, rank_by_similarity, normalize_rows

# Ordered by similarity to [1, 0]: three cheap products, a tie, a zero vector and an opposite vector.
CATALOG = [
    (10, [1, 0]),
    (20, [12, 5]),
    (15, [4, 3]),
    (25, [3, 4]),
    (30, [6, 8]),
    (40, [0, 0]),
    (50, [-1, 0]),
]


@pytest.fixture(scope="module")
def tables(spark):
    rows = [
        {"row_id": row_id, "price": price, "embedding": vector}
        for row_id, (price, vector) in enumerate(CATALOG)
    ]
    query = {"query_id": 1, "query": "kettle", "query_vec": [1, 0], "top_k": 2}
    return make_df(spark, SAVED_QUERIES, [query]), make_df(spark, PRODUCTS, rows[::-1])


def row_ids(hits):
    return [hit.row_id for hit in hits.orderBy("rank").collect()]


def test_prefiltering_and_postfiltering_give_different_results(tables):
    assert row_ids(search.exact_top_k(*tables, k=2, dim=2)) == [0, 1]
    assert row_ids(search.recommend_exact(*tables, k=2, dim=2)) == []
    assert row_ids(search.recommend_exact(*tables, k=2, overfetch=2, dim=2)) == [3]
    assert row_ids(search.recommend_prefiltered(*tables, dim=2)) == [3, 4]


@pytest.mark.parametrize("k", [7, 8, 5000])
def test_k_at_least_catalog_size_returns_all_products(tables, k):
    hits = search.exact_top_k(*tables, k=k, dim=2).orderBy("rank").collect()
    assert [hit.row_id for hit in hits] == list(range(7))
    assert [hit.similarity for hit in hits] == [
        1.0,
        0.923076923,
        0.8,
        0.6,
        0.6,
        0.0,
        -1.0,
    ]


@pytest.mark.parametrize("k", [0, -1])
def test_rejects_k_below_one(tables, k):
    with pytest.raises(ValueError, match="at least 1"):
        search.exact_top_k(*tables, k=k, dim=2)


def test_radius_search_threshold_is_inclusive(tables):
    assert row_ids(search.radius_search(*tables, min_similarity=0.6, dim=2)) == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_filtered_out_products_are_counted_within_scoring_tasks(spark, monkeypatch):
    join_outputs = []
    original_join = search.similarity_join

    def spy_join(*args):
        join_outputs.append(original_join(*args))
        return join_outputs[-1]

    monkeypatch.setattr(search, "similarity_join", spy_join)
    columns = (
        "id AS row_id",
        "IF(id % 1000 = 999, 30d, 5d) AS price",
        "array(1d, id div 1500) AS embedding",
    )
    queries = [
        {"query_id": 1, "query_vec": [0, 0]},
        {"query_id": 2, "query_vec": [0, 1]},
    ]
    products = spark.range(0, 3000, 1, 2).selectExpr(*columns)
    shortfall_df = search.measure_filter_shortfall(
        make_df(spark, SAVED_QUERIES, queries), products, k=3, dim=2
    )
    assert sorted(map(tuple, shortfall_df.collect())) == [
        (1, 0, 0, 3, 3000),
        (2, 0, 0, 3, 2500),
    ]
    assert join_outputs[0].count() <= 2 * 2 * 4


def test_query_without_hits_gets_empty_response(tables):
    result_lists_df = collect_result_lists(search.recommend_exact(*tables, k=2, dim=2))
    results_df = attach_result_lists(
        tables[0].selectExpr("*", "0.25d AS seconds"), result_lists_df, "query_id"
    )
    metadata = {
        "query": "kettle",
        "total_time": "0.250s",
        "num_results": 0,
        "optimization": None,
    }
    assert build_responses(results_df, elapsed="seconds").first().asDict(True) == {
        "results": [],
        "metadata": metadata,
    }


@settings(deadline=None, max_examples=300, database=None)
@given(
    seed=st.integers(0, 2**32),
    size=st.integers(1, 400),
    batch_size=st.integers(1, 400),
    k=st.none() | st.integers(1, 12),
    min_similarity=st.sampled_from([-1.0, 0.0, 0.5, 1.0]),
    use_probes=st.booleans(),
)
def test_find_matching_pairs_matches_brute_force(
    seed, size, batch_size, k, min_similarity, use_probes
):
    # Use few distinct component values so that ties and zero vectors are common.
    rng = np.random.default_rng(seed)
    query_vectors, item_vectors = (
        rng.integers(-2, 3, (count, 3)).astype(float) for count in (5, size)
    )
    prices = rng.integers(0, 9, size)
    min_prices = rng.integers(-1, 9, 5)
    list_ids = rng.integers(0, 4, size)
    probes = np.array([rng.permutation(5)[:2] for _ in range(5)])
    queries = pa.table(
        {
            "query_id": range(5),
            "min_price": min_prices,
            "probes": from_matrix(probes),
            "vector": from_matrix(query_vectors),
        }
    )
    items = pa.table(
        {
            "row_id": range(size),
            "price": prices,
            "list_id": list_ids,
            "vector": from_matrix(item_vectors),
        }
    )

    criteria = MatchCriteria(
        k, min_similarity, (above_min_price,), "list_id" if use_probes else None
    )
    batches = map(
        VectorBlock.of, items.take(rng.permutation(size)).to_batches(batch_size)
    )
    actual = [
        row
        for batch in find_matching_pairs(VectorBlock.of(queries), batches, criteria)
        for row in batch.to_pylist()
    ]

    expected = []
    for query_id, scores in enumerate(
        np.round(normalize_rows(query_vectors) @ normalize_rows(item_vectors).T, 9)
    ):
        eligible = (
            (scores >= min_similarity)
            & (prices > min_prices[query_id])
            & (np.isin(list_ids, probes[query_id]) | (not use_probes))
        )
        expected += [
            (query_id, row_id, scores[row_id])
            for row_id in rank_by_similarity(scores)
            if eligible[row_id]
        ][:k]
    assert sorted(
        (row["query_id"], row["row_id"], row["similarity"]) for row in actual
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("match", "winners"), [(MatchCriteria(3), 3), (MatchCriteria(3, per="shelf"), 30)]
)
def test_task_emits_only_top_k_across_many_small_batches(spark, match, winners):
    vector_expr = "transform(sequence(1, 384), at -> double(hash(id, at))) AS vector"
    items = spark.range(0, 4000, 1, 1).selectExpr(
        "id AS row_id", "id % 10 AS shelf", vector_expr
    )
    assert (
        similarity_join(
            spark.range(1).selectExpr("id AS query_id", vector_expr), items, match
        ).count()
        == winners
    )

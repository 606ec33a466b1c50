"""Tests for exact (segment statistics) and approximate (learned partitions) search, checked against brute force."""

import itertools
import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, udf

from nearshelf.llm import queries, segment_search
from nearshelf.llm.learned_partitions import LearnedIndex
from nearshelf.llm.routing import Router, partition_graph
from nearshelf.llm.segment_search import (
    find_top_k_inner_products,
    quantise,
    search_by_segments,
    compute_segment_statistics,
)
from nearshelf.llm.vector_tiles import Hits, TileVectors, tiled_top_k
from tests.llm.support import stored, with_conflicting_columns

INVALID_VECTOR_ROWS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [1.0, -math.inf]),
    (None, [1.0, 1.0]),
]


def table(spark, rows, element_type="double"):
    rows = spark.createDataFrame(
        list(rows), f"vec_id bigint, embedding array<{element_type}>"
    ).coalesce(2)
    return with_conflicting_columns(
        rows, "id", "vector", "zone", "score", "rank", "partition"
    )


def make_clustered_unit_vectors(count, n_clusters, noise, dim=32):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((n_clusters, dim))[np.arange(count) % n_clusters]
    points += noise * rng.standard_normal(points.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def brute_force_top_k(scores, query_ids, k):
    """Yield the top ``k`` neighbours of each query from a score matrix, excluding self-matches."""
    for query_id in query_ids:
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores[query_id], kind="stable").tolist()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, scores[query_id, vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        )


def recall(actual, expected):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(expected_pairs & {(row.query_id, row.vec_id) for row in actual}) / len(
        expected_pairs
    )


def test_finer_segments_give_tighter_lower_bounds():
    matrix = np.random.default_rng(0).integers(-500, 500, (200, 30))
    distances = [
        np.square(np.diff(compute_segment_statistics(matrix, n), axis=0)).sum(axis=1)
        for n in (16, 4, 2, 1)
    ]
    assert all(
        (coarse <= fine + 1e-6).all() for coarse, fine in itertools.pairwise(distances)
    )
    assert np.allclose(distances[-1], np.square(np.diff(matrix, axis=0)).sum(axis=1))


def test_segment_search_prunes_most_pairs(monkeypatch):
    pair_counts = []
    exact_scores = segment_search._exact_scores

    def spy_exact_scores(left, *args):
        pair_counts.append(len(left))
        return exact_scores(left, *args)

    monkeypatch.setattr(segment_search, "_exact_scores", spy_exact_scores)
    matrix = np.floor(1024 * make_clustered_unit_vectors(8000, 50, 0.5)).astype(
        np.int64
    )
    candidates = TileVectors(pa.table({"id": np.arange(8000)}), np.arange(8000), matrix)
    (hits,) = search_by_segments(
        candidates.take(np.arange(20)), candidates, 10, (16, 4, 2)
    )
    assert hits.ids.tolist() == [
        vec_id
        for _, _, vec_id, _ in brute_force_top_k(matrix[:20] @ matrix.T, range(20), 10)
    ]
    assert sum(pair_counts) < 0.1 * 20 * 8000


def test_segment_search_uses_under_a_third_of_brute_force_multiplications_on_clustered_vectors(
    monkeypatch,
):
    multiplication_counts = []

    def track_multiplications(name):
        original = getattr(segment_search, name)

        def spy(left, *args):
            products = original(left, *args)
            multiplication_counts.append(products.size * left.shape[1])
            return products

        monkeypatch.setattr(segment_search, name, spy)

    for name in ("_all_products", "_pair_products", "_exact_scores"):
        track_multiplications(name)
    matrix = np.floor(
        1024 * make_clustered_unit_vectors(8000, 100, 0.15, dim=64)
    ).astype(np.int64)
    candidates = TileVectors(pa.table({"id": np.arange(8000)}), np.arange(8000), matrix)
    (hits,) = search_by_segments(
        candidates.take(np.arange(100)), candidates, 10, segment_search.SEGMENT_LENGTHS
    )
    assert hits.ids.tolist() == [
        vec_id
        for _, _, vec_id, _ in brute_force_top_k(
            matrix[:100] @ matrix.T, range(100), 10
        )
    ]
    assert sum(multiplication_counts) < 100 * matrix.size / 3


@pytest.mark.parametrize("tile_rows", [37, 16_384])
def test_exact_search_matches_brute_force_with_ties_and_duplicates(
    spark, limits, tile_rows
):
    matrix = np.random.default_rng(1).integers(-2, 3, (450, 7))
    matrix[::3] = 2
    df = table(spark, enumerate(matrix.tolist()), "int")
    with limits(tile_rows=tile_rows):
        actual = find_top_k_inner_products(
            df.where("vec_id % 10 = 0"), df, 10
        ).collect()
    assert sorted(map(tuple, actual)) == list(
        brute_force_top_k(matrix @ matrix.T, range(0, 450, 10), 10)
    )


@pytest.mark.parametrize("ids", ["id", "IF(id % 3 = 0, 0, id)"])
def test_candidates_are_balanced_across_tasks_even_with_duplicate_ids(spark, ids):
    def report_tile_size(query_tile, candidate_tile, k):
        yield Hits(
            query_tile.ids, candidate_tile.ids[:1], np.array([len(candidate_tile.ids)])
        )

    df = spark.range(0, 12_000, 1, 32).selectExpr(f"{ids} AS id", "array(id) AS vector")
    sizes = [
        row.score
        for row in tiled_top_k(
            df.where("id = 1"), df, report_tile_size, 100, "bigint"
        ).collect()
    ]
    assert sum(sizes) == 12_000 and max(sizes) < 12_000 / 4


def test_exact_search_handles_edge_case_rows(spark):
    valid_rows = [
        *[(0, [0.5, -0.001])] * 2,
        (1, [0.0, 0.0]),
        (2, []),
        (3, [1.0]),
        (4, [2.0**44 - 1, 0.0]),
        (5, [1e7, 0.0]),
    ]
    df = table(spark, valid_rows + INVALID_VECTOR_ROWS).withColumn(
        "embedding", quantise(col("embedding"), 1024)
    )
    actual = (
        find_top_k_inner_products(df.where("vec_id = 0 OR vec_id >= 90"), df, 10)
        .orderBy("rank")
        .collect()
    )
    expected = [
        (4, 2**63 - 2**19),
        (5, 512 * 1024 * 10**7),
        (3, 512 * 1024),
        (1, 0),
        (2, 0),
    ]
    assert [(row.vec_id, row.score) for row in actual] == expected
    assert find_top_k_inner_products(df, df.limit(0), 10).collect() == []


@pytest.mark.parametrize("component", [2.0**44, 1e30])
def test_int64_overflow_in_components_or_scores_raises(spark, component):
    df = table(spark, [(0, [0.5]), (1, [component])]).withColumn(
        "embedding", quantise(col("embedding"), 1024)
    )
    with pytest.raises(PySparkException, match="exceeds 64 bits"):
        find_top_k_inner_products(df.where("vec_id = 0"), df, 10).collect()


def test_graph_partitions_are_balanced_with_low_edge_cut_and_router_predicts_them():
    unit_vectors = make_clustered_unit_vectors(1024, 16, 0.4)
    nearest = np.argsort(-unit_vectors @ unit_vectors.T)[:, 1:11]
    edges = np.array([np.repeat(np.arange(1024), 10), nearest.ravel()])
    partition_ids = partition_graph(unit_vectors, edges, 3)
    assert np.bincount(partition_ids).tolist() == [128] * 8
    assert (partition_ids[edges[0]] != partition_ids[edges[1]]).mean() < 0.05
    assert (
        Router.fit(unit_vectors, edges, partition_ids, 8).likeliest(unit_vectors, 1)[
            :, 0
        ]
        == partition_ids
    ).mean() > 0.95


def test_index_trained_on_sample_covers_all_rows_and_reaches_recall_with_few_probes(
    spark, limits
):
    unit_vectors = make_clustered_unit_vectors(3000, 40, 0.4)
    unit_vectors[2::3] = unit_vectors[2]
    df = table(spark, enumerate((3 * unit_vectors).tolist()))
    cosines = (unit_vectors @ unit_vectors.T).round(12)
    query_df = df.where("vec_id % 20 = 0")
    with limits(tile_rows=400):
        index = LearnedIndex.build(df, sample_size=1024)
        n_probe, measured_recall = index.probes_for_recall(query_df, 5)
        actual = index.search(query_df, 5, n_probe).collect()
    assert index.members.count() == 3000 and n_probe <= index.router.partitions / 4
    assert (
        recall(actual, brute_force_top_k(cosines, range(0, 3000, 20), 5))
        == pytest.approx(measured_recall)
        and measured_recall >= 0.95
    )
    assert all(
        row.score == pytest.approx(cosines[row.query_id, row.vec_id]) for row in actual
    )
    assert [row.vec_id for row in sorted(actual) if row.query_id == 20] == [
        2,
        5,
        8,
        11,
        14,
    ]
    assert index.search(df.where("vec_id = 0"), 1200, 1).count() == 1200


def test_saved_index_round_trips_prunes_partitions_and_accepts_new_rows(
    spark, tmp_path
):
    unit_vectors = make_clustered_unit_vectors(600, 10, 0.4).tolist()
    index_dir = str(tmp_path)
    index = LearnedIndex.build(table(spark, enumerate(unit_vectors)))
    query_df = table(spark, [(0, unit_vectors[0])])
    index.save(index_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        index.save(index_dir)
    loaded = LearnedIndex.load(spark, index_dir)
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(
        lambda vector: rows_read.add(1) or vector, "array<double>", useArrow=False
    )
    instrumented = replace(
        loaded, members=loaded.members.withColumn("vector", count_reads_udf("vector"))
    )
    assert sorted(instrumented.search(query_df, 5, 2).collect()) == sorted(
        index.search(query_df, 5, 2).collect()
    )
    assert 0 < rows_read.value < len(unit_vectors) / 3

    extended = loaded.with_rows(
        table(spark, [(1000, unit_vectors[0]), *INVALID_VECTOR_ROWS])
    )
    assert (
        extended.size == 601 and extended.search(query_df, 1, 1).first().vec_id == 1000
    )


def test_approximate_search_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [1e300, 0.0]),
        (2, [1e-300]),
        (4, [-3.0, 0.0, 4.0]),
    ]
    df = table(spark, [*valid_rows, (5, [0.0, -0.0]), (6, []), *INVALID_VECTOR_ROWS])
    index = LearnedIndex.build(df)
    query_df = df.where("vec_id = 0 OR vec_id > 4")
    assert index.probes_for_recall(query_df, 5) == (1, 1.0)
    assert sorted(map(tuple, index.search(query_df, 5, 1).collect())) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 4, -0.6),
    ]


def test_empty_index_returns_no_hits(spark):
    index = LearnedIndex.build(table(spark, []))
    query_df = table(spark, [(0, [1.0, 2.0])])
    assert (
        index.search(query_df, 5, index.probes_for_recall(query_df, 5)[0]).collect()
        == []
    )


def test_approximate_neighbours_query_meets_recall_target(spark, medium_dir):
    rows = sorted(stored(medium_dir, "embeddings"), key=lambda row: row["vec_id"])
    matrix = np.array([row["embedding"] for row in rows])
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = list(
        brute_force_top_k(
            unit_vectors @ unit_vectors.T, range(0, len(unit_vectors), 50), 5
        )
    )
    actual = queries.approximate_neighbours(spark, medium_dir).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9

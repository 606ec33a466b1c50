"""Triangle inequality pruning reduces work on clustered vectors without changing results."""

import math
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from nearshelf.functions.bounds import CellBounds
from nearshelf.functions.matrices import find_nearest_indices
from nearshelf.jobs.index import (
    build_ann_index,
    search_index_by_radius,
    search_index_exactly,
    search_index_prefiltered,
    update_index_lists,
)
from nearshelf.operators.block_search import find_candidate_blocks
from nearshelf.operators.clustering import (
    Centroids,
    train_centroids,
    assign_nearest_lists,
)
from nearshelf.operators.vectors import extract_product_vectors
from nearshelf.sources.tables import (
    LIST_CENTROIDS,
    PRODUCT_UPDATES,
    PRODUCTS,
    SAVED_QUERIES,
)
from tests.support import (
    make_clustered_vectors,
    list_data_files,
    make_df,
    corrupt_parquet_columns,
    rank_by_similarity,
    collect_sorted_tuples,
    normalize_rows,
    write_rows,
)


def make_vector_rows(vectors, id_column="row_id", vector_column="embedding"):
    return [
        {id_column: i, vector_column: vector}
        for i, vector in enumerate(vectors.tolist())
    ]


@settings(deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 150),
    st.integers(1, 6),
    st.integers(1, 4),
    st.sampled_from([1, 3, 1000]),
)
def test_cell_bounds_match_brute_force_with_ties_and_zero_vectors(
    seed, num_centroids, dim, n, max_component
):
    rng = np.random.default_rng(seed)
    unit_vectors, centroid_matrix = (
        normalize_rows(rng.integers(-max_component, max_component + 1, (num_rows, dim)))
        for num_rows in (200, num_centroids)
    )
    assert (
        CellBounds.of(centroid_matrix)
        .nearest(unit_vectors, centroid_matrix, n)[0]
        .tolist()
        == find_nearest_indices(unit_vectors, centroid_matrix, n).tolist()
    )


def test_list_assignment_prunes_most_centroids_on_clustered_catalog(spark):
    vectors = make_clustered_vectors(40_000, topics=40, dim=48, noise=0.4)
    vectors_df = extract_product_vectors(
        make_df(spark, PRODUCTS, make_vector_rows(vectors)), dim=48
    )
    centroids = train_centroids(vectors_df, dim=48)
    centroid_matrix = centroids.shared.value[1]
    assigned_list_ids = [
        list_id
        for _, list_id in collect_sorted_tuples(
            assign_nearest_lists(vectors_df, centroids), "row_id", "list_id"
        )
    ]
    assert (
        assigned_list_ids
        == find_nearest_indices(normalize_rows(vectors), centroid_matrix)[:, 0].tolist()
    )
    _, num_dot_products = centroids.bounds.value.nearest(
        normalize_rows(vectors), centroid_matrix
    )
    assert num_dot_products / len(vectors) < math.sqrt(len(vectors)) / 4


def test_join_based_pruning_matches_brute_force_when_centroids_exceed_broadcast_limit(
    spark, limits
):
    vectors = make_clustered_vectors(600, 9, 8, 0.4)
    centroid_matrix = make_clustered_vectors(100, 9, 8, 0.4, seed=1)
    vectors[0], centroid_matrix[5], centroid_matrix[7] = 0, 0, 2 * centroid_matrix[6]
    with limits(broadcast_bytes=5000, tile_rows=60):
        centroids = Centroids.of(
            make_df(
                spark,
                LIST_CENTROIDS,
                make_vector_rows(centroid_matrix, "list_id", "centroid"),
            ),
            dim=8,
        )
        assigned_df = assign_nearest_lists(
            extract_product_vectors(
                make_df(spark, PRODUCTS, make_vector_rows(vectors)), dim=8
            ),
            centroids,
            2,
        )
        actual_probes = [
            probes
            for _, probes in collect_sorted_tuples(assigned_df, "row_id", "probes")
        ]
    assert (
        centroids.shared is None
        and actual_probes
        == find_nearest_indices(
            normalize_rows(vectors), normalize_rows(centroid_matrix), 2
        ).tolist()
    )


def test_block_is_candidate_within_sum_of_angular_radii(spark):
    def unit_vector_at(degrees):
        return [math.cos(math.radians(degrees)), math.sin(math.radians(degrees))]

    queries = [
        ("narrow", unit_vector_at(0), unit_vector_at(10)[0]),
        ("without a floor", unit_vector_at(0), -1.0),
        ("zero", [0.0, 0.0], 0.0),
    ]
    blocks = [
        ("touching", unit_vector_at(30), unit_vector_at(20)[0]),
        ("beyond", unit_vector_at(30.01), unit_vector_at(20)[0]),
        ("sprawling", unit_vector_at(180), -0.5),
    ]
    candidates_df = find_candidate_blocks(
        spark.createDataFrame(
            queries, "query string, vector array<double>, floor double"
        ),
        spark.createDataFrame(
            blocks, "block string, vector array<double>, least_similarity double"
        ),
    )
    all_pairs = {(query, block) for query, *_ in queries for block, *_ in blocks}
    assert all_pairs - set(collect_sorted_tuples(candidates_df, "query", "block")) == {
        ("narrow", "beyond")
    }


def test_exact_search_reads_only_candidate_lists_and_reflects_updates(spark, tmp_path):
    vectors = make_clustered_vectors(1200, 6, 32, 0.2)
    query_vectors = make_clustered_vectors(18, 6, 32, 0.2, seed=1)[::6]
    products_path = write_rows(tmp_path, PRODUCTS, make_vector_rows(vectors))
    index_dir = f"{tmp_path}/index"
    stored_index = build_ann_index(
        spark, products_path, index_dir, folder_per_list=True, dim=32
    )

    def assert_matches_brute_force(queries, catalog, output_name):
        queries_path = write_rows(
            tmp_path, SAVED_QUERIES, make_vector_rows(queries, "query_id", "query_vec")
        )
        hits = search_index_exactly(
            spark, queries_path, index_dir, f"{tmp_path}/{output_name}"
        )["hits"]
        expected = rank_by_similarity(
            np.round(normalize_rows(queries) @ normalize_rows(catalog).T, 9)
        )[:, :10]
        assert [
            row_id
            for *_, row_id in collect_sorted_tuples(hits, "query_id", "rank", "row_id")
        ] == expected.ravel().tolist()

    outliers = np.random.default_rng(5).standard_normal((40, 32))
    other_topic_lists_df = (
        stored_index.table("lists")
        .groupBy("list_id")
        .agg(expr("min(row_id % 6) AS topic"))
        .where("topic > 0")
    )
    partition_dirs = (
        f"{stored_index.folder}/lists/list_id={row.list_id}"
        for row in other_topic_lists_df.collect()
    )
    pruned_files = {
        path: path.read_bytes()
        for partition_dir in partition_dirs
        for path in list_data_files(partition_dir)
    }
    for path in pruned_files:
        corrupt_parquet_columns(path)
    assert len(pruned_files) > 20
    assert_matches_brute_force(query_vectors, vectors, "near one topic")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        assert_matches_brute_force(outliers, vectors, "anywhere")

    for path, content in pruned_files.items():
        path.write_bytes(content)
    updated_vectors = np.vstack([vectors, outliers])
    upsert_fields = {"op": "upsert", "changed_at": datetime(2026, 2, 2)}
    updates = [
        row | upsert_fields | {"update_id": row["row_id"]}
        for row in make_vector_rows(updated_vectors)[len(vectors) :]
    ]
    update_index_lists(spark, write_rows(tmp_path, PRODUCT_UPDATES, updates), index_dir)
    assert_matches_brute_force(
        np.vstack([query_vectors, outliers + outliers[::-1]]),
        updated_vectors,
        "after changes",
    )


def test_radius_and_prefiltered_searches_read_only_candidate_lists(spark, tmp_path):
    vectors = make_clustered_vectors(600, 6, 32, 0.2)
    query_vectors = make_clustered_vectors(12, 6, 32, 0.2, seed=1)[::6]
    products_path = write_rows(
        tmp_path,
        PRODUCTS,
        [row | {"price": float(row["row_id"])} for row in make_vector_rows(vectors)],
    )
    stored_index = build_ann_index(
        spark, products_path, f"{tmp_path}/index", folder_per_list=True, dim=32
    )
    options = [{"top_k": 2, "min_price": 300.0}, {}]
    queries = [
        row | overrides
        for row, overrides in zip(
            make_vector_rows(query_vectors, "query_id", "query_vec"), options
        )
    ]
    paths = write_rows(tmp_path, SAVED_QUERIES, queries), stored_index.index_dir
    scores = np.round(normalize_rows(query_vectors) @ normalize_rows(vectors).T, 9)

    def run_radius_search(min_similarity):
        hits = search_index_by_radius(
            spark, *paths, f"{tmp_path}/within {min_similarity}", min_similarity
        )["hits"]
        return collect_sorted_tuples(hits, "query_id", "row_id")

    assert run_radius_search(-0.1) == list(zip(*np.nonzero(scores >= -0.1)))
    other_topic_lists_df = (
        stored_index.table("lists")
        .groupBy("list_id")
        .agg(expr("min(row_id % 6) AS topic"))
        .where("topic > 0")
    )
    pruned_lists = other_topic_lists_df.collect()
    for row in pruned_lists:
        for path in list_data_files(
            f"{stored_index.folder}/lists/list_id={row.list_id}"
        ):
            corrupt_parquet_columns(path)
    boundary_score = float(np.sort(scores[0])[-30])
    assert (
        run_radius_search(boundary_score)
        == list(zip(*np.nonzero(scores >= boundary_score)))
        and len(pruned_lists) > 12
    )

    hits = search_index_prefiltered(spark, *paths, f"{tmp_path}/filtered")["hits"]
    first_ranking, second_ranking = rank_by_similarity(scores)
    expected = [
        *first_ranking[first_ranking > 300][:2],
        *second_ranking[second_ranking > 20][:10],
    ]
    assert [
        row_id
        for *_, row_id in collect_sorted_tuples(hits, "query_id", "rank", "row_id")
    ] == expected

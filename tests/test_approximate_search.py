"""Test indexes and approximate search against a brute-force NumPy reference."""

import heapq
import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import numpy as np
import pytest
from nearshelf.jobs.index import build_ann_index
from nearshelf.jobs.recommend import recommend_ann
from nearshelf.operators import list_index
from nearshelf.operators.clustering import train_centroids
from nearshelf.operators.search import exact_top_k
from nearshelf.operators.tuning import recall_by_probe_count
from nearshelf.operators.vectors import extract_product_vectors
from nearshelf.plans import index, products, streams
from nearshelf.plans.shared_sql import MERGED_CATALOG
from nearshelf.sources.tables import (
    LIST_CENTROIDS,
    PRODUCTS,
    SAVED_QUERIES,
    SEARCH_REQUESTS,
)
from tests.support import (
    ReferenceVectors,
    assert_same_rows,
    load_catalog_vectors,
    group_rows,
    load_query_vectors,
    rank_by_similarity,
    read_rows,
    collect_dicts,
    run_sql,
    reference_text_embedding,
    collect_sorted_tuples,
    normalize_rows,
    write_rows,
)

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["medium_dir", "odd_dir", "awkward_dir"], indirect=True
)


def assert_valid_top_k(rows, queries, catalog, get_eligible_mask, k, get_similarity):
    """Assert that each query's hits are complete, sorted and correctly scored, and overall recall is at least 90%."""
    hits_by_query = group_rows(rows, "query_id", "rank")
    true_positives = 0
    assert set(hits_by_query) <= set(queries.ids)
    for query, similarities in zip(queries.rows, catalog.similarities(queries.units)):
        hits, eligible_mask = hits_by_query.get(
            query["query_id"], []
        ), get_eligible_mask(query)
        positions = [catalog.position[hit["row_id"]] for hit in hits]
        assert [hit["rank"] for hit in hits] == list(
            range(1, min(k, eligible_mask.sum()) + 1)
        )
        assert eligible_mask[positions].all()
        assert positions == sorted(
            set(positions), key=lambda position: (-similarities[position], position)
        )
        assert [get_similarity(hit) for hit in hits] == pytest.approx(
            similarities[positions], abs=1e-12
        )
        if hits:
            true_positives += (
                similarities[positions]
                >= np.sort(similarities[eligible_mask])[-len(hits)]
            ).sum()
    assert true_positives >= 0.9 * len(rows) > 0


@parametrize_datasets
def test_ann_top_k(spark, data_dir):
    catalog = load_catalog_vectors(data_dir)
    rows = collect_dicts(index.ann_top_k(spark, data_dir))
    all_eligible = np.ones(len(catalog.ids), bool)
    assert_valid_top_k(
        rows,
        load_query_vectors(data_dir),
        catalog,
        lambda _: all_eligible,
        20,
        lambda hit: 1 - hit["distance"],
    )


def passing_filters(catalog, query):
    price_mask = catalog.column("price", float) > (
        20 if query["min_price"] is None else query["min_price"]
    )
    return (
        price_mask
        if query["category"] is None
        else price_mask & (catalog.column("category") == query["category"])
    )


@parametrize_datasets
def test_ann_filtered_search(spark, data_dir):
    catalog = load_catalog_vectors(data_dir)
    rows = collect_dicts(index.ann_filtered_search(spark, data_dir))
    get_eligible_mask = partial(passing_filters, catalog)
    assert_valid_top_k(
        rows,
        load_query_vectors(data_dir),
        catalog,
        get_eligible_mask,
        10,
        lambda hit: hit["similarity"],
    )


def assert_response_recall(responses, data_dir):
    """Assert that ``responses`` (request ID to row IDs) reach at least 80% recall against exact search."""
    catalog = load_catalog_vectors(data_dir)
    sellable_mask = catalog.column("price", float) > 20
    query_texts = {
        row["request_id"]: row["query"] for row in read_rows(data_dir, SEARCH_REQUESTS)
    }
    assert set(responses) <= set(query_texts)
    response_counts = Counter(
        ("electronics" if text is None else text, tuple(responses.get(request_id, ())))
        for request_id, text in query_texts.items()
    )
    assert len(response_counts) == len({text for text, _ in response_counts})
    expected_count = matched_count = 0
    for (text, row_ids), request_count in response_counts.items():
        similarities = catalog.similarities(
            normalize_rows(reference_text_embedding(text))
        )
        positions = [catalog.position[row_id] for row_id in row_ids]
        assert len(positions) <= 10 and sellable_mask[positions].all()
        assert positions == sorted(
            set(positions), key=lambda position: (-similarities[position], position)
        )
        ground_truth = [
            position
            for position in rank_by_similarity(similarities)[:20]
            if sellable_mask[position]
        ][:10]
        expected_count += request_count * len(ground_truth)
        matched_count += request_count * len(set(ground_truth) & set(positions))
    assert matched_count >= 0.8 * expected_count > 0


@parametrize_datasets
def test_recommend_ann(spark, data_dir):
    catalog = load_catalog_vectors(data_dir)
    hits_by_request = group_rows(
        collect_dicts(index.recommend_ann(spark, data_dir)), "request_id", "rank"
    )
    assert_response_recall(
        {
            request_id: [hit["row_id"] for hit in hits]
            for request_id, hits in hits_by_request.items()
        },
        data_dir,
    )
    for hits in hits_by_request.values():
        for rank, hit in enumerate(hits, 1):
            product = catalog.rows[catalog.position[hit["row_id"]]]
            assert hit["rank"] == rank
            assert all(
                hit[name] == product[name]
                for name in ("product_id", "name", "category", "price")
            )


@parametrize_datasets
def test_stream_recommend_ann(spark, data_dir):
    rows = collect_dicts(streams.stream_recommend_ann(spark, data_dir))
    request_ids = {row["request_id"] for row in read_rows(data_dir, SEARCH_REQUESTS)}
    assert sorted(row["request_id"] for row in rows) == sorted(request_ids)
    assert all(row["num_results"] == len(row["row_ids"]) for row in rows)
    assert_response_recall(
        {row["request_id"]: row["row_ids"] for row in rows}, data_dir
    )


def test_probing_all_lists_matches_exact_search(spark, awkward_dir):
    queries_df = SAVED_QUERIES.load(spark, awkward_dir)
    catalog_df = PRODUCTS.load(spark, awkward_dir)
    ann_index = list_index.build_list_index(
        catalog_df, train_centroids(extract_product_vectors(catalog_df), 7)
    )
    columns = ("query_id", "rank", "row_id")
    hits_df = list_index.ann_top_k(queries_df, ann_index, 10, n_probe=7)
    assert collect_sorted_tuples(hits_df, *columns) == collect_sorted_tuples(
        exact_top_k(queries_df, catalog_df), *columns
    )


def test_trained_centroids_outperform_random_centroids(spark, data_dir):
    catalog = load_catalog_vectors(data_dir)
    rows = sorted(
        collect_dicts(index.build_ann_index(spark, data_dir)),
        key=lambda row: row["row_id"],
    )
    assert [row["row_id"] for row in rows] == catalog.ids
    max_lists = math.ceil(math.sqrt(len(rows)))
    assert all(0 <= row["list_id"] < max_lists for row in rows)
    assignments = {
        (unit.tobytes(), row["list_id"]) for unit, row in zip(catalog.units, rows)
    }
    assert len(assignments) == len(dict(assignments))
    random_centroid_sets = (
        np.random.default_rng(seed).choice(catalog.units, max_lists, replace=False)
        for seed in range(10)
    )
    baseline_similarity = np.mean(
        [
            catalog.similarities(centroids).max(axis=0).mean()
            for centroids in random_centroid_sets
        ]
    )
    assert np.mean([row["similarity"] for row in rows]) >= 1.1 * baseline_similarity


def test_trained_centroids_are_invariant_to_partitioning_and_scale(spark, small_dir):
    vectors_df = extract_product_vectors(PRODUCTS.load(spark, small_dir))
    scaled_df = vectors_df.selectExpr(
        "row_id", "transform(vector, x -> 3 * x) AS vector"
    ).repartition(20)
    original_centroids, scaled_centroids = (
        train_centroids(df).shared.value[1] for df in (vectors_df, scaled_df)
    )
    assert np.allclose(original_centroids, scaled_centroids, rtol=0, atol=1e-12)


def test_two_level_centroids_have_contiguous_ids_and_outperform_random_centroids(
    spark, medium_dir
):
    centroids = train_centroids(
        extract_product_vectors(PRODUCTS.load(spark, medium_dir)), lists_per_cell=4
    )
    catalog = load_catalog_vectors(medium_dir)
    assert (
        collect_sorted_tuples(centroids.table, "list_id")
        == [(n,) for n in range(centroids.count)]
        and 25 < centroids.count < 32
    )
    random_centroids = np.random.default_rng(0).choice(
        catalog.units, centroids.count, replace=False
    )
    trained_similarity, baseline_similarity = (
        catalog.similarities(units).max(axis=0).mean()
        for units in (centroids.shared.value[1], random_centroids)
    )
    assert trained_similarity >= 1.1 * baseline_similarity


def test_default_n_probe_scans_about_10_percent_of_large_catalog_and_maintains_recall(
    spark, large_dir, tmp_path
):
    ann_index = build_ann_index(spark, PRODUCTS.path(large_dir), str(tmp_path)).load()
    queries_df = SAVED_QUERIES.load(spark, large_dir)
    catalog = load_catalog_vectors(large_dir)
    queries = load_query_vectors(large_dir)
    metrics = recall_by_probe_count(
        queries_df, ann_index, [ann_index.n_probe], k=20
    ).first()
    assert (
        metrics.scanned <= 0.11 * len(catalog.ids) * len(queries.ids)
        and metrics.recall >= 0.9
    )
    filtered_hits = collect_dicts(list_index.ann_filtered_search(queries_df, ann_index))
    assert_valid_top_k(
        filtered_hits,
        queries,
        catalog,
        partial(passing_filters, catalog),
        10,
        lambda hit: hit["similarity"],
    )
    paths = (
        SEARCH_REQUESTS.path(large_dir),
        PRODUCTS.path(large_dir),
        str(tmp_path),
        f"{tmp_path}/out",
    )
    hits_by_request = group_rows(
        collect_dicts(recommend_ann(spark, *paths)["hits"]), "request_id", "rank"
    )
    assert_response_recall(
        {
            request_id: [hit["row_id"] for hit in hits]
            for request_id, hits in hits_by_request.items()
        },
        large_dir,
    )


def test_sync_ann_index_serves_current_catalog_on_each_startup(
    spark, data_dir, tmp_path
):
    write_rows(
        tmp_path,
        PRODUCTS,
        run_sql(f"WITH {MERGED_CATALOG} FROM merged", data_dir).to_pylist(),
    )
    hits_by_startup = group_rows(
        collect_dicts(index.sync_ann_index(spark, data_dir)), "start_no"
    )
    assert [
        {hit["rebuilt"] for hit in hits_by_startup[start_no]} for start_no in (1, 2, 3)
    ] == [{True}, {False}, {True}]
    assert_same_rows(
        [hit | {"start_no": 1, "rebuilt": True} for hit in hits_by_startup[2]],
        hits_by_startup[1],
    )
    for hits, catalog in (
        (hits_by_startup[1], load_catalog_vectors(data_dir)),
        (hits_by_startup[3], load_catalog_vectors(tmp_path)),
    ):
        all_eligible = np.ones(len(catalog.ids), bool)
        assert_valid_top_k(
            hits,
            load_query_vectors(data_dir),
            catalog,
            lambda _: all_eligible,
            20,
            lambda hit: hit["similarity"],
        )
        for hit in hits:
            product = catalog.rows[catalog.position[hit["row_id"]]]
            assert (hit["product_id"], str(hit["price"])) == (
                product["product_id"],
                str(product["price"]),
            )


def test_size_limits_do_not_change_results(spark, medium_dir, limits):
    queries = [
        index.build_ann_index,
        index.refine_centroids,
        products.similar_products,
        products.cheaper_alternatives,
        products.variant_pairs,
        products.variant_groups,
    ]

    def run_queries():
        with ThreadPoolExecutor(len(queries)) as pool:
            return list(
                pool.map(lambda query: collect_dicts(query(spark, medium_dir)), queries)
            )

    with limits(broadcast_bytes=40_000, task_rows=500, tile_rows=200):
        low_limit_results = run_queries()
    for actual, expected in zip(low_limit_results, run_queries()):
        assert_same_rows(actual, expected)


def test_refine_centroids(spark, data_dir):
    catalog = load_catalog_vectors(data_dir, zeros=False)
    initial_centroids = ReferenceVectors(data_dir, LIST_CENTROIDS, "centroid")
    centroids = initial_centroids.units.copy()
    for _ in range(10):
        assignments = catalog.similarities(centroids).argmax(axis=0)
        for position in set(assignments):
            centroids[position] = normalize_rows(
                catalog.units[assignments == position].mean(axis=0)
            )
    similarities = catalog.similarities(centroids)
    rows = sorted(
        collect_dicts(index.refine_centroids(spark, data_dir)),
        key=lambda row: row["list_id"],
    )
    assert [row["list_id"] for row in rows] == initial_centroids.ids
    assert np.allclose([row["centroid"] for row in rows], centroids, rtol=0, atol=1e-12)
    for position, row in enumerate(rows):
        member_scores = similarities[position, similarities.argmax(axis=0) == position]
        assert (row["members"], row["mean_similarity"]) == (
            len(member_scores),
            pytest.approx(member_scores.mean()) if len(member_scores) else None,
        )


def test_split_oversized_lists(spark, data_dir):
    catalog = load_catalog_vectors(data_dir)
    centroids = ReferenceVectors(data_dir, LIST_CENTROIDS, "centroid")
    rows = sorted(
        collect_dicts(index.split_oversized_lists(spark, data_dir)),
        key=lambda row: row["row_id"],
    )
    assignments = catalog.similarities(centroids.units).argmax(axis=0)
    assert [row["row_id"] for row in rows] == catalog.ids
    assert [row["list_id"] for row in rows] == [
        centroids.ids[position] for position in assignments
    ]

    def compute_cohesion(units, labels):
        return sum(
            np.linalg.norm(units[labels == label].sum(axis=0)) for label in set(labels)
        )

    max_size = math.ceil(len(rows) / len(centroids.ids))
    sublists = np.array([row["sublist"] for row in rows])
    cohesion_gain = 0
    for position in set(assignments):
        units, labels = (
            catalog.units[assignments == position],
            sublists[assignments == position],
        )
        sizes = np.bincount(labels)
        assert 1 <= sizes.min() and sizes.max() <= max_size
        assert len(sizes) <= (
            1 if len(labels) <= max_size else 3 * math.ceil(len(labels) / max_size)
        )
        cohesion_gain += compute_cohesion(units, labels) - compute_cohesion(
            units, np.random.default_rng(0).permutation(labels)
        )
    assert cohesion_gain > 0


def test_tuned_parameters_achieve_reported_recall(spark, data_dir):
    trials = collect_dicts(index.tune_ann_index(spark, data_dir))
    (chosen,) = [trial for trial in trials if trial["chosen"]]
    if qualifying_costs := [
        trial["cost"] for trial in trials if trial["recall"] >= 0.95
    ]:
        assert chosen["meets_target"] and chosen["cost"] == min(qualifying_costs)
    else:
        assert chosen["recall"] == max(trial["recall"] for trial in trials)

    catalog_df = PRODUCTS.load(spark, data_dir)
    catalog = load_catalog_vectors(data_dir)
    queries = load_query_vectors(data_dir)
    ann_index = list_index.build_list_index(
        catalog_df,
        train_centroids(extract_product_vectors(catalog_df), chosen["n_lists"]),
    )
    hits_df = list_index.recommend_ann(
        SAVED_QUERIES.load(spark, data_dir),
        ann_index,
        overfetch=chosen["overfetch"],
        n_probe=chosen["n_probe"],
    )
    sellable_mask = catalog.column("price", float) > 20
    ground_truth = {
        (query_id, catalog.ids[position])
        for query_id, ranking in zip(
            queries.ids, rank_by_similarity(catalog.similarities(queries.units))
        )
        for position in ranking[sellable_mask[ranking]][:10]
    }
    assert chosen["recall"] == pytest.approx(
        len(ground_truth & set(collect_sorted_tuples(hits_df, "query_id", "row_id")))
        / len(ground_truth)
    )


def test_quantized_search(spark, data_dir):
    catalog = load_catalog_vectors(data_dir)
    queries = load_query_vectors(data_dir)
    hits_by_query = group_rows(
        collect_dicts(products.quantized_search(spark, data_dir)), "query_id", "rank"
    )
    true_positives = 0
    assert sorted(hits_by_query) == queries.ids
    for query_id, similarities in zip(queries.ids, catalog.similarities(queries.units)):
        hits = hits_by_query[query_id]
        exact_similarities = similarities[
            [catalog.position[hit["row_id"]] for hit in hits]
        ]
        assert len({hit["row_id"] for hit in hits}) == 10
        assert hits == sorted(
            hits, key=lambda hit: (-hit["estimated_similarity"], hit["row_id"])
        )
        assert [hit["estimated_similarity"] for hit in hits] == pytest.approx(
            exact_similarities, abs=0.01
        )
        true_positives += (exact_similarities >= np.sort(similarities)[-10]).sum()
    assert true_positives >= 0.9 * 10 * len(hits_by_query)


def beam_search_layer(links, entry_point, similarities, beam_width):
    """Run a serving-style best-first search of one graph layer and return the top nodes, most similar first."""
    visited = {entry_point}
    frontier = [(-similarities[entry_point], entry_point)]
    top_nodes = [(similarities[entry_point], entry_point)]
    while frontier and (
        len(top_nodes) < beam_width or -frontier[0][0] >= top_nodes[0][0]
    ):
        for link in links.get(heapq.heappop(frontier)[1], ()):
            node = link["neighbour_row_id"]
            if node not in visited and (
                len(top_nodes) < beam_width or similarities[node] > top_nodes[0][0]
            ):
                heapq.heappush(frontier, (-similarities[node], node))
                (heapq.heappush if len(top_nodes) < beam_width else heapq.heappushpop)(
                    top_nodes, (similarities[node], node)
                )
            visited.add(node)
    return [node for _, node in sorted(top_nodes, reverse=True)]


@pytest.mark.parametrize(
    "query",
    [
        index.build_ann_index,
        index.ann_top_k,
        index.recommend_ann,
        index.split_oversized_lists,
        index.build_graph_index,
        products.quantized_search,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_catalog_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0

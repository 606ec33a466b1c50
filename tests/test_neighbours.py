"""Tests for catalog self-joins, checked against brute-force pairwise similarities in NumPy."""

import numpy as np
import pytest
from nearshelf.operators.components import connected_components
from nearshelf.operators.neighbours import find_variant_groups
from nearshelf.plans import products
from nearshelf.sources.tables import PRODUCTS
from tests.support import (
    load_catalog_vectors,
    make_df,
    group_rows,
    collect_dicts,
    collect_sorted_tuples,
    normalize_rows,
)


@pytest.fixture(params=["medium_dir", "awkward_dir", "awkward_dir in small tiles"])
def data_dir(request, limits):
    fixture_name, _, small_tiles = request.param.partition(" ")
    with (
        limits(broadcast_bytes=40_000, task_rows=5, tile_rows=24)
        if small_tiles
        else limits()
    ):
        yield request.getfixturevalue(fixture_name)


def test_similar_products(spark, data_dir):
    catalog = load_catalog_vectors(data_dir, zeros=False)
    hits_by_row_id = group_rows(
        collect_dicts(products.similar_products(spark, data_dir)), "row_id", "rank"
    )
    true_positives = 0
    assert sorted(hits_by_row_id) == catalog.ids
    for product_idx, similarities in enumerate(catalog.similarities(catalog.units)):
        hits = hits_by_row_id[catalog.ids[product_idx]]
        neighbours = [catalog.position[hit["neighbour_row_id"]] for hit in hits]
        assert [hit["rank"] for hit in hits] == list(
            range(1, 11)
        ) and product_idx not in neighbours
        assert neighbours == sorted(
            set(neighbours), key=lambda position: (-similarities[position], position)
        )
        assert [hit["similarity"] for hit in hits] == list(similarities[neighbours])
        true_positives += (similarities[neighbours] >= np.sort(similarities)[-11]).sum()
    assert true_positives >= 0.9 * 10 * len(hits_by_row_id)


def test_cheaper_alternatives(spark, data_dir):
    catalog = load_catalog_vectors(data_dir, zeros=False)
    prices = catalog.column("price", float)
    categories = catalog.column("category")
    is_eligible = (prices > 20) & np.not_equal(categories, None)
    rows = group_rows(
        collect_dicts(products.cheaper_alternatives(spark, data_dir)), "row_id"
    )
    is_best_match = []
    for product_idx, similarities in enumerate(catalog.similarities(catalog.units)):
        is_candidate = (
            is_eligible
            & (categories == categories[product_idx])
            & (prices < prices[product_idx])
        )
        if is_eligible[product_idx] and is_candidate.any():
            (row,) = rows.pop(catalog.ids[product_idx])
            alternative_idx = catalog.position[row["alternative_row_id"]]
            assert is_candidate[alternative_idx]
            assert (row["price"], row["alternative_price"]) == (
                prices[product_idx],
                prices[alternative_idx],
            )
            assert row["similarity"] == similarities[alternative_idx]
            is_best_match.append(
                similarities[alternative_idx] == similarities[is_candidate].max()
            )
    assert not rows and np.mean(is_best_match) >= 0.9


def brute_force_similar_pairs(catalog):
    similarities = catalog.similarities(catalog.units)
    return {
        (a, b): similarities[a, b]
        for a, b in zip(*np.nonzero(np.triu(similarities >= 0.95, 1)))
    }


def test_variant_pairs(spark, data_dir):
    catalog = load_catalog_vectors(data_dir)
    missing_pairs = brute_force_similar_pairs(catalog)
    total_pairs = len(missing_pairs)
    for row in collect_dicts(products.variant_pairs(spark, data_dir)):
        a = catalog.position[row["row_id_a"]]
        b = catalog.position[row["row_id_b"]]
        assert row["similarity"] == missing_pairs.pop((a, b))
        assert row["same_product_id"] == (
            catalog.rows[a]["product_id"] == catalog.rows[b]["product_id"]
        )
    assert (
        len(missing_pairs) <= 0.05 * total_pairs and 1.0 not in missing_pairs.values()
    )


def find_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def test_variant_groups(spark, data_dir):
    catalog = load_catalog_vectors(data_dir)
    rows = collect_dicts(products.variant_groups(spark, data_dir))
    edges = [
        (catalog.ids[a], catalog.ids[b]) for a, b in brute_force_similar_pairs(catalog)
    ]
    expected_groups = find_connected_components(catalog.ids, edges)
    assert sorted(row["row_id"] for row in rows) == catalog.ids
    for group_id, members in group_rows(rows, "group_id", "row_id").items():
        assert members[0]["row_id"] == group_id
        assert all(
            row["group_size"] == len(members)
            and row["row_id"] in expected_groups[group_id]
            for row in members
        )
    group_by_row_id = {row["row_id"]: row["group_id"] for row in rows}
    assert np.mean([group_by_row_id[a] == group_by_row_id[b] for a, b in edges]) >= 0.95


def test_near_duplicates_spanning_many_index_lists_form_one_group(spark):
    rng = np.random.default_rng(2)
    near_duplicates = rng.normal(size=64) + 0.1 * rng.normal(size=(1000, 64))
    vectors = np.concatenate([near_duplicates, rng.normal(size=(2000, 64))])
    catalog = make_df(
        spark,
        PRODUCTS,
        [
            {"row_id": row_id, "embedding": vector}
            for row_id, vector in enumerate(vectors)
        ],
    )
    expected = [
        (row_id, 0, 1000) if row_id < 1000 else (row_id, row_id, 1)
        for row_id in range(3000)
    ]
    assert (
        collect_sorted_tuples(
            find_variant_groups(catalog, dim=64), "row_id", "group_id", "group_size"
        )
        == expected
    )


def topics(count, cluster_size=20, dim=32):
    """Generate unit vectors in tight, fixed-size clusters, so the number of clusters grows with `count`."""
    rng = np.random.default_rng(count)
    centroids = np.repeat(
        rng.normal(size=(count // cluster_size, dim)), cluster_size, axis=0
    )
    return normalize_rows(centroids + 0.3 * rng.normal(size=(count, dim)))


@pytest.mark.parametrize("task_rows", [10, 10_000])
def test_connected_components_on_chain_star_and_pair_graphs(spark, limits, task_rows):
    chain = np.random.default_rng(1).permutation(400).tolist()
    star = [(2**63 - 1, -leaf) for leaf in range(1, 200)]
    edges = [*zip(chain, chain[1:]), *star, (700, 701), (703, 702), (703, 702)]
    with limits(task_rows=task_rows):
        rows = collect_dicts(
            connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
        )
    components = sorted(
        [row["node"] for row in members]
        for members in group_rows(rows, "component", "node").values()
    )
    assert components == [
        [*range(-199, 0), 2**63 - 1],
        list(range(400)),
        [700, 701],
        [702, 703],
    ]


@pytest.mark.parametrize(
    "query",
    [
        products.similar_products,
        products.cheaper_alternatives,
        products.variant_pairs,
        products.variant_groups,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_catalog_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0

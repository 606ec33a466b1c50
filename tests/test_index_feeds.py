"""Test incremental updates to stored graph and code indexes against the catalog with the same updates merged in."""

from datetime import datetime

import numpy as np
import pytest

from nearshelf.jobs import codes
from nearshelf.jobs.index import assign_index_lists
from nearshelf.operators.compression import collect_codebooks
from nearshelf.plans import index
from nearshelf.plans.shared_sql import OLD_AND_NEW_LIST_ASSIGNMENTS, MERGED_CATALOG
from nearshelf.sources.ledger import SnapshotTable
from nearshelf.sources.tables import (
    LIST_CENTROIDS,
    PRODUCT_UPDATES,
    PRODUCTS,
    SAVED_QUERIES,
)
from tests.support import (
    load_catalog_vectors,
    group_rows,
    load_query_vectors,
    collect_dicts,
    run_sql,
    stopping_after,
    collect_sorted_tuples,
    write_rows,
)
from tests.test_stored_searches import assert_valid_hits


def reference_hop_counts(neighbours, entry_points):
    hops = dict.fromkeys(entry_points, 0)
    queue = list(entry_points)
    for node in queue:
        for neighbour in neighbours[node]:
            if neighbour not in hops:
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
    return hops


def load_merged_catalog(data_dir, output_dir, zeros=True):
    write_rows(
        output_dir,
        PRODUCTS,
        run_sql(f"WITH {MERGED_CATALOG} FROM merged", data_dir).to_pylist(),
    )
    return load_catalog_vectors(output_dir, zeros)


def make_update_feed(output_dir, day, vectors):
    """Write one day's update feed, with an upsert for each vector and a delete for each ``None``."""
    rows = [
        {
            "update_id": 10_000 * day + row_id,
            "row_id": row_id,
            "changed_at": datetime(2026, 2, day),
        }
        | (
            {"op": "delete"}
            if vector is None
            else {"op": "upsert", "embedding": list(vector)}
        )
        for row_id, vector in vectors.items()
    ]
    return write_rows(f"{output_dir}/day-{day}", PRODUCT_UPDATES, rows)


def assert_valid_graph(spark, index_dir, unit_vectors, max_degree):
    """Assert that the graph holds exactly ``unit_vectors``, all reachable, with bounded degree and correct link scores."""
    snapshot_table = SnapshotTable(spark, index_dir)
    tables = snapshot_table.published()
    nodes = collect_dicts(tables["vectors"])
    assert sorted(node["row_id"] for node in nodes) == sorted(unit_vectors)
    assert all(
        np.allclose(node["unit"], unit_vectors[node["row_id"]], rtol=0, atol=1e-12)
        for node in nodes
    )
    neighbours = {node["row_id"]: node["neighbours"] for node in nodes}
    assert (
        reference_hop_counts(neighbours, snapshot_table.notes()["entries"]).keys()
        == unit_vectors.keys()
    )
    for layer_links in group_rows(collect_dicts(tables["links"]), "layer").values():
        for row_id, links in group_rows(layer_links, "row_id", "rank").items():
            neighbour_ids = [link["neighbour_row_id"] for link in links]
            assert [link["rank"] for link in links] == list(range(1, len(links) + 1))
            assert len(set(neighbour_ids) - {row_id}) == len(
                neighbour_ids
            ) <= max_degree + 2 and set(neighbour_ids) <= set(neighbours[row_id])
            expected_similarities = [
                unit_vectors[row_id] @ unit_vectors[neighbour_id]
                for neighbour_id in neighbour_ids
            ]
            assert np.allclose(
                [link["similarity"] for link in links],
                expected_similarities,
                rtol=0,
                atol=2e-9,
            )


def test_graph_audit_covers_catalog_and_tuning_selects_beam_width(spark, medium_dir):
    audited_rows = collect_sorted_tuples(
        index.audit_graph_index(spark, medium_dir), "row_id"
    )
    assert [row_id for (row_id,) in audited_rows] == load_catalog_vectors(
        medium_dir
    ).ids
    (chosen,) = index.tune_graph_beam(spark, medium_dir).where("chosen").collect()
    assert chosen.recall >= 0.99 and chosen.queries == len(
        load_query_vectors(medium_dir).ids
    )


def test_update_code_index_assigns_nearest_codewords_and_lists(
    spark, medium_dir, tmp_path
):
    index_dir = f"{tmp_path}/codes"
    updates_path = PRODUCT_UPDATES.path(medium_dir)
    assign_index_lists(
        spark,
        PRODUCTS.path(medium_dir),
        LIST_CENTROIDS.path(medium_dir),
        f"{tmp_path}/lists",
    )
    codebooks = collect_codebooks(
        codes.compress_index_lists(spark, f"{tmp_path}/lists", index_dir)["codebooks"],
        48,
    )
    with stopping_after(0):
        codes.update_code_index(spark, updates_path, index_dir)
    tables = codes.update_code_index(spark, updates_path, index_dir)
    assert codes.update_code_index(spark, updates_path, index_dir)["changes"].isEmpty()
    assert SnapshotTable(spark, index_dir).count() == 2

    catalog = load_merged_catalog(medium_dir, tmp_path / "merged", zeros=False)
    assignments = run_sql(
        f"WITH {OLD_AND_NEW_LIST_ASSIGNMENTS} FROM filed WHERE era = 'new'", medium_dir
    ).to_pydict()
    list_id_by_row = dict(zip(assignments["row_id"], assignments["list_id"]))
    expected_codes = (
        ((codebooks - unit.reshape(48, 1, 8)) ** 2).sum(axis=2).argmin(axis=1)
        for unit in catalog.units
    )
    expected = [
        (row_id, list_id_by_row[row_id], bytes(code.tolist()))
        for row_id, code in zip(catalog.ids, expected_codes)
    ]
    assert (
        collect_sorted_tuples(tables["codes"], "row_id", "list_id", "codes") == expected
    )
    hits_df = codes.search_vector_codes(
        spark, SAVED_QUERIES.path(medium_dir), index_dir, n_probe=64
    )["hits"]
    assert_valid_hits(collect_dicts(hits_df), medium_dir, catalog, 10)


def test_code_index_built_from_empty_catalog_rejects_updates(spark, tmp_path):
    codes.build_code_index(
        spark, write_rows(tmp_path, PRODUCTS, []), f"{tmp_path}/index", slices=1, dim=2
    )
    with pytest.raises(ValueError, match="build the index anew"):
        codes.update_code_index(
            spark, make_update_feed(tmp_path, 3, {1: [1.0, 0.0]}), f"{tmp_path}/index"
        )

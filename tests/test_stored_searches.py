"""Tests for searches that read only a stored graph or quantized codes, compared with NumPy brute force."""

import json
import math

import numpy as np
import pytest

from nearshelf.jobs import codes
from nearshelf.jobs.index import assign_index_lists, build_ann_index
from nearshelf.operators import code_search
from nearshelf.operators.code_search import QuantizedCosine
from nearshelf.plans import index
from nearshelf.sources.tables import LIST_CENTROIDS, PRODUCTS, SAVED_QUERIES
from tests.support import (
    assert_same_rows,
    load_catalog_vectors,
    group_rows,
    corrupt_parquet_columns,
    load_query_vectors,
    read_rows,
    collect_dicts,
    collect_sorted_tuples,
    normalize_rows,
    write_rows,
)
from tests.test_approximate_search import assert_valid_top_k

DETAIL_COLUMNS = ("product_id", "name", "category", "price")


def assert_valid_hits(rows, data_dir, catalog, k):
    queries = load_query_vectors(data_dir)
    all_products_mask = np.ones(len(catalog.ids), bool)
    assert_valid_top_k(
        rows,
        queries,
        catalog,
        lambda _: all_products_mask,
        k,
        lambda hit: hit["similarity"],
    )
    hits_by_query = group_rows(rows, "query_id", "rank")
    hit_ids_by_vector = {}
    for query in queries.rows:
        hit_ids = [hit["row_id"] for hit in hits_by_query[query["query_id"]]]
        assert (
            hit_ids_by_vector.setdefault(tuple(query["query_vec"]), hit_ids) == hit_ids
        )


def build_index_and_corrupt_source(spark, build_index, data_dir, base_dir):
    """Build an index, then corrupt the source catalog so that any search that reads it fails."""
    products_path = write_rows(base_dir, PRODUCTS, read_rows(data_dir, PRODUCTS))
    tables = build_index(spark, products_path, f"{base_dir}/index")
    corrupt_parquet_columns(products_path)
    return tables, (SAVED_QUERIES.path(data_dir), f"{base_dir}/index")


def test_lookup_table_scores_match_cosine_of_decoded_vectors():
    rng = np.random.default_rng(0)
    codebooks = rng.standard_normal((6, 256, 4))
    pq_codes = rng.integers(256, size=(50, 6), dtype=np.uint8)
    query_vectors = normalize_rows(rng.standard_normal((7, 24)))
    decoded = codebooks[np.arange(6), pq_codes].reshape(50, 24)
    assert np.allclose(
        QuantizedCosine("codes", books=codebooks).scores(query_vectors, pq_codes),
        query_vectors @ normalize_rows(decoded).T,
    )


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_codes_shortlist_nearest_products_with_over_10x_compression(
    spark, request, tmp_path, limits, tables
):
    data_dir = request.getfixturevalue(tables)
    catalog = load_catalog_vectors(data_dir, zeros=False)
    index_tables, paths = build_index_and_corrupt_source(
        spark, codes.build_code_index, data_dir, tmp_path
    )
    rows = collect_dicts(codes.search_vector_codes(spark, *paths)["hits"])
    assert_valid_hits(rows, data_dir, catalog, 10)
    shortlist_ranks = {(hit["query_id"], hit["shortlist_rank"]) for hit in rows}
    assert len(shortlist_ranks) == len(rows) and max(
        rank for _, rank in shortlist_ranks
    ) <= max(100, math.ceil(len(catalog.ids) / 100))
    assert [
        (row_id, len(code))
        for row_id, code in collect_sorted_tuples(index_tables["codes"], "*")
    ] == [(n, 48) for n in catalog.ids]

    if tables == "large_dir":
        files_per_table = (
            tmp_path.glob(f"index/*/{name}/part-*") for name in ("codes", "vectors")
        )
        code_bytes, vector_bytes = (
            sum(path.stat().st_size for path in table_files)
            for table_files in files_per_table
        )
        assert code_bytes < vector_bytes / 10
    else:
        with limits(broadcast_bytes=0, task_rows=500, tile_rows=64):
            assert_same_rows(
                collect_dicts(codes.search_vector_codes(spark, *paths)["hits"]), rows
            )
        with pytest.raises(ValueError, match="cannot give 10 products"):
            codes.search_vector_codes(spark, *paths, shortlist=9)


def test_probing_few_compressed_lists_shortlists_nearest_products(
    spark, large_dir, tmp_path, capsys, monkeypatch
):
    stored_index, (queries_path, lists_dir) = build_index_and_corrupt_source(
        spark, build_ann_index, large_dir, tmp_path
    )
    codes.compress_index_lists(spark, lists_dir, f"{tmp_path}/codes")
    original_top_matches = code_search.top_matches

    def explain_top_matches(*args):
        (hits := original_top_matches(*args)).explain("formatted")
        return hits

    monkeypatch.setattr(code_search, "top_matches", explain_top_matches)
    rows = collect_dicts(
        codes.search_vector_codes(spark, queries_path, f"{tmp_path}/codes")["hits"]
    )
    assert_valid_hits(rows, large_dir, load_catalog_vectors(large_dir, zeros=False), 10)
    assert "PushedFilters: [In(list_id" in capsys.readouterr().out
    assert stored_index.as_built.n_probe < stored_index.as_built.centroids.count / 5


def test_probing_expands_on_too_few_candidates_and_is_exact_over_all_lists(
    spark, awkward_dir, tmp_path, limits
):
    assign_index_lists(
        spark,
        PRODUCTS.path(awkward_dir),
        LIST_CENTROIDS.path(awkward_dir),
        f"{tmp_path}/lists",
    )
    codes.compress_index_lists(spark, f"{tmp_path}/lists", f"{tmp_path}/codes")
    catalog = load_catalog_vectors(awkward_dir, zeros=False)
    paths = (SAVED_QUERIES.path(awkward_dir), f"{tmp_path}/codes")
    with limits(broadcast_bytes=0, task_rows=500, tile_rows=64):
        rows = collect_dicts(
            codes.search_vector_codes(spark, *paths, k=len(catalog.ids), n_probe=1)[
                "hits"
            ]
        )
    assert_valid_hits(rows, awkward_dir, catalog, len(catalog.ids))
    with pytest.raises(ValueError, match="n_probe must be at least 1"):
        codes.search_vector_codes(spark, *paths, n_probe=0)


@pytest.mark.parametrize(
    "query",
    [index.search_graph_index, index.search_vector_codes, index.search_coded_lists],
)
def test_empty_catalog_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0

"""Tests for physical plan properties that matter at scale but are not visible in small results."""

import re

import pytest

from nearshelf.functions.scoring import MatchCriteria
from nearshelf.jobs.index import build_ann_index
from nearshelf.operators import joins, search
from nearshelf.operators.list_index import probe_lists
from nearshelf.operators.requests import embed_queries
from nearshelf.plans import catalog, latency
from nearshelf.sources.keyed import BucketedTable
from nearshelf.sources.tables import PRODUCTS, SAVED_QUERIES, SEARCH_REQUESTS
from tests.support import list_data_files, collect_sorted_tuples


@pytest.fixture
def plan_of(spark, capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    yield capture_plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_exact_search_scans_once_and_shuffles_only_partial_top_k(
    spark, small_dir, plan_of
):
    plan = plan_of(
        search.recommend_exact(
            SAVED_QUERIES.load(spark, small_dir), PRODUCTS.load(spark, small_dir)
        )
    )
    assert plan.count("FileScan") == plan.count("Exchange") == 1 and "Join" not in plan
    assert (
        plan.rindex("isnan(price")
        < plan.index("Exchange")
        < plan.index("Partial")
        < plan.index("MapInArrow")
    )


def test_large_query_set_avoids_broadcast_and_cross_join(
    spark, small_dir, limits, plan_of
):
    with limits(broadcast_bytes=10_000):
        plan = plan_of(
            search.exact_top_k(
                SAVED_QUERIES.load(spark, small_dir), PRODUCTS.load(spark, small_dir)
            )
        )
    assert (
        "FlatMapGroupsInArrow" in plan
        and "NestedLoop" not in plan
        and "Cartesian" not in plan
    )


def test_query_texts_are_embedded_once_after_deduplication(spark, small_dir, plan_of):
    plan = plan_of(
        search.extract_query_vectors(
            embed_queries(SEARCH_REQUESTS.load(spark, small_dir)), by="query"
        )
    )
    assert (
        plan.count("embed_partition(") == 1
        and "Aggregate" not in plan
        and "FileScan" not in plan
    )


@pytest.mark.parametrize("folder_per_list", [True, False])
def test_search_reads_only_probed_lists(
    spark, small_dir, tmp_path, limits, plan_of, folder_per_list
):
    pruning_pattern = (
        r"PartitionFilters: \[list_id"
        if folder_per_list
        else r"PushedFilters: \[In\(list_id"
    )
    index = build_ann_index(
        spark, PRODUCTS.path(small_dir), str(tmp_path), folder_per_list=folder_per_list
    ).load()
    query_df = search.extract_query_vectors(SAVED_QUERIES.load(spark, small_dir)).limit(
        1
    )
    broadcast_plan = plan_of(probe_lists(query_df, index, MatchCriteria(10), n_probe=2))
    with limits(broadcast_bytes=0):
        tiled_plan = plan_of(probe_lists(query_df, index, MatchCriteria(10), n_probe=2))
    assert (
        "FlatMapGroupsInArrow" in tiled_plan
        and re.search(pruning_pattern, broadcast_plan)
        and re.search(pruning_pattern, tiled_plan)
    )


def test_few_query_blocks_are_broadcast_separately_without_shuffling_catalog(
    spark, small_dir, limits, plan_of
):
    queries = SAVED_QUERIES.load(spark, small_dir)
    products = PRODUCTS.load(spark, small_dir)
    with limits(broadcast_bytes=150_000):
        hits = search.exact_top_k(queries, products)
    plan = plan_of(hits)
    assert plan.count("MapInArrow") == 3 and plan.count("Exchange") == 1
    assert sorted(hits.collect()) == sorted(
        search.exact_top_k(queries, products).collect()
    )


def test_bucketed_lookup_is_pruned_for_few_hits_and_never_shuffled(
    spark, tmp_path, limits, plan_of, monkeypatch
):
    detail_exprs = (
        "string(id) AS product_id",
        "'n' AS name",
        "'c' AS category",
        "1d AS price",
    )
    lookup = BucketedTable.write(
        spark.range(5000).selectExpr("id AS row_id", *detail_exprs),
        f"{tmp_path}/it's here",
        5000,
    )
    few_hits_df = search.enrich_products(
        spark.createDataFrame([(7,), (7,), (None,)], "row_id bigint"), lookup
    )
    (matching_file_name,) = (
        lookup.rows.where("row_id = 7").select("_metadata.file_name").first()
    )
    # Corrupt the other buckets so that even opening one would fail.
    other_bucket_files = {
        path: path.read_bytes()
        for path in list_data_files(tmp_path)
        if path.name != matching_file_name
    }
    for path, content in other_bucket_files.items():
        path.write_bytes(bytes(len(content)))
    assert (
        other_bucket_files
        and "EqualTo(row_id,7)" in plan_of(few_hits_df)
        and collect_sorted_tuples(few_hits_df, "row_id", "product_id") == [(7, "7")] * 2
    )
    for path, content in other_bucket_files.items():
        path.write_bytes(content)

    lookup_plans = []
    original_join = joins.lookup_join
    monkeypatch.setattr(
        joins,
        "lookup_join",
        lambda *args: lookup_plans.append(plan_of(args[1])) or original_join(*args),
    )
    with limits(broadcast_bytes=0, task_rows=500):
        many_hits_df = search.enrich_products(
            spark.range(9000).selectExpr("IF(id % 3 = 0, 7, id) AS row_id"), lookup
        )
    assert collect_sorted_tuples(many_hits_df, "product_id") == sorted(
        [("7",)] * 3000 + [(str(n),) for n in range(5000) if n % 3]
    )
    (lookup_plan,) = lookup_plans
    assert "Bucketed: true" in lookup_plan and lookup_plan.index(
        "FileScan"
    ) < lookup_plan.index("Exchange")


def test_price_filter_is_pushed_down_and_embedding_column_is_pruned(
    spark, small_dir, plan_of
):
    plan = plan_of(catalog.filter_min_price(spark, small_dir))
    assert "GreaterThan(price,20.0)" in plan and "embedding" not in plan


def test_deduplication_reads_only_required_columns(spark, small_dir, plan_of):
    plan = plan_of(latency.latency_histogram(spark, small_dir))
    assert (
        "ReadSchema: struct<sample_id:bigint,service:string,latency_s:double>" in plan
    )

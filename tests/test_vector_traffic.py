"""Tests for vector shuffle volume and per-task memory usage. All catalogs are synthetic."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import GroupedData
from nearshelf.jobs import embeddings
from nearshelf.jobs.index import build_ann_index
from nearshelf.operators import (
    block_search,
    clustering,
    code_search,
    neighbours,
    similarity_join,
)
from nearshelf.operators.clustering import train_centroids
from nearshelf.operators.reranking import refine_queries
from nearshelf.operators.vectors import repartition_small_scan, sum_over_tasks
from nearshelf.plans import index as index_plans
from nearshelf.session import default_settings
from nearshelf.sources.storage import checkpoint, checkpoint_with_stats
from nearshelf.sources.tables import PRODUCTS, SAVED_QUERIES, SEARCH_REQUESTS
from tests.support import (
    make_clustered_vectors,
    make_df,
    collect_sorted_tuples,
    normalize_rows,
    write_rows,
)

DIM = 16
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def two_cores(spark, monkeypatch):
    """Pin the default parallelism to 2 so that partitioning does not depend on the host's core count."""
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)


@pytest.fixture
def sent(spark, monkeypatch):
    """Record the number of non-null vectors in each DataFrame shuffled by repartition or applyInArrow."""
    counts, df_class = [], type(spark.range(0))
    repartition = df_class.repartition
    apply = GroupedData.applyInArrow

    def record(df):
        counts.extend(
            df.where(f"{name} IS NOT NULL").count()
            for name in {"vector", "unit"} & set(df.columns)
        )

    monkeypatch.setattr(
        df_class, "repartition", lambda df, *args: record(df) or repartition(df, *args)
    )
    monkeypatch.setattr(
        GroupedData,
        "applyInArrow",
        lambda groups, *args: record(groups._df) or apply(groups, *args),
    )
    return counts


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan as text."""
    return lambda df: df.explain() or capsys.readouterr().out


@pytest.fixture
def plain_batches(spark):
    """Temporarily reset the Arrow batch size limit to Spark's default."""
    original_limit = spark.conf.get(MAX_BATCH_BYTES_KEY)
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    yield
    spark.conf.set(MAX_BATCH_BYTES_KEY, original_limit)


def make_product_rows(vectors):
    return [
        {
            "row_id": n,
            "product_id": str(n),
            "category": "home",
            "price": 30.0 + n,
            "embedding": vector,
        }
        for n, vector in enumerate(vectors)
    ]


def make_queries_df(spark, vectors):
    return make_df(
        spark,
        SAVED_QUERIES,
        [{"query_id": n, "query_vec": vector} for n, vector in enumerate(vectors)],
    )


@pytest.mark.parametrize(
    "operator",
    [
        neighbours.variant_pairs,
        neighbours.similar_products,
        neighbours.cheaper_alternatives,
    ],
)
def test_self_join_does_not_replicate_vectors_per_probed_list(spark, sent, operator):
    products = make_df(
        spark, PRODUCTS, make_product_rows(make_clustered_vectors(2500, 5, DIM, 0.3))
    )
    assert operator(products, dim=DIM).count() > 0
    assert 2500 <= sum(sent) < 2.5 * 2500


@pytest.mark.parametrize("misleading", [False, True])
def test_large_shortlist_is_exact_without_a_full_shortlist_per_task(
    spark, monkeypatch, misleading
):
    rng = np.random.default_rng(0)
    k = 2000
    candidate_dfs = []
    rank = similarity_join.rank_matches
    codebooks = rng.standard_normal((4, 256, 4))
    codes = rng.integers(0, 256, (20_000, 4), np.uint8)
    codes_df = spark.createDataFrame(
        pa.table({"row_id": np.arange(len(codes)), "codes": list(map(bytes, codes))})
    )
    index = code_search.CodeIndex(codebooks, codes_df.repartition(8), None, len(codes))
    queries = rng.random((3, DIM))
    queries_df = checkpoint_with_stats(
        make_queries_df(spark, queries).selectExpr("query_id", "query_vec AS vector")
    )
    if misleading:
        monkeypatch.setattr(code_search, "_SAMPLED_AT_MOST", 100)
    monkeypatch.setattr(
        similarity_join,
        "rank_matches",
        lambda *args: candidate_dfs.append(args[0]) or rank(*args),
    )

    actual = collect_sorted_tuples(
        code_search.build_shortlists(queries_df, index, k),
        "query_id",
        "shortlist_rank",
        "row_id",
    )
    scores = (
        normalize_rows(queries)
        @ normalize_rows(codebooks[np.arange(4), codes].reshape(-1, DIM)).T
    ).round(9)
    top_k_ids = np.argsort(-scores, kind="stable")[:, :k]
    assert actual == [
        (query_id, position + 1, row_id)
        for (query_id, position), row_id in np.ndenumerate(top_k_ids)
    ]
    assert misleading or max(df.count() for df in candidate_dfs) < 3 * k * len(queries)


def test_train_centroids_does_not_cache_large_input(spark, monkeypatch):
    vectors = spark.range(40_000).selectExpr(
        "id AS row_id", "array(sin(id), cos(id)) AS vector"
    )
    monkeypatch.setattr(
        type(vectors), "persist", lambda *_: pytest.fail("the vectors were cached")
    )
    assert train_centroids(vectors, 3, dim=2).count == 3


def test_refine_queries_does_not_cache_large_catalog(spark, monkeypatch):
    products = spark.range(40_000).selectExpr(
        "id AS row_id", "array(sin(id), cos(id)) AS embedding"
    )
    monkeypatch.setattr(
        type(products), "persist", lambda *_: pytest.fail("the catalog was cached")
    )
    hits = refine_queries(
        make_queries_df(spark, [[0.0, 1.0]]), products, passes=1, k=1, dim=2
    )
    assert collect_sorted_tuples(hits, "row_id", "similarity", "is_new") == [
        (0, 1.0, False)
    ]


def test_skewed_lists_are_written_to_evenly_sized_files(spark, limits, tmp_path):
    vectors = make_clustered_vectors(2000, 5, DIM, 0.3)
    vectors[500:] = vectors[0]
    catalog = write_rows(tmp_path, PRODUCTS, make_product_rows(vectors))
    with limits(tile_rows=200):
        lists = build_ann_index(spark, catalog, f"{tmp_path}/index", dim=DIM).table(
            "lists"
        )
    rows_per_file = [
        count
        for (count,) in collect_sorted_tuples(
            lists.groupBy("_metadata.file_name").count(), "count"
        )
    ]
    assert sum(rows_per_file) == 2000 and max(rows_per_file) < 400


def test_vector_is_shuffled_to_its_own_zone_once_as_both_query_and_item(
    spark, limits, sent
):
    products = make_df(
        spark, PRODUCTS, make_product_rows(make_clustered_vectors(900, 3, DIM, 0.3))
    )
    columns = "row_id", "rank", "neighbour_row_id", "similarity"
    zoned_result = collect_sorted_tuples(
        neighbours.similar_products(products, dim=DIM), *columns
    )
    assert len(zoned_result) == 9000 and 900 <= sum(sent) < 1.5 * 900
    with limits(tile_rows=4):
        assert (
            collect_sorted_tuples(
                neighbours.similar_products(products, dim=DIM), *columns
            )
            == zoned_result
        )


def test_cheaper_alternatives_shuffles_product_once_as_both_query_and_candidate(
    spark, sent
):
    products = make_df(
        spark, PRODUCTS, make_product_rows(make_clustered_vectors(900, 3, DIM, 0.3))
    )
    pairs = collect_sorted_tuples(
        neighbours.cheaper_alternatives(products, dim=DIM),
        "row_id",
        "alternative_row_id",
    )
    assert [row_id for row_id, _ in pairs] == list(range(1, 900))
    assert all(alternative_id < row_id for row_id, alternative_id in pairs)
    assert 900 <= sum(sent) < 1.5 * 900


def test_training_uses_one_python_worker_and_small_batches(
    spark, plain_batches, monkeypatch, tmp_path, plan_of
):
    passes = []
    original_sum = clustering.sum_over_tasks

    def spy_sum_over_tasks(vectors, statistic):
        passes.append(
            ("EvalPython" in plan_of(vectors), spark.conf.get(MAX_BATCH_BYTES_KEY))
        )
        return original_sum(vectors, statistic)

    monkeypatch.setattr(clustering, "sum_over_tasks", spy_sum_over_tasks)
    catalog = write_rows(
        tmp_path, PRODUCTS, make_product_rows(make_clustered_vectors(200, 4, DIM, 0.3))
    )
    index = build_ann_index(
        spark, catalog, f"{tmp_path}/index", n_lists=9, dim=DIM, lists_per_cell=3
    )
    assert index.table("lists").count() == 200
    assert (
        set(passes) == {(False, "2000k")}
        and spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None
    )


def test_find_candidate_blocks_uses_one_python_worker(spark, plan_of):
    queries = spark.range(1).selectExpr(
        "id AS query_id", "array(0d, 1d) AS vector", "0.9d AS floor"
    )
    blocks = spark.range(4).selectExpr(
        "id AS list_id", "array(sin(id), cos(id)) AS vector", "0.8d AS least_similarity"
    )
    candidates = block_search.find_candidate_blocks(queries, blocks)
    assert "EvalPython" not in plan_of(candidates) and collect_sorted_tuples(
        candidates, "list_id"
    ) == [(0,), (1,)]


def test_names_are_embedded_in_small_batches_without_sorting(
    spark, plain_batches, monkeypatch, tmp_path, plan_of
):
    writes, original_write = [], embeddings.write_new

    def spy_write_new(df, path):
        writes.append(
            ("RoundRobin" in plan_of(df), spark.conf.get(MAX_BATCH_BYTES_KEY))
        )
        return original_write(df, path)

    monkeypatch.setattr(embeddings, "write_new", spy_write_new)
    rows = [
        row | {"name": "quiet kettle"}
        for row in make_product_rows(make_clustered_vectors(200, 4, DIM, 0.3))
    ]
    model = embeddings.train_text_embedder(
        spark, write_rows(tmp_path, PRODUCTS, rows), f"{tmp_path}/model", DIM
    )
    assert (
        set(writes) == {(False, "2000k")}
        and spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None
    )
    assert collect_sorted_tuples(
        model["names"].groupBy("_metadata.file_name").count(), "count"
    ) == [(100,), (100,)]


@pytest.mark.parametrize(
    ("rows", "splits", "tasks"),
    [(1_000_000, 11, 11), (1_000_000, 2, 12), (1000, 11, 12)],
)
def test_large_scan_using_most_cores_is_not_repartitioned(
    spark, monkeypatch, rows, splits, tasks
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    assert (
        repartition_small_scan(
            spark.range(rows, numPartitions=splits).toDF("row_id")
        ).rdd.getNumPartitions()
        == tasks
    )


@pytest.mark.parametrize("splits", [4, 20])
def test_training_task_reads_one_split_regardless_of_split_count(spark, splits):
    vectors = spark.range(50 * splits, numPartitions=splits).selectExpr(
        "array(1d, double(id)) AS vector"
    )

    def one_hot_row_count(batches):
        return np.bincount(
            [sum(len(unit_vectors) for _, unit_vectors in batches)], minlength=1001
        ).astype(np.float64)

    histogram = sum_over_tasks(vectors, one_hot_row_count)
    assert {
        int(row_count): histogram[row_count] for row_count in np.flatnonzero(histogram)
    } == {50: splits}


@pytest.mark.parametrize(
    "query",
    [
        "indexed_exact_top_k",
        "indexed_prefiltered_search",
        "recommend_ann",
        "search_coded_lists",
    ],
)
def test_search_trains_index_with_one_task_per_split(
    spark, monkeypatch, tmp_path, query
):
    vectors = make_clustered_vectors(120, 4, 384, 0.3)
    df_class = type(spark.range(0))
    task_counts = []
    make_df(spark, PRODUCTS, make_product_rows(vectors)).repartition(
        12, "row_id"
    ).write.parquet(PRODUCTS.path(tmp_path))
    make_queries_df(spark, vectors[-2:]).write.parquet(SAVED_QUERIES.path(tmp_path))
    write_rows(
        tmp_path,
        SEARCH_REQUESTS,
        [{"request_id": 1, "service": "slow", "query": "quiet kettle"}],
    )
    original_map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, func, schema):
        if df.columns == ["vector"]:
            task_counts.append(df.rdd.getNumPartitions())
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    with default_settings(spark, {"spark.sql.files.minPartitionNum": "100"}):
        assert getattr(index_plans, query)(spark, str(tmp_path)).count() > 0
    assert task_counts[0] == 12

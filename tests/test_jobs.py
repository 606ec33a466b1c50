"""Tests for batch job outputs, idempotent reruns and recovery from interrupted runs."""

import json
import shutil
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException

from nearshelf import cli
from nearshelf.functions.text import load_stand_in_model
from nearshelf.jobs import catalog, embeddings, index, latency, logs, recommend
from nearshelf.jobs.index_build import BuildSettings
from nearshelf.jobs.index_store import StoredIndex
from nearshelf.jobs.release_store import ReleaseStore
from nearshelf.operators.catalog import product_hash
from nearshelf.operators.embedding import embed_with_model
from nearshelf.plans import catalog_sql, latency_sql, search, search_sql
from nearshelf.sources.ledger import DayPartitionedTable, SnapshotTable
from nearshelf.sources.manifest import checksum
from nearshelf.sources.tables import (
    LATENCY_SAMPLES,
    LIST_CENTROIDS,
    LOAD_RUNS,
    PRODUCT_UPDATES,
    PRODUCTS,
    RESPONSE_LOG,
    SAVED_QUERIES,
    SEARCH_REQUESTS,
)
from tests.support import (
    assert_same_rows,
    load_catalog_vectors,
    list_data_files,
    make_df,
    group_rows,
    deduplicate_rows,
    read_rows,
    collect_dicts,
    run_sql,
    stopping_after,
    collect_sorted_tuples,
    write_rows,
)


def test_missing_column_raises(spark, small_dir, tmp_path):
    PRODUCTS.load(spark, small_dir).drop("price").write.parquet(f"{tmp_path}/raw")
    with pytest.raises(ValueError, match="lacks columns of products: price"):
        catalog.publish_catalog(spark, f"{tmp_path}/raw", f"{tmp_path}/out")


def test_job_rejects_overwriting_its_input(spark, tmp_path):
    out_dir = f"{tmp_path}/with space"
    catalog.generate_catalog(spark, out_dir, count=5, dim=3)
    with pytest.raises(ValueError, match="choose another output folder"):
        catalog.write_catalog(spark, f"{out_dir}/catalog", out_dir)
    assert PRODUCTS.read(spark, f"{out_dir}/catalog").count() == 5


def test_float_embeddings_are_cast_to_double(spark, small_dir, tmp_path):
    products = PRODUCTS.load(spark, small_dir)
    products.withColumn(
        "embedding", products.embedding.cast("array<float>")
    ).write.parquet(f"{tmp_path}/raw")
    outputs = catalog.materialize_unit_vectors(
        spark, f"{tmp_path}/raw", f"{tmp_path}/out"
    )
    unit_vectors = [
        row.unit for row in outputs["unit_vectors"].orderBy("row_id").collect()
    ]
    assert np.allclose(unit_vectors, load_catalog_vectors(small_dir).units)


def test_republishing_overwrites_output_without_data_loss(
    spark, small_dir, awkward_dir, tmp_path
):
    catalog.publish_catalog(spark, PRODUCTS.path(small_dir), str(tmp_path))
    outputs = catalog.publish_catalog(spark, PRODUCTS.path(awkward_dir), str(tmp_path))
    all_rows = collect_dicts(outputs["catalog"]) + collect_dicts(
        outputs["quarantine"].drop("status")
    )
    assert_same_rows(all_rows, read_rows(awkward_dir, PRODUCTS))
    assert collect_sorted_tuples(
        outputs["unit_vectors"], "row_id"
    ) == collect_sorted_tuples(outputs["catalog"], "row_id")


def test_write_catalog_partitions_by_category_and_removes_stale_partitions(
    spark, small_dir, awkward_dir, tmp_path
):
    catalog.write_catalog(
        spark, PRODUCTS.path(small_dir), str(tmp_path), by_category=True
    )
    catalog.write_catalog(
        spark, PRODUCTS.path(awkward_dir), str(tmp_path), by_category=True
    )
    products = read_rows(awkward_dir, PRODUCTS)
    assert len(list(tmp_path.glob("catalog/category_folder=*"))) == len(
        group_rows(products, "category")
    )
    assert_same_rows(
        collect_dicts(PRODUCTS.read(spark, f"{tmp_path}/catalog")), products
    )


def test_recommend_exact_writes_one_json_line_per_request(spark, awkward_dir, tmp_path):
    paths = SEARCH_REQUESTS.path(awkward_dir), PRODUCTS.path(awkward_dir), str(tmp_path)
    recommend.recommend_exact(spark, *paths)
    outputs = recommend.recommend_exact(spark, *paths, k=2, min_price=40)
    responses = [
        json.loads(line)
        for path in list_data_files(tmp_path / "responses")
        for line in path.read_bytes().splitlines()
    ]
    requests = {
        row["request_id"]: row["query"]
        for row in read_rows(awkward_dir, SEARCH_REQUESTS)
    }
    hits = group_rows(collect_dicts(outputs["hits"]), "request_id", "rank")
    assert sorted(response["request_id"] for response in responses) == sorted(
        requests
    ) and 0 < len(hits) < len(requests)
    for response in responses:
        text = requests[response["request_id"]]
        request_hits = hits.get(response["request_id"], [])
        query = "electronics" if text is None else text
        assert response["metadata"] == {
            "query": query,
            "total_time": None,
            "num_results": len(request_hits),
            "optimization": "v1",
        }
        for result, hit in zip(response["results"], request_hits, strict=True):
            fields = ("product_id", "name", "category", "price", "similarity")
            assert result | {"price": float(result["price"])} == {
                name: hit[name] for name in fields
            }
    assert outputs["responses"].where(
        "metadata.num_results = size(results)"
    ).count() == len(responses)
    invalid_count = len(read_rows(awkward_dir, PRODUCTS)) - len(
        load_catalog_vectors(awkward_dir).ids
    )
    assert outputs["summary"].first().skipped_products == invalid_count
    with pytest.raises(ValueError, match="at least 1"):
        recommend.recommend_exact(spark, *paths, k=0)


def test_interrupted_index_build_is_not_visible_to_readers(
    spark, small_dir, awkward_dir, tmp_path
):
    def build_index(data_dir):
        return index.assign_index_lists(
            spark, PRODUCTS.path(data_dir), LIST_CENTROIDS.path(data_dir), str(tmp_path)
        )

    with stopping_after(0):
        build_index(awkward_dir)
    with pytest.raises(FileNotFoundError):
        StoredIndex.open(spark, str(tmp_path))
    build_index(small_dir)
    with stopping_after(0):
        build_index(awkward_dir)
    assert StoredIndex.open(spark, str(tmp_path)).load().members.count() == len(
        load_catalog_vectors(small_dir).ids
    )


def test_rerun_reuses_index_until_catalog_changes(spark, small_dir, tmp_path):
    def run_search(products):
        paths = (
            SEARCH_REQUESTS.path(small_dir),
            write_rows(tmp_path, PRODUCTS, products),
            f"{tmp_path}/index",
        )
        return collect_dicts(
            recommend.recommend_ann(spark, *paths, f"{tmp_path}/out")["hits"]
        )

    products = read_rows(small_dir, PRODUCTS)
    first_hits = run_search(products)
    index_files = list_data_files(tmp_path / "index")
    assert_same_rows(run_search(products[::-1]), first_hits)
    assert list_data_files(tmp_path / "index") == index_files
    remaining_ids = {row["row_id"] for row in products[::2]}
    assert set() < {hit["row_id"] for hit in run_search(products[::2])} <= remaining_ids


def test_fingerprint_changes_when_any_value_changes(spark):
    row = {
        "row_id": 1,
        "product_id": "a",
        "name": "tea",
        "price": 1.0,
        "embedding": [1.0, None],
    }
    changes = [
        {},
        {"row_id": 2},
        {"product_id": "b"},
        {"name": None, "category": "tea"},
        {"price": None},
    ]
    changes += [
        {"embedding": vector}
        for vector in ([None, 1.0], [1.0], [1.0, 2.0], [2.0, 1.0], [], None)
    ]
    catalogs = [[], [row, row], *([row | change] for change in changes)]
    fingerprints = {
        make_df(spark, PRODUCTS, rows).select(checksum(product_hash(2))).first()
        for rows in catalogs
    }
    assert len(fingerprints) == len(catalogs)


def test_settings_change_rebuilds_index_and_interrupted_rebuild_is_ignored(
    spark, small_dir, tmp_path
):
    def sync_and_check_rebuilt(**settings):
        paths = PRODUCTS.path(small_dir), SAVED_QUERIES.path(small_dir), str(tmp_path)
        return (
            index.sync_ann_index(spark, *paths, BuildSettings(**settings))["summary"]
            .first()
            .rebuilt
        )

    assert sync_and_check_rebuilt()
    with stopping_after(0):
        sync_and_check_rebuilt(n_lists=3)
    assert [sync_and_check_rebuilt(n_lists=3), sync_and_check_rebuilt(n_lists=3)] == [
        True,
        False,
    ]
    assert StoredIndex.open(spark, str(tmp_path)).table("centroids").count() == 3


def test_serving_tables_are_published_atomically(
    spark, small_dir, awkward_dir, tmp_path
):
    catalog.build_serving_tables(spark, PRODUCTS.path(small_dir), str(tmp_path))
    with stopping_after(0):
        catalog.build_serving_tables(spark, PRODUCTS.path(awkward_dir), str(tmp_path))
    row_counts = {
        name: table.count()
        for name, table in SnapshotTable(spark, str(tmp_path)).published().items()
    }
    assert row_counts == dict.fromkeys(
        ("vectors", "lookup", "category_index"),
        len(load_catalog_vectors(small_dir).ids),
    )


def test_releases_publish_atomically_stay_readable_and_roll_back(spark, tmp_path):
    def make_product(row_id, category="tea", component=1.0):
        return {"row_id": row_id, "category": category, "embedding": [component]}

    def make_update(day, op, row):
        return row | {
            "update_id": 10 * day + row["row_id"],
            "op": op,
            "changed_at": datetime(2026, 2, day),
        }

    def publish(updates):
        paths = write_rows(
            tmp_path, PRODUCTS, [make_product(1), make_product(2)]
        ), write_rows(tmp_path, PRODUCT_UPDATES, updates)
        return catalog.publish_catalog_releases(spark, *paths, store.folder, dim=1)[
            "releases"
        ]

    def collect_release(release):
        lookup = release["lookup"]
        assert collect_sorted_tuples(
            release["category_index"], "row_id", "category"
        ) == collect_sorted_tuples(lookup, "row_id", "category")
        return collect_sorted_tuples(
            lookup.join(release["vectors"], "row_id", "full"),
            "row_id",
            "category",
            "embedding",
        )

    store = ReleaseStore(spark, f"{tmp_path}/releases")
    initial_updates = [
        make_update(2, "delete", make_product(1)),
        make_update(5, "upsert", make_product(2, None, 2.0)),
        make_update(9, "noop", make_product(1)),
    ]
    all_updates = [*initial_updates, make_update(3, "upsert", make_product(1, "mugs"))]
    publish(initial_updates)
    with stopping_after(1):
        publish(all_updates)
    assert collect_release(store.release()) == [(2, None, [2.0])]
    assert sorted(map(tuple, publish(all_updates).collect())) == [
        (0, None, 2, 1, 2, 0, 0, 0),
        (1, date(2026, 2, 2), 1, 1, 0, 1, 0, 0),
        (2, date(2026, 2, 3), 2, 2, 1, 0, 0, 0),
        (3, date(2026, 2, 5), 2, 2, 0, 0, 1, 1),
    ]
    assert collect_release(store.release(0)) == [(1, "tea", [1.0]), (2, "tea", [1.0])]
    catalog.make_release_current(spark, store.folder, 1)
    assert collect_release(store.release()) == [(2, "tea", [1.0])]
    with pytest.raises(ValueError, match="no release 4"):
        store.make_current(4)


def make_update_batches(awkward_dir):
    """Return the update feed as overlapping, out-of-order batches, one of them duplicated."""
    batch_paths = sorted(map(str, list_data_files(PRODUCT_UPDATES.path(awkward_dir))))
    return [*reversed(batch_paths), batch_paths[1]]


def test_incremental_merges_match_single_merge(spark, awkward_dir, tmp_path):
    def merge(batch_path):
        return catalog.merge_product_updates(
            spark, PRODUCTS.path(awkward_dir), batch_path, str(tmp_path)
        )

    first_batch, *remaining_batches = make_update_batches(awkward_dir)
    initial_df = merge(first_batch)["catalog"]
    initial_count = initial_df.count()
    with stopping_after(0):
        merge(remaining_batches[0])
    assert initial_df.count() == initial_count
    merged_df = [merge(batch_path) for batch_path in remaining_batches][-1]["catalog"]
    expected = run_sql(catalog_sql.MERGED_PRODUCTS, awkward_dir).drop_columns("norm")
    assert_same_rows(collect_dicts(merged_df.drop("embedding")), expected.to_pylist())
    updates = read_rows(awkward_dir, PRODUCT_UPDATES)
    invalid_update_ids = {
        row["update_id"] for row in updates if row["op"] not in ("upsert", "delete")
    }
    assert {
        row.update_id for row in spark.read.parquet(f"{tmp_path}/quarantine").collect()
    } == invalid_update_ids


def test_incrementally_updated_index_matches_full_rebuild(spark, awkward_dir, tmp_path):
    products_path = PRODUCTS.path(awkward_dir)
    centroids_path = LIST_CENTROIDS.path(awkward_dir)
    stored_index = index.assign_index_lists(
        spark, products_path, centroids_path, f"{tmp_path}/updated"
    )
    list_files = list_data_files(f"{stored_index.folder}/lists")
    for batch_path in make_update_batches(awkward_dir):
        churn = index.update_index_lists(spark, batch_path, f"{tmp_path}/updated")[
            "churn"
        ]
    assert (
        churn.where("added + removed > 0").isEmpty()
        and list_data_files(f"{stored_index.folder}/lists") == list_files
    )

    merged = catalog.merge_product_updates(
        spark, products_path, PRODUCT_UPDATES.path(awkward_dir), str(tmp_path)
    )
    merged["catalog"].write.parquet(f"{tmp_path}/new")
    updated_index = stored_index.load()
    rebuilt_index = index.assign_index_lists(
        spark, f"{tmp_path}/new", centroids_path, f"{tmp_path}/fresh"
    ).load()
    assert_same_rows(
        collect_dicts(updated_index.members), collect_dicts(rebuilt_index.members)
    )
    assert_same_rows(
        collect_dicts(updated_index.lookup.drop("update_id")),
        collect_dicts(rebuilt_index.lookup.drop("update_id")),
    )


def test_compaction_preserves_index_and_still_ignores_stale_updates(
    spark, awkward_dir, tmp_path
):
    start = datetime(2026, 2, 2)
    vector = load_catalog_vectors(awkward_dir).rows[0]["embedding"]

    def update_and_compact(*changes):
        rows = [
            {
                "update_id": hour,
                "row_id": row_id,
                "op": op,
                "changed_at": start.replace(hour=hour),
                "embedding": vector,
            }
            for row_id, op, hour in changes
        ]
        index.update_index_lists(
            spark, write_rows(tmp_path, PRODUCT_UPDATES, rows), index_dir
        )
        before = StoredIndex.open(spark, index_dir).load()
        compacted = index.compact_index(spark, index_dir)
        assert_same_rows(
            collect_dicts(compacted.as_built.members), collect_dicts(before.members)
        )
        return collect_sorted_tuples(
            compacted.load().lookup.where("row_id BETWEEN 1001 AND 1003"),
            "row_id",
            "update_id",
        )

    index_dir = f"{tmp_path}/index"
    index.assign_index_lists(
        spark, PRODUCTS.path(awkward_dir), LIST_CENTROIDS.path(awkward_dir), index_dir
    )
    assert update_and_compact(
        (1001, "delete", 5), (1002, "upsert", 6), (1003, "delete", 7)
    ) == [(1002, 6)]
    assert update_and_compact(
        (1001, "upsert", 3), (1002, "delete", 4), (1003, "upsert", 8)
    ) == [(1002, 6), (1003, 8)]


def test_backfill_skips_completed_days_rewrites_partial_day_and_handles_late_requests(
    spark, awkward_dir, tmp_path
):
    def backfill(out_name, rows):
        paths = write_rows(tmp_path, SEARCH_REQUESTS, rows), PRODUCTS.path(awkward_dir)
        return collect_dicts(
            recommend.backfill_responses(spark, *paths, f"{tmp_path}/{out_name}")[
                "responses"
            ]
        )

    requests = read_rows(awkward_dir, SEARCH_REQUESTS)
    first_half = requests[: len(requests) // 2]
    with stopping_after(2):
        backfill("stopped", first_half)
    completed_dir, partial_dir = sorted(tmp_path.glob("stopped/responses/day=*"))
    completed_files = list_data_files(completed_dir)
    work_files = list_data_files(tmp_path / "stopped/work")
    shutil.copy(
        min(list_data_files(partial_dir)), partial_dir / "part=0/part-stray.parquet"
    )
    assert len(backfill("stopped", first_half)) == len(
        deduplicate_rows(first_half, "request_id")
    )
    assert (
        list_data_files(completed_dir) == completed_files
        and list_data_files(tmp_path / "stopped/work") == work_files
    )
    assert_same_rows(backfill("stopped", requests), backfill("whole", requests))


def test_interrupted_and_incremental_latency_merges_match_full_recompute(
    spark, awkward_dir, tmp_path
):
    def merge(rows, **options):
        outputs = latency.merge_daily_latency(
            spark, write_rows(tmp_path, LATENCY_SAMPLES, rows), out_dir, **options
        )
        return collect_dicts(outputs["daily_latency"])

    samples = read_rows(awkward_dir, LATENCY_SAMPLES)
    out_dir = f"{tmp_path}/out"
    expected = run_sql(latency_sql.DAILY_LATENCY, awkward_dir).to_pylist()
    assert 0 < len(merge(samples[::2], through=date(2026, 3, 8))) < len(expected)
    table = DayPartitionedTable(spark, f"{out_dir}/daily_latency")
    initial_delivery_count = len(table.notes()["deliveries"])
    with stopping_after(2):
        merge(samples[::2])
    assert len(table.notes()["deliveries"]) == initial_delivery_count + 2
    assert_same_rows(merge(samples), expected)
    files = list_data_files(out_dir)
    assert_same_rows(merge(samples), expected)
    assert list_data_files(out_dir) == files


def test_cached_texts_are_not_reembedded(spark, awkward_dir, tmp_path):
    for through in (date(2026, 3, 8), date(2026, 3, 8), date(2026, 3, 9), None):
        outputs = embeddings.update_embedding_cache(
            spark, SEARCH_REQUESTS.path(awkward_dir), str(tmp_path), through
        )
    assert_same_rows(
        collect_dicts(outputs["days"]),
        run_sql(search_sql.DAILY_CACHE_USAGE, awkward_dir).to_pylist(),
    )
    expected = run_sql(search_sql.TEXT_VECTORS, awkward_dir).drop_columns("requests")
    assert_same_rows(
        collect_dicts(outputs["cache"].select("query", "query_vec")),
        expected.to_pylist(),
    )
    for incompatible_options in ({"dim": 8}, {"load_model": lambda dim: None}):
        with pytest.raises(ValueError, match="holds vectors of"):
            embeddings.update_embedding_cache(
                spark,
                SEARCH_REQUESTS.path(awkward_dir),
                str(tmp_path),
                **incompatible_options,
            )


def test_run_report_writes_raw_latencies(spark, awkward_dir, tmp_path):
    outputs = latency.run_report(
        spark,
        LATENCY_SAMPLES.path(awkward_dir),
        LOAD_RUNS.path(awkward_dir),
        str(tmp_path),
    )
    assert_same_rows(
        collect_dicts(outputs["raw_latencies"]),
        run_sql(latency_sql.VALID_LATENCIES, awkward_dir).to_pylist(),
    )


def test_malformed_bodies_are_deduplicated_and_quarantined(spark, tmp_path):
    # Synthetic response bodies, some deliberately malformed.
    bodies = [
        None,
        '{"results": []}',
        '{"results": [',
        "<html>",
        '{"results": []} and more',
    ]
    rows = [
        {"response_id": response_id, "body": body}
        for response_id, body in enumerate(bodies)
    ]
    outputs = logs.parse_responses(
        spark, write_rows(tmp_path, RESPONSE_LOG, rows * 2), f"{tmp_path}/out"
    )
    assert (
        collect_sorted_tuples(outputs["quarantine"], "response_id", "body")
        == list(enumerate(bodies))[2:]
    )


def test_each_distinct_query_and_product_name_is_embedded_once(spark, awkward_dir):
    rows = collect_dicts(search.embed_with_model(spark, awkward_dir))
    requests = deduplicate_rows(read_rows(awkward_dir, SEARCH_REQUESTS), "request_id")
    names = [
        row["name"]
        for row in read_rows(awkward_dir, PRODUCTS)
        if row["name"] is not None
    ]
    assert sorted(row["text"] for row in rows) == sorted(
        {*names, *(row["query"] for row in requests)} - {None}
    )
    assert (
        sum(row["requests"] for row in rows),
        sum(row["products"] for row in rows),
    ) == (len(requests), len(names))
    vectors = {row["text"]: np.array(row["vector"]) for row in rows}
    assert (
        vectors["kettle"] @ vectors["Kettle"] == pytest.approx(1)
        and vectors["kettle"] @ vectors["electronics"] < 0.3
    )
    assert all(row["model"].startswith("word-vectors-") for row in rows)


def test_embedding_partition_count_scales_with_text_count(spark):
    texts = spark.range(1000).selectExpr("string(id) AS text")
    assert (
        embed_with_model(
            texts, load_stand_in_model, texts_per_task=2
        ).rdd.getNumPartitions()
        == 500
    )


def test_embedding_retries_transient_errors_and_isolates_rejected_texts(spark):
    def load_flaky_model(dim):
        calls = []

        def model(texts):
            calls.append(texts)
            assert len(texts) <= 4
            if len(calls) % 2:
                raise ConnectionError("try again")
            if "13" in texts:
                raise ValueError("unlucky")
            return [float(text) * np.eye(dim)[0] for text in texts]

        return model

    texts = spark.range(1, 101).selectExpr("string(id) AS text")
    embedded = embed_with_model(
        texts, load_flaky_model, dim=2, batch_size=4, attempts=2, backoff_s=0
    )
    assert collect_sorted_tuples(embedded.where("vector IS NULL"), "text", "error") == [
        ("13", "unlucky")
    ]
    assert embedded.where("vector = array(1d, 0d) AND error IS NULL").count() == 99
    with pytest.raises(PySparkException, match="try again"):
        embed_with_model(
            texts, load_flaky_model, dim=2, batch_size=4, attempts=1
        ).collect()


def test_cli_runs_job_and_prints_summary(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda: spark)
    cli.main(
        [
            "generate-catalog",
            "--out-dir",
            str(tmp_path),
            "--count",
            "32",
            "--dim",
            "4096",
        ]
    )
    summary = json.loads(capsys.readouterr().out)
    assert (summary["products"], summary["max_dim"], summary["vector_mib"]) == (
        32,
        4096,
        1.0,
    )


def test_cli_parses_date_and_callable_arguments():
    parse_args = cli.build_parser().parse_args
    path_args = ["--requests-path", "a", "--products-path", "b", "--out-dir", "c"]
    assert parse_args(
        ["backfill-responses", *path_args, "--through", "2026-02-14"]
    ).through == date(2026, 2, 14)
    assert (
        parse_args(
            ["embed-with-model", *path_args, "--load-model", "json:loads"]
        ).load_model
        is json.loads
    )
    with pytest.raises(SystemExit):
        parse_args(["embed-with-model", *path_args])


def test_cli_embedding_job_loads_trained_model(
    spark, small_dir, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "start_session", lambda: spark)
    common_args = [
        "--products-path",
        PRODUCTS.path(small_dir),
        "--model-dir",
        f"{tmp_path}/model",
    ]
    cli.main(["train-text-embedder", *common_args])
    training_summary = json.loads(capsys.readouterr().out)
    embed_args = [
        "--requests-path",
        SEARCH_REQUESTS.path(small_dir),
        "--out-dir",
        str(tmp_path),
    ]
    cli.main(["embed-with-model", *common_args, *embed_args])
    assert {
        row.model for row in spark.read.parquet(f"{tmp_path}/embeddings").collect()
    } == {training_summary["model"]}

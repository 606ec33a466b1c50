"""Streaming jobs produce the same result regardless of micro-batch boundaries and restarts."""

from datetime import datetime, timedelta

import pytest

from nearshelf.jobs.index import (
    assign_index_lists,
    build_ann_index,
    compact_index,
    update_index_lists,
)
from nearshelf.sources.ledger import AppendLog
from nearshelf.sources.tables import (
    LATENCY_SAMPLES,
    LIST_CENTROIDS,
    PRODUCT_UPDATES,
    PRODUCTS,
    RESPONSE_LOG,
    SAVED_QUERIES,
    SEARCH_REQUESTS,
)
from nearshelf.streaming import catalog, latency, requests
from nearshelf.streaming.runner import TriggerConfig
from tests.support import (
    assert_same_rows,
    load_catalog_vectors,
    append_stream_file,
    read_rows,
    collect_dicts,
    stopping_after,
    collect_sorted_tuples,
    write_rows,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
START_TIME = datetime(2026, 2, 2)


def run_with_injected_failures(run_stream):
    """Fail before a batch commit, then between a commit and Spark's checkpoint, then run to completion."""
    with stopping_after(1):
        run_stream(ONE_FILE_PER_BATCH)
    with stopping_after(0, marked=True):
        run_stream(ONE_FILE_PER_BATCH)
    return run_stream(ONE_FILE_PER_BATCH)


parametrize_streams = pytest.mark.parametrize(
    ("job", "tables"),
    [
        (requests.stream_recommend_exact, (SEARCH_REQUESTS, PRODUCTS)),
        (requests.stream_top_queries, (SEARCH_REQUESTS,)),
        (requests.stream_request_outcomes, (SEARCH_REQUESTS, RESPONSE_LOG)),
        (catalog.stream_running_top_k, (PRODUCTS, SAVED_QUERIES)),
        (catalog.stream_query_alerts, (PRODUCT_UPDATES, SAVED_QUERIES)),
        (latency.stream_latency_windows, (LATENCY_SAMPLES,)),
        (latency.stream_failure_bursts, (LATENCY_SAMPLES,)),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)


@parametrize_streams
def test_restarted_multi_batch_stream_matches_single_batch(
    spark, awkward_dir, tmp_path, job, tables
):
    paths = [table.path(awkward_dir) for table in tables]
    restarted_df = run_with_injected_failures(
        lambda trigger: job(spark, *paths, f"{tmp_path}/stopped", pace=trigger)
    )
    assert len(list(tmp_path.glob("stopped/*/batch=*"))) == 3
    assert_same_rows(
        collect_dicts(restarted_df),
        collect_dicts(job(spark, *paths, f"{tmp_path}/whole")),
    )


def test_missing_column_raises_error(spark, small_dir, tmp_path):
    LATENCY_SAMPLES.load(spark, small_dir).drop("latency_s").write.parquet(
        f"{tmp_path}/raw"
    )
    with pytest.raises(ValueError, match="lacks columns of latency_samples: latency_s"):
        latency.stream_latency_windows(spark, f"{tmp_path}/raw", f"{tmp_path}/out")
    (tmp_path / "nothing yet").mkdir()
    assert LATENCY_SAMPLES.stream(spark, f"{tmp_path}/nothing yet", 1).isStreaming


def test_long_log_is_read_from_few_compacted_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("nearshelf.sources.ledger._STEPS_PER_FOLD", 3)
    log = AppendLog(spark, str(tmp_path), "batch")
    for step in range(14):
        assert log.count() == step
        log.write(step, spark.range(step, step + 1, numPartitions=1))
    assert collect_sorted_tuples(log.read(), "id", "batch") == [
        (step, step) for step in range(14)
    ]
    assert sorted(path.split("/")[-2] for path in log.read().inputFiles()) == [
        "0-9",
        "9-12",
        "batch=12",
        "batch=13",
    ]
    assert collect_sorted_tuples(log.read(2, 8), "id") == [
        (step,) for step in range(2, 8)
    ]


def test_ann_results_are_independent_of_batching(spark, awkward_dir, tmp_path):
    paths = (
        SEARCH_REQUESTS.path(awkward_dir),
        PRODUCTS.path(awkward_dir),
        f"{tmp_path}/index",
    )
    build_ann_index(spark, *paths[1:])
    restarted_df = run_with_injected_failures(
        lambda trigger: requests.stream_recommend_ann(
            spark, *paths, f"{tmp_path}/stopped", pace=trigger
        )
    )
    single_batch_df = requests.stream_recommend_ann(spark, *paths, f"{tmp_path}/whole")
    assert_same_rows(collect_dicts(restarted_df), collect_dicts(single_batch_df))


def test_index_applies_out_of_order_updates_and_quarantines_unknown_ops(
    spark, awkward_dir, tmp_path
):
    for name in ("stopped", "whole"):
        assign_index_lists(
            spark,
            PRODUCTS.path(awkward_dir),
            LIST_CENTROIDS.path(awkward_dir),
            f"{tmp_path}/{name}",
        )
    updates_path = PRODUCT_UPDATES.path(awkward_dir)
    stored_index = run_with_injected_failures(
        lambda trigger: catalog.stream_index_upserts(
            spark, updates_path, f"{tmp_path}/stopped", pace=trigger
        )
    )
    restarted_index = stored_index.load()
    single_batch_index = catalog.stream_index_upserts(
        spark, updates_path, f"{tmp_path}/whole"
    ).load()
    assert_same_rows(
        collect_dicts(restarted_index.members),
        collect_dicts(single_batch_index.members),
    )
    assert_same_rows(
        collect_dicts(restarted_index.lookup), collect_dicts(single_batch_index.lookup)
    )
    updates = read_rows(awkward_dir, PRODUCT_UPDATES)
    invalid_update_ids = {
        row["update_id"] for row in updates if row["op"] not in ("upsert", "delete")
    }
    quarantined_df = catalog.QUARANTINE_OUTPUT.read(spark, stored_index.changes_folder)
    assert sorted(row.update_id for row in quarantined_df.collect()) == sorted(
        invalid_update_ids
    )


def make_deletes(row_ids, hour):
    changed_at = START_TIME.replace(hour=hour)
    return [
        {
            "update_id": row_id,
            "row_id": row_id,
            "op": "delete",
            "changed_at": changed_at,
        }
        for row_id in row_ids
    ]


def list_day_partitions(table_dir):
    return sorted(path.name for path in table_dir.glob("day=*"))


def test_compaction_causes_no_replay_and_stale_updates_are_still_ignored(
    spark, small_dir, tmp_path
):
    index_dir, (first_product, second_product, *_) = (
        f"{tmp_path}/index",
        load_catalog_vectors(small_dir).rows,
    )
    assign_index_lists(
        spark, PRODUCTS.path(small_dir), LIST_CENTROIDS.path(small_dir), index_dir
    )
    catalog.stream_index_upserts(
        spark,
        append_stream_file(
            tmp_path, PRODUCT_UPDATES, make_deletes([first_product["row_id"]], 5)
        ),
        index_dir,
    )
    compact_index(spark, index_dir)
    stale_upsert = first_product | {
        "update_id": -1,
        "op": "upsert",
        "changed_at": START_TIME,
    }
    updates_path = append_stream_file(
        tmp_path,
        PRODUCT_UPDATES,
        [stale_upsert, *make_deletes([second_product["row_id"]], 6)],
    )
    stored_index = catalog.stream_index_upserts(spark, updates_path, index_dir)
    assert stored_index.version == 1
    assert collect_sorted_tuples(
        stored_index.streamed_changes.read(), "batch", "op"
    ) == [(0, "delete"), (1, "delete"), (1, "upsert")]
    assert [
        row_id
        for (row_id,) in collect_sorted_tuples(stored_index.load().members, "row_id")
    ] == load_catalog_vectors(small_dir).ids[2:]


@pytest.mark.parametrize("after_batch", [0, 1])
def test_running_upsert_stream_switches_to_rebuilt_index(
    spark, small_dir, tmp_path, monkeypatch, after_batch
):
    index_dir = f"{tmp_path}/index"
    row_ids = load_catalog_vectors(small_dir).ids
    original_write = AppendLog.write

    def build_index():
        assign_index_lists(
            spark, PRODUCTS.path(small_dir), LIST_CENTROIDS.path(small_dir), index_dir
        )

    def write_then_rebuild(log, step, df):
        original_write(log, step, df)
        if log.folder.endswith("build=0/streamed") and step == after_batch:
            build_index()

    build_index()
    monkeypatch.setattr(AppendLog, "write", write_then_rebuild)
    for row_id in row_ids[:2]:
        updates_path = append_stream_file(
            tmp_path, PRODUCT_UPDATES, make_deletes([row_id], 0)
        )
    stored_index = catalog.stream_index_upserts(
        spark, updates_path, index_dir, ONE_FILE_PER_BATCH
    )
    assert (
        stored_index.version == 1
        and [
            row_id
            for (row_id,) in collect_sorted_tuples(
                stored_index.load().members, "row_id"
            )
        ]
        == row_ids[2:]
    )


def test_running_stream_sees_deletes_committed_between_batches(
    spark, small_dir, tmp_path, monkeypatch
):
    index_dir = f"{tmp_path}/index"
    deleted_ids = set(load_catalog_vectors(small_dir).ids[::2])
    original_write = AppendLog.write

    def write_then_delete(log, step, df):
        original_write(log, step, df)
        if log.folder.endswith("responses") and step == 0:
            update_index_lists(
                spark,
                write_rows(tmp_path, PRODUCT_UPDATES, make_deletes(deleted_ids, 0)),
                index_dir,
            )

    monkeypatch.setattr(AppendLog, "write", write_then_delete)
    for request_id in range(2):
        requests_path = append_stream_file(
            tmp_path, SEARCH_REQUESTS, [{"request_id": request_id}]
        )
    paths = requests_path, PRODUCTS.path(small_dir), index_dir, str(tmp_path)
    responses_df = requests.stream_recommend_ann(spark, *paths, pace=ONE_FILE_PER_BATCH)
    assert sorted(
        deleted_ids.isdisjoint(row_ids)
        for (row_ids,) in responses_df.select("hits.row_id").collect()
    ) == [False, True]


def test_late_failure_merges_bursts_across_midnight_and_rewrites_only_its_partition(
    spark, tmp_path
):
    start = START_TIME - timedelta(seconds=100)

    def ingest_and_get_bursts(*offsets_s):
        rows = [
            {"sample_id": offset_s, "started_at": start + timedelta(seconds=offset_s)}
            for offset_s in offsets_s
        ]
        bursts_df = latency.stream_failure_bursts(
            spark, append_stream_file(tmp_path, LATENCY_SAMPLES, rows), str(tmp_path)
        )
        return [
            ((began_at - start).seconds, failures)
            for began_at, failures in collect_sorted_tuples(
                bursts_df, "began_at", "failures"
            )
        ]

    assert ingest_and_get_bursts(0, 10, 130, 150, 170, 231) == [(130, 3)]
    assert ingest_and_get_bursts(70, 130) == [(0, 6)]
    assert list_day_partitions(tmp_path / "bursts/batch=1") == ["day=2026-02-01"]


def test_late_requests_and_responses_update_outcomes_and_write_only_changed_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("nearshelf.sources.ledger._STEPS_PER_FOLD", 2)

    def make_request(request_id, offset_s):
        return {
            "request_id": request_id,
            "service": "slow",
            "requested_at": START_TIME + timedelta(seconds=offset_s),
        }

    def make_response(response_id, request_id, offset_s, status):
        row = {
            "response_id": response_id,
            "request_id": request_id,
            "service": "slow",
            "http_status": status,
        }
        return row | {"served_at": START_TIME + timedelta(seconds=offset_s)}

    def ingest_and_get_outcomes(new_requests, new_responses):
        paths = append_stream_file(
            tmp_path, SEARCH_REQUESTS, new_requests
        ), append_stream_file(tmp_path, RESPONSE_LOG, new_responses)
        outcomes_df = requests.stream_request_outcomes(spark, *paths, str(tmp_path))
        return collect_sorted_tuples(
            outcomes_df, "request_id", "outcome", "response_id", "delay_s"
        )

    initial_outcomes = ingest_and_get_outcomes(
        [make_request(1, -100), make_request(3, 200_000)],
        [make_response(11, 1, -80, 200), make_response(21, 2, 20, 200)],
    )
    assert initial_outcomes == [(1, "ok", 11, 20.0), (3, "unanswered", None, None)]
    updated_outcomes = ingest_and_get_outcomes(
        [make_request(2, -10)],
        [make_response(12, 1, -95, 500), make_response(13, 1, -101, 200)],
    )
    assert updated_outcomes == [
        (1, "error", 12, 5.0),
        (2, "ok", 21, 30.0),
        (3, "unanswered", None, None),
    ]
    ingest_and_get_outcomes(
        [make_request(request_id, -50) for request_id in range(100, 400)], []
    )
    final_outcomes = ingest_and_get_outcomes(
        [make_request(1, -100)],
        [make_response(11, 1, -80, 200), make_response(22, 2, -9, 204)],
    )
    assert (
        final_outcomes[:3]
        == [updated_outcomes[0], (2, "ok", 22, 1.0), updated_outcomes[2]]
        and len(final_outcomes) == 303
    )
    assert [
        spark.read.parquet(f"{tmp_path}/outcomes/batch={batch}").count()
        for batch in (1, 2, 3)
    ] == [2, 300, 1]


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, small_dir, tmp_path
):
    requests.stream_top_queries(spark, SEARCH_REQUESTS.path(small_dir), str(tmp_path))
    assert "RocksDB" in (tmp_path / "top_queries/_stream/offsets/0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None

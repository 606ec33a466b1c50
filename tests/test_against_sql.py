"""Compare each query that has a deterministic, exact result with its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from nearshelf.plans import (
    catalog,
    catalog_sql,
    index,
    index_sql,
    latency,
    latency_sql,
    logs,
    logs_sql,
    products,
    products_sql,
    search,
    search_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    catalog.read_catalog: catalog_sql.DESCRIBED_PRODUCTS,
    catalog.write_catalog: catalog_sql.DESCRIBED_PRODUCTS,
    catalog.write_catalog_by_category: catalog_sql.DESCRIBED_PRODUCTS,
    catalog.publish_catalog: catalog_sql.PUBLICATION_STATUS,
    catalog.materialize_unit_vectors: catalog_sql.UNIT_VECTORS_WITH_NORMS,
    catalog.build_serving_tables: catalog_sql.SERVING_POSITIONS,
    catalog.catalog_profile: catalog_sql.CATALOG_PROFILE,
    catalog.category_index: catalog_sql.CATEGORY_INDEX,
    catalog.extract_vectors: catalog_sql.SEARCHABLE_VECTORS,
    catalog.l2_normalize: catalog_sql.UNIT_VECTORS,
    catalog.cosine_similarity: catalog_sql.SIMILARITY_TO_CATEGORY,
    catalog.cosine_distance: catalog_sql.DISTANCE_FROM_SNAPSHOT,
    catalog.filter_min_price: catalog_sql.SELLABLE_PRODUCTS,
    catalog.merge_product_updates: catalog_sql.MERGED_PRODUCTS,
    catalog.diff_catalog_versions: catalog_sql.NEWEST_DAY_DIFFERENCES,
    catalog.restore_catalog_version: catalog_sql.PRODUCTS_BEFORE_NEWEST_DAY,
    catalog.publish_catalog_releases: catalog_sql.CATALOG_RELEASES,
    catalog.expire_catalog_releases: catalog_sql.RELEASES_AFTER_EXPIRY,
    catalog.embedding_drift: catalog_sql.EMBEDDING_DRIFT,
    search.recommend_exact: search_sql.REQUEST_RECOMMENDATIONS,
    search.recommend_packed: search_sql.REQUEST_RECOMMENDATIONS,
    search.backfill_responses: search_sql.DAILY_RESPONSES,
    search.recommendation_coverage: search_sql.RECOMMENDATION_COVERAGE,
    search.embed_queries: search_sql.TEXT_VECTORS,
    search.update_embedding_cache: search_sql.DAILY_CACHE_USAGE,
    search.score_all: search_sql.ALL_SCORES,
    search.exact_top_k: search_sql.NEAREST_PRODUCTS,
    search.enrich_products: search_sql.NEAREST_PRODUCTS_WITH_DETAILS,
    search.filter_then_limit: search_sql.OVERFETCHED_RECOMMENDATIONS,
    search.nest_responses: search_sql.NESTED_RESPONSES,
    search.recommend_prefiltered: search_sql.PREFILTERED_RECOMMENDATIONS,
    search.search_within_category: search_sql.NEAREST_WITHIN_CATEGORY,
    search.best_per_category: search_sql.TOP_PRODUCTS_PER_CATEGORY,
    search.radius_search: search_sql.PRODUCTS_WITHIN_RADIUS,
    search.filter_shortfall: search_sql.FILTER_SHORTFALL,
    search.refresh_recommendations: search_sql.RECOMMENDATION_CHANGES,
    search.replay_request_history: search_sql.REPLAYED_REQUESTS,
    index.indexed_exact_top_k: search_sql.NEAREST_PRODUCTS,
    index.indexed_radius_search: search_sql.PRODUCTS_WITHIN_RADIUS,
    index.indexed_prefiltered_search: search_sql.PREFILTERED_RECOMMENDATIONS,
    index.assign_index_lists: index_sql.LIST_ASSIGNMENT,
    index.probe_index_lists: index_sql.NEAREST_IN_PROBED_LISTS,
    index.recall_by_probe_count: index_sql.RECALL_BY_PROBE_COUNT,
    index.update_index_lists: index_sql.INDEX_LIST_CHURN,
    index.update_graph_index: index_sql.UPDATED_GRAPH_PRODUCTS,
    index.update_code_index: index_sql.CODE_CHANGES,
    products.category_outliers: products_sql.CATEGORY_OUTLIERS,
    latency.service_report: latency_sql.SERVICE_REPORT,
    latency.run_report: latency_sql.RUN_REPORT,
    latency.compare_services: latency_sql.RUN_COMPARISONS,
    latency.valid_latencies: latency_sql.VALID_LATENCIES,
    latency.latency_summary: latency_sql.LATENCY_BY_CONCURRENCY,
    latency.latency_percentiles: latency_sql.ENDPOINT_PERCENTILES,
    latency.latency_throughput: latency_sql.ENDPOINT_THROUGHPUT,
    latency.load_test_totals: latency_sql.LOAD_TEST_TOTALS,
    latency.connection_times: latency_sql.CONNECTION_TIMES,
    latency.percentile_ladder: latency_sql.RUN_PERCENTILES,
    latency.latency_by_query: latency_sql.LATENCY_BY_QUERY,
    latency.latency_histogram: latency_sql.LATENCY_HISTOGRAM,
    latency.false_success_audit: latency_sql.FALSE_SUCCESSES,
    latency.build_regressions: latency_sql.BUILD_REGRESSIONS,
    latency.warmup_effect: latency_sql.WARMUP_EFFECT,
    latency.latency_outliers: latency_sql.LATENCY_OUTLIERS,
    latency.merge_daily_latency: latency_sql.DAILY_LATENCY,
    latency.rolling_tail_latency: latency_sql.ROLLING_TAIL_LATENCY,
    latency.peak_in_flight: latency_sql.PEAK_CONCURRENCY,
    latency.failure_streaks: latency_sql.FAILURE_STREAKS,
    logs.parse_responses: logs_sql.SERVED_HITS,
    logs.audit_responses: logs_sql.RESPONSE_VIOLATIONS,
    logs.mirrored_recall: logs_sql.MIRRORED_REQUEST_RECALL,
    logs.served_product_exposure: logs_sql.PRODUCT_EXPOSURE,
    logs.stale_price_audit: logs_sql.STALE_HITS,
    logs.parse_step_traces: logs_sql.STEP_TRACES,
    logs.step_bottlenecks: logs_sql.STEP_BOTTLENECKS,
    streams.stream_recommend_exact: streams_sql.REQUEST_RESPONSES,
    streams.stream_top_queries: streams_sql.DAILY_TOP_QUERIES,
    streams.stream_request_outcomes: streams_sql.REQUEST_OUTCOMES,
    streams.stream_index_upserts: streams_sql.INDEXED_PRODUCTS,
    streams.stream_catalog_merges: streams_sql.ACTIVE_PRODUCTS,
    streams.stream_code_upserts: streams_sql.ENCODED_PRODUCTS,
    streams.stream_running_top_k: streams_sql.TOP_SELLABLE_PRODUCTS,
    streams.stream_query_alerts: streams_sql.QUERY_ALERTS,
    streams.stream_latency_windows: streams_sql.LATENCY_WINDOWS,
    streams.stream_failure_bursts: streams_sql.FAILURE_BURSTS,
}

# Each case is (dataset fixture name, whether to lower the size limits enough to force the large-data code paths).
CASES = {
    "ordinary": ("medium_dir", False),
    "odd": ("odd_dir", False),
    "awkward": ("awkward_dir", False),
    "cramped": ("awkward_dir", True),
    "empty": ("empty_dir", False),
}


@pytest.fixture(scope="module", params=CASES)
def case(request, spark, limits):
    """Return the data directory and a future per selected query. Small queries mostly wait, so run them concurrently."""
    dataset_fixture, use_low_limits = CASES[request.param]
    data_dir = request.getfixturevalue(dataset_fixture)
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["case"] == request.param
    ]

    def run_query(query):
        return query(spark, data_dir).toArrow()

    with (
        limits(broadcast_bytes=0, task_rows=5, tile_rows=24)
        if use_low_limits
        else limits()
    ), ThreadPoolExecutor(4) as pool:
        return data_dir, {
            query: pool.submit(run_query, query) for query in selected_queries
        }


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(case, query, empty_dir):
    data_dir, futures = case
    actual = futures[query].result()
    expected = run_sql(REFERENCE_SQL[query], data_dir)
    assert actual.column_names == expected.column_names
    assert len(actual) > 0 or data_dir == empty_dir
    assert_same_rows(actual.to_pylist(), expected.to_pylist())

"""Streaming jobs over search requests."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from nearshelf.defaults import DIM, MIN_PRICE, TOP_K
from nearshelf.functions.text import ModelLoader, load_stand_in_model
from nearshelf.jobs.index_build import get_or_build_index
from nearshelf.jobs.index_store import StoredIndex
from nearshelf.operators.list_index import ListIndex
from nearshelf.operators.ordering import top_k_per_group
from nearshelf.operators.outcomes import (
    compute_outcome_changes,
    keep_earliest_responses,
    union_request_response_logs,
    outcomes,
)
from nearshelf.operators.requests import (
    approximate_result_lists,
    attach_result_lists,
    count_daily_texts,
    deduplicate_requests,
    embed_distinct_texts,
    exact_result_lists,
)
from nearshelf.sources.ledger import DayPartitionedTable, AppendLog
from nearshelf.sources.storage import SizedCheckpoint, checkpoint
from nearshelf.sources.tables import PRODUCTS, RESPONSE_LOG, SEARCH_REQUESTS
from nearshelf.streaming.runner import StreamOutput, TriggerConfig, run_stream

RESPONSES_OUTPUT = StreamOutput("responses")
TOP_QUERIES_OUTPUT = StreamOutput("top_queries", DayPartitionedTable)
OUTCOMES_OUTPUT = StreamOutput(
    "outcomes",
    partial(AppendLog, condense=lambda df: keep_earliest_responses(df, "batch")),
    outcomes,
)


def _run_response_stream(
    spark: SparkSession,
    requests_path: str,
    out_dir: str,
    search: Callable[[DataFrame], SizedCheckpoint],
    pace: TriggerConfig,
) -> DataFrame | None:
    def build_responses(batch_df: DataFrame, _: int) -> DataFrame:
        batch_df = checkpoint(batch_df)
        return attach_result_lists(batch_df, search(batch_df))

    table = RESPONSES_OUTPUT.ledger(spark, out_dir)
    requests_df = deduplicate_requests(pace.read(spark, SEARCH_REQUESTS, requests_path))
    run_stream(requests_df, table, build_responses, pace)
    return RESPONSES_OUTPUT.read(spark, out_dir)


def stream_recommend_exact(
    spark: SparkSession,
    requests_path: str,
    products_path: str,
    out_dir: str,
    k: int = TOP_K,
    min_price: float = MIN_PRICE,
    load_model: ModelLoader = load_stand_in_model,
    dim: int = DIM,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame | None:
    """Write one response per incoming request using exact search. Every micro-batch scans the catalog."""
    products_df = PRODUCTS.read(spark, products_path)

    def search_exact(requests_df: DataFrame) -> SizedCheckpoint:
        return exact_result_lists(
            embed_distinct_texts(requests_df, load_model, dim),
            products_df,
            k,
            min_price,
            dim,
        )

    return _run_response_stream(spark, requests_path, out_dir, search_exact, pace)


def stream_recommend_ann(
    spark: SparkSession,
    requests_path: str,
    products_path: str,
    index_dir: str,
    out_dir: str,
    k: int = TOP_K,
    min_price: float = MIN_PRICE,
    n_probe: int | None = None,
    load_model: ModelLoader = load_stand_in_model,
    dim: int = DIM,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame | None:
    """Write one response per incoming request using a stored ANN index.

    The index is built first unless it already matches the catalog. Every micro-batch uses the latest
    index state, including changes and versions written since the stream started.
    """
    get_or_build_index(PRODUCTS.read(spark, products_path), index_dir, dim=dim)

    @lru_cache(maxsize=1)
    def load_index(stored_index: StoredIndex, *change_counts: int) -> ListIndex:
        return stored_index.load()

    def search_ann(requests_df: DataFrame) -> SizedCheckpoint:
        stored_index = StoredIndex.open(spark, index_dir)
        index = load_index(stored_index, *stored_index.change_counts())
        return approximate_result_lists(
            embed_distinct_texts(requests_df, load_model, dim),
            index,
            k,
            min_price,
            n_probe,
            dim,
        )

    return _run_response_stream(spark, requests_path, out_dir, search_ann, pace)


def stream_top_queries(
    spark: SparkSession,
    requests_path: str,
    out_dir: str,
    k: int = TOP_K,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame | None:
    """Maintain the ``k`` most frequent queries per day.

    Counts only increase, so a query can enter the top k only in a batch that updates its count. The new
    ranking can therefore be computed from the previous ranking and the updated counts alone.
    """
    table = TOP_QUERIES_OUTPUT.ledger(spark, out_dir)

    def update_top_k(updated_counts_df: DataFrame, _: int) -> DataFrame:
        grouped_candidates = table.with_stored_days(
            checkpoint(updated_counts_df)
        ).groupBy("day", "query")
        latest_counts_df = grouped_candidates.agg(F.max("requests").alias("requests"))
        return top_k_per_group(
            latest_counts_df, ["day"], [desc("requests"), "query"], k
        ).select("day", "rank", "query", "requests")

    counts_df = count_daily_texts(pace.read(spark, SEARCH_REQUESTS, requests_path))
    run_stream(counts_df, table, update_top_k, pace, "update")
    return TOP_QUERIES_OUTPUT.read(spark, out_dir)


def stream_request_outcomes(
    spark: SparkSession,
    requests_path: str,
    responses_path: str,
    out_dir: str,
    timeout_s: int = 30,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame | None:
    """Match each request to its earliest response within the timeout, regardless of arrival order.

    A request is immediately stored as unanswered, and any response within the timeout can update its
    outcome. Nothing waits for the timeout to expire, so the table is correct for all data received so far.
    The output table is the stream's only state, and each batch appends only the outcomes it changes.
    """
    table = OUTCOMES_OUTPUT.ledger(spark, out_dir)
    requests_df = pace.read(spark, SEARCH_REQUESTS, requests_path)
    responses_df = pace.read(spark, RESPONSE_LOG, responses_path)

    def merge_batch(batch_df: DataFrame, _: int) -> DataFrame:
        return compute_outcome_changes(batch_df, table.read(), timeout_s)

    run_stream(
        union_request_response_logs(requests_df, responses_df, timeout_s),
        table,
        merge_batch,
        pace,
    )
    return OUTCOMES_OUTPUT.read(spark, out_dir)

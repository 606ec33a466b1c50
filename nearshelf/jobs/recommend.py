"""Jobs that generate recommendations for search requests and saved queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from nearshelf.defaults import APPROXIMATE_LABEL, DIM, EXACT_LABEL, MIN_PRICE, TOP_K
from nearshelf.functions.scoring import validate_k
from nearshelf.functions.text import ModelLoader, load_stand_in_model, model_name
from nearshelf.jobs import Results
from nearshelf.jobs.index_build import get_or_build_index
from nearshelf.operators import packed, search, updates
from nearshelf.operators.replay import replay_requests
from nearshelf.operators.requests import (
    approximate_result_lists,
    attach_result_lists,
    exact_result_lists_with_count,
    deduplicate_requests,
    embed_distinct_texts,
    exact_result_lists,
    build_responses,
    render_response_lines,
    collect_result_lists,
)
from nearshelf.sources.ledger import SnapshotTable, AppendLog, count_rows_per_day
from nearshelf.sources.storage import (
    SizedCheckpoint,
    checkpoint,
    run_concurrently,
    list_dir,
    checkpoint_with_stats,
    write_json_lines,
    write_new,
    write_table,
    write_tables,
)
from nearshelf.sources.tables import (
    PRODUCT_UPDATES,
    PRODUCTS,
    SAVED_QUERIES,
    SEARCH_REQUESTS,
)


def _write_responses(
    requests: DataFrame,
    lists: SizedCheckpoint,
    out_dir: str,
    optimization: str,
    mode: str = "overwrite",
) -> Results:
    requests = deduplicate_requests(requests)
    path = f"{out_dir}/responses"
    render_response_lines(requests, lists, optimization).write.mode(mode).text(path)
    request_results = attach_result_lists(requests, lists)
    return {
        "responses": requests.sparkSession.read.schema(
            build_responses(request_results, "request_id").schema
        ).json(path),
        "hits": request_results.selectExpr("request_id", "inline(hits)"),
    }


def recommend_exact(
    spark: SparkSession,
    requests_path: str,
    products_path: str,
    out_dir: str,
    k: int = TOP_K,
    min_price: float = MIN_PRICE,
    load_model: ModelLoader = load_stand_in_model,
    dim: int = DIM,
) -> Results:
    """Run exact search for each text request and write the responses as JSON Lines.

    The summary reports how many products were skipped because of unusable vectors.
    """
    validate_k(k)
    requests = SEARCH_REQUESTS.read(spark, requests_path)
    products = PRODUCTS.read(spark, products_path)
    result_lists, num_searched = exact_result_lists_with_count(
        embed_distinct_texts(requests, load_model, dim), products, k, min_price, dim
    )
    summary = products.selectExpr(
        "count(*) AS products", f"count(*) - {num_searched} AS skipped_products"
    )
    outputs = run_concurrently(
        spark,
        answered=lambda: _write_responses(requests, result_lists, out_dir, EXACT_LABEL),
        counted=lambda: write_tables(out_dir, summary=summary),
    )
    return outputs["answered"] | outputs["counted"]


def recommend_packed(
    spark: SparkSession,
    requests_path: str,
    packed_dir: str,
    out_dir: str,
    k: int = TOP_K,
    min_price: float = MIN_PRICE,
    load_model: ModelLoader = load_stand_in_model,
) -> Results:
    """Run exact search on the latest packed catalog for each text request and write the responses as JSON Lines.

    The output directory must not already contain responses.
    """
    validate_k(k)
    requests, (version_dir, metadata) = (
        SEARCH_REQUESTS.read(spark, requests_path),
        SnapshotTable(spark, packed_dir).last(),
    )
    query_vectors = embed_distinct_texts(requests, load_model, metadata["dim"])
    catalog = spark.read.parquet(f"{version_dir}/catalog")
    hits = packed.recommend_packed(
        query_vectors, catalog, k, min_price, by="query", dim=metadata["dim"]
    )
    return _write_responses(
        requests,
        collect_result_lists(hits, "query"),
        out_dir,
        EXACT_LABEL,
        "errorifexists",
    )


def recommend_ann(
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
    reread: bool = False,
) -> Results:
    """Run approximate search for each text request, building the stored index first if it is missing or stale.

    Only catalog files not yet tracked by the index are read, unless ``reread`` forces a full scan.
    """
    validate_k(k)
    requests = SEARCH_REQUESTS.read(spark, requests_path)
    stored_index = get_or_build_index(
        PRODUCTS.read(spark, products_path), index_dir, dim=dim, reread=reread
    )
    result_lists = approximate_result_lists(
        embed_distinct_texts(requests, load_model, dim),
        stored_index.load(),
        k,
        min_price,
        n_probe,
        dim,
    )
    return _write_responses(requests, result_lists, out_dir, APPROXIMATE_LABEL)


def answer_saved_queries(
    spark: SparkSession,
    queries_path: str,
    products_path: str,
    out_dir: str,
    k: int = TOP_K,
    min_price: float = MIN_PRICE,
    dim: int = DIM,
) -> Results:
    """Run exact search for each precomputed query vector and write the responses as JSON Lines."""
    queries = SAVED_QUERIES.read(spark, queries_path)
    products = PRODUCTS.read(spark, products_path)
    result_lists = collect_result_lists(
        search.recommend_exact(queries, products, k, min_price, dim=dim)
    )
    query_results = attach_result_lists(
        queries.select("query_id", "query"), result_lists, "query_id"
    )
    responses = build_responses(query_results, "query_id", optimization=EXACT_LABEL)
    return {"responses": write_json_lines(responses, f"{out_dir}/responses")}


def backfill_responses(
    spark: SparkSession,
    requests_path: str,
    products_path: str,
    out_dir: str,
    through: date | None = None,
    k: int = TOP_K,
    min_price: float = MIN_PRICE,
    load_model: ModelLoader = load_stand_in_model,
    dim: int = DIM,
) -> Results:
    """Backfill responses for the request history, partitioned by day. Reruns skip completed days.

    The requests for pending days and their result lists are staged first, using a single catalog
    scan. Each day is then committed separately, so a failure loses at most one day's work. If a
    completed day has late-arriving requests, responses are appended for the new requests only.
    """
    requests = SEARCH_REQUESTS.read(spark, requests_path).withColumn(
        "day", expr("date(requested_at)")
    )
    row_counts = count_rows_per_day(
        requests if through is None else requests.where(col("day") <= through)
    )
    responses_dir = f"{out_dir}/responses"
    staging = SnapshotTable(spark, f"{out_dir}/work")

    def get_day_log(day: date | str) -> AppendLog:
        return AppendLog(spark, f"{responses_dir}/day={day}", "part")

    pending_counts = {
        str(day): row_count
        for day, row_count in row_counts.items()
        if row_count != get_day_log(day).notes().get("requests")
    }
    settings = [products_path, k, min_price, model_name(load_model), dim]
    staged_metadata = staging.notes()
    if (
        staged_metadata.get("settings") != settings
        or not pending_counts.items() <= staged_metadata["days"].items()
    ):
        pending_requests = requests.where(
            col("day").isin(*map(date.fromisoformat, pending_counts))
        )
        version = staging.count()
        pending_requests = write_table(
            deduplicate_requests(pending_requests, "day"),
            f"{staging.path(version)}/requests",
            "day",
        )
        query_vectors = embed_distinct_texts(pending_requests, load_model, dim)
        products = PRODUCTS.read(spark, products_path)
        staging.publish(
            {
                "lists": exact_result_lists(
                    query_vectors, products, k, min_price, dim
                ).rows
            },
            settings=settings,
            days=pending_counts,
        )

    staging_dir = staging.path(staging.count() - 1)
    result_lists = checkpoint_with_stats(spark.read.parquet(f"{staging_dir}/lists"))

    def build_batch_responses(batch: DataFrame) -> DataFrame:
        return build_responses(
            attach_result_lists(batch, result_lists),
            "request_id",
            optimization=EXACT_LABEL,
        )

    for day, row_count in pending_counts.items():
        day_log = get_day_log(day)
        pending_requests = spark.read.schema("request_id bigint, query string").parquet(
            f"{staging_dir}/requests/day={day}"
        )
        if (existing_responses := day_log.read()) is not None:
            pending_requests = pending_requests.join(
                existing_responses.select("request_id"), "request_id", "anti"
            )
        day_log.write(
            day_log.count(), build_batch_responses(pending_requests), requests=row_count
        )

    day_logs = (
        get_day_log(name.removeprefix("day="))
        for name in list_dir(spark, responses_dir)
    )
    if paths := [
        day_log.path(part) for day_log in day_logs for part in range(day_log.count())
    ]:
        return {
            "responses": spark.read.option("basePath", responses_dir)
            .parquet(*paths)
            .drop("part")
        }
    return {
        "responses": build_batch_responses(requests.limit(0)).withColumn(
            "day", expr("date(NULL)")
        )
    }


def refresh_recommendations(
    spark: SparkSession,
    queries_path: str,
    products_path: str,
    updates_path: str,
    out_dir: str,
    k: int = TOP_K,
    min_price: float = MIN_PRICE,
    dim: int = DIM,
) -> Results:
    """Write each saved query's results for the updated catalog, and their diff against the previous results."""
    queries = SAVED_QUERIES.read(spark, queries_path)
    products = PRODUCTS.read(spark, products_path)
    change_feed = PRODUCT_UPDATES.read(spark, updates_path)
    combined_hits = checkpoint(
        updates.recommend_before_and_after(
            queries, products, change_feed, k, min_price, dim
        )
    )
    old_hits, new_hits = (
        combined_hits.where(col("catalog") == name).drop("catalog")
        for name in ("old", "new")
    )
    return write_tables(
        out_dir, lists=new_hits, changes=updates.compare_lists(old_hits, new_hits)
    )


def replay_request_history(
    spark: SparkSession,
    requests_path: str,
    products_path: str,
    updates_path: str,
    out_dir: str,
    k: int = TOP_K,
    min_price: float = MIN_PRICE,
    load_model: ModelLoader = load_stand_in_model,
    dim: int = DIM,
) -> Results:
    """Replay each past request against the point-in-time catalog and write how the snapshot's results differ.

    The summary counts the requests that would get wrong results from a service that only loads its catalog at startup.
    The output directory must not already contain a replay.
    """
    requests = SEARCH_REQUESTS.read(spark, requests_path)
    products = PRODUCTS.read(spark, products_path)
    change_feed = PRODUCT_UPDATES.read(spark, updates_path)
    result_lists = replay_requests(
        requests, products, change_feed, k, min_price, load_model, dim
    )
    replayed = write_new(result_lists, f"{out_dir}/replayed")
    summary = replayed.selectExpr(
        "count(*) AS requests", "count_if(missed + outdated > 0) AS with_wrong_products"
    )
    return {"replayed": replayed, "summary": summary}

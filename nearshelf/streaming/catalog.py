"""Streaming jobs over products and product updates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from nearshelf.defaults import DIM, MIN_PRICE, TOP_K
from nearshelf.functions.scoring import MatchCriteria
from nearshelf.jobs import Results
from nearshelf.jobs.code_store import StoredCodeIndex
from nearshelf.jobs.feeds import Feed
from nearshelf.jobs.index_store import StoredIndex
from nearshelf.operators import search, updates
from nearshelf.operators.catalog import filter_min_price
from nearshelf.operators.ordering import deduplicate_log
from nearshelf.operators.similarity_join import rank_matches, similarity_join
from nearshelf.operators.vectors import extract_product_vectors
from nearshelf.sources.buckets import ROWS_PER_BUCKET, BucketTable
from nearshelf.sources.ledger import SnapshotTable
from nearshelf.sources.storage import checkpoint, list_dir, read_parquet_dirs
from nearshelf.sources.tables import PRODUCT_UPDATES, PRODUCTS, SAVED_QUERIES
from nearshelf.streaming.runner import (
    StreamOutput,
    TriggerConfig,
    run_foreach_batch,
    run_stream,
)

QUARANTINE_OUTPUT = StreamOutput(
    "quarantine", view=lambda df: df.dropDuplicates(["update_id"])
)
TOP_PRODUCTS_OUTPUT = StreamOutput("best_products", SnapshotTable)
ALERTS_OUTPUT = StreamOutput("alerts")


def stream_index_upserts(
    spark: SparkSession,
    updates_path: str,
    index_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StoredIndex:
    """Apply product updates, which may arrive out of order, to a stored index and its product lookup.

    The inverted lists and the lookup read the same change log, so they stay consistent. Deletes are
    stored as tombstones, so a late, older upsert cannot restore a product. Compaction does not affect
    the stream, even while it runs. A rebuild creates new lists: the stream detects this on its next
    batch or restart and replays the whole feed into them.
    """
    while True:
        index = StoredIndex.open(spark, index_dir)
        try:
            _apply_index_updates(
                index, pace.read(spark, PRODUCT_UPDATES, updates_path), pace
            )
        except StreamingQueryException:
            if not _was_rebuilt(index):
                raise
        if not _was_rebuilt(index):
            return StoredIndex.open(spark, index_dir)


def _was_rebuilt(index: StoredIndex) -> bool:
    return (
        StoredIndex.open(index.spark, index.index_dir).first_of_build
        != index.first_of_build
    )


def _apply_index_updates(
    index: StoredIndex, updates_df: DataFrame, pace: TriggerConfig
) -> None:
    """Stream updates into the change log of one index build, failing if the index is rebuilt."""
    quarantine_table = QUARANTINE_OUTPUT.ledger(index.spark, index.changes_folder)

    def compute_changes(batch_df: DataFrame, batch_id: int) -> DataFrame:
        if _was_rebuilt(index):
            raise RuntimeError(f"the index in {index.index_dir} was rebuilt")
        if not quarantine_table.is_finished(batch_id):
            quarantine_table.write(batch_id, updates.find_unknown_op_updates(batch_df))
        return index.changes_from(batch_df)

    run_stream(updates_df, index.streamed_changes, compute_changes, pace)


def _merge_batches(
    updates_df: DataFrame,
    folder: str,
    merge_fn: Callable[[DataFrame], object],
    pace: TriggerConfig,
) -> DataFrame:
    """Pass each micro-batch to the idempotent ``merge_fn`` and return all updates quarantined so far."""
    spark = updates_df.sparkSession
    quarantine_path = f"{folder}/rejected_updates"

    def process_batch(batch_df: DataFrame, _: int) -> None:
        checkpointed_df = checkpoint(batch_df)
        if not (
            unknown_ops_df := updates.find_unknown_op_updates(checkpointed_df)
        ).isEmpty():
            unknown_ops_df.write.parquet(quarantine_path, mode="append")
        merge_fn(checkpointed_df)

    run_foreach_batch(updates_df, folder, process_batch, pace)
    existing_paths = [quarantine_path] if list_dir(spark, quarantine_path) else []
    return read_parquet_dirs(
        spark, PRODUCT_UPDATES.schema, existing_paths
    ).dropDuplicates(["update_id"])


def stream_catalog_merges(
    spark: SparkSession,
    products_path: str,
    updates_path: str,
    out_dir: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    pace: TriggerConfig = TriggerConfig(),
) -> Results:
    """Merge product updates, which may arrive out of order, into the catalog, with one version per micro-batch.

    The first run loads the snapshot, unless the directory already contains a merged catalog. A batch rewrites
    only the hash buckets in which an update supersedes the stored state. A batch with no such update, such as
    one replayed after a restart, creates no version. No other job may add versions while the stream runs.
    """
    catalog_table = BucketTable(
        spark, f"{out_dir}/catalog", rows_per_bucket=rows_per_bucket
    )
    if catalog_table.count() == 0:
        snapshot_df = PRODUCTS.read(spark, products_path)
        catalog_table.replace(
            updates.snapshot_to_changes(snapshot_df), snapshot_df.count()
        )

    def merge_batch(batch_df: DataFrame) -> None:
        feed = Feed.for_catalog(catalog_table, batch_df)
        if feed.ids.count:
            catalog_table.rewrite(
                feed.winners,
                lambda state_df: updates.merge_changes(state_df, feed.winners),
            )

    quarantine_df = _merge_batches(
        pace.read(spark, PRODUCT_UPDATES, updates_path), out_dir, merge_batch, pace
    )
    return {
        "catalog": updates.live_products(catalog_table.read()),
        "quarantine": quarantine_df,
    }


def stream_code_upserts(
    spark: SparkSession,
    updates_path: str,
    index_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> Results:
    """Apply product updates, which may arrive out of order, to a stored code index, with one layer per micro-batch.

    A batch with no new changes, such as one replayed after a restart, creates no version. No other job
    may add versions while the stream runs. If the index is rebuilt, a running stream fails on its next
    batch, and the next run replays the whole feed.
    """
    build_id = StoredCodeIndex.open(spark, index_dir).build
    stream_dir = f"{index_dir}/streams/build={build_id}"

    def merge_batch(batch_df: DataFrame) -> None:
        stored_index = StoredCodeIndex.open(spark, index_dir)
        if stored_index.build != build_id:
            raise RuntimeError(
                f"the index in {index_dir} was built anew; start the stream again"
            )
        stored_index.merge(batch_df)

    quarantine_df = _merge_batches(
        pace.read(spark, PRODUCT_UPDATES, updates_path), stream_dir, merge_batch, pace
    )
    return StoredCodeIndex.open(spark, index_dir).tables | {"quarantine": quarantine_df}


def stream_running_top_k(
    spark: SparkSession,
    products_path: str,
    queries_path: str,
    out_dir: str,
    k: int = TOP_K,
    min_price: float = MIN_PRICE,
    dim: int = DIM,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame | None:
    """Maintain the top ``k`` products that pass the price filter for each saved query as the catalog streams in.

    Each product is scored once; a batch's top matches are then merged with the stored results and reranked.
    """
    table = TOP_PRODUCTS_OUTPUT.ledger(spark, out_dir)
    criteria = MatchCriteria(k)
    query_vectors_df = search.extract_query_vectors(
        SAVED_QUERIES.read(spark, queries_path), dim=dim
    )

    def update_top_k(batch_df: DataFrame, _: int) -> DataFrame:
        product_vectors_df = extract_product_vectors(
            filter_min_price(batch_df, min_price), "product_id", dim=dim
        )
        matches_df = similarity_join(query_vectors_df, product_vectors_df, criteria)
        if previous_df := table.read():
            matches_df = matches_df.unionByName(previous_df.drop("rank"))
        return rank_matches(matches_df, criteria).select(
            "query_id", "rank", "row_id", "product_id", "similarity"
        )

    run_stream(
        PRODUCTS.stream(spark, products_path, pace.files_per_batch),
        table,
        update_top_k,
        pace,
    )
    return TOP_PRODUCTS_OUTPUT.read(spark, out_dir)


def stream_query_alerts(
    spark: SparkSession,
    updates_path: str,
    queries_path: str,
    out_dir: str,
    min_similarity: float = 0.6,
    dim: int = DIM,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame | None:
    """Append an alert when a new or updated product is similar to a saved query and above its minimum price."""
    queries_df = SAVED_QUERIES.read(spark, queries_path)
    raw_updates_df = pace.read(spark, PRODUCT_UPDATES, updates_path)
    updates_df = deduplicate_log(
        raw_updates_df,
        ["update_id"],
        "row_id",
        "op",
        "changed_at",
        "price",
        "embedding",
    )

    def find_alerts(batch_df: DataFrame, _: int) -> DataFrame:
        return search.find_matching_updates(
            queries_df, checkpoint(batch_df), min_similarity, dim
        )

    run_stream(updates_df, ALERTS_OUTPUT.ledger(spark, out_dir), find_alerts, pace)
    return ALERTS_OUTPUT.read(spark, out_dir)

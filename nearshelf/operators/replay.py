"""Point-in-time exact search of the catalog as of each request's timestamp.

Products that never change are scored once per query text, and their k-th best similarity is a lower bound
for all other candidates. Each version of a changing product has a validity interval. For each text and time
window, the top few dozen versions that overlap the window are fetched. A request is resolved if k of them
are valid at its timestamp, or if there are no further candidates. Unresolved requests are retried with much
narrower windows, down to a single timestamp in the worst case.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    lit,
    size,
)

from nearshelf.defaults import DIM, MIN_PRICE, TOP_K
from nearshelf.functions.matrices import to_numeric_array
from nearshelf.functions.scalars import to_epoch_micros, price_above
from nearshelf.functions.scoring import MatchCriteria
from nearshelf.functions.text import ModelLoader, load_stand_in_model
from nearshelf.operators.joins import lookup_join
from nearshelf.operators.ordering import first_row_per_group, add_preceding_aggregates
from nearshelf.operators.requests import deduplicate_requests, embed_distinct_texts
from nearshelf.operators.search import extract_query_vectors
from nearshelf.operators.similarity_join import top_matches
from nearshelf.operators.updates import IS_KNOWN_OP
from nearshelf.operators.vectors import extract_product_vectors
from nearshelf.sources.storage import (
    SizedCheckpoint,
    checkpoint,
    prepare_for_checkpoint,
    checkpoint_with_stats,
)

_VERSIONS_PER_RANK = 6
_NARROWING_FACTOR = 256
_ALWAYS, _FOR_EVER = -(2**63), 2**63 - 1
# Sorts by descending similarity. A product has one valid version at a time, so fields after row_id never break ties.
_HIT_FIELDS = "-similarity AS order, row_id, sellable, since, until"


def compute_validity_intervals(updates: DataFrame) -> DataFrame:
    """Return ``row_id``, ``update_id`` and ``[since, until)`` in epoch microseconds for each update that takes effect."""
    update_times = updates.where(IS_KNOWN_OP).select(
        "row_id", to_epoch_micros("changed_at").alias("since"), "update_id"
    )
    effective_updates = update_times.groupBy("row_id", "since").agg(
        F.max("update_id").alias("update_id")
    )
    with_next_change = add_preceding_aggregates(
        checkpoint_with_stats(effective_updates),
        ["row_id"],
        [desc("since")],
        later=(F.max, -col("since")),
    )
    return with_next_change.select(
        "row_id",
        "update_id",
        "since",
        coalesce(-col("later"), lit(_FOR_EVER)).alias("until"),
    )


def _overlaps_window(windows: pa.Table, versions: pa.Table) -> np.ndarray:
    window_start, window_end = (
        to_numeric_array(windows[name])[:, None] for name in ("first", "last")
    )
    return (to_numeric_array(versions["since"]) <= window_end) & (
        to_numeric_array(versions["until"]) > window_start
    )


def _add_point_in_time_hits(
    requests: SizedCheckpoint,
    query_vectors: SizedCheckpoint,
    versions: DataFrame,
    k: int,
) -> DataFrame:
    """Add the top ``k`` ``versions`` that are valid at each request's timestamp and score at least its query's ``floor``."""
    match = MatchCriteria(
        _VERSIONS_PER_RANK * k, at_least="floor", where=(_overlaps_window,)
    )
    start, end = (requests.aggregates[name] or 0 for name in ("start", "end"))
    resolved_dfs, window_size = [], end - start + 1
    while True:
        windowed = requests.rows.withColumn(
            "window", expr(f"(query, (moment - {start}L) div {window_size}L AS number)")
        )
        windows = windowed.groupBy("window", "query").agg(
            F.min("moment").alias("first"), F.max("moment").alias("last")
        )
        top_versions = (
            top_matches(
                lookup_join(windows, query_vectors, ["query"]).drop("query"),
                versions,
                match,
                "window",
            )
            .groupBy("window")
            .agg(expr(f"sort_array(collect_list(({_HIT_FIELDS}))) AS best"))
        )
        valid_hits_sql = "filter(coalesce(best, array()), hit -> hit.since <= moment AND moment < hit.until)"
        with_hits = lookup_join(windowed, top_versions, ["window"], "left")
        with_hits = with_hits.withColumn(
            "changing", expr(f"slice({valid_hits_sql}, 1, {k})")
        )
        needs_retry = expr(f"array_size(best) <=> {match.k} AND size(changing) < {k}")
        resolved_dfs.append(
            with_hits.where(~needs_retry).select("request_id", "query", "changing")
        )
        requests = checkpoint_with_stats(
            prepare_for_checkpoint(
                with_hits.where(needs_retry).select(*requests.rows.columns),
                len(resolved_dfs),
            )
        )
        if requests.count == 0:
            return reduce(DataFrame.union, resolved_dfs)
        window_size = max(1, window_size // _NARROWING_FACTOR)


def _sellable_ids(hits_sql: str, k: int) -> Column:
    return expr(
        f"filter(slice(sort_array({hits_sql}), 1, {k}), hit -> hit.sellable).row_id"
    )


def replay_requests(
    requests: DataFrame,
    products: DataFrame,
    updates: DataFrame,
    k: int = TOP_K,
    min_price: float = MIN_PRICE,
    load_model: ModelLoader = load_stand_in_model,
    dim: int = DIM,
) -> DataFrame:
    """Return each request's exact recommendations as ``row_ids``, applying all updates at or before its timestamp.

    The results are compared with those of a service that never reloads the snapshot: ``missed`` counts
    the products it would omit, and ``outdated`` those it would wrongly return.
    """
    match = MatchCriteria(k, per="changes")
    timestamped_requests = deduplicate_requests(
        requests, to_epoch_micros("requested_at").alias("moment")
    )
    checkpointed_requests = checkpoint_with_stats(
        timestamped_requests, start=F.min("moment"), end=F.max("moment")
    )
    query_vectors = checkpoint_with_stats(
        extract_query_vectors(
            embed_distinct_texts(checkpointed_requests.rows, load_model, dim),
            by="query",
            dim=dim,
        )
    )

    intervals = checkpoint(compute_validity_intervals(updates))
    is_sellable = price_above(min_price).eqNullSafe(True).alias("sellable")
    first_changes = intervals.groupBy("row_id").agg(F.min("since").alias("until"))
    snapshot = lookup_join(
        extract_product_vectors(products, is_sellable, dim=dim),
        first_changes,
        ["row_id"],
        "left",
    ).withColumns(
        {
            "changes": isnotnull("until"),
            "since": lit(_ALWAYS),
            "until": coalesce("until", lit(_FOR_EVER)),
        }
    )
    snapshot_hits = checkpoint_with_stats(
        top_matches(query_vectors, snapshot, match, "query")
        .groupBy("query")
        .agg(
            expr(
                f"collect_list(({_HIT_FIELDS})) FILTER (WHERE NOT changes) AS lasting"
            ),
            _sellable_ids(f"collect_list(({_HIT_FIELDS}))", k).alias("stale_ids"),
            expr(f"max(similarity) FILTER (WHERE NOT changes AND rank = {k}) AS floor"),
        )
    )

    upserts = extract_product_vectors(
        updates.where("op = 'upsert'"), "update_id", is_sellable, dim=dim
    )
    upsert_versions = lookup_join(
        first_row_per_group(upserts, ["update_id"], ["row_id"]),
        intervals.drop("row_id"),
        ["update_id"],
    )
    versions = checkpoint(
        snapshot.where("changes")
        .drop("changes")
        .unionByName(upsert_versions.drop("update_id"))
    )
    queries_with_floor = lookup_join(
        query_vectors.rows,
        snapshot_hits.rows.select("query", "floor"),
        ["query"],
        "left",
    ).fillna(-1.0, "floor")

    result_lists = lookup_join(
        _add_point_in_time_hits(
            checkpointed_requests,
            checkpoint_with_stats(queries_with_floor),
            versions,
            k,
        ),
        snapshot_hits,
        ["query"],
        "left",
    ).select(
        "request_id",
        _sellable_ids("concat(changing, coalesce(lasting, array()))", k).alias(
            "row_ids"
        ),
        expr("coalesce(stale_ids, array()) AS stale_ids"),
    )
    return result_lists.select(
        "request_id",
        "row_ids",
        size(array_except("row_ids", "stale_ids")).alias("missed"),
        size(array_except("stale_ids", "row_ids")).alias("outdated"),
    )

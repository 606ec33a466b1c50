"""Estimate how many inverted lists a search must probe to reach a target recall.

A true neighbour is found if and only if its list is probed. A single exact search over sample queries,
combined with the probe rank of each hit's list, therefore gives the recall for every ``n_probe``.
"""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from nearshelf.defaults import DIM, OVERFETCH, SEED, TOP_K
from nearshelf.functions.matrices import from_matrix
from nearshelf.functions.scoring import MatchCriteria
from nearshelf.operators.clustering import lot, assign_nearest_lists
from nearshelf.operators.list_index import ListIndex
from nearshelf.operators.similarity_join import rank_matches, similarity_join
from nearshelf.sources.storage import SizedCheckpoint, checkpoint_with_stats

_SAMPLE_QUERIES_PER_WORKLOAD = 256


def count_true_matches(
    queries: DataFrame | SizedCheckpoint,
    members: DataFrame,
    match: MatchCriteria,
    *list_cols: str,
) -> DataFrame:
    """Count each query's exact-search ``matches``, grouped by ``list_cols``."""
    keys = ["query_id", *list_cols]

    def sum_matches(pairs: pa.Table) -> pa.Table:
        totals = pairs.group_by(keys, use_threads=False).aggregate([("matches", "sum")])
        totals = totals.rename_columns({"matches_sum": "matches"})
        return pa.concat_tables([pairs.slice(0, 0), totals], promote_options="default")

    members = members.withColumn("matches", expr("1L"))
    if match.k is None:
        hits = similarity_join(queries, members, replace(match, thin=sum_matches))
    else:
        hits = rank_matches(similarity_join(queries, members, match), match)
    return hits.groupBy(*keys).agg(F.sum("matches").alias("matches"))


def _add_probe_ranks(ground_truth: DataFrame, query_probes: DataFrame) -> DataFrame:
    joined = ground_truth.join(query_probes.select("query_id", "probes"), "query_id")
    return joined.withColumn("place", expr("array_position(probes, list_id)")).where(
        "place > 0"
    )


def probes_for_recall(
    ground_truth: DataFrame, query_probes: DataFrame, recall: float
) -> int:
    """Return how many of the ordered ``probes`` are needed to reach ``recall``, relative to using all of them."""
    return math.ceil(
        _add_probe_ranks(ground_truth, query_probes)
        .selectExpr(f"percentile(place, {recall}, matches)")
        .first()[0]
        or 1
    )


def calibrate_probe_counts(
    index: ListIndex,
    num_products: int,
    recall: float,
    text_recall: float,
    dim: int = DIM,
) -> ListIndex:
    """Calibrate ``n_probe`` and ``text_n_probe`` for an index of roughly ``num_products`` products.

    Precomputed query vectors come from the catalog's model and are distributed like its products, so
    sampled products serve as a proxy. Text embeddings may point in any direction, so they need many
    more probes for the same recall.
    """
    random_vectors = np.random.default_rng(SEED).standard_normal(
        (_SAMPLE_QUERIES_PER_WORKLOAD, dim)
    )
    text_queries = pa.table(
        {
            "row_id": np.arange(len(random_vectors)),
            "vector": from_matrix(random_vectors),
        }
    )
    sample_queries = checkpoint_with_stats(
        index.members.where(lot(num_products, SEED + 1) < _SAMPLE_QUERIES_PER_WORKLOAD)
        .selectExpr("'product ' || row_id AS query_id", "vector")
        .union(
            index.members.sparkSession.createDataFrame(text_queries)
            .coalesce(1)
            .selectExpr("'text ' || row_id", "vector")
        )
    )
    members = index.members.select("row_id", "list_id", "vector")
    ground_truth = count_true_matches(
        sample_queries, members, MatchCriteria(TOP_K * OVERFETCH), "list_id"
    )
    probe_ranks = _add_probe_ranks(
        ground_truth,
        assign_nearest_lists(
            sample_queries.rows, index.centroids, index.centroids.count, "query_id"
        ),
    )
    probe_count_exprs = (
        f"coalesce(ceil(percentile(place, {target_recall}, matches) FILTER (WHERE startswith(query_id, '{workload}'))), 1)"
        for workload, target_recall in (("product", recall), ("text", text_recall))
    )
    n_probe, text_n_probe = probe_ranks.selectExpr(*probe_count_exprs).first()
    return replace(index, n_probe=n_probe, text_n_probe=text_n_probe)

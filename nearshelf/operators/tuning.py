"""Measure a list index's recall against its search cost for a set of queries, and tune its parameters."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    row_number,
    try_divide,
)

from nearshelf.defaults import DIM, MIN_PRICE, SEED, TOP_K
from nearshelf.functions.scalars import price_above
from nearshelf.functions.scoring import MatchCriteria
from nearshelf.operators.clustering import (
    Centroids,
    train_centroids,
    assign_nearest_lists,
)
from nearshelf.operators.joins import lookup_join
from nearshelf.operators.list_index import ListIndex
from nearshelf.operators.search import extract_query_vectors
from nearshelf.operators.similarity_join import top_matches
from nearshelf.operators.vectors import extract_vectors
from nearshelf.sources.storage import (
    cached,
    checkpoint,
    run_concurrently,
    checkpoint_with_stats,
)


def _rank_probes(
    vectors: DataFrame, centroids: Centroids, max_probes: int
) -> DataFrame:
    """Return each query's ``max_probes`` nearest lists, with their 1-based rank in ``place``."""
    probes = assign_nearest_lists(
        vectors.select("query_id", "vector"), centroids, max_probes, "query_id"
    )
    exploded = probes.selectExpr("query_id", "posexplode(probes)")
    return exploded.selectExpr("query_id", "pos + 1 AS place", "col AS list_id")


def _sum_by_probe_count(
    df: DataFrame, probe_counts: Sequence[int], **metrics: str
) -> DataFrame:
    """Return one row per ``n_probe``, summing each of ``metrics`` over the rows with ``place <= n_probe``."""
    struct_exprs = (
        f"struct({n} AS n_probe, "
        + ", ".join(
            f"coalesce(sum(IF(place <= {n}, {value}, 0)), 0) AS {name}"
            for name, value in metrics.items()
        )
        + ")"
        for n in probe_counts
    )
    return df.selectExpr(f"array({', '.join(struct_exprs)}) AS settings").selectExpr(
        "inline(settings)"
    )


def _get_probed_list_sizes(
    ranked_probes: DataFrame, assignments: DataFrame
) -> DataFrame:
    list_sizes = assignments.groupBy("list_id").agg(count("*").alias("scanned"))
    return lookup_join(ranked_probes, list_sizes, ["list_id"]).select(
        "place", "scanned"
    )


def recall_by_probe_count(
    queries: DataFrame,
    index: ListIndex,
    probe_counts: Sequence[int] = (1, 2, 4, 8, 16, 32, 64),
    k: int = TOP_K,
    dim: int = DIM,
) -> DataFrame:
    """Compute recall per ``n_probe`` across all queries.

    ``wanted`` counts the true neighbours, ``found`` those retrieved, and ``scanned`` the products scored.
    """
    vectors = extract_query_vectors(queries, dim=dim)
    ranked_probes = checkpoint(
        _rank_probes(vectors, index.centroids, max(probe_counts))
    )
    with cached(index.members.select("row_id", "list_id", "vector")) as members:
        ground_truth = checkpoint(top_matches(vectors, members, MatchCriteria(k)))
        scanned = _get_probed_list_sizes(ranked_probes, members)
    relevant = ground_truth.selectExpr("0 AS place", "1 AS wanted")
    retrieved = ground_truth.join(ranked_probes, ["query_id", "list_id"]).selectExpr(
        "place", "1 AS found"
    )
    counts = relevant.unionByName(retrieved, allowMissingColumns=True).unionByName(
        scanned, allowMissingColumns=True
    )
    totals = _sum_by_probe_count(
        counts, probe_counts, wanted="wanted", found="found", scanned="scanned"
    )
    return totals.withColumn("recall", try_divide("found", "wanted"))


def tune_index(
    queries: DataFrame,
    products: DataFrame,
    target_recall: float = 0.95,
    size_factors: Sequence[float] = (0.5, 1, 2),
    overfetches: Sequence[int] = (1, 2, 4),
    k: int = TOP_K,
    min_price: float = MIN_PRICE,
    seed: int = SEED,
    dim: int = DIM,
) -> DataFrame:
    """Grid-search index size, ``n_probe`` and over-fetch, and flag the best combination as ``chosen``.

    The list counts are ``size_factors`` times the square root of the catalog size. ``recall`` is the
    fraction of the queries' top ``k`` sellable products that the service would return. ``cost`` is the
    number of centroids and products scored plus candidates fetched, per query. The chosen combination
    is the cheapest that meets the target recall or, if none does, the one with the highest recall.
    """
    spark = queries.sparkSession
    query_vectors = checkpoint_with_stats(extract_query_vectors(queries, dim=dim))
    is_sellable = price_above(min_price).eqNullSafe(True).alias("sellable")
    with cached(
        extract_vectors(products, "embedding", "row_id", is_sellable, dim=dim)
    ) as vectors:
        catalog_size, sellable_count = vectors.selectExpr(
            "count(*)", "count_if(sellable)"
        ).first()
        rank_window = Window.partitionBy("query_id").orderBy("rank")
        is_relevant = col("sellable") & (count_if("sellable").over(rank_window) <= k)
        nearest = top_matches(
            query_vectors, vectors, MatchCriteria(k * max(overfetches))
        )
        ground_truth = checkpoint(nearest.withColumn("wanted", is_relevant))
        sqrt_size = math.sqrt(max(catalog_size, 1))
        list_counts = [math.ceil(factor * sqrt_size) for factor in size_factors]
        run_trial = partial(
            _evaluate_index_size,
            query_vectors.rows,
            vectors,
            ground_truth,
            overfetches=overfetches,
            k=k,
            seed=seed,
            dim=dim,
        )
        trials = run_concurrently(
            spark,
            **{str(n_lists): partial(run_trial, n_lists) for n_lists in list_counts},
        )
    results = checkpoint(
        reduce(DataFrame.unionByName, trials.values()).selectExpr(
            "n_lists",
            "n_probe",
            "overfetch",
            f"try_divide(found, {query_vectors.count * min(k, sellable_count)}) AS recall",
            f"n_lists + try_divide(scanned, {query_vectors.count}) + {k} * overfetch AS cost",
        )
    )
    capped_recall_desc = least("recall", lit(target_recall)).desc()
    best = results.orderBy(
        capped_recall_desc, "cost", "n_lists", "n_probe", "overfetch"
    ).first()
    is_best = f"n_lists = {best.n_lists} AND n_probe = {best.n_probe} AND overfetch = {best.overfetch}"
    return results.selectExpr(
        "*",
        f"coalesce(recall >= {target_recall}, false) AS meets_target",
        f"{is_best} AS chosen",
    )


def _evaluate_index_size(
    asking: DataFrame,
    vectors: DataFrame,
    truth: DataFrame,
    n_lists: int,
    overfetches: Sequence[int],
    k: int,
    seed: int,
    dim: int,
) -> DataFrame:
    """Count relevant products ``found`` and products ``scanned`` per ``n_probe`` and over-fetch, for one index size."""
    probe_counts = sorted(
        {min(2**power, n_lists) for power in range(n_lists.bit_length() + 1)}
    )
    centroids = train_centroids(vectors, n_lists, seed=seed, dim=dim)
    assignments = checkpoint(
        assign_nearest_lists(vectors, centroids).select("row_id", "list_id")
    )
    ranked_probes = checkpoint(_rank_probes(asking, centroids, n_lists))
    fetch_rank = row_number().over(
        Window.partitionBy("query_id", "n_probe").orderBy("rank")
    )
    exploded_overfetch = explode(lit(list(overfetches)))
    retrieved = (
        lookup_join(assignments, truth, ["row_id"])
        .join(ranked_probes, ["query_id", "list_id"])
        .withColumn("n_probe", explode(lit(probe_counts)))
        .where("place <= n_probe")
        .withColumn("fetched_as", fetch_rank)
        .withColumn("overfetch", exploded_overfetch)
        .groupBy("n_probe", "overfetch")
        .agg(expr(f"count_if(wanted AND fetched_as <= {k} * overfetch) AS found"))
    )
    scanned = _sum_by_probe_count(
        _get_probed_list_sizes(ranked_probes, assignments),
        probe_counts,
        scanned="scanned",
    )
    return (
        scanned.withColumn("overfetch", exploded_overfetch)
        .join(retrieved, ["n_probe", "overfetch"], "left")
        .selectExpr(
            f"{n_lists} AS n_lists",
            "n_probe",
            "overfetch",
            "scanned",
            "coalesce(found, 0) AS found",
        )
    )

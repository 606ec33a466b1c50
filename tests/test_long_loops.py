"""Tests for iterative joins that run long enough for Spark's plan size estimates to blow up unless reset."""

import numpy as np

from nearshelf.operators.clustering import Centroids, fit_centroids
from nearshelf.sources.storage import checkpoint, prepare_for_checkpoint
from tests.support import collect_sorted_tuples, normalize_rows


def test_size_estimate_stays_bounded_across_checkpointed_iterations(spark):
    df = spark.range(3, numPartitions=1)
    digit_counts = []
    for iteration in range(1, 10):
        df = checkpoint(prepare_for_checkpoint(df.join(df.distinct(), "id"), iteration))
        digit_counts.append(
            len(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        )
    assert max(digit_counts) < 40 and collect_sorted_tuples(df, "id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_fit_centroids_matches_with_and_without_broadcast(spark, limits):
    rows = list(enumerate(np.random.default_rng(0).standard_normal((40, 4)).tolist()))
    vectors = checkpoint(
        spark.createDataFrame(rows, "row_id bigint, vector array<double>").coalesce(1)
    )
    initial_centroids = vectors.where("row_id < 3").toDF("list_id", "centroid")

    def fit_and_collect():
        centroids = fit_centroids(
            vectors, Centroids.of(initial_centroids, dim=4), passes=5, dim=4
        )
        return normalize_rows(
            np.array(
                [
                    vector
                    for _, vector in collect_sorted_tuples(
                        centroids.table, "list_id", "vector"
                    )
                ]
            )
        )

    with limits(broadcast_bytes=0):
        without_broadcast = fit_and_collect()
    assert np.allclose(without_broadcast, fit_and_collect())

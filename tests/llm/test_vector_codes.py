"""Tests for product quantization with equal-average nearest neighbour search, checked against brute force."""

from math import inf, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from nearshelf.llm.vector_codes import Codebooks, equal_average_search
from tests.llm.support import with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def pairwise_squared_distances(subvectors, codebook):
    return ((subvectors[:, None] - codebook) ** 2).sum(axis=2)


def reference_codebook(subvectors, n_centroids, n_iterations):
    codebook = subvectors[:n_centroids].copy()
    for _ in range(n_iterations):
        nearest = pairwise_squared_distances(subvectors, codebook).argmin(axis=1)
        for cluster in set(nearest):
            codebook[cluster] = (
                subvectors[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
            )
    return codebook


@settings(deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 20),
    st.integers(1, 5),
    st.sampled_from([1, 3, 10_000]),
)
def test_search_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    seed, n_centroids, dimension, max_abs
):
    rng = np.random.default_rng(seed)
    subvectors, codebook = (
        rng.integers(-max_abs, max_abs + 1, (count, dimension))
        for count in (60, n_centroids)
    )
    result = equal_average_search(subvectors, codebook)
    distances = pairwise_squared_distances(subvectors, codebook)
    assert result.entries.tolist() == distances.argmin(axis=1).tolist()
    assert result.distances.tolist() == distances.min(axis=1).tolist()


def test_centroid_exactly_on_bound_is_not_pruned():
    result = equal_average_search(
        np.array([[0, 0]]), np.array([[1, 1], [1, -1], [2, 1]])
    )
    assert (result.entries.tolist(), result.compared) == ([0], 2)


def test_search_prunes_most_centroids_when_subvector_means_differ():
    rng = np.random.default_rng(0)
    subvectors = rng.integers(-4000, 4000, (2000, 1)) + rng.integers(
        -100, 100, (2000, 8)
    )
    assert equal_average_search(
        subvectors, subvectors[:256]
    ).compared < 0.03 * 256 * len(subvectors)


@pytest.mark.parametrize("partitions", [1, 7])
def test_codebooks_codes_and_reconstruction_errors_match_reference_k_means(
    spark, partitions
):
    vectors = np.random.default_rng(1).normal(size=(300, 6))
    vectors[100:200] = vectors[1] = vectors[0]
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist()))[::-1], SCHEMA
    ).repartition(partitions)
    codebooks = Codebooks.train(df, parts=3, entries=5, rounds=3, steps=8)
    quantized = np.floor(8 * vectors).astype(int)
    subspaces = np.split(quantized, 3, axis=1)
    assert codebooks.entries.tolist() == [
        reference_codebook(subvectors, 5, 3).tolist() for subvectors in subspaces
    ]

    encoded_rows = (
        codebooks.encode(df)
        .withColumn("decoded", codebooks.decode())
        .orderBy("vec_id")
        .collect()
    )
    nearest = [
        pairwise_squared_distances(subvectors, codebook).argmin(axis=1)
        for subvectors, codebook in zip(subspaces, codebooks.entries)
    ]
    assert [list(row.code) for row in encoded_rows] == np.transpose(nearest).tolist()
    assert [row.error for row in encoded_rows] == (
        (quantized - [row.decoded for row in encoded_rows]) ** 2
    ).sum(axis=1).tolist()


def test_training_resumes_from_existing_codebooks_and_stops_at_convergence(spark):
    vectors = np.random.default_rng(2).integers(-50, 50, (40, 2))
    df = spark.createDataFrame(
        [*enumerate(vectors.astype(float).tolist()), (99, None)], SCHEMA
    ).coalesce(1)
    initial = Codebooks.train(df, parts=1, entries=3, rounds=1, steps=1)
    assert (
        initial.refined(df, 1).entries.tolist()
        == [reference_codebook(vectors, 3, 2).tolist()]
        != initial.entries.tolist()
    )
    assert initial.refined(df, 10**9).entries.tolist() == [
        reference_codebook(vectors, 3, 100).tolist()
    ]
    assert initial.refined(df.limit(0)).sha256 == initial.sha256


def test_codebooks_handle_edge_case_rows(spark):
    invalid_rows = [
        (1, None),
        (2, [None, 1.0]),
        (3, [nan, 1.0]),
        (4, [inf, 1.0]),
        (5, [-inf, 1.0]),
        (6, [None]),
    ]
    valid_rows = [(None, [4.0, 4.0, 4.0]), (7, [-0.5]), (7, [-0.5]), (7, [])]
    df = with_conflicting_columns(
        spark.createDataFrame(invalid_rows + valid_rows, SCHEMA),
        "code",
        "error",
        "row",
        "vector",
        "id",
    )
    codebooks = Codebooks.train(df.coalesce(2), parts=2, rounds=1, steps=1)
    assert codebooks.entries.tolist() == [
        [[0, 0], [-1, 0], [-1, 0], [4, 4]],
        [[0, 0], [0, 0], [0, 0], [4, 0]],
    ]
    encoded_df = codebooks.encode(df)
    assert encoded_df.columns == df.columns
    assert sorted(
        (row.code.hex(), row.error, row.row) for row in encoded_df.collect()
    ) == [(code, 0, "extra") for code in ("0000", "0100", "0100", "0303")]
    assert (
        spark.sql("SELECT binary(NULL) AS code").select(codebooks.decode()).first()[0]
        is None
    )


@pytest.mark.parametrize("entries", [0, 3])
def test_saved_codebooks_round_trip_and_cannot_be_overwritten(spark, tmp_path, entries):
    codebooks = Codebooks(
        np.arange(-entries * 4, entries * 4).reshape(2, entries, 4), 16
    )
    codebooks.save(spark, f"{tmp_path}/books")
    loaded = Codebooks.load(spark, f"{tmp_path}/books")
    assert np.array_equal(loaded.entries, codebooks.entries) and (
        loaded.steps,
        loaded.sha256,
    ) == (16, codebooks.sha256)
    with pytest.raises(PySparkException, match="already exists"):
        codebooks.save(spark, f"{tmp_path}/books")


def test_empty_input_produces_no_centroids_or_codes(spark):
    df = spark.createDataFrame([(1, None)], SCHEMA).coalesce(1)
    codebooks = Codebooks.train(df.limit(0))
    assert codebooks.entries.size == 0 and codebooks.encode(df).collect() == []


def test_overflowing_or_oversized_vectors_raise(spark):
    with pytest.raises(OverflowError, match="64 bits"):
        Codebooks.train(spark.createDataFrame([(1, [1e30])], SCHEMA))
    with pytest.raises(PySparkException, match="at most 1 components"):
        Codebooks(np.zeros((1, 1, 1), int), 1).encode(
            spark.createDataFrame([(1, [1.0, 2.0])], SCHEMA)
        ).collect()


@pytest.mark.parametrize("partitions", [1, 5])
def test_unused_centroids_are_reseeded_from_highest_error_subvectors(spark, partitions):
    vectors = np.vstack(
        [np.zeros((60, 4), int), np.random.default_rng(0).integers(-3, 4, (120, 4))]
    )
    edge_case_rows = [(None, None), (1, [nan] * 4), (2, [])]
    df = spark.createDataFrame(
        [*enumerate(vectors.astype(float).tolist()), *edge_case_rows], SCHEMA
    ).repartition(partitions)
    centroids = np.array(
        [
            [[0, 0], [0, 0], [2, 2], [90, 90], [2, 2]],
            [[0, 0], [3, 3], [-3, 3], [3, -3], [-3, -3]],
        ]
    )
    reseeded = Codebooks(centroids, steps=1).revived(
        with_conflicting_columns(df, "vector", "part")
    )

    subvectors = np.unique(vectors[:, :2], axis=0)
    expected = centroids.copy()
    expected[0, [1, 3, 4]] = subvectors[
        np.argsort(
            -pairwise_squared_distances(subvectors, centroids[0]).min(axis=1),
            kind="stable",
        )[:3]
    ]
    assert reseeded.entries.tolist() == expected.tolist()


def test_reseeding_is_noop_without_quantization_error(spark):
    codebooks = Codebooks(np.array([[[1], [1], [5]]]), steps=1)
    for rows in ([], [(1, [1.0]), (1, [1.0])]):
        assert (
            codebooks.revived(spark.createDataFrame(rows, SCHEMA).coalesce(1)).sha256
            == codebooks.sha256
        )

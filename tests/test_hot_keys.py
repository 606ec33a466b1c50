"""Test the operators that mitigate data skew by distributing hot keys across tasks."""

import statistics

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from nearshelf.functions.scoring import MatchCriteria
from nearshelf.operators.joins import lookup_join
from nearshelf.operators.ordering import add_row_numbers
from nearshelf.operators.quantiles import exact_quantiles
from nearshelf.operators.similarity_join import tiled_similarity_join
from tests.support import collect_sorted_tuples


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE and automatic broadcast joins. Coalescing small partitions would hide the row distribution."""
    spark.conf.set("spark.sql.adaptive.enabled", False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def largest_partition_fraction(df):
    sizes = [
        size
        for _, size in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark, num_rows=20_000):
    return spark.range(num_rows).selectExpr(
        "id", "IF(id % 10 = 0, id % 7, NULL) AS key"
    )


def test_add_row_numbers_distributes_skewed_group(spark, limits, uncoalesced):
    with limits(task_rows=100):
        numbered_df = add_row_numbers(
            make_skewed_df(spark), ["key"], [desc("id")], "place"
        )
    expected = [
        (row_number, row_id)
        for row_number, row_id in enumerate(
            (n for n in range(19_999, 0, -1) if n % 10), 1
        )
    ]
    assert (
        collect_sorted_tuples(numbered_df.where("key IS NULL"), "place", "id")
        == expected
    )
    assert largest_partition_fraction(numbered_df.where("place > 0")) < 0.4


def test_lookup_join_distributes_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, limits, uncoalesced
):
    lookup_df = spark.createDataFrame(
        [(None, "hot"), (1, "one"), (99, "unused")], "key bigint, name string"
    )
    with limits(broadcast_bytes=0, task_rows=100):
        joined_df = lookup_join(make_skewed_df(spark), lookup_df, ["key"], "left")
    assert collect_sorted_tuples(
        joined_df.groupBy("name").count(), "name", "count"
    ) == [(None, 1715), ("hot", 18_000), ("one", 285)]
    assert largest_partition_fraction(joined_df) < 0.25


def test_lookup_join_distributes_hot_keys_beyond_broadcast_limit(
    spark, limits, uncoalesced, monkeypatch
):
    monkeypatch.setattr("nearshelf.operators.joins._HOT_KEYS", 1)
    facts_df = spark.range(20_000).selectExpr("id", "id div 11000 AS key")
    with limits(broadcast_bytes=0, task_rows=100):
        joined_df = lookup_join(facts_df, spark.range(2).toDF("key"), ["key"])
    assert joined_df.count() == 20_000 and largest_partition_fraction(joined_df) < 0.25


def test_tiled_join_distributes_skewed_list_and_emits_each_pair_once(
    spark, limits, uncoalesced
):
    vectors_df = make_skewed_df(spark, 200).selectExpr(
        "id", "coalesce(key, -1) AS key", "array(1d, id) AS vector"
    )
    queries_df = vectors_df.selectExpr(
        "id AS query_id", "array(key) AS probes", "vector"
    )
    with limits(tile_rows=20):
        pairs_df = tiled_similarity_join(
            queries_df, vectors_df, MatchCriteria(within="key")
        )
    key_by_id = dict(collect_sorted_tuples(vectors_df, "id", "key"))
    assert collect_sorted_tuples(pairs_df, "query_id", "id") == [
        (a, b) for a in key_by_id for b in key_by_id if key_by_id[a] == key_by_id[b]
    ]
    assert largest_partition_fraction(pairs_df) < 0.2


@pytest.mark.parametrize(
    "task_rows",
    [1_000_000, 3000, 10],
    ids=["one task", "narrow ranges", "crowded ranges"],
)
def test_exact_quantiles_match_statistics_module(spark, limits, task_rows):
    rng = np.random.default_rng(5)
    groups = {
        "load test": list(range(1, 25)),
        "two": [2, 3],
        "heavy tail": rng.lognormal(0, 3, 2000),
        "both signs": [*rng.normal(size=500), 0, -1e300, 5e-324],
        "mostly equal": [0.25] * 900 + list(rng.random(100)),
        None: 30 + rng.random(1000) * 1e-9,
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(
        [*rows, ("two", None), ("one", 5.0), ("none", None)],
        "name string, value double",
    )
    with limits(task_rows=task_rows):
        actual = {
            row[0]: row[1:]
            for row in exact_quantiles(
                df, ["name"], "value", {"a": 50, "b": 95, "c": 99}
            ).collect()
        }
    assert actual["load test"] == (12.5, 23.75, 24.75)
    assert actual["one"] == (5.0, 5.0, 5.0) and actual["none"] == (None, None, None)
    for name, values in groups.items():
        percentiles = statistics.quantiles(values, n=100)
        assert actual[name] == pytest.approx(
            (percentiles[49], percentiles[94], percentiles[98]), rel=1e-14
        )

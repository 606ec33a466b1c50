"""Tests for skew handling in the joins and group aggregations used by the text operators."""

import pytest

from nearshelf.llm.batches import small_batches
from nearshelf.llm.relational import join_lookup, with_group_min_max
from nearshelf.session import default_settings
from nearshelf.sources.storage import checkpoint
from tests.support import collect_sorted_tuples
from tests.test_hot_keys import largest_partition_fraction

# AQE thresholds for splitting skewed partitions, scaled down from hundreds of megabytes to suit the test data.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def texts(spark):
    with default_settings(spark, SMALL_PARTITION_SETTINGS):
        df = spark.range(20_000, numPartitions=16)
        yield df.selectExpr(
            "id", "IF(id % 10 = 0, id % 7, -1) AS key", "sha2(string(id), 256) AS text"
        )


@pytest.mark.parametrize("hot", [-1, None])
@pytest.mark.parametrize(("how", "count"), [("left", 20_000), ("inner", 18_285)])
def test_non_broadcast_lookup_join_splits_hot_key_across_tasks(
    spark, texts, limits, hot, how, count
):
    lookup_df = spark.createDataFrame(
        [(hot, "hot"), (1, "one"), (99, "unused")], "key bigint, name string"
    )
    with limits(broadcast_bytes=0):
        joined_df = checkpoint(
            join_lookup(texts.replace(-1, hot, "key"), lookup_df, ["key"], how)
        )
    assert (joined_df.count(), joined_df.where("name = 'hot'").count()) == (
        count,
        18_000,
    )
    assert largest_partition_fraction(joined_df) < 0.15


def test_group_min_max_splits_hot_key_across_tasks(texts):
    result_df = checkpoint(with_group_min_max(texts, ["key"], "id"))
    assert set(
        collect_sorted_tuples(result_df.where("key = -1"), "lowest", "highest")
    ) == {(1, 19_999)}
    assert largest_partition_fraction(result_df) < 0.4


def test_small_batches_restores_session_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.unset(config_key)
    with small_batches(session):
        assert session.conf.get(config_key, None) is not None
    assert session.conf.get(config_key, None) is None

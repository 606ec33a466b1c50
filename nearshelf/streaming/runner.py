"""Write streams to tables with exactly-once semantics.

Late rows are always included and duplicates are always dropped, so none of these streams uses a watermark.
Seen IDs remain in the state store, which uses RocksDB on disk unless the session configures another provider.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nearshelf.session import default_settings, get_task_count
from nearshelf.sources.ledger import SnapshotTable, AppendLog
from nearshelf.sources.tables import Table

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a stream.

    ``files_per_batch``: maximum number of files per micro-batch, which bounds the work lost on interruption.
    ``every``: processing-time interval such as ``"1 minute"``; by default the stream stops once caught up.
    """

    files_per_batch: int = 10_000
    every: str | None = None

    def read(self, spark: SparkSession, table: Table, path: str) -> DataFrame:
        return table.stream(spark, path, self.files_per_batch)


@dataclass(frozen=True)
class StreamOutput:
    """A table in a stream's output directory. It can be read while the stream is running.

    ``kind`` determines what each micro-batch writes: appended rows, the affected day partitions, or a
    full snapshot. ``view`` transforms the stored rows into the result.
    """

    name: str
    kind: Callable[[SparkSession, str, str], SnapshotTable] = AppendLog
    view: Callable[[DataFrame], DataFrame] = lambda df: df

    def ledger(self, spark: SparkSession, out_dir: str) -> SnapshotTable:
        return self.kind(spark, f"{out_dir}/{self.name}", "batch")

    def read(self, spark: SparkSession, out_dir: str) -> DataFrame | None:
        """Return the table as of the last committed micro-batch, or ``None`` if there is none yet."""
        stored_df = self.ledger(spark, out_dir).read()
        return None if stored_df is None else self.view(stored_df).drop("batch")


def run_stream(
    stream_df: DataFrame,
    table: SnapshotTable,
    transform_batch: Callable[[DataFrame, int], DataFrame],
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Transform each micro-batch and write it to ``table`` under its batch ID. Blocks until the stream ends.

    After a restart, Spark may replay the last batch with the same ID. Writes are idempotent: a committed
    batch is skipped and an uncommitted one is rewritten.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.is_finished(batch_id):
            # The state store only advances if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.write(batch_id, transform_batch(batch_df, batch_id))

    run_foreach_batch(stream_df, table.folder, write_batch, trigger_config, output_mode)


def run_foreach_batch(
    stream_df: DataFrame,
    base_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch at least once, keeping the stream's checkpoint under ``base_dir``."""
    trigger_options = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{base_dir}/_stream"
    )
    # Each shuffle partition gets its own state store and the count is permanent, so avoid the default 200 in local mode.
    spark = stream_df.sparkSession
    sc = stream_df.sparkSession.sparkContext
    num_partitions = (
        sc.defaultParallelism
        if sc.master.startswith("local")
        else get_task_count(spark)
    )
    # A streaming query copies the session configuration when it starts.
    with default_settings(
        spark,
        {**_STATE_STORE_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)},
    ):
        query = writer.trigger(**trigger_options).foreachBatch(process_batch).start()
    query.awaitTermination()

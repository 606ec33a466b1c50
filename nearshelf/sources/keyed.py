"""Bucketed tables that support lookups by integer key without shuffling the table."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from nearshelf.sources.storage import (
    is_file,
    qualify_path,
    read_text,
    generate_unique_name,
    write_text,
)

# Each bucket is sorted by a single task. This many vectors use about 400 MB; twice as many would spill.
ROWS_PER_BUCKET = 131_072


def get_bucket_count(spark: SparkSession, estimated_rows: int) -> int:
    """Return the bucket count for a table size. Data partitioned by key to this count is not reshuffled."""
    num_buckets = max(
        math.ceil(estimated_rows / ROWS_PER_BUCKET),
        spark.sparkContext.defaultParallelism,
    )
    return min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since bucketing requires the catalog. Cleanup keeps the files."""
    table_name = f"nearshelf_{generate_unique_name()}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class BucketedTable:
    """A table bucketed and sorted by ``key`` using Spark's native bucketing. Also readable as plain Parquet."""

    rows: DataFrame
    key: str
    buckets: int

    @classmethod
    def write(
        cls,
        rows: DataFrame,
        path: str,
        estimated_rows: int,
        key: str = "row_id",
        compression: str | None = None,
    ) -> BucketedTable:
        """Write ``rows`` as a new table with buckets sized for ``estimated_rows``. Fails if ``path`` is in use."""
        spark = rows.sparkSession
        num_buckets = get_bucket_count(spark, estimated_rows)
        writer = (
            rows.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        if compression is not None:
            writer = writer.option("compression", compression)
        with _temp_external_table(spark) as table_name:
            writer.saveAsTable(table_name, "parquet", path=qualify_path(spark, path))
        layout = {
            "key": key,
            "buckets": num_buckets,
            "schema": rows.schema.toNullable().toDDL(),
        }
        write_text(spark, f"{path}/_layout.json", json.dumps(layout))
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> BucketedTable:
        layout = json.loads(read_text(spark, f"{path}/_layout.json"))
        key = layout["key"]
        num_buckets = layout["buckets"]
        location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        with _temp_external_table(spark) as table_name:
            spark.sql(
                f"""CREATE TABLE {table_name} ({layout["schema"]}) USING parquet
                CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"""
            )
            return cls(spark.table(table_name), key, num_buckets)

    def select(self, *columns: str) -> BucketedTable:
        """Project the table to its key and the given columns."""
        return replace(self, rows=self.rows.select(self.key, *columns))


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a bucketed or plain Parquet table. An empty bucketed table has no data files to infer a schema from."""
    return (
        BucketedTable.open(spark, path).rows
        if is_file(spark, f"{path}/_layout.json")
        else spark.read.parquet(path)
    )

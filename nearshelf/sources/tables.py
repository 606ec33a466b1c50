"""Input table schemas, with batch and streaming readers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nearshelf.sources.storage import is_file


@dataclass(frozen=True)
class Table:
    """A Parquet input table with a declared schema."""

    name: str
    columns: tuple[str, ...]

    @property
    def schema(self) -> str:
        return ", ".join(self.columns)

    @property
    def names(self) -> list[str]:
        return [column.split()[0] for column in self.columns]

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its path under ``data_dir``."""
        return self.read(spark, self.path(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a file or directory. Fails on missing columns, which Spark would silently read as nulls."""
        self._check_columns(spark, path)
        return spark.read.schema(self.schema).parquet(path).selectExpr(*self.names)

    def stream(self, spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
        """Stream files from a directory as they arrive, or replay a single file.

        Fails if the existing files are missing a declared column.
        """
        if spark.read.schema(self.schema).parquet(path).inputFiles():
            self._check_columns(spark, path)
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        if is_file(spark, path):
            # The streaming file source only accepts directories and glob patterns.
            parent_dir, separator, file_name = path.rpartition("/")
            path = f"{parent_dir}{separator}{{{file_name}}}"
        return reader.parquet(path)

    def _check_columns(self, spark: SparkSession, path: str) -> None:
        actual_columns = spark.read.parquet(path).columns
        if missing := [name for name in self.names if name not in actual_columns]:
            raise ValueError(
                f"{path} lacks columns of {self.name}: {', '.join(missing)}"
            )


_PRODUCT_COLUMNS = (
    "product_id string",
    "name string",
    "category string",
    "price double",
    "embedding array<double>",
)

PRODUCTS = Table("products", ("row_id bigint", *_PRODUCT_COLUMNS))

PRODUCT_UPDATES = Table(
    "product_updates",
    (
        "update_id bigint",
        "row_id bigint",
        "op string",
        "changed_at timestamp_ntz",
        *_PRODUCT_COLUMNS,
    ),
)

SAVED_QUERIES = Table(
    "saved_queries",
    (
        "query_id bigint",
        "query string",
        "query_vec array<double>",
        "category string",
        "min_price double",
        "top_k int",
    ),
)

LIST_CENTROIDS = Table("list_centroids", ("list_id bigint", "centroid array<double>"))

SEARCH_REQUESTS = Table(
    "search_requests",
    (
        "request_id bigint",
        "requested_at timestamp_ntz",
        "service string",
        "query string",
        "caller_id bigint",
    ),
)

RESPONSE_LOG = Table(
    "response_log",
    (
        "response_id bigint",
        "request_id bigint",
        "served_at timestamp_ntz",
        "service string",
        "http_status int",
        "body string",
    ),
)

LOAD_RUNS = Table(
    "load_runs",
    (
        "run_id bigint",
        "started_at timestamp_ntz",
        "build string",
        "concurrent_requests int",
        "iterations int",
        "catalog_size bigint",
    ),
)

LATENCY_SAMPLES = Table(
    "latency_samples",
    (
        "sample_id bigint",
        "run_id bigint",
        "service string",
        "endpoint string",
        "query string",
        "iteration int",
        "batch_no int",
        "started_at timestamp_ntz",
        "received_at timestamp_ntz",
        "latency_s double",
        "connect_ms int",
        "wait_ms int",
        "http_status int",
        "body_bytes int",
    ),
)

CONSOLE_LINES = Table(
    "console_lines",
    (
        "process_id bigint",
        "line_no bigint",
        "logged_at timestamp_ntz",
        "message string",
    ),
)

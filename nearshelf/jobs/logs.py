"""Jobs that parse service logs into tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from nearshelf.jobs import Results
from nearshelf.operators import console_log, response_log
from nearshelf.sources.storage import write_tables
from nearshelf.sources.tables import CONSOLE_LINES, RESPONSE_LOG


def parse_responses(spark: SparkSession, responses_path: str, out_dir: str) -> Results:
    """Write the hits parsed from logged responses, and quarantine malformed response bodies."""
    hits, malformed = response_log.parse_responses(
        RESPONSE_LOG.read(spark, responses_path)
    )
    return write_tables(out_dir, hits=hits, quarantine=malformed)


def parse_step_traces(spark: SparkSession, lines_path: str, out_dir: str) -> Results:
    """Write one record per timing breakdown in the console output."""
    return write_tables(
        out_dir,
        traces=console_log.parse_step_traces(CONSOLE_LINES.read(spark, lines_path)),
    )


def parse_access_log(spark: SparkSession, lines_path: str, out_dir: str) -> Results:
    """Write the requests parsed from access log lines in the console output."""
    return write_tables(
        out_dir,
        requests=console_log.parse_access_log(CONSOLE_LINES.read(spark, lines_path)),
    )

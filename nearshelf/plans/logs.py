"""Queries over the services' request, response and console logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearshelf.jobs import logs as jobs
from nearshelf.operators import console_log, response_log, sketches
from nearshelf.sources.storage import new_scratch_dir
from nearshelf.sources.tables import (
    CONSOLE_LINES,
    PRODUCT_UPDATES,
    PRODUCTS,
    RESPONSE_LOG,
    SEARCH_REQUESTS,
)


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logged responses into one row per hit, skipping malformed responses."""
    return jobs.parse_responses(
        spark, RESPONSE_LOG.path(data_dir), new_scratch_dir(spark)
    )["hits"]


def audit_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged responses that violate each validation rule, per service."""
    return response_log.audit_responses(RESPONSE_LOG.load(spark, data_dir))


def mirrored_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate search service's daily recall on mirrored production requests."""
    return response_log.mirrored_recall(
        SEARCH_REQUESTS.load(spark, data_dir), RESPONSE_LOG.load(spark, data_dir)
    )


def served_product_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impression count and mean rank of each served product."""
    return response_log.served_product_exposure(
        RESPONSE_LOG.load(spark, data_dir), PRODUCTS.load(spark, data_dir)
    )


def stale_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hits served with a stale price or after the product was deleted."""
    return response_log.audit_stale_prices(
        RESPONSE_LOG.load(spark, data_dir), PRODUCT_UPDATES.load(spark, data_dir)
    )


def parse_step_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the console log into one record per timing breakdown."""
    return jobs.parse_step_traces(
        spark, CONSOLE_LINES.path(data_dir), new_scratch_dir(spark)
    )["traces"]


def step_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time spent in each search step per day and service variant."""
    return console_log.find_step_bottlenecks(CONSOLE_LINES.load(spark, data_dir))


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the access log lines in the console output into request records."""
    return jobs.parse_access_log(
        spark, CONSOLE_LINES.path(data_dir), new_scratch_dir(spark)
    )["requests"]


def approx_traffic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct query text and client counts per service and day, with totals."""
    return sketches.approx_traffic_counts(SEARCH_REQUESTS.load(spark, data_dir))

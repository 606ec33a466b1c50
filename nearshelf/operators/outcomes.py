"""Match each request to its earliest response within the timeout, regardless of arrival order.

Requests and responses are both keyed by the request's ``day``. Each request stores its earliest response
so far in ``answer``. An unmatched response is kept as a separate row until its request arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, struct

from nearshelf.functions.scalars import to_epoch_micros
from nearshelf.operators.joins import lookup_join
from nearshelf.sources.storage import checkpoint, checkpoint_with_stats

_REQUEST_KEY = ("day", "request_id", "service")


def union_request_response_logs(
    requests: DataFrame, responses: DataFrame, timeout_s: int
) -> DataFrame:
    """Union both logs. A response just after midnight is emitted for both days its request could belong to."""
    requests_with_day = requests.withColumn("day", expr("date(requested_at)"))
    candidate_days_sql = (
        f"sequence(date(served_at - INTERVAL {timeout_s} SECONDS), date(served_at))"
    )
    response_struct = struct(
        to_epoch_micros("served_at").alias("served"), "response_id", "http_status"
    ).alias("answer")
    responses_with_day = responses.withColumn(
        "day", explode(expr(candidate_days_sql))
    ).select(*_REQUEST_KEY, response_struct)
    return requests_with_day.select(
        *_REQUEST_KEY, to_epoch_micros("requested_at").alias("asked")
    ).unionByName(responses_with_day, True)


def reconcile_exchanges(exchanges: DataFrame, timeout_s: int) -> DataFrame:
    """Reduce new or previously reconciled exchanges to one row per request and per unmatched response."""
    requests = exchanges.where("asked IS NOT NULL")
    responses = exchanges.where("asked IS NULL").drop("asked")
    joined = lookup_join(
        responses, requests.drop("answer").distinct(), _REQUEST_KEY, "left"
    )
    unmatched_or_in_time = (
        f"asked IS NULL OR answer.served - asked BETWEEN 0 AND {timeout_s * 1_000_000}"
    )
    return keep_earliest_responses(
        requests.unionByName(joined.where(unmatched_or_in_time))
    )


def keep_earliest_responses(exchanges: DataFrame, *max_cols: str) -> DataFrame:
    """Deduplicate to one row per request and per unmatched response, taking the maximum of each of ``max_cols``.

    A response is only ever replaced by an earlier one, so a request's earliest stored response is the current one.
    """
    grouped = exchanges.groupBy(
        *_REQUEST_KEY,
        "asked",
        expr("IF(asked IS NULL, answer.response_id, NULL) AS waiting"),
    )
    return grouped.agg(
        F.min("answer").alias("answer"), *(F.max(name).alias(name) for name in max_cols)
    ).drop("waiting")


def compute_outcome_changes(
    incoming: DataFrame, existing: DataFrame | None, timeout_s: int
) -> DataFrame:
    """Return the reconciled rows that ``incoming`` exchanges insert into or update in ``existing``.

    Existing rows are read only for the affected days and shuffled only for the affected requests.
    """
    incoming = checkpoint_with_stats(incoming, days=collect_set("day"))
    if existing is None:
        return reconcile_exchanges(incoming.rows, timeout_s)
    existing_for_days = existing.where(
        col("day").isin(incoming.aggregates["days"])
    ).select(*incoming.rows.columns)
    affected_rows = checkpoint(
        lookup_join(
            existing_for_days,
            incoming.rows.select(*_REQUEST_KEY).distinct(),
            _REQUEST_KEY,
        )
    )
    return reconcile_exchanges(incoming.rows.union(affected_rows), timeout_s).subtract(
        affected_rows
    )


def outcomes(settled: DataFrame) -> DataFrame:
    """Return each request's outcome (ok, error or unanswered), with the matched response ID and delay."""
    return keep_earliest_responses(settled.where("asked IS NOT NULL")).selectExpr(
        "request_id",
        "service",
        """CASE WHEN answer IS NULL THEN 'unanswered' WHEN answer.http_status BETWEEN 200 AND 299 THEN 'ok'
           ELSE 'error' END AS outcome""",
        "answer.response_id",
        "(answer.served - asked) / 1e6 AS delay_s",
    )

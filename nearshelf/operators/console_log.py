"""Parse timings and requests from the services' console logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    when,
)

from nearshelf.operators.ordering import deduplicate_log, add_preceding_aggregates
from nearshelf.operators.quantiles import exact_quantiles
from nearshelf.sources.storage import checkpoint

# Each search logs a header, one line per step, a total, and the web server's access log line.
HEADER_PATTERN = r"(?s)\A(.*) breakdown:\z"
STEP_PATTERN = r"(?s)\A *Step [0-9]+ \((.*)\): *([0-9]+\.[0-9]+)s\z"
TOTAL_PATTERN = r"\A *Total time: *([0-9]+\.[0-9]+)s\z"
ACCESS_PATTERN = (
    r'(?s)\AINFO: +([^ ]+):[0-9]+ - "GET ([^ ]+) HTTP/[^ ]+" ([0-9]{3}) .+\z'
)

_LINE_KEY = ("process_id", "line_no")


def _classify_lines(lines: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Deduplicate log lines and parse each into a header ``variant``, a step timing or a ``total_s``."""

    def extract_seconds(pattern: str, group: int) -> Column:
        return nullif(regexp_extract("message", pattern, group), lit("")).cast("double")

    return deduplicate_log(
        lines,
        _LINE_KEY,
        *extra_cols,
        when(
            col("message").endswith(" breakdown:"),
            regexp_extract("message", HEADER_PATTERN, 1),
        ).alias("variant"),
        regexp_extract("message", STEP_PATTERN, 1).alias("label"),
        extract_seconds(STEP_PATTERN, 2).alias("step_s"),
        extract_seconds(TOTAL_PATTERN, 1).alias("total_s"),
    )


def parse_step_traces(lines: DataFrame) -> DataFrame:
    """Return one row per timing trace, which spans from a header line to the next total line.

    A trace is ``complete`` if it has a total line and no lines in between are missing.
    """
    annotated_lines = add_preceding_aggregates(
        _classify_lines(lines),
        ["process_id"],
        ["line_no"],
        last_header=(F.max, expr("IF(variant IS NULL, NULL, line_no)")),
        last_total=(F.max, expr("IF(total_s IS NULL, NULL, line_no)")),
    )
    return (
        annotated_lines.withColumn(
            "header", expr("IF(variant IS NULL, last_header, line_no)")
        )
        .where("header IS NOT NULL AND (last_total IS NULL OR last_total < header)")
        .groupBy("process_id", "header")
        .agg(
            expr("max(variant) AS variant"),
            expr("int(count(step_s)) AS steps"),
            expr("sum(step_s) AS steps_s"),
            expr(
                "min_by(label, (-step_s, line_no)) FILTER (WHERE step_s IS NOT NULL) AS slowest_step"
            ),
            expr("max(total_s) AS total_s"),
            expr(
                "count(total_s) = 1 AND count(*) - 1 = max(line_no) - header AS complete"
            ),
        )
        .withColumnRenamed("header", "line_no")
    )


def find_step_bottlenecks(lines: DataFrame) -> DataFrame:
    """Compute timing statistics per day, service variant and step, with each step's share of the variant's time."""
    classified = _classify_lines(lines, expr("date(logged_at) AS day"))
    headers_and_steps = classified.where("variant IS NOT NULL OR step_s IS NOT NULL")
    header = expr("IF(variant IS NULL, NULL, (line_no, variant))")
    steps = (
        add_preceding_aggregates(
            headers_and_steps, ["process_id"], ["line_no"], header=(F.max, header)
        )
        .where("step_s IS NOT NULL AND header IS NOT NULL")
        .select("day", "header.variant", "label", "step_s")
    )
    aggregates = (
        "count(*) AS timings",
        "avg(step_s) AS mean_s",
        "max(step_s) AS max_s",
        "sum(step_s) AS spent_s",
    )
    group_cols = ["day", "variant", "label"]
    step_stats = checkpoint(
        exact_quantiles(
            steps, group_cols, "step_s", {"median_s": 50}, list(map(expr, aggregates))
        )
    )
    totals = step_stats.groupBy("day", "variant").agg(
        F.sum("spent_s").alias("all_steps_s")
    )
    return step_stats.join(totals, ["day", "variant"]).selectExpr(
        *group_cols,
        "timings",
        "mean_s",
        "median_s",
        "max_s",
        "try_divide(spent_s, all_steps_s) AS time_share",
    )


def _extract_query_parameter(target_col: str) -> Column:
    """Return the URL-decoded value of the first ``query`` parameter, or null if it is missing or malformed."""
    query_string = f"concat('&', substring({target_col}, length(substring_index({target_col}, '?', 1)) + 2))"
    raw_value = f"substring(regexp_substr({query_string}, '&query=[^&]*'), 8)"
    # Java's decoder accepts a sign as a hex digit, and replaces an encoded surrogate once instead of per byte.
    sanitized_value = f"regexp_replace({raw_value}, '(?i)%ED(?=%[AB])', '%FF')"
    return expr(
        f"IF({raw_value} RLIKE '%(?![0-9A-Fa-f]{{2}})', NULL, url_decode({sanitized_value}))"
    )


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Parse access log lines into one row per request, with the URL-decoded query text."""
    peer, target, status = (
        regexp_extract("message", ACCESS_PATTERN, group) for group in (1, 2, 3)
    )
    return (
        deduplicate_log(
            lines.where(col("message").rlike(ACCESS_PATTERN)),
            _LINE_KEY,
            "logged_at",
            "message",
        )
        .withColumn("target", target)
        .select(
            *_LINE_KEY,
            "logged_at",
            peer.alias("peer"),
            substring_index("target", "?", 1).alias("path"),
            _extract_query_parameter("target").alias("query"),
            status.cast("int").alias("http_status"),
        )
    )

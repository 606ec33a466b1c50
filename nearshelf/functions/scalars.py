"""Column expressions for prices, latencies and timestamps.

Timestamps are ``timestamp_ntz``. Spark's ``date_trunc`` and ``timestampdiff`` are avoided because they
convert such values via the session time zone, which shifts them around daylight-saving transitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    col,
    expr,
    format_string,
    isnan,
    isnotnull,
    when,
)

from nearshelf.defaults import MIN_PRICE


def price_above(min_price: float = MIN_PRICE) -> Column:
    """Check whether ``price`` is strictly above ``min_price``. Null and NaN prices never match."""
    # Spark orders NaN above every number.
    return (col("price") > min_price) & ~isnan("price")


def finite_or_null(column: str) -> Column:
    """Return the value if it is finite, otherwise null. For latencies, this maps every failed request to null."""
    return expr(f"IF(abs({column}) < double('inf'), {column}, NULL)")


def floor_divide(column: str, divisor: int) -> Column:
    """Perform integer division, rounding towards negative infinity. Exact for all 64-bit values."""
    return expr(f"{column} div {divisor} - IF({column} % {divisor} < 0, 1, 0)")


def to_epoch_micros(timestamp: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    seconds = (
        f"CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS DECIMAL(18, 6))"
    )
    return expr(f"CAST({seconds} * 1000000 AS BIGINT)")


def seconds_to_micros(seconds: str) -> Column:
    """Convert seconds to the nearest microsecond, or null if the duration is too large to add to a timestamp."""
    # Spark's round() goes through BigDecimal, which is many times slower.
    return expr(
        f"IF(abs({seconds}) < 4e12, bigint(sign({seconds})) * floor(abs({seconds}) * 1e6 + 0.5d), NULL)"
    )


def truncate_to_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    midnight = f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ)"
    return expr(f"{midnight} + make_dt_interval(0, hour({timestamp}))")


def format_seconds(seconds: Column | str) -> Column:
    """Format a duration for responses, e.g. ``0.946s``. Nulls are preserved."""
    return when(isnotnull(seconds), format_string("%.3fs", bround(seconds, 3)))

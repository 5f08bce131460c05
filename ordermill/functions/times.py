"""Helpers for ``timestamp_ntz`` values. Results are independent of the session time zone; every day has 86400 seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.numbers import rounded_quotient

HOUR = 3600
DAY = 86400
EPOCH = "timestamp_ntz '1970-01-01 00:00:00'"

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_timestamp(text: str) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string column, returning null for other formats and invalid timestamps."""
    return F.expr(
        f"if({text} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({text} AS timestamp_ntz), null)"
    )


def seconds_between_sql(start: str, end: str) -> str:
    """Build SQL for the number of whole seconds from ``start`` to ``end``."""
    return f"cast({end} - {start} AS bigint)"


def epoch_second_sql(timestamp: str) -> str:
    """Build SQL to convert a timestamp to Unix epoch seconds, rounding up."""
    return f"bigint(ceil(cast({timestamp} - {EPOCH} AS decimal(18,6))))"


def elapsed_time(start: str, end: str, unit_seconds: int, decimals: int) -> Column:
    """Return the duration between two whole-second timestamps in units of ``unit_seconds``, rounded exactly."""
    return rounded_quotient(
        seconds_between_sql(start, end), str(unit_seconds), decimals
    )


def year_month(timestamp: str) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.expr(f"left(cast(cast({timestamp} AS date) AS string), 7)")

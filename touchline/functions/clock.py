"""Arithmetic on UTC ``TIMESTAMP_NTZ`` values that is independent of the session time zone.

``date_trunc`` and casts convert through the session time zone, which shifts timestamps that fall
in a daylight-saving gap. These helpers use interval arithmetic to avoid that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds_between(start: str, end: str) -> Column:
    """Return the exact decimal seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.expr(f"CAST({end} - {start} AS DECIMAL(18, 6))")


def to_zoned_timestamp(ts_col: str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to ``TIMESTAMP_LTZ``, the only type that watermarks accept."""
    return F.timestamp_seconds(seconds_between(_EPOCH, ts_col))


def to_utc_ntz(ts_col: str) -> Column:
    """Convert a ``TIMESTAMP_LTZ`` to the UTC ``TIMESTAMP_NTZ`` that the tables store."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({ts_col}), {_EPOCH})")


def truncate_to_minute(ts_col: str) -> Column:
    """Truncate a timestamp to the minute."""
    return F.expr(
        f"{ts_col} - make_dt_interval(0, 0, 0, extract(SECOND FROM {ts_col}))"
    )


def truncate_to_hour(ts_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.expr(
        f"{ts_col} - make_dt_interval(0, 0, minute({ts_col}), extract(SECOND FROM {ts_col}))"
    )


def utc_now() -> Column:
    """Return the start time of the query or micro-batch as a UTC ``TIMESTAMP_NTZ``."""
    return to_utc_ntz("current_timestamp()")

"""Arithmetic on wall-clock timestamps.

``date_trunc`` and ``timestampdiff`` convert a ``timestamp_ntz`` through the session time zone, which shifts values
around DST transitions. These expressions use wall-clock seconds instead.
"""

HOUR = 3600
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def clock_seconds(timestamp: str) -> str:
    """Convert a timestamp to whole seconds since 1970-01-01 00:00, rounding down.

    ``unix_timestamp`` truncates towards zero, which would round up pre-1970 timestamps caused by a clock reset.
    """
    return f"unix_timestamp(if({timestamp} < {_EPOCH}, {timestamp} - INTERVAL '0.999999' SECOND, {timestamp}))"


def clock_time(seconds: str) -> str:
    """Convert a :func:`clock_seconds` value back to a wall-clock timestamp."""
    return f"timestampadd(SECOND, {seconds}, {_EPOCH})"


def floor_to(seconds: str, step: int) -> str:
    """Round a :func:`clock_seconds` value down to a multiple of ``step`` seconds."""
    return f"({seconds} - pmod({seconds}, {step}))"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds from ``start`` to ``end``, flooring each to whole seconds first."""
    return f"({clock_seconds(end)} - {clock_seconds(start)})"

"""Arithmetic on ``TIMESTAMP_NTZ`` columns that hold UTC timestamps.

``date_trunc``, ``date_format`` and casts to ``TIMESTAMP`` all use the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These helpers are independent of the session
time zone. Durations are in seconds unless the name indicates otherwise.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.arithmetic import floor_div

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _microsecond() -> Column:
    return F.expr("INTERVAL '0.000001' SECOND")


def epoch() -> Column:
    """Return the Unix epoch, to which all periods are aligned."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_naive_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return (
        value
        if value.tzinfo is None
        else value.astimezone(timezone.utc).replace(tzinfo=None)
    )


def moment(value: datetime | None) -> Column:
    """Return a UTC timestamp literal, independent of the system and session time zones."""
    return F.lit(value and to_naive_utc(value).isoformat()).cast("timestamp_ntz")


def seconds(count: int) -> Column:
    """Return an interval literal of ``count`` seconds."""
    return F.expr(f"INTERVAL '{count:d}' SECOND")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.call_function("div", _to_column(end) - _to_column(start), _microsecond())


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the epoch."""
    return micros_between(epoch(), timestamp)


def from_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`to_micros`."""
    return epoch() + _microsecond() * _to_column(micros)


def period_index(timestamp: Column | str, width: int) -> Column:
    """Return the index of the ``width``-second period containing ``timestamp``."""
    return floor_div(to_micros(timestamp), width * MICROS_PER_SECOND)


def period_start(index: Column | str, width: int) -> Column:
    """Return the start timestamp of a period, given its :func:`period_index`."""
    return epoch() + seconds(width) * _to_column(index)


def floor_time(timestamp: Column | str, width: int) -> Column:
    """Truncate ``timestamp`` to the start of its ``width``-second period."""
    remainder = F.pmod(to_micros(timestamp), F.lit(width * MICROS_PER_SECOND))
    return _to_column(timestamp) - _microsecond() * remainder


def to_instant(timestamp: Column | str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to ``TIMESTAMP``, the only type that supports watermarks."""
    return F.timestamp_micros(to_micros(timestamp))


def from_instant(instant: Column | str) -> Column:
    """Convert a ``TIMESTAMP`` to a UTC ``TIMESTAMP_NTZ``; the inverse of :func:`to_instant`."""
    return from_micros(F.unix_micros(instant))


def time_window(
    timestamp: Column | str, duration: int, slide: int | None = None
) -> Column:
    """Return a tumbling time window, or a sliding window if ``slide`` is given."""
    return F.window(timestamp, f"{duration} seconds", f"{slide or duration} seconds")


def to_local_time(timestamp: Column | str, zone: Column) -> Column:
    """Convert UTC to local time; null unless ``zone`` is ``UTC`` or an IANA ``Area/Place`` id."""
    is_named_zone = (zone == "UTC") | (
        zone.contains("/") & ~zone.startswith("SystemV/")
    )
    zone_id = F.try_reflect(F.lit("java.time.ZoneId"), F.lit("of"), zone)
    return F.convert_timezone(F.lit("UTC"), F.when(is_named_zone, zone_id), timestamp)

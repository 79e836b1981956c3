"""Timestamp arithmetic, parsing and formatting. Always uses UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    isnotnull,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_csv,
    unix_micros,
    when,
)

from tickloom.durations import DAY, SECOND, Micros

# Wire formats for timestamps: ticks write UTC as +00:00, derived messages as Z.
TICK_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSxxx"
MESSAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
MICROSECOND_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_DATE_AND_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_STRICT_TIME = _DATE_AND_TIME + r"\.\d{3}(Z|[+-]\d\d:\d\d)\z"
_ZONED_TIME = _DATE_AND_TIME + r"(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
_ZONELESS_TIME = _DATE_AND_TIME + r"(\.\d+)?\z"


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding down even for negative dividends."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_index(timestamp: Column | str, interval: Micros) -> Column:
    """Return the number of whole intervals between the Unix epoch and ``timestamp``."""
    return floor_div(unix_micros(timestamp), interval)


def floor_time(timestamp: Column | str, interval: Micros) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(interval)))


def is_on_grid(timestamp: Column | str, interval: Micros) -> Column:
    return unix_micros(timestamp) % interval == 0


def timestamp_literal(micros: int) -> Column:
    """Return a timestamp literal from microseconds since the Unix epoch."""
    return timestamp_micros(lit(micros))


def shift_time(timestamp: Column | str, micros: Column | int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / SECOND


def date_to_epoch_micros(day: date) -> int:
    """Return the start of ``day`` (midnight UTC) in microseconds since the Unix epoch."""
    return (day - date(1970, 1, 1)).days * DAY


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def format_utc(timestamp: Column | str, pattern: str) -> Column:
    """Format a timestamp in UTC; ``date_format`` would use the session time zone."""
    formatted = to_csv(
        struct(timestamp), {"timeZone": "UTC", "timestampFormat": pattern}
    )
    return when(isnotnull(timestamp), formatted)


def strict_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with exactly three fractional digits and a zone offset; null if invalid."""
    return when(text.rlike(_STRICT_TIME), text.try_cast("timestamp_ltz"))


def parse_timestamp_lenient(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with optional fractional seconds and zone offset (default UTC); null if invalid."""
    zoned = when(text.rlike(_ZONED_TIME), text).when(
        text.rlike(_ZONELESS_TIME), concat(text, lit("Z"))
    )
    return zoned.try_cast("timestamp_ltz")

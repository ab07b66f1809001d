"""Event-time expressions on epoch milliseconds.

Days and hours are computed with integer arithmetic on the millisecond value
(after shifting it to the wall clock of the requested zone), so results never
depend on the session time zone of whoever runs the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
BATCH_MS = 5_000

# Largest event time accepted: 9999-12-31T23:59:59.999Z, the last millisecond
# a four-digit yyyy-MM-dd date can show.
MAX_EVENT_MS = 253_402_300_799_999

UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Z"}


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: Column | str, b: int) -> Column:
    """Exact floor division of a long column by a positive constant.

    ``a - pmod(a, b)`` is a multiple of ``b``, so the double quotient is an
    exact integer for any millisecond value below 2**53.
    """
    a = col_of(a)
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def millis_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp instant (millisecond precision)."""
    return F.timestamp_millis(col_of(ms))


def timestamp_to_millis(ts: Column | str) -> Column:
    return F.unix_millis(col_of(ts))


def local_millis(ms: Column | str, tz: str = "UTC") -> Column:
    """Epoch milliseconds shifted to the wall clock of ``tz``.

    ``from_utc_timestamp`` applies the zone's offset at that instant, daylight
    saving included; for UTC the value is returned unchanged.
    """
    ms = col_of(ms)
    if tz in UTC_NAMES:
        return ms
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(ms), F.lit(tz)))


def day_text(ms: Column | str, tz: str = "UTC") -> Column:
    """``yyyy-MM-dd`` of the instant ``ms`` in ``tz``."""
    days = floor_div(local_millis(ms, tz), MS_PER_DAY)
    return F.date_from_unix_date(days.cast("int")).cast("string")


def hour_text(ms: Column | str, tz: str = "UTC") -> Column:
    """Two-digit 24-hour ``HH`` of the instant ``ms`` in ``tz``."""
    hours = (F.pmod(local_millis(ms, tz), F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")
    return F.lpad(hours.cast("string"), 2, "0")


def format_date_hour(ms: Column | str, tz: str = "UTC") -> Column:
    """``yyyy-MM-dd HH`` wall-clock text of the instant ``ms`` in ``tz``."""
    return F.concat(day_text(ms, tz), F.lit(" "), hour_text(ms, tz))


def split_date_hour(date_hour: Column | str) -> tuple[Column, Column]:
    """Split ``yyyy-MM-dd HH`` on its single space into (day, hour)."""
    parts = F.split(col_of(date_hour), " ", 2)
    return F.get(parts, 0), F.get(parts, 1)


def utc_day_of_timestamp(ts: Column | str) -> Column:
    """UTC ``yyyy-MM-dd`` of a timestamp column, whatever the session zone."""
    return day_text(F.unix_millis(col_of(ts)), "UTC")


def batch_of_timestamp(ts: Column | str, batch_ms: int = BATCH_MS) -> Column:
    """Micro-batch number of an append time: whole ``batch_ms`` since the epoch."""
    return floor_div(F.unix_millis(col_of(ts)), batch_ms)

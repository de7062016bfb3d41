"""Column expressions over messages and events."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# An ISO-8601 instant: date, 'T' or space, time with optional fraction,
# then 'Z', a +hh:mm / -hh:mm offset, or nothing (read as UTC).
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
UTC_SUFFIX = r"(Z|\+00:00)$"
OFFSET_SUFFIX = r"[+-]\d{2}:\d{2}$"


def utf8(c: Column) -> Column:
    """Binary message field as UTF-8 text."""
    return c.cast("string")


def event_time(text: Column) -> Column:
    """Event time from its ISO-8601 text; NULL when the text is not an instant."""
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)


def flag_count(flag: Column) -> Column:
    """Rows whose flag is true; NULL and false add nothing."""
    return F.count_if(flag)


def micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def floor_div(num: Column, den: int) -> Column:
    """Integer division rounding toward negative infinity."""
    return F.floor(num / F.lit(den)).cast("bigint")


def summary_long(summary: Column, key: str) -> Column:
    """An integer read from a commit summary map; NULL when absent or not an integer."""
    v = summary.getItem(key)
    return F.when(v.rlike(r"^[+-]?[0-9]+$"), v.try_cast("bigint"))


def partition_key(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """Calendar partition columns folded into one sortable number (yyyymmddhh)."""
    return ((year * 100 + month) * 100 + day) * 100 + hour

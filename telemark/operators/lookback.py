"""Trailing lookback windows over event time."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, functions as F

from telemark.functions.events import partition_key

# The closed set of lookback windows the governed metrics accept.
WINDOWS = {
    "1h": timedelta(hours=1),
    "6h": timedelta(hours=6),
    "24h": timedelta(hours=24),
    "7d": timedelta(days=7),
}

DEFAULT_AS_OF = datetime(2026, 10, 31, tzinfo=timezone.utc)


def check_window(window: str) -> str:
    if window not in WINDOWS:
        raise ValueError(f"unknown lookback window {window!r}; expected one of {sorted(WINDOWS)}")
    return window


def cutoff(window: str, as_of: datetime) -> datetime:
    """Start of a window: as_of minus its length (inclusive bound)."""
    check_window(window)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of - WINDOWS[window]


def hour_number(t: datetime) -> int:
    """A time's UTC hour as the number that ``stored_hour`` gives its partition."""
    t = t.astimezone(timezone.utc)
    return ((t.year * 100 + t.month) * 100 + t.day) * 100 + t.hour


def stored_hour() -> Column:
    """The hour of a stored event's partition as one ordered number."""
    return partition_key(F.col("year"), F.col("month"), F.col("day"), F.col("hour"))


def since(events: DataFrame, start: datetime) -> DataFrame:
    """Events with event_timestamp >= start: no upper bound, NULL times dropped.

    The redundant bound on the calendar partition columns lets a partitioned
    event table skip whole partitions; it never drops a row the time bound keeps.
    """
    return events.where((F.col("event_timestamp") >= F.lit(start)) & (stored_hour() >= F.lit(hour_number(start))))


def with_windows(events: DataFrame, as_of: datetime, windows: list[str] | None = None) -> DataFrame:
    """One row per event and window that admits it, with a ``window`` column.

    Reads the widest window once; each event is repeated only for the windows
    it belongs to, before any shuffle, so partial aggregation stays map-side.
    """
    names = [check_window(w) for w in (windows or list(WINDOWS))]
    starts = {w: cutoff(w, as_of) for w in names}
    widest = min(starts.values())
    member = F.array(*[F.when(F.col("event_timestamp") >= F.lit(starts[w]), F.lit(w)) for w in names])
    return (since(events, widest)
            .withColumn("window", F.explode(F.array_compact(member))))

"""Building envelope rows for tests."""

from __future__ import annotations

import datetime as dt

from telemark.schemas import ENVELOPE_SCHEMA

T0 = dt.datetime(2026, 10, 30, 12, 0, 0)


def envelope(spark, payloads, keys=None, start=T0, topic="t", partition=0):
    """Envelope rows for payload texts (None = tombstone), offsets 0.. and one second apart."""
    rows = []
    for i, p in enumerate(payloads):
        k = keys[i] if keys else "app"
        rows.append((None if k is None else k.encode(), None if p is None else p.encode(),
                     topic, partition, i, start + dt.timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)

"""Batch deduplication of events by event id (opt-in: ids may collide)."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def dedup_events(events: DataFrame) -> DataFrame:
    """One event per non-empty event_id: the earliest delivery, ties by partition then offset.

    Needs the envelope columns (events(..., envelope=True)). A single
    aggregation keeps the chosen row with ``min_by``; it combines map-side, so
    an id repeated across a large share of the input still shuffles one
    partial row per task. Applying it to its own output changes nothing.
    """
    order = F.struct("kafka_timestamp", "kafka_partition", "kafka_offset")
    row = F.struct(*[F.col(c) for c in events.columns])
    return (events.where(F.col("event_id") != "")
            .groupBy("event_id")
            .agg(F.min_by(row, order).alias("kept"), F.count(F.lit(1)).alias("copies"))
            .select("kept.*", "copies"))

"""Stateful streaming jobs: bounded deduplication, windowed latency, ingest counters."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from telemark.functions.events import event_time, hour_start
from telemark.operators import ingest

#: How long after its own time an event may arrive and still count as on time.
LATENESS = "2 hours"


def is_on_time(lateness: str = LATENESS) -> Column:
    """Whether an event arrived at most ``lateness`` after its own time.

    That depends on the event alone, so the order in which messages are read
    never changes which ones count.
    """
    return F.col("kafka_timestamp") - F.expr(f"interval {lateness}") <= F.col("event_timestamp")


def dedup_stream(messages: DataFrame, within: str = "2 hours") -> DataFrame:
    """Valid events with repeated event ids dropped while ingesting.

    State for an id lives until the arrival-time watermark (latest arrival
    minus ``within``) passes its first arrival, so memory stays bounded. A
    copy arriving after its state was dropped is kept as a new event; one
    arriving sooner is dropped. Events with an empty id pass through unchanged.
    """
    ev = ingest.events(messages, envelope=True)
    keyed = (ev.where(F.col("event_id") != "")
             .withWatermark("kafka_timestamp", within)
             .dropDuplicatesWithinWatermark(["event_id"]))
    return keyed.unionByName(ev.where(F.col("event_id") == ""))


def batch_latency(batch: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Latency sums per event-time hour and model of one batch's on-time events."""
    latency = F.col("model_metadata.latency_ms")
    return (ingest.events(batch, envelope=True).where(is_on_time(lateness))
            .groupBy(hour_start(F.col("event_timestamp")).alias("window_start"),
                     F.col("model_metadata.model_name").alias("model"))
            .agg(F.count(F.lit(1)).alias("events"), F.sum(latency).alias("latency_sum"),
                 F.count(latency).alias("latency_count"),
                 F.count_if(F.col("model_metadata.is_anomaly_simulated")).alias("anomalies")))


def total_latency(partials: DataFrame) -> DataFrame:
    """Hourly latency per model over all batches."""
    return (partials.groupBy("window_start", "model")
            .agg(F.sum("events").alias("events"),
                 F.try_divide(F.sum("latency_sum").cast("double"), F.sum("latency_count")).alias("avg_latency_ms"),
                 F.sum("anomalies").alias("anomalies")))


def batch_counters(batch: DataFrame) -> DataFrame:
    """Received, processed, failed and timeless counts per arrival hour of one batch."""
    parsed = ingest.parse_messages(batch)
    valid = ingest.is_valid()
    no_time = valid & event_time(F.col("data.timestamp")).isNull()
    return (parsed.groupBy(hour_start(F.col("timestamp")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("received"), F.count_if(valid).alias("processed"),
                 F.count_if(~valid).alias("failed"), F.count_if(no_time).alias("no_event_time")))


def start_partials(messages: DataFrame, summarise: Callable[[DataFrame], DataFrame], path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's summary into a table, replacing that of a replayed batch."""
    def write(batch, batch_id):
        (summarise(batch).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))
    w = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()


def total_counters(counters: DataFrame) -> DataFrame:
    return (counters.groupBy("hour_start")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ["received", "processed", "failed", "no_event_time"]]))

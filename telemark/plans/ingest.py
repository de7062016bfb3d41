"""Ingest building blocks as jobs: parse, route, enrich, table round trip, stream source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from telemark.operators import governed, ingest, tables
from telemark.operators.lookback import DEFAULT_AS_OF
from telemark.plans.common import TELEMETRY, latency_messages, telemetry_events, telemetry_messages, utc
from telemark.schemas import ENVELOPE_SCHEMA
from telemark.session import new_run_dir, table_path
from telemark.sources.messages import read_message_stream


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every telemetry message with its permissive parse and arrival time."""
    return (ingest.parse_messages(telemetry_messages(spark, data_dir))
            .select("data", F.col("timestamp").alias("kafka_received_at")))


def parse_flat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every service-latency message: raw key and value text, arrival time and parse."""
    parsed = ingest.parse_messages(latency_messages(spark, data_dir), ingest.FLAT_EVENT_SCHEMA)
    return parsed.select(F.col("key").cast("string").alias("raw_key"), F.col("value").cast("string").alias("raw_value"),
                         F.col("timestamp").alias("kafka_timestamp"), "data")


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages flattened to the event's top-level members."""
    parsed = ingest.parse_messages(telemetry_messages(spark, data_dir))
    return parsed.where(ingest.is_valid()).select("data.*")


def malformed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages without an event id, with the parse and arrival time (the exact complement)."""
    parsed = ingest.parse_messages(telemetry_messages(spark, data_dir))
    return parsed.where(~ingest.is_valid()).select("data", F.col("timestamp").alias("kafka_received_at"))


def dlq_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter records: raw key and payload, arrival and processing time."""
    return ingest.dead_letters(telemetry_messages(spark, data_dir))


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events with event time, ingest time and UTC calendar partitions."""
    return telemetry_events(spark, data_dir)


def app_lookup(spark: SparkSession, data_dir: str, app_id: str = "helpdesk-copilot",
               window: str = "24h", as_of=DEFAULT_AS_OF) -> DataFrame:
    """The single-application health answer for one exact app_id and window."""
    return governed.app_lookup(telemetry_events(spark, data_dir), app_id, window, as_of)


def table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the partitioned event table if missing, append the events, read the table back."""
    root = new_run_dir(utc(spark), "roundtrip")
    name = f"telemetry_events_{root.rsplit('-', 1)[-1]}"
    tables.create_event_table(spark, name, f"{root}/events")
    tables.create_event_table(spark, name, f"{root}/events")
    tables.append_to_table(spark, name, telemetry_events(spark, data_dir))
    return spark.table(name)


def flat_hour_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat service-latency events written partitioned by event hour, read back."""
    path = f"{new_run_dir(utc(spark), 'flat')}/flat_events"
    flat = ingest.flat_events(latency_messages(spark, data_dir))
    tables.write_partitioned(flat, path, partition_by=["hour"])
    return spark.read.schema(flat.schema).parquet(path)


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived topic read as a message stream, drained once into a Parquet sink."""
    root = new_run_dir(utc(spark), "source")
    q = (read_message_stream(spark, table_path(data_dir, TELEMETRY)).writeStream.format("parquet")
         .option("path", f"{root}/messages").option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{root}/messages")


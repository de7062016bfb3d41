"""Loading helpers shared by the ready-made jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from telemark.operators import ingest
from telemark.schemas import EVENT_SCHEMA
from telemark.session import table_path
from telemark.sources.messages import read_messages

TELEMETRY = "telemetry_messages"
LATENCY = "latency_messages"


def utc(spark: SparkSession) -> SparkSession:
    """Session settings the jobs rely on.

    Calendar columns and dates are UTC, so the session zone is pinned.
    Written timestamps use the 64-bit microsecond Parquet type, whose
    statistics let readers skip row groups on event time (the legacy 96-bit
    type has none).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    return spark


def new_table_name(prefix: str) -> str:
    """A catalog table name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def telemetry_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(utc(spark), table_path(data_dir, TELEMETRY))


def latency_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(utc(spark), table_path(data_dir, LATENCY))


def telemetry_events(spark: SparkSession, data_dir: str, envelope: bool = False,
                     payload: bool = False, schema=EVENT_SCHEMA) -> DataFrame:
    """Valid, enriched events of the telemetry topic (as the ingest stores them)."""
    return ingest.events(telemetry_messages(spark, data_dir), schema=schema,
                         envelope=envelope, payload=payload)


def latency_events(spark: SparkSession, data_dir: str, envelope: bool = False) -> DataFrame:
    return ingest.flat_events(latency_messages(spark, data_dir), envelope=envelope)

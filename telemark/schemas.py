"""Schemas of the telemetry messages, events and tables."""

from pyspark.sql import types as T

# Message-source envelope, as a Kafka source or an archived topic provides it.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

MODEL_METADATA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("prompt_tokens", T.LongType()),
    T.StructField("completion_tokens", T.LongType()),
    T.StructField("latency_ms", T.LongType()),
    T.StructField("is_anomaly_simulated", T.BooleanType()),
])

GUARDRAIL_FLAGS = T.StructType([
    T.StructField("pii_detected", T.BooleanType()),
    T.StructField("content_policy_violated", T.BooleanType()),
])

USER_CONTEXT = T.StructType([
    T.StructField("org_unit", T.StringType()),
    T.StructField("region", T.StringType()),
])

# The nested telemetry event as senders publish it.
EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("environment", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("model_metadata", MODEL_METADATA),
    T.StructField("guardrail_flags", GUARDRAIL_FLAGS),
    T.StructField("user_context", USER_CONTEXT),
])

EVENT_MEMBERS = [f.name for f in EVENT_SCHEMA.fields]

# Columns that newer senders add, and the table gains by schema evolution.
EVOLVED_FIELDS = [
    T.StructField("model_version", T.StringType(),
                  metadata={"comment": "Version of the model that served the request"}),
    T.StructField("gpu_utilization_pct", T.DoubleType(),
                  metadata={"comment": "GPU utilisation during the request, in percent"}),
]

EVOLVED_EVENT_SCHEMA = T.StructType(EVENT_SCHEMA.fields + EVOLVED_FIELDS)

PARTITION_COLUMNS = ["year", "month", "day", "hour"]

# The stored event: the event plus event time, ingest time and calendar partitions.
EVENT_TABLE_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
])

EVENT_TABLE_COLUMNS = [f.name for f in EVENT_TABLE_SCHEMA.fields]

# Flat service-latency event of the second topic.
FLAT_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()),
])

FLAT_TABLE_SCHEMA = T.StructType(FLAT_EVENT_SCHEMA.fields + [
    T.StructField("hour", T.TimestampType()),
])

# Dead-letter record: raw key and payload with arrival and processing time.
DEAD_LETTER_SCHEMA = T.StructType([
    T.StructField("failed_key", T.StringType()),
    T.StructField("failed_payload", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("dlq_processed_at", T.TimestampType()),
])


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as DDL text, with comments kept."""
    parts = []
    for f in schema.fields:
        text = f"`{f.name}` {f.dataType.simpleString()}"
        comment = f.metadata.get("comment") if f.metadata else None
        if comment:
            text += " COMMENT '" + comment.replace("'", "\\'") + "'"
        parts.append(text)
    return ", ".join(parts)

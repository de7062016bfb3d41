"""Parse, route and enrich telemetry messages.

One code path serves batch and streaming: every function takes and returns a
DataFrame, bounded or not.

Routing is on the full permissive parse. ``from_json`` is always given its
mode explicitly; without options the optimizer may re-parse with a schema
pruned to ``event_id``, and a payload cut off inside a later struct would then
route differently from its full parse.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F, types as T

from telemark.functions.events import event_time, utf8
from telemark.schemas import EVENT_SCHEMA, EVENT_TABLE_COLUMNS, FLAT_EVENT_SCHEMA

PERMISSIVE = {"mode": "PERMISSIVE"}

# Envelope fields carried next to parsed events, renamed to stay clear of the
# event's own ``timestamp`` member.
ENVELOPE_FIELDS = {
    "topic": "kafka_topic",
    "partition": "kafka_partition",
    "offset": "kafka_offset",
    "timestamp": "kafka_timestamp",
    "key": "kafka_key",
}


def parse_json(value: Column, schema: T.StructType) -> Column:
    """Lenient parse of a UTF-8 payload: wrong-typed members become NULL."""
    return F.from_json(utf8(value), schema, PERMISSIVE)


def parse_messages(messages: DataFrame, schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """Envelope plus the parsed event in ``data``.

    The parse sits inside a one-element generator. Filters on the parsed
    fields then stay above it instead of being pushed below with the parse
    copied into them, so each payload is parsed exactly once.
    """
    return messages.select("*", F.explode(F.array(parse_json(F.col("value"), schema))).alias("data"))


def is_valid(data: Column | None = None) -> Column:
    """A message is valid exactly when its parse yields a non-null event_id."""
    data = F.col("data") if data is None else data
    return data.getField("event_id").isNotNull()


def with_event_time(df: DataFrame, ingested_at: datetime | None = None) -> DataFrame:
    """Add event_timestamp, ingested_at and the UTC calendar partition columns."""
    ts = F.col("event_timestamp")
    return (df.withColumn("event_timestamp", event_time(F.col("timestamp")))
              .withColumn("ingested_at", F.lit(ingested_at).cast("timestamp")
                          if ingested_at else F.current_timestamp())
              .withColumn("year", F.year(ts))
              .withColumn("month", F.month(ts))
              .withColumn("day", F.dayofmonth(ts))
              .withColumn("hour", F.hour(ts)))


def events(messages: DataFrame, schema: T.StructType = EVENT_SCHEMA,
           ingested_at: datetime | None = None, envelope: bool = False,
           payload: bool = False) -> DataFrame:
    """Valid events, flattened and enriched, as the event table stores them.

    ``envelope`` keeps the message position and arrival (``kafka_*`` columns)
    and ``payload`` the raw value text, for jobs that need them.
    """
    parsed = parse_messages(messages, schema)
    cols = [F.col(f"data.{f.name}").alias(f.name) for f in schema.fields]
    if envelope:
        cols += [F.col(src).alias(dst) for src, dst in ENVELOPE_FIELDS.items()]
    if payload:
        cols.append(utf8(F.col("value")).alias("payload"))
    out = with_event_time(parsed.where(is_valid()).select(*cols), ingested_at)
    extra = [c for c in schema.fieldNames() if c not in EVENT_TABLE_COLUMNS]
    keep = EVENT_TABLE_COLUMNS + extra
    if envelope:
        keep += list(ENVELOPE_FIELDS.values())
    if payload:
        keep.append("payload")
    return out.select(*keep)


def dead_letters(messages: DataFrame, schema: T.StructType = EVENT_SCHEMA,
                 processed_at: datetime | None = None, position: bool = False) -> DataFrame:
    """Malformed messages with their raw key and payload: the exact complement of events().

    ``position`` keeps where the message stood in its topic, under the names that events() uses.
    """
    parsed = parse_messages(messages, schema)
    kept = [F.col(c).alias(ENVELOPE_FIELDS[c]) for c in ("topic", "partition", "offset")] if position else []
    return (parsed.where(~is_valid())
            .select(utf8(F.col("key")).alias("failed_key"),
                    utf8(F.col("value")).alias("failed_payload"),
                    F.col("timestamp").alias("received_at"),
                    (F.lit(processed_at).cast("timestamp") if processed_at
                     else F.current_timestamp()).alias("dlq_processed_at"), *kept))


def route_counts(messages: DataFrame, schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """Messages per route in one pass: valid, malformed and valid without event time."""
    parsed = parse_messages(messages, schema)
    valid = is_valid()
    no_time = valid & event_time(F.col("data.timestamp")).isNull()
    totals = parsed.agg(F.count_if(valid).alias("valid"),
                        F.count_if(~valid).alias("malformed"),
                        F.count_if(no_time).alias("no_event_time"))
    return totals.select(F.expr(
        "stack(3, 'valid', valid, 'malformed', malformed, 'no_event_time', no_event_time)"
        " AS (route, messages)"))


def flat_events(messages: DataFrame, envelope: bool = False) -> DataFrame:
    """Valid flat service-latency events, with their event hour."""
    parsed = parse_messages(messages, FLAT_EVENT_SCHEMA)
    cols = [F.col(f"data.{f.name}").alias(f.name) for f in FLAT_EVENT_SCHEMA.fields]
    if envelope:
        cols += [F.col(src).alias(dst) for src, dst in ENVELOPE_FIELDS.items()]
    return (parsed.where(is_valid()).select(*cols)
            .withColumn("hour", F.date_trunc("hour", F.col("timestamp"))))


def flat_dead_letters(messages: DataFrame, processed_at: datetime | None = None) -> DataFrame:
    return dead_letters(messages, FLAT_EVENT_SCHEMA, processed_at)

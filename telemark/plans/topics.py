"""Topic statistics and payload audits over the archived topics."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from telemark.operators import backlog, disorder, ingest, quality, silence, topics
from telemark.plans.common import latency_messages, telemetry_events, telemetry_messages
from telemark.schemas import FLAT_EVENT_SCHEMA

DEFAULT_CONSUMED_UNTIL = datetime(2026, 10, 30, 12, tzinfo=timezone.utc)


def topic_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition of both topics: volume, offsets, gaps, redeliveries and the busiest key."""
    both = telemetry_messages(spark, data_dir).unionByName(latency_messages(spark, data_dir))
    return topics.topic_partition_stats(both)


TOPIC_PARTITION_STATS_SQL = """
WITH m AS (SELECT * FROM telemetry_messages UNION ALL SELECT * FROM latency_messages),
pos AS (SELECT topic, "partition", "offset", count(*) AS copies, max(key) AS key
        FROM m GROUP BY 1, 2, 3),
pp AS (SELECT topic, "partition", CAST(sum(copies) AS BIGINT) AS messages, count(*) AS positions,
              min("offset") AS min_offset, max("offset") AS max_offset FROM pos GROUP BY 1, 2),
pk AS (SELECT topic, "partition", key, count(*) AS n,
              row_number() OVER (PARTITION BY topic, "partition" ORDER BY count(*) DESC, key) AS r
       FROM pos WHERE key IS NOT NULL GROUP BY 1, 2, 3)
SELECT pp.topic, pp."partition", messages, CAST(positions AS BIGINT) AS positions,
       CAST(messages - positions AS BIGINT) AS redelivered, min_offset, max_offset,
       CAST(max_offset - min_offset + 1 - positions AS BIGINT) AS gaps,
       decode(pk.key) AS top_key, pk.n / positions AS top_key_share
FROM pp LEFT JOIN pk ON pk.topic = pp.topic AND pk."partition" = pp."partition" AND pk.r = 1
"""


def consumer_lag(spark: SparkSession, data_dir: str,
                 consumed_until: datetime = DEFAULT_CONSUMED_UNTIL) -> DataFrame:
    """Messages still to read per partition for a consumer committed up to a time."""
    return topics.consumer_lag(telemetry_messages(spark, data_dir), consumed_until)


CONSUMER_LAG_SQL = """
WITH pos AS (SELECT DISTINCT "partition", "offset", timestamp FROM telemetry_messages),
marks AS (SELECT "partition",
                 COALESCE(max("offset") FILTER (WHERE timestamp <= TIMESTAMPTZ '2026-10-30 12:00:00+00') + 1,
                          min("offset")) AS committed,
                 max("offset") + 1 AS end_offset
          FROM pos GROUP BY 1)
SELECT m."partition", m.committed, m.end_offset,
       CAST((SELECT count(DISTINCT "offset") FROM pos p
             WHERE p."partition" = m."partition" AND p."offset" >= m.committed) AS BIGINT) AS lag
FROM marks m
"""


def hot_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys carrying at least 5% of a day's messages, with their busiest partition."""
    return topics.hot_keys(telemetry_messages(spark, data_dir))


HOT_KEY_REPORT_SQL = """
WITH per AS (SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, key, "partition", count(*) AS n
             FROM telemetry_messages GROUP BY 1, 2, 3),
tot AS (SELECT day, sum(n) AS total FROM per GROUP BY 1),
pk AS (SELECT day, key, sum(n) AS messages FROM per WHERE key IS NOT NULL GROUP BY 1, 2),
best AS (SELECT day, key, "partition",
                row_number() OVER (PARTITION BY day, key ORDER BY n DESC, "partition") AS r
         FROM per WHERE key IS NOT NULL)
SELECT pk.day, decode(pk.key) AS key, CAST(pk.messages AS BIGINT) AS messages,
       pk.messages / tot.total AS share, best."partition"
FROM pk JOIN tot ON tot.day = pk.day
JOIN best ON best.day = pk.day AND best.key = pk.key AND best.r = 1
WHERE pk.messages / tot.total >= 0.05
"""


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: redelivered rows, producer retries and repeated event ids."""
    nested = ingest.parse_messages(telemetry_messages(spark, data_dir))
    flat = ingest.parse_messages(latency_messages(spark, data_dir), FLAT_EVENT_SCHEMA)
    return topics.duplicate_delivery(nested).unionByName(topics.duplicate_delivery(flat))


def dead_letter_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-lettered messages per key and reason."""
    return quality.dead_letter_breakdown(telemetry_messages(spark, data_dir))


def strict_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages that a strict, type-checked JSON read would reject."""
    return quality.strict_rejects(telemetry_messages(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level members beyond the event schema, per arrival day."""
    return quality.schema_drift_report(telemetry_messages(spark, data_dir))


def backpressure_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """When a consumer with a fifth of spare capacity falls behind each topic partition, how far, and until when."""
    return backlog.backlog_episodes(telemetry_messages(spark, data_dir).unionByName(latency_messages(spark, data_dir)))


def event_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: how many events a watermark of 10 minutes, 2 hours or a day could drop."""
    return disorder.event_disorder(telemetry_events(spark, data_dir, envelope=True))


def silent_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences over five times as long as an application's usual interval between messages."""
    return silence.silent_applications(telemetry_messages(spark, data_dir))

"""Replay of operator-corrected payloads for dead-lettered messages.

Per message position: unknown_message (no such message), not_dead_lettered
(the message was valid), invalid (no attempt within the limit parses), or
the first valid attempt is used: duplicate when its event id already exists
or an earlier replay used it, else replayed. Appended events carry the position
of the message they repair, so a rerun, also after a stop halfway, appends only
what the event table lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from telemark.operators import ingest
from telemark.operators.topics import positions

MAX_ATTEMPTS = 3
POS = ["topic", "partition", "offset"]
STATUS_COLUMNS = [*POS, "status", "attempt_used", "event_id", "corrected_value", "submitted_at"]


def replay_status(repairs: DataFrame, messages: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Status per repaired position, with the used attempt and its event id."""
    repairs = repairs.distinct()
    targets = repairs.select(*POS).distinct()
    # The semi join comes before any grouping, so only repaired messages are shuffled with their payloads.
    repaired = positions(messages.join(targets, POS, "left_semi"))
    states = ingest.parse_messages(repaired).select(*POS, ingest.is_valid().alias("was_valid"))

    parsed = repairs.where(F.col("attempt") <= max_attempts).withColumn(
        "d", ingest.parse_json(F.col("corrected_value").cast("binary"), ingest.EVENT_SCHEMA))
    attempt = F.struct("attempt", "submitted_at", "repair_id", F.col("d.event_id").alias("event_id"), "corrected_value")
    used = (parsed.where(ingest.is_valid(F.col("d"))).groupBy(*POS)
            .agg(F.min_by(attempt, F.struct("attempt", "submitted_at", "repair_id")).alias("u"))
            .select(*POS, "u.*"))

    taken = (ingest.parse_messages(messages).where(ingest.is_valid())
             .select(F.col("data.event_id").alias("event_id"))
             .join(used.select("event_id").distinct(), "event_id", "left_semi").distinct())
    # Of several dead-lettered messages repaired to one event id, the earliest submitted one has it.
    first_uses = (used.join(states.where(~F.col("was_valid")), POS).groupBy("event_id")
                  .agg(F.min_by(F.struct(*POS), F.struct("submitted_at", "repair_id", *POS)).alias("first_use")))
    used = (used.join(taken.withColumn("exists", F.lit(True)), "event_id", "left")
            .join(first_uses, "event_id", "left"))

    status = (F.when(F.col("was_valid").isNull(), "unknown_message")
              .when(F.col("was_valid"), "not_dead_lettered")
              .when(F.col("repair_id").isNull(), "invalid")
              .when(F.col("exists") | (F.col("first_use") != F.struct(*POS)), "duplicate")
              .otherwise("replayed"))
    keep_used = F.col("status").isin("duplicate", "replayed")
    return (targets.join(states, POS, "left").join(used, POS, "left").withColumn("status", status)
            .select(*POS, "status", F.when(keep_used, F.col("attempt")).cast("int").alias("attempt_used"),
                    *(F.when(keep_used, F.col(c)).alias(c) for c in STATUS_COLUMNS[5:])))


def replayed_events(status: DataFrame) -> DataFrame:
    """Events to append for the replayed positions, enriched as the ingest does, with their position."""
    rows = status.where(F.col("status") == "replayed").select(
        F.col("corrected_value").cast("binary").alias("value"), F.lit(None).cast("binary").alias("key"),
        "topic", "partition", "offset", F.col("submitted_at").alias("timestamp"))
    return ingest.events(rows, envelope=True).drop("kafka_key", "kafka_timestamp")


def last_status(recorded: DataFrame) -> DataFrame:
    """The newest recorded status of each position."""
    row = F.struct(*STATUS_COLUMNS)
    return recorded.groupBy(*POS).agg(F.max_by(row, "recorded_at").alias("last")).select("last.*")

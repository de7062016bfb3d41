"""Payload audits: why messages were dead-lettered, strict rejects, schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from telemark.functions import strict_json
from telemark.functions.events import utc_date, utf8
from telemark.operators.ingest import is_valid, parse_messages
from telemark.schemas import EVENT_MEMBERS, EVENT_SCHEMA


def dead_letter_reasons(messages: DataFrame) -> DataFrame:
    """Dead-lettered messages with a reason, first match wins.

    null_value, empty, not_object and array are decided on the JVM side;
    only payloads that look like objects go through the strict JSON check.
    """
    dead = parse_messages(messages).where(~is_valid())
    text = utf8(F.col("value"))
    trimmed = F.regexp_replace(text, r"^\s+", "")
    looks_object = trimmed.startswith("{")
    # Spark evaluates a Python function for every row; other texts reach it as null, which costs no parse.
    kind = strict_json.object_kind(F.when(looks_object, text))
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(text.rlike(r"^\s*$"), "empty")
              .when(~trimmed.startswith("{") & ~trimmed.startswith("["), "not_object")
              .when(trimmed.startswith("["), "array")
              .when(kind == "object_without_event_id", "no_event_id")
              .otherwise("invalid_json"))
    return dead.select(utf8(F.col("key")).alias("key"), reason.alias("reason"))


def dead_letter_breakdown(messages: DataFrame) -> DataFrame:
    return (dead_letter_reasons(messages).groupBy("key", "reason")
            .agg(F.count(F.lit(1)).alias("messages")))


def strict_rejects(messages: DataFrame) -> DataFrame:
    """Valid messages that a strict, standard-JSON, type-checked read would reject."""
    valid = parse_messages(messages).where(is_valid())
    text = utf8(F.col("value"))
    check = strict_json.conforms_udf(EVENT_SCHEMA)
    return (valid.select("partition", "offset", F.col("data.event_id").alias("event_id"),
                         text.alias("payload"))
            .where(~check(F.col("payload"))))


def schema_drift_report(messages: DataFrame) -> DataFrame:
    """Top-level members beyond the event schema, per arrival day.

    ``json_object_keys`` finds candidate rows on the JVM side; the strict check
    then confirms that each candidate is a standard JSON object.
    """
    known = F.array(*[F.lit(m) for m in EVENT_MEMBERS])
    text = utf8(F.col("value"))
    keys = F.json_object_keys(text)
    candidates = (messages
                  .select(utc_date(F.col("timestamp")).alias("day"), text.alias("payload"), keys.alias("keys"))
                  .where(F.size(F.array_except(F.col("keys"), known)) > 0))
    members = strict_json.object_members(F.col("payload"))
    extra = candidates.select("day", F.array_except(members, known).alias("extra"))
    return (extra.where(F.col("extra").isNotNull())
            .select("day", F.explode("extra").alias("member"))
            .groupBy("day", "member").agg(F.count(F.lit(1)).alias("messages")))

"""Topic-level statistics over the message envelope: positions, copies, keys, lag.

A position is (topic, partition, offset). Rows sharing a position are
redeliveries of one message, so they are collapsed first; every later step
works on distinct positions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, functions as F

from telemark.functions.events import utc_date, utf8


def positions(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset), with its copies and the message fields."""
    return (messages.groupBy("topic", "partition", "offset")
            .agg(F.count(F.lit(1)).alias("copies"), F.max("key").alias("key"),
                 F.max("value").alias("value"), F.max("timestamp").alias("timestamp")))


def topic_partition_stats(messages: DataFrame) -> DataFrame:
    """Per topic partition: volume, offset range, gaps, redeliveries and the busiest key."""
    pos = positions(messages)
    per_part = (pos.groupBy("topic", "partition")
                .agg(F.sum("copies").alias("messages"), F.count(F.lit(1)).alias("positions"),
                     F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset")))
    per_key = (pos.where(F.col("key").isNotNull()).groupBy("topic", "partition", "key")
               .agg(F.count(F.lit(1)).alias("n")))
    # Busiest key: most positions, ties by the smallest key bytes.
    top = (per_key.groupBy("topic", "partition")
           .agg(F.min_by(F.col("key"), F.struct(-F.col("n"), F.col("key"))).alias("top_key"),
                F.max("n").alias("top_n")))
    return (per_part.join(top, ["topic", "partition"], "left")
            .select("topic", "partition", "messages", "positions",
                    (F.col("messages") - F.col("positions")).alias("redelivered"),
                    "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("positions")).alias("gaps"),
                    utf8(F.col("top_key")).alias("top_key"),
                    (F.col("top_n") / F.col("positions")).alias("top_key_share")))


def consumer_lag(messages: DataFrame, consumed_until: datetime) -> DataFrame:
    """Backlog per partition for a consumer that committed everything up to a time."""
    pos = positions(messages)
    marks = (pos.groupBy("partition")
             .agg(F.coalesce(F.max(F.when(F.col("timestamp") <= F.lit(consumed_until), F.col("offset"))) + 1,
                             F.min("offset")).alias("committed"),
                  (F.max("offset") + 1).alias("end_offset")))
    # One row per topic partition: small by construction, so the join is
    # broadcast at run time by adaptive execution.
    lag = (pos.join(marks, "partition").where(F.col("offset") >= F.col("committed"))
           .groupBy("partition").agg(F.count(F.lit(1)).alias("lag")))
    return (marks.join(lag, "partition", "left")
            .select("partition", "committed", "end_offset",
                    F.coalesce(F.col("lag"), F.lit(0)).cast("bigint").alias("lag")))


def duplicate_delivery(parsed: DataFrame) -> DataFrame:
    """Per topic: redelivered rows, producer retries and repeated event ids.

    ``parsed`` holds messages with their parse in ``data``. Key and value are
    shuffled as SHA-256 digests, never as payloads.
    """
    message = F.struct(F.sha2("key", 256).alias("key"), F.sha2("value", 256).alias("value"),
                       F.col("data.event_id").alias("event_id"))
    pos = (parsed.select("topic", "partition", "offset", message.alias("message"))
           .groupBy("topic", "partition", "offset")
           .agg(F.count(F.lit(1)).alias("copies"), F.max("message").alias("message")))
    event_id = F.when(F.col("message.event_id") != "", F.col("message.event_id"))
    # A struct of nulls still counts as a value, so messages without key or value are payloads too.
    totals = pos.groupBy("topic").agg(
        F.sum("copies").alias("messages"), F.count(F.lit(1)).alias("positions"),
        F.count_distinct(F.struct("message.key", "message.value")).alias("payloads"),
        (F.count(event_id) - F.count_distinct(event_id)).alias("dup_event_ids"))
    return totals.select("topic", "messages", "positions", (F.col("messages") - F.col("positions")).alias("redelivered"),
                         "payloads", (F.col("positions") - F.col("payloads")).alias("retry_copies"), "dup_event_ids")


def hot_keys(messages: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Keys carrying at least min_share of a day's messages, and their busiest partition.

    Counts are taken per (day, key, partition) first, so a hot key shuffles
    one partial count per task rather than its rows.
    """
    per = (messages.groupBy(utc_date(F.col("timestamp")).alias("day"), "key", "partition")
           .agg(F.count(F.lit(1)).alias("n")))
    totals = per.groupBy("day").agg(F.sum("n").alias("day_total"))
    per_key = (per.where(F.col("key").isNotNull()).groupBy("day", "key")
               .agg(F.sum("n").alias("messages"),
                    F.min_by(F.col("partition"), F.struct(-F.col("n"), F.col("partition"))).alias("partition")))
    return (per_key.join(totals, "day")
            .withColumn("share", F.col("messages") / F.col("day_total"))
            .where(F.col("share") >= min_share)
            .select("day", utf8(F.col("key")).alias("key"), "messages", "share", "partition"))

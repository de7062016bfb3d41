"""Stretches in which an application that normally reports sent nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from telemark.functions.events import micros_between, utf8

MIN_MESSAGES = 10
#: Minutes of broker time whose messages are ordered together; it splits an application that sends very many.
BLOCK_MINUTES = 10


def silent_applications(messages: DataFrame, factor: int = 5, min_messages: int = MIN_MESSAGES, block_minutes: int = BLOCK_MINUTES) -> DataFrame:
    """Silences longer than ``factor`` times an application's usual interval between messages.

    The usual interval is the mean one over all the application's messages; those with
    fewer than ``min_messages`` have none. A silence lies between two neighbouring
    messages, or between the last one and the newest message of all, and then has no
    end yet. Redelivered positions count once.
    """
    once = messages.groupBy("topic", "partition", "offset").agg(F.max("key").alias("key"), F.max("timestamp").alias("at"))
    sent = once.where(F.col("key").isNotNull()).select(
        utf8(F.col("key")).alias("app_id"), "at", F.floor(F.unix_seconds("at") / (60 * block_minutes)).alias("block"))
    newest = messages.agg(F.unix_micros(F.max("timestamp"))).first()[0]

    in_block = Window.partitionBy("app_id", "block").orderBy("at")
    within = sent.withColumn("next", F.lead("at").over(in_block)).where("next > at").select("app_id", "at", "next")
    # Between blocks, one row for each stands for all its messages.
    blocks = sent.groupBy("app_id", "block").agg(F.min("at").alias("first"), F.max("at").alias("at"), F.count(F.lit(1)).alias("sent"))
    between = blocks.select("app_id", "at", F.lead("first").over(Window.partitionBy("app_id").orderBy("block")).alias("next"))

    span = micros_between(F.max("at"), F.min("first"))
    usual = (blocks.groupBy("app_id").agg(F.sum("sent").alias("messages"), span.alias("span"))
             .where(F.col("messages") >= min_messages))
    # The interval is span / (messages - 1); compared this way, no fraction is lost.
    length = micros_between(F.coalesce("next", F.timestamp_micros(F.lit(newest).cast("bigint"))), F.col("at"))
    return (within.union(between).join(usual, "app_id")
            .where(length.cast("decimal(20,0)") * (F.col("messages") - 1) > F.col("span").cast("decimal(20,0)") * factor)
            .select("app_id", F.col("at").alias("silent_from"), F.col("next").alias("silent_until"), (length / 1e6).alias("silent_s"), "messages"))

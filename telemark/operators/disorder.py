"""How far events run behind the newest event time already seen in their topic partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

#: Offsets that are scanned together; it keeps any task from reading a whole topic partition.
OFFSETS_PER_BLOCK = 100_000


def event_disorder(events: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK) -> DataFrame:
    """Per topic partition, how many events are late by more than a watermark of some lengths.

    ``events`` carry their envelope. An event's delay is the largest event time
    up to its offset minus its own. Redelivered positions count once. The newest
    time before a block of offsets comes from the blocks' maxima, so that only
    one block's events are ordered at a time.
    """
    place = ["topic", "partition"]
    once = (events.where(F.col("event_timestamp").isNotNull())
            .groupBy(F.col("kafka_topic").alias("topic"), F.col("kafka_partition").alias("partition"),
                     F.col("kafka_offset").alias("offset"))
            .agg(F.max("event_timestamp").alias("event_time"))
            .withColumn("block", F.floor(F.col("offset") / offsets_per_block)))
    earlier = Window.partitionBy(*place).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (once.groupBy(*place, "block").agg(F.max("event_time").alias("newest"))
              .select(*place, "block", F.max("newest").over(earlier).alias("newest_before")))
    so_far = Window.partitionBy(*place, "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    newest = F.greatest(F.max("event_time").over(so_far), F.col("newest_before"))
    delays = (once.join(blocks, [*place, "block"])
              .withColumn("delay", F.unix_micros(newest) - F.unix_micros("event_time")))
    longer = lambda minutes: F.count_if(F.col("delay") > minutes * 60_000_000)
    return delays.groupBy(*place).agg(
        F.count(F.lit(1)).alias("events"), longer(0).alias("out_of_order"), longer(10).alias("over_10m"),
        longer(120).alias("over_2h"), longer(1440).alias("over_24h"), (F.max("delay") / 1e6).alias("max_delay_s"))

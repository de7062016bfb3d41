"""When a consumer of fixed capacity would have fallen behind a topic, from its archived arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from telemark.functions.events import hour_start
from telemark.operators.topics import positions

PLACE = ["topic", "partition"]


def backlog_episodes(messages: DataFrame) -> DataFrame:
    """One row per unbroken run of hours that a topic partition ends with messages left over.

    The consumer takes a fifth more messages an hour than arrive on average,
    rounded up. ``cleared_at`` is the start of the first hour that ends without
    a backlog, NULL if none does. Redelivered messages count once.

    The windows run over hourly counts, so a busy partition is no large group.
    """
    arrived = (positions(messages).groupBy(*PLACE, hour_start(F.col("timestamp")).alias("arrival_hour"))
               .agg(F.count(F.lit(1)).alias("arrivals")))
    following = F.lead("arrival_hour").over(Window.partitionBy(*PLACE).orderBy("arrival_hour"))
    last_empty = F.coalesce(following - F.expr("interval 1 hour"), F.col("arrival_hour"))
    hours = (arrived.withColumn("last_empty", last_empty)
             .select("*", F.explode(F.sequence("arrival_hour", "last_empty", F.expr("interval 1 hour"))).alias("hour"))
             .withColumn("arrivals", F.when(F.col("hour") == F.col("arrival_hour"), F.col("arrivals")).otherwise(0)))

    everything = Window.partitionBy(*PLACE)
    so_far = everything.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    levels = (hours.withColumn("total", F.sum("arrivals").over(everything)).withColumn("hours", F.count("*").over(everything))
              .withColumn("last_hour", F.max("hour").over(everything))
              .withColumn("capacity", F.expr("(6 * total + 5 * hours - 1) div (5 * hours)"))
              .withColumn("surplus", F.sum(F.col("arrivals") - F.col("capacity")).over(so_far))
              # A backlog is how far the running surplus has risen above its lowest point, or above the start.
              .withColumn("backlog", F.col("surplus") - F.least(F.lit(0), F.min("surplus").over(so_far)))
              .withColumn("episode", F.count_if(F.col("backlog") == 0).over(so_far)))
    ended = F.when(F.max("hour") < F.col("last_hour"), F.max("hour") + F.expr("interval 1 hour"))
    return (levels.where("backlog > 0").groupBy(*PLACE, "capacity", "last_hour", "episode")
            .agg(F.min("hour").alias("started_at"), ended.alias("cleared_at"), F.max("backlog").alias("peak_backlog"))
            .select(*PLACE, "started_at", "cleared_at", "peak_backlog", "capacity"))

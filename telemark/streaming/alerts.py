"""Alerts at the start of each application's anomaly episode, while the topic is read as a stream.

Time is cut into blocks as long as the gap that ends an episode. Two anomalies of one
block are always closer than the gap, and two with a whole block between them never are.
So only the first anomaly of a block can raise an alert, and only the last one of the
block before can prevent it. The stream keeps these two per application and block, which
are a minimum and a maximum: the order of arrival doesn't change them, and a busy
application is aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from telemark.operators import ingest
from telemark.session import path_exists
from telemark.streaming.stateful import LATENESS, is_on_time

GAP = "1 hour"
#: How far messages may come out of order before they are ignored; older blocks leave the state.
DISORDER = "1 day"
_ALERT = ["raised_at", "topic", "partition", "offset", "event_id", "model"]
_LOG = ("app_id string, block timestamp, raised_at timestamp, topic string, partition int, offset bigint, event_id string, "
        "model string, batch_id bigint, day date")


def block_starts(messages: DataFrame, gap: str = GAP, disorder: str = DISORDER, lateness: str = LATENESS) -> DataFrame:
    """Per application and block of time: the first anomaly in it, and when the last one of the block before came.

    Copies of a message have its time, so they change neither.
    """
    length = F.expr(f"interval {gap}")
    anomaly = F.struct(F.col("kafka_timestamp").alias("raised_at"), F.col("kafka_topic").alias("topic"), F.col("kafka_partition").alias("partition"),
                       F.col("kafka_offset").alias("offset"), "event_id", F.col("model_metadata.model_name").alias("model"))
    found = (ingest.events(messages, envelope=True).where(is_on_time(lateness) & F.col("model_metadata.is_anomaly_simulated"))
             .select("app_id", anomaly.alias("anomaly")))
    # Each anomaly counts in its own block and, as the one before, in the next.
    at = F.col("anomaly.raised_at")
    uses = F.explode(F.array(F.struct(at.alias("at"), F.lit(True).alias("own")), F.struct((at + length).alias("at"), F.lit(False).alias("own"))))
    return (found.select("app_id", "anomaly", uses.alias("use")).select("app_id", "anomaly", "use.at", "use.own")
            .withWatermark("at", disorder).groupBy("app_id", F.window("at", gap))
            .agg(F.min(F.when(F.col("own"), F.col("anomaly"))).alias("first"), F.max(F.when(~F.col("own"), at)).alias("before")))


def _log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_LOG).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _LOG)


def _latest(log: DataFrame) -> DataFrame:
    """The last thing that was said about each application and block."""
    last = log.groupBy("app_id", "block", "day").agg(F.max_by(F.struct(*_ALERT), "batch_id").alias("alert"))
    return last.withColumn("alert", F.when(F.col("alert.raised_at").isNotNull(), F.col("alert")))


def start_alerts(messages: DataFrame, root: str, gap: str = GAP, disorder: str = DISORDER, trigger: str | None = None) -> StreamingQuery:
    """Append each alert to the log under ``root`` in the micro-batch that brings its anomaly.

    What the log already says isn't repeated, also when a batch runs again after a stop.
    If a message that came out of order shows that an episode began earlier, the log gets a
    correction: the earlier anomaly, or none (``raised_at`` is NULL) if the block only
    continues an episode. Without ``trigger`` it processes what is there and stops.
    """
    path = f"{root}/alerts"

    def write(batch: DataFrame, batch_id: int) -> None:
        starts = F.col("before").isNull() | (F.col("first.raised_at") >= F.col("before") + F.expr(f"interval {gap}"))
        block = F.col("window.start")
        changed = (batch.where("first is not null")
                   .select("app_id", block.alias("block"), F.to_date(block).alias("day"), F.when(starts, F.col("first")).alias("alert"))).persist()
        try:
            first, last = changed.agg(F.min("day"), F.max("day")).first()
            if first is None:
                return
            known = _latest(_log(batch.sparkSession, path).where(F.col("day").between(F.lit(first), F.lit(last)))).alias("k")
            same = F.col("c.app_id").eqNullSafe(F.col("k.app_id")) & (F.col("c.block") == F.col("k.block"))
            news = changed.alias("c").join(known, same, "left").where(~F.col("c.alert").eqNullSafe(F.col("k.alert")))
            (news.select("c.app_id", "c.block", *[F.col(f"c.alert.{c}") for c in _ALERT], F.lit(batch_id).cast("bigint").alias("batch_id"), "c.day")
             .write.mode("append").partitionBy("day").parquet(path))
        finally:
            changed.unpersist()

    query = (block_starts(messages, gap, disorder).writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", f"{root}/checkpoints/alerts"))
    return (query.trigger(processingTime=trigger) if trigger else query.trigger(availableNow=True)).start()


def alert_log(spark: SparkSession, root: str) -> DataFrame:
    """All alerts and corrections in the order of their batches, as a notifier follows them."""
    return _log(spark, f"{root}/alerts")


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that stand, one for each episode."""
    return _latest(alert_log(spark, root)).where("alert is not null").select("app_id", "alert.*")

"""Dead letters matched with operators' repairs while both arrive.

Two streams meet in a join that is bounded in time: a message waits for repairs for
``limit``, a repair for its message no longer than the streams run apart. Watermarks drop
both from the join's state afterwards, so it only grows with what is still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from telemark.operators import ingest
from telemark.operators.replay import POS
from telemark.session import path_exists
from telemark.sources.messages import stream_location

LIMIT = "7 days"
#: How far a stream's messages may come out of order before the join ignores them.
DISORDER = "1 day"
REPAIR_SCHEMA = "repair_id bigint, topic string, partition int, offset bigint, corrected_value string, submitted_at timestamp"
_SEEN = "topic string, partition int, offset bigint, received_at timestamp"
_MATCHES = "topic string, partition int, offset bigint, repair_id bigint, repaired_at timestamp"


def read_repair_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REPAIR_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_location(spark, path))


def dead_positions(messages: DataFrame) -> DataFrame:
    """Position and arrival of each dead-lettered message."""
    return ingest.parse_messages(messages).where(~ingest.is_valid()).select(*POS, F.col("timestamp").alias("received_at"))


def matches(messages: DataFrame, repairs: DataFrame, limit: str = LIMIT, disorder: str = DISORDER) -> DataFrame:
    """Each valid repair of a dead-lettered message that was submitted within ``limit`` of its arrival."""
    dead = dead_positions(messages).withWatermark("received_at", disorder).alias("m")
    parsed = ingest.parse_json(F.col("corrected_value").cast("binary"), ingest.EVENT_SCHEMA)
    valid = repairs.where(ingest.is_valid(parsed)).select(*POS, "repair_id", "submitted_at").withWatermark("submitted_at", disorder).alias("r")
    same = [F.col(f"m.{c}") == F.col(f"r.{c}") for c in POS]
    in_time = (F.col("submitted_at") >= F.col("received_at")) & (F.col("submitted_at") <= F.col("received_at") + F.expr(f"interval {limit}"))
    return dead.join(valid, same[0] & same[1] & same[2] & in_time).select("m.topic", "m.partition", "m.offset", "repair_id",
                                                                         F.col("submitted_at").alias("repaired_at"))


def start_watch(messages: DataFrame, repairs: DataFrame, root: str, limit: str = LIMIT, disorder: str = DISORDER) -> list[StreamingQuery]:
    """Process what is available now: keep the dead letters, the newest arrival and the matches under ``root``.

    Each query resumes from its own checkpoint. The row without a position has the
    newest arrival of its batch, valid messages included.
    """
    def keep(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max("timestamp").alias("received_at")).select(
            F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"), "received_at")
        # A batch that is run again adds its rows again, which changes neither the positions nor the newest arrival.
        dead_positions(batch).union(newest).write.mode("append").parquet(f"{root}/seen")

    seen = messages.writeStream.foreachBatch(keep).option("checkpointLocation", f"{root}/checkpoints/seen")
    found = (matches(messages, repairs, limit, disorder).writeStream.format("parquet").outputMode("append").option("path", f"{root}/matches")
             .option("checkpointLocation", f"{root}/checkpoints/matches"))
    return [q.trigger(availableNow=True).start() for q in (seen, found)]


def repair_states(spark: SparkSession, root: str, limit: str = LIMIT) -> DataFrame:
    """Each dead letter so far: repaired, with the valid repair submitted first, or still open, or overdue."""
    def stored(name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{root}/{name}") if path_exists(spark, f"{root}/{name}") else spark.createDataFrame([], schema)

    seen = stored("seen", _SEEN)
    newest = seen.agg(F.unix_micros(F.max("received_at"))).first()[0]
    first = (stored("matches", _MATCHES).groupBy(*POS)
             .agg(F.min(F.struct("repaired_at", "repair_id")).alias("repair")))
    overdue = F.col("received_at") + F.expr(f"interval {limit}") < F.timestamp_micros(F.lit(newest).cast("bigint"))
    status = F.when(F.col("repair").isNotNull(), "repaired").when(overdue, "overdue").otherwise("open")
    return (seen.where("topic is not null").groupBy(*POS).agg(F.min("received_at").alias("received_at")).join(first, POS, "left")
            .select(*POS, "received_at", status.alias("status"), "repair.repair_id", "repair.repaired_at"))

"""Stores that keep message positions, and the messages of the topic that they lack.

An ingest that starts at the newest offset, or goes on after the topic has lost a range,
leaves gaps that nothing reports. If both stores keep each message's position, three
narrow columns tell what is missing, and only missing messages are parsed again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from telemark.operators import ingest, tables
from telemark.schemas import DEAD_LETTER_SCHEMA, EVENT_TABLE_SCHEMA
from telemark.session import path_exists
from telemark.streaming.ingest import JSON_TIMESTAMP_FORMAT

POSITION = T.StructType([T.StructField("kafka_topic", T.StringType()), T.StructField("kafka_partition", T.IntegerType()),
                         T.StructField("kafka_offset", T.LongType())])
_PLACE = POSITION.fieldNames()


@dataclass
class PositionedStores:
    """Event table (a catalog name) and dead-letter folder whose rows keep their message's position."""
    events: str
    dead_letters: str

    def create(self, spark: SparkSession, location: str) -> None:
        tables.create_event_table(spark, self.events, location, T.StructType(EVENT_TABLE_SCHEMA.fields + POSITION.fields))

    def read_dead_letters(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(DEAD_LETTER_SCHEMA.fields + POSITION.fields)
        if not path_exists(spark, self.dead_letters):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(self.dead_letters)

    def append(self, spark: SparkSession, messages: DataFrame) -> None:
        """Store messages by the rules of the ingest: valid ones as events, the others as dead letters."""
        tables.append_to_table(spark, self.events, ingest.events(messages, envelope=True))
        (ingest.dead_letters(messages, position=True).write.mode("append")
         .option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(self.dead_letters))

    def positions(self, spark: SparkSession) -> DataFrame:
        """The position of each stored row."""
        return spark.table(self.events).select(*_PLACE).unionAll(self.read_dead_letters(spark).select(*_PLACE))


def _placed(messages: DataFrame) -> DataFrame:
    return messages.withColumns({ingest.ENVELOPE_FIELDS[c]: F.col(c) for c in ("topic", "partition", "offset")})


def compare_positions(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """How often each position of the topic is in the archive (``copies``) and in the stores (``stored``).

    ``day`` is the message's UTC date. A position that is stored more often than
    archived counts as often as it is archived. Positions that only the stores have, because the
    archive no longer reaches back to them, are left out.
    """
    archived = _placed(messages).groupBy(*_PLACE).agg(F.count(F.lit(1)).alias("copies"), F.to_date(F.min("timestamp")).alias("day"))
    found = stored.groupBy(*_PLACE).agg(F.count(F.lit(1)).alias("found"))
    return (archived.join(found, _PLACE, "left")
            .select(*_PLACE, "day", "copies", F.least("copies", F.coalesce("found", F.lit(0))).alias("stored")))


def missing_messages(messages: DataFrame, compared: DataFrame) -> DataFrame:
    """The messages that the stores lack, each as often as it is missing."""
    lacking = compared.where("stored < copies").select(*_PLACE, (F.col("copies") - F.col("stored")).alias("times"))
    return (_placed(messages).join(lacking, _PLACE).dropDuplicates(_PLACE)
            .select(*messages.columns, F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("time")).drop("time"))


def fill_gaps(spark: SparkSession, messages: DataFrame, stores: PositionedStores) -> DataFrame:
    """Add what the stores lack of the archived topic; returns the counts per day.

    A run that stops between its two writes is completed by the next one, and a run
    without gaps adds nothing. Run it while no other ingest writes the same messages.
    """
    compared = compare_positions(messages, stores.positions(spark)).checkpoint()
    # The comparison no longer holds once the first rows are added, so what is missing is kept apart.
    missing = missing_messages(messages, compared).checkpoint()
    if not missing.isEmpty():
        stores.append(spark, missing)
    valid = ingest.is_valid()
    added = (ingest.parse_messages(missing).groupBy(F.to_date("timestamp").alias("day"))
             .agg(F.count_if(valid).alias("events"), F.count_if(~valid).alias("dead")))
    return (compared.groupBy("day").agg(F.sum("copies").alias("messages"), F.sum("stored").alias("stored")).join(added, "day", "left")
            .select("day", "messages", "stored", F.coalesce("events", F.lit(0)).alias("added_events"), F.coalesce("dead", F.lit(0)).alias("added_dead_letters")))

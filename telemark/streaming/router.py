"""Per-micro-batch split router for the service-latency topic.

Each batch is parsed once and persisted; flat events go to a table partitioned by
event hour and malformed messages to an unpartitioned dead-letter table. Rows carry
the mark of their batch. A stream runs a batch again only right after a restart, so
the first batch of each run adds just those rows that its table lacks under the
batch's mark, wherever the earlier try broke off.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from telemark.functions.events import utf8
from telemark.operators.ingest import is_valid, parse_messages
from telemark.operators.tables import rebalanced, table_location
from telemark.schemas import DEAD_LETTER_SCHEMA, FLAT_EVENT_SCHEMA, FLAT_TABLE_SCHEMA, ddl
from telemark.session import path_exists

_MARK = T.StructField("batch", T.StringType(), metadata={"comment": "Stream and number of the batch that added the row"})


@dataclass
class RouterTables:
    """The router's catalog tables, where they lie, and its checkpoint."""
    events: str
    dead_letters: str
    location: str
    counts: list = field(default_factory=list)

    @classmethod
    def under(cls, root: str) -> "RouterTables":
        """Tables in a folder of their own, named after it."""
        name = root.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
        return cls(f"{name}_flat_events", f"{name}_dead_letters", root.rstrip("/"))

    @property
    def checkpoint(self) -> str:
        return f"{self.location}/checkpoints/router"

    def create(self, spark: SparkSession) -> None:
        """Create both tables if they are missing."""
        events = ddl(T.StructType([*FLAT_EVENT_SCHEMA.fields, _MARK, FLAT_TABLE_SCHEMA["hour"]]))
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.events} ({events}) USING parquet PARTITIONED BY (hour) "
                  f"LOCATION '{self.location}/flat_events'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.dead_letters} ({ddl(T.StructType([*DEAD_LETTER_SCHEMA.fields, _MARK]))}) USING parquet "
                  f"LOCATION '{self.location}/dead_letters'")


def _append(rows: DataFrame, name: str, mark: str, retried: bool, **added) -> None:
    """Append a batch's rows to a table, of a retried batch only those that it lacks.

    ``added`` are columns that differ from try to try.
    """
    spark = rows.sparkSession
    table = spark.table(name)
    if retried:
        if "hour" in table.columns and path_exists(spark, table_location(spark, name)):
            # The earlier try may have written hours without announcing them to the catalog.
            spark.catalog.recoverPartitions(name)
        rows = rows.exceptAll(spark.table(name).where(F.col("batch") == mark).select(*rows.columns))
    rows = rows.withColumns({**added, "batch": F.lit(mark)}).select(*table.columns)
    rebalanced(rows, ["hour"] if "hour" in table.columns else []).write.insertInto(name)


def route_batch(batch: DataFrame, batch_id: int, tables: RouterTables, retried: bool = True) -> dict | None:
    """Route one micro-batch; returns its counts, or None for an empty batch."""
    parsed = parse_messages(batch, FLAT_EVENT_SCHEMA).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = parsed.agg(F.count_if(is_valid()).alias("valid"), F.count_if(~is_valid()).alias("malformed")).first()
        if not counts["valid"] + counts["malformed"]:
            return None
        mark = f"{tables.checkpoint}#{batch_id}"
        if counts["valid"]:
            _append(parsed.where(is_valid()).select("data.*").withColumn("hour", F.date_trunc("hour", "timestamp")),
                    tables.events, mark, retried)
        if counts["malformed"]:
            _append(parsed.where(~is_valid()).select(utf8(F.col("key")).alias("failed_key"), utf8(F.col("value")).alias("failed_payload"),
                                                     F.col("timestamp").alias("received_at")),
                    tables.dead_letters, mark, retried, dlq_processed_at=F.current_timestamp())
        result = {"batch_id": batch_id, "valid": counts["valid"], "malformed": counts["malformed"]}
        tables.counts.append(result)
        return result
    finally:
        parsed.unpersist()


def start_router(messages: DataFrame, tables: RouterTables, available_now: bool = False,
                 interval: str | None = "5 seconds") -> StreamingQuery:
    """Create the tables if missing and route the stream's batches into them."""
    tables.create(messages.sparkSession)
    routed = []

    def route(batch: DataFrame, batch_id: int) -> None:
        route_batch(batch, batch_id, tables, retried=not routed)
        routed.append(batch_id)

    writer = messages.writeStream.foreachBatch(route).option("checkpointLocation", tables.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def read_flat_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name).drop("batch")


def read_dead_letter_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name).drop("batch")

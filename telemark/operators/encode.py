"""Encode events as keyed JSON messages, as the producer publishes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from telemark.schemas import EVENT_SCHEMA


def encode_messages(events: DataFrame, schema: T.StructType = EVENT_SCHEMA,
                    timestamp_col: str = "kafka_timestamp") -> DataFrame:
    """One message per event: key = app_id (NULL when missing or empty), value = JSON.

    Members whose value is NULL are left out of the JSON, so reading the value
    back with the same schema gives the same event.
    """
    body = F.struct(*[F.col(f.name) for f in schema.fields])
    return events.select(
        F.encode(F.nullif(F.col("app_id"), F.lit("")), "UTF-8").alias("key"),
        F.encode(F.to_json(body, {"ignoreNullFields": "true"}), "UTF-8").alias("value"),
        F.col(timestamp_col).cast("timestamp").alias("timestamp"))


def write_messages(messages: DataFrame, topic: str, servers: str | None = None,
                   path: str | None = None) -> None:
    """Publish messages to a Kafka topic, or append them as envelope files to a folder."""
    if servers:
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
    elif path:
        messages.withColumn("topic", F.lit(topic)).write.mode("append").parquet(path)
    else:
        raise ValueError("give Kafka servers or a folder")

"""Event members that the event table has no columns for.

The table keeps them as JSON text next to the event. Once someone needs a member that
senders added earlier, it can be read from the stored events, without a new ingest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from telemark.operators.ingest import PERMISSIVE
from telemark.schemas import EVENT_MEMBERS, EVENT_SCHEMA, EVENT_TABLE_SCHEMA, EVOLVED_FIELDS

OTHER_MEMBERS = "other_members"
TABLE_SCHEMA = T.StructType([*EVENT_TABLE_SCHEMA.fields, T.StructField(OTHER_MEMBERS, T.StringType())])


def other_members(payload: Column) -> Column:
    """JSON text of a payload's top-level members beyond the event schema; NULL if it has none.

    A payload that breaks off can't be split into members, so all its text is kept.
    """
    members = F.from_json(payload, "map<string,variant>", PERMISSIVE)
    others = F.map_filter(members, lambda name, _: ~name.isin(EVENT_MEMBERS))
    return F.when(members.isNull(), payload).when(F.size(others) > 0, F.to_json(others))


def keep_other_members(events: DataFrame) -> DataFrame:
    """Events that carry their ``payload``, with its other members in the payload's place."""
    return events.withColumn(OTHER_MEMBERS, other_members(F.col("payload"))).drop("payload")


def with_members(stored: DataFrame, fields: list[T.StructField]) -> DataFrame:
    """Stored events with the given members as columns, NULL where absent or of another type."""
    # With the event's own members in the schema, text that breaks off reads as far as it did at ingest.
    found = F.from_json(OTHER_MEMBERS, T.StructType([*EVENT_SCHEMA.fields, *fields]), PERMISSIVE)
    return stored.withColumn("_found", found).select(*stored.columns, *(F.col("_found")[f.name].alias(f.name) for f in fields))


def compare_releases(stored: DataFrame) -> DataFrame:
    """Latency, anomalies and GPU load of each model's releases, each next to the release before.

    Releases follow each other by their first event, since version texts have no reliable
    order; equal times go by version text. Events without time, model or version take no part.
    """
    call = F.col("model_metadata")
    anomaly = call["is_anomaly_simulated"]
    releases = (with_members(stored, EVOLVED_FIELDS)
                .where(F.col("event_timestamp").isNotNull() & call["model_name"].isNotNull() & F.col("model_version").isNotNull())
                .groupBy(call["model_name"].alias("model"), "model_version")
                .agg(F.min("event_timestamp").alias("first_event_at"), F.count(F.lit(1)).alias("requests"),
                     F.avg(call["latency_ms"]).alias("avg_latency_ms"), F.avg("gpu_utilization_pct").alias("avg_gpu_pct"),
                     F.try_divide(100.0 * F.count_if(anomaly), F.count(anomaly)).alias("anomaly_pct")))
    in_order = Window.partitionBy("model").orderBy("first_event_at", "model_version")
    return releases.select("*", F.lag("model_version").over(in_order).alias("previous_version"),
                           F.lag("avg_latency_ms").over(in_order).alias("previous_avg_latency_ms"))

"""A stored daily summary of events that is kept current batch by batch.

Each batch adds its own sums to the days its events fall in, late events
included; readers add the batches up. The table only grows, and a batch that is
applied again, also after a stop halfway, adds just what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from telemark.functions.events import utc_date
from telemark.operators.tables import write_partitioned
from telemark.session import path_exists

KEYS = ["day", "model", "provider", "app_id"]
SUMS = ["events", "latency_count", "latency_sum", "prompt_tokens", "completion_tokens", "anomaly_events", "pii_events",
        "policy_violations"]
SCHEMA = ("model string, provider string, app_id string, " + ", ".join(f"{c} bigint" for c in SUMS)
          + ", day date, batch bigint")


def daily_sums(events: DataFrame) -> DataFrame:
    """Counts, token sums and flags per UTC day, model, provider and application; day is NULL without an event time."""
    meta, flags = F.col("model_metadata"), F.col("guardrail_flags")

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0))

    return (events.groupBy(utc_date(F.col("event_timestamp")).alias("day"), meta["model_name"].alias("model"),
                           meta["provider"].alias("provider"), "app_id")
            .agg(F.count(F.lit(1)).alias("events"), F.count(meta["latency_ms"]).alias("latency_count"),
                 total(meta["latency_ms"]).alias("latency_sum"), total(meta["prompt_tokens"]).alias("prompt_tokens"),
                 total(meta["completion_tokens"]).alias("completion_tokens"),
                 F.count_if(meta["is_anomaly_simulated"]).alias("anomaly_events"),
                 F.count_if(flags["pii_detected"]).alias("pii_events"),
                 F.count_if(flags["content_policy_violated"]).alias("policy_violations")))


def apply_batch(events: DataFrame, path: str, batch: int) -> None:
    """Add a batch of events to the summary at ``path``; ``batch`` is a number that only these events have."""
    spark = events.sparkSession
    rows = daily_sums(events).select(*KEYS[1:], *SUMS, "day", F.lit(batch).cast("bigint").alias("batch"))
    if path_exists(spark, path):
        rows = rows.subtract(spark.read.schema(SCHEMA).parquet(path).where(F.col("batch") == batch))
    write_partitioned(rows, path, ["day", "batch"])


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The summary over all batches applied so far."""
    return spark.read.schema(SCHEMA).parquet(path).groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in SUMS))

"""Latency percentiles from stored hourly summaries.

Each model and event-time hour has one row: how many requests had a latency, and a
mergeable KLL sketch of these latencies. Percentiles of any set of whole hours come from
merged sketches, without a look at the events. The rank of a percentile is off by a
thousandth of the requests at most (with 99% confidence); up to some thousand requests
it is exact.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from telemark.functions.events import hour_start, utc_date
from telemark.operators.tables import write_partitioned

SKETCH_SIZE = 4000
PERCENTILES = (50, 95, 99)
BASELINE_DAYS = 7
SCHEMA = "hour_start timestamp, model string, requests bigint, latencies binary, day date"


def hourly_latency(events: DataFrame) -> DataFrame:
    """A summary row per event-time hour and model; events without time, model or latency take no part."""
    latency, model = F.col("model_metadata.latency_ms"), F.col("model_metadata.model_name")
    known = events.where(F.col("event_timestamp").isNotNull() & latency.isNotNull() & model.isNotNull())
    return (known.groupBy(hour_start(F.col("event_timestamp")).alias("hour_start"), model.alias("model"))
            .agg(F.count(F.lit(1)).alias("requests"), F.kll_sketch_agg_bigint(latency, SKETCH_SIZE).alias("latencies"))
            .withColumn("day", utc_date(F.col("hour_start"))))


def store_hourly_latency(events: DataFrame, path: str) -> None:
    """Append the events' summaries, by day. Late events of a stored hour add a row, which readers merge."""
    write_partitioned(hourly_latency(events), path, ["day"])


def read_hourly_latency(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path)


def merged(summaries: DataFrame, *by: str) -> DataFrame:
    """Summaries of larger groups from those of smaller ones."""
    return summaries.groupBy(*by).agg(F.sum("requests").alias("requests"), F.kll_merge_agg_bigint("latencies", SKETCH_SIZE).alias("latencies"))


def _percentiles(sketch: str, prefix: str = "") -> list[Column]:
    found = F.kll_sketch_get_quantile_bigint(sketch, F.array(*(F.lit(q / 100) for q in PERCENTILES)))
    return [found[i].cast("double").alias(f"{prefix}p{q}_latency_ms") for i, q in enumerate(PERCENTILES)]


def latency_between(summaries: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Requests and latency percentiles per model from the hour of ``start`` up to, not including, that of ``end``."""
    hours = summaries.where((F.col("day") >= utc_date(F.lit(start))) & (F.col("day") <= utc_date(F.lit(end)))
                            & (F.col("hour_start") >= hour_start(F.lit(start))) & (F.col("hour_start") < hour_start(F.lit(end))))
    return merged(hours, "model").select("model", "requests", *_percentiles("latencies"))


def against_earlier_days(summaries: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """Each model's daily latency next to that of all its requests of the ``days`` dates before.

    A model's days without requests have no row and add nothing to a baseline. Without
    any earlier request, baseline_requests is 0 and the baseline's percentiles are NULL.
    """
    daily = merged(summaries, "day", "model")
    # A day's summary belongs to the baselines of the days that follow it.
    later = F.explode(F.sequence(F.lit(1), F.lit(days)))
    earlier = merged(daily.select("model", "requests", "latencies", later.alias("ahead"), "day")
                     .withColumn("day", F.date_add("day", F.col("ahead"))), "day", "model")
    baseline = earlier.select("day", "model", F.col("requests").alias("baseline_requests"), *_percentiles("latencies", "baseline_"))
    return (daily.select("day", "model", "requests", *_percentiles("latencies")).join(baseline, ["day", "model"], "left")
            .fillna(0, ["baseline_requests"]))

"""Time-series and breakdown metrics over stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from telemark.functions.events import (
    OFFSET_SUFFIX, UTC_SUFFIX, floor_div, flag_count, hour_start, micros_between, utc_date)
from telemark.functions.quantiles import approx_percentiles

def MODEL():
    return F.col("model_metadata.model_name")

def LATENCY():
    return F.col("model_metadata.latency_ms")

def TS():
    return F.col("event_timestamp")


# Lower edges of the latency histogram buckets, in ms; the last is open-ended.
LATENCY_BUCKET_EDGES = [0, 100, 250, 500, 1000, 2500, 5000]


def hourly_model_latency(events: DataFrame) -> DataFrame:
    """p50/p95/p99 latency per event-time hour and model (approximate, rank-bounded)."""
    agg = (events.where(TS().isNotNull())
           .groupBy(hour_start(TS()).alias("hour_start"), MODEL().alias("model"))
           .agg(F.count(F.lit(1)).alias("events"), F.count(LATENCY()).alias("latency_n"),
                approx_percentiles(LATENCY(), [0.5, 0.95, 0.99]).alias("pq")))
    return agg.select("hour_start", "model", "events", "latency_n",
                      F.col("pq")[0].cast("double").alias("p50_latency_ms"),
                      F.col("pq")[1].cast("double").alias("p95_latency_ms"),
                      F.col("pq")[2].cast("double").alias("p99_latency_ms"))


def latency_bucket(latency) -> F.Column:
    """Largest bucket edge <= latency; -1 for negative latencies; NULL stays NULL."""
    expr = F.when(latency < 0, F.lit(-1))
    for edge in reversed(LATENCY_BUCKET_EDGES):
        expr = expr.when(latency >= edge, F.lit(edge))
    return expr.cast("bigint")


def latency_histogram(events: DataFrame) -> DataFrame:
    return (events.where(LATENCY().isNotNull())
            .groupBy(MODEL().alias("model"), latency_bucket(LATENCY()).alias("bucket_lo"))
            .agg(F.count(F.lit(1)).alias("events")))


def anomaly_rate_by_model_hour(events: DataFrame) -> DataFrame:
    anomaly = F.col("model_metadata.is_anomaly_simulated")
    agg = (events.where(TS().isNotNull())
           .groupBy(hour_start(TS()).alias("hour_start"), MODEL().alias("model"))
           .agg(F.count(F.lit(1)).alias("events"), F.count(anomaly).alias("flagged"),
                flag_count(anomaly).alias("anomalies")))
    return agg.withColumn("anomaly_pct",
                          F.try_divide(F.col("anomalies") * 100.0, F.col("flagged")).cast("double"))


# Sketch size for distinct applications: lgK 14 gives about 0.8% standard
# error and counts exactly while a group holds fewer than about 1,500 values.
HLL_LG_K = 14


def approx_distinct_apps(events: DataFrame) -> DataFrame:
    # The sketch skips empty strings; a fixed prefix keeps '' a distinct value.
    app = F.concat(F.lit("a:"), F.col("app_id"))
    return (events.where(TS().isNotNull())
            .groupBy(utc_date(TS()).alias("day"), MODEL().alias("model"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(app, HLL_LG_K)).alias("apps_estimate"),
                 F.count(F.lit(1)).alias("events")))


def top_apps_by_tokens(events: DataFrame, n: int = 10) -> DataFrame:
    """The n applications with the most tokens per event-time day."""
    tokens = (F.coalesce(F.col("model_metadata.prompt_tokens"), F.lit(0))
              + F.coalesce(F.col("model_metadata.completion_tokens"), F.lit(0)))
    per_app = (events.where(TS().isNotNull() & F.col("app_id").isNotNull())
               .groupBy(utc_date(TS()).alias("day"), "app_id")
               .agg(F.sum(tokens).cast("bigint").alias("tokens"), F.count(F.lit(1)).alias("requests")))
    w = Window.partitionBy("day").orderBy(F.desc("tokens"), F.asc("app_id"))
    return (per_app.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("day", F.col("rank").cast("int"), "app_id", "tokens", "requests"))


def guardrail_rates_by_app_day(events: DataFrame, min_events: int = 10) -> DataFrame:
    agg = (events.where(TS().isNotNull() & F.col("app_id").isNotNull())
           .groupBy(utc_date(TS()).alias("day"), "app_id")
           .agg(F.count(F.lit(1)).alias("events"),
                flag_count(F.col("guardrail_flags.pii_detected")).alias("pii"),
                flag_count(F.col("guardrail_flags.content_policy_violated")).alias("policy"))
           .where(F.col("events") >= min_events))
    return agg.select("day", "app_id", "events", "pii", "policy",
                      (F.col("pii") / F.col("events")).alias("pii_rate"),
                      (F.col("policy") / F.col("events")).alias("policy_rate"))


def org_region_usage(events: DataFrame) -> DataFrame:
    return (events.groupBy(F.col("user_context.org_unit").alias("org_unit"),
                           F.col("user_context.region").alias("region"), "environment")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.coalesce(F.sum("model_metadata.prompt_tokens"), F.lit(0)).cast("bigint").alias("prompt_tokens"),
                 F.coalesce(F.sum("model_metadata.completion_tokens"), F.lit(0)).cast("bigint")
                 .alias("completion_tokens")))


def normalize_name(c) -> F.Column:
    """Trim Unicode white space at both ends and lower-case."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def model_name_variants(events: DataFrame) -> DataFrame:
    """Raw model names sharing a normalized form with another spelling."""
    per_name = (events.where(MODEL().isNotNull()).groupBy(MODEL().alias("model"))
                .agg(F.count(F.lit(1)).alias("events"))
                .withColumn("normalized", normalize_name(F.col("model"))))
    w = Window.partitionBy("normalized")
    return (per_name.withColumn("_spellings", F.count(F.lit(1)).over(w))
            .where(F.col("_spellings") > 1).select("normalized", "model", "events"))


def service_latency_percentiles(flat: DataFrame) -> DataFrame:
    lat = F.col("latency_ms")
    agg = (flat.groupBy("service_name")
           .agg(F.count(F.lit(1)).alias("events"), F.count(lat).alias("latency_n"),
                F.avg(lat).alias("avg_latency_ms"),
                approx_percentiles(lat, [0.5, 0.95, 0.99]).alias("pq")))
    return agg.select("service_name", "events", "latency_n", "avg_latency_ms",
                      F.col("pq")[0].alias("p50_latency_ms"), F.col("pq")[1].alias("p95_latency_ms"),
                      F.col("pq")[2].alias("p99_latency_ms"))


# Lateness thresholds of the arrival report.
LATE_MICROS = 2 * 3600 * 1_000_000
VERY_LATE_MICROS = 7 * 86400 * 1_000_000


def late_event_report(events: DataFrame) -> DataFrame:
    """Per arrival day: late, very late, ahead-of-time and timeless events.

    Needs the arrival time in ``kafka_timestamp`` (events(..., envelope=True)).
    """
    lag = micros_between(F.col("kafka_timestamp"), TS())
    agg = (events.groupBy(utc_date(F.col("kafka_timestamp")).alias("day"))
           .agg(F.count(F.lit(1)).alias("events"), F.count_if(TS().isNull()).alias("no_event_time"),
                F.count_if(lag > LATE_MICROS).alias("late"),
                F.count_if(lag > VERY_LATE_MICROS).alias("very_late"),
                F.count_if(lag < 0).alias("ahead"), F.max(lag).alias("_max")))
    return agg.select("day", "events", "no_event_time", "late", "very_late", "ahead",
                      floor_div(F.col("_max"), 1_000_000).alias("max_lag_seconds"))


def timestamp_quality(events: DataFrame) -> DataFrame:
    """Per arrival day: how event-time text is written and how much is unreadable."""
    text = F.col("timestamp")
    readable = TS().isNotNull()
    utc = readable & text.rlike(UTC_SUFFIX)
    offset = readable & ~text.rlike(UTC_SUFFIX) & text.rlike(OFFSET_SUFFIX)
    return (events.groupBy(utc_date(F.col("kafka_timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(text.isNull()).alias("missing_time"),
                 F.count_if(text.isNotNull() & ~readable).alias("unreadable_time"),
                 F.count_if(utc).alias("utc_text"), F.count_if(offset).alias("offset_text"),
                 F.count_if(readable & ~utc & ~offset).alias("no_zone_text")))


def ingest_lag(events: DataFrame) -> DataFrame:
    """Arrival lag percentiles (ms, rounded down) per arrival hour."""
    lag_ms = floor_div(micros_between(F.col("kafka_timestamp"), TS()), 1000)
    agg = (events.where(TS().isNotNull())
           .select(hour_start(F.col("kafka_timestamp")).alias("hour_start"), lag_ms.alias("lag_ms"))
           .groupBy("hour_start")
           .agg(F.count(F.lit(1)).alias("events"),
                approx_percentiles(F.col("lag_ms"), [0.5, 0.95, 0.99]).alias("pq"),
                F.max("lag_ms").alias("max_lag_ms")))
    return agg.select("hour_start", "events", F.col("pq")[0].cast("bigint").alias("p50_lag_ms"),
                      F.col("pq")[1].cast("bigint").alias("p95_lag_ms"),
                      F.col("pq")[2].cast("bigint").alias("p99_lag_ms"), "max_lag_ms")


# Latency above which a request breaks the service objective, in ms.
SLO_LATENCY_MS = 2000


def latency_slo_by_model_day(events: DataFrame, threshold_ms: int = SLO_LATENCY_MS) -> DataFrame:
    """Per event-time day and model: requests with a latency, those over the objective, and the share."""
    lat = LATENCY()
    agg = (events.where(TS().isNotNull())
           .groupBy(utc_date(TS()).alias("day"), MODEL().alias("model"))
           .agg(F.count(F.lit(1)).alias("events"), F.count(lat).alias("latency_n"),
                F.count_if(lat > threshold_ms).alias("over_slo")))
    return agg.withColumn("over_slo_share", F.try_divide(F.col("over_slo"), F.col("latency_n")).cast("double"))


#: Minutes of event time whose anomalies are ordered together; it splits an application that sends very many.
INCIDENT_BLOCK_MINUTES = 10


def anomaly_incidents(events: DataFrame, gap: str = "1 hour", block_minutes: int = INCIDENT_BLOCK_MINUTES) -> DataFrame:
    """Anomalous requests of each application, grouped into incidents.

    A request belongs to the incident of the one before it if less than ``gap``
    lies between them. The order of arrival doesn't matter. Requests are only
    ordered within blocks of event time; what lies before a block comes from one
    row for each of the application's blocks.
    """
    meta, key = F.col("model_metadata"), ["app_id", "block"]
    anomalous = (events.where(meta["is_anomaly_simulated"] & F.col("event_timestamp").isNotNull())
                 .select("app_id", F.col("event_timestamp").alias("at"), meta["model_name"].alias("model"), meta["latency_ms"].alias("latency"),
                         F.floor(F.unix_seconds("event_timestamp") / (60 * block_minutes)).alias("block")))
    in_block = Window.partitionBy(*key).orderBy("at")
    ordered = anomalous.withColumn("before", F.lag("at").over(in_block))

    def begins(before: str) -> F.Column:
        return F.col(before).isNull() | (F.col(before) + F.expr(f"interval {gap}") <= F.col("at"))

    # The first request of a block is compared with the last one of the application's block before.
    blocks = ordered.groupBy(*key).agg(F.min("at").alias("at"), F.max("at").alias("last"),
                                       F.count_if(F.col("before").isNotNull() & begins("before")).alias("later_begins"))
    by_app = Window.partitionBy("app_id").orderBy("block")
    joined = (blocks.withColumn("before_block", F.lag("last").over(by_app))
              .withColumn("first_begins", begins("before_block").cast("int"))
              .withColumn("incidents", F.sum(F.col("first_begins") + F.col("later_begins")).over(by_app))
              .select(F.col("app_id").alias("of_app"), F.col("block").alias("of_block"),
                      (F.col("incidents") - F.col("later_begins")).alias("incident_at_start")))
    own = (F.col("before").isNotNull() & begins("before")).cast("int")
    numbered = (ordered.withColumn("begun", F.sum(own).over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
                .join(joined, F.col("app_id").eqNullSafe(F.col("of_app")) & (F.col("block") == F.col("of_block")))
                .withColumn("incident", F.col("incident_at_start") + F.col("begun")))
    return (numbered.groupBy("app_id", "incident")
            .agg(F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.count(F.lit(1)).alias("anomalies"),
                 F.size(F.collect_set("model")).cast("bigint").alias("models"), F.max("latency").cast("bigint").alias("max_latency_ms"))
            .drop("incident"))

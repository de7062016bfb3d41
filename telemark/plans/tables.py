"""Jobs that write tables: schema evolution, retention, re-layout, dedup, replay, encode."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from telemark.operators import anomaly, daily_summary, dedup, encode, gaps, ingest, later_members, latency_history, replay, reports, tables
from telemark.operators.lookback import DEFAULT_AS_OF
from telemark.plans.common import new_table_name, telemetry_events, telemetry_messages, utc
from telemark.schemas import EVENT_SCHEMA, EVOLVED_EVENT_SCHEMA, PARTITION_COLUMNS
from telemark.session import new_run_dir, path_exists, work_dir
from telemark.sources import catalog

EVOLUTION_DATE = datetime(2026, 10, 21, tzinfo=timezone.utc)
TRAIN_BEFORE = datetime(2026, 10, 24, tzinfo=timezone.utc)
#: When the telemetry ingest first ran, and the time in which it was down.
FIRST_INGEST = datetime(2026, 10, 8, tzinfo=timezone.utc)
OUTAGE = (datetime(2026, 10, 15, tzinfo=timezone.utc), datetime(2026, 10, 17, tzinfo=timezone.utc))


def evolved_table(spark: SparkSession, data_dir: str) -> str:
    """Create the event table, add the evolved columns if missing, ingest the wider events."""
    root = new_run_dir(utc(spark), "evolved")
    name = new_table_name("telemetry_events")
    tables.create_event_table(spark, name, f"{root}/events")
    tables.add_missing_columns(spark, name)
    tables.add_missing_columns(spark, name)
    tables.append_to_table(spark, name, telemetry_events(spark, data_dir, schema=EVOLVED_EVENT_SCHEMA))
    return name


def evolved_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event table widened by model_version and gpu_utilization_pct, then ingested with them."""
    name = evolved_table(spark, data_dir)
    return spark.table(name).select("event_id", "timestamp", "model_version", "gpu_utilization_pct")


def evolved_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows of the evolved table: id, time text and the two added columns."""
    return reports.evolved_sample(spark.table(evolved_table(spark, data_dir)))


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types, comments and partition flags of the evolved event table."""
    return tables.describe_table(spark, evolved_table(spark, data_dir))


def merge_schema_append(spark: SparkSession, data_dir: str, split: datetime = EVOLUTION_DATE) -> DataFrame:
    """Append a base batch to the event table, then a wider one by which the table gains its columns."""
    root, name = new_run_dir(utc(spark), "merge"), new_table_name("telemetry_events")
    tables.create_event_table(spark, name, f"{root}/events")
    before = F.col("timestamp") < F.lit(split)
    messages = telemetry_messages(spark, data_dir)
    for schema, part in ((EVENT_SCHEMA, before), (EVOLVED_EVENT_SCHEMA, ~before)):
        events = ingest.events(messages.where(part), schema=schema, envelope=True).withColumnRenamed("kafka_timestamp", "received_at")
        tables.append_widening(spark, name, events.drop("kafka_topic", "kafka_partition", "kafka_offset", "kafka_key"))
    return (spark.table(name).groupBy(F.to_date("received_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("model_version").isNotNull()).alias("with_model_version")))


def _ingested_table(spark: SparkSession, data_dir: str, prefix: str) -> str:
    root = new_run_dir(utc(spark), prefix)
    name = new_table_name(prefix)
    tables.create_event_table(spark, name, f"{root}/events")
    tables.append_to_table(spark, name, telemetry_events(spark, data_dir))
    return name


def row_retention(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                  retention_days: int = 21) -> DataFrame:
    """Rows per remaining partition after dropping events past the retention period."""
    work_dir(spark)
    name = _ingested_table(spark, data_dir, "retention")
    tables.apply_retention(spark, name, f"{name}_current", as_of, retention_days)
    return spark.table(f"{name}_current").groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))


def partition_relayout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and hours per daily partition after re-laying the hourly table."""
    root = new_run_dir(utc(spark), "relayout")
    hourly = f"{root}/hourly"
    events = telemetry_events(spark, data_dir)
    tables.write_partitioned(events, hourly)
    daily = tables.relayout(spark.read.schema(events.schema).parquet(hourly), f"{root}/daily")
    return (daily.groupBy("year", "month", "day")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("hour").alias("hours")))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated event table and read it back."""
    path = f"{new_run_dir(utc(spark), 'dedup')}/events"
    out = dedup.dedup_events(telemetry_events(spark, data_dir, envelope=True))
    tables.write_partitioned(out, path)
    return (spark.read.schema(out.schema).parquet(path)
            .select("event_id", F.col("kafka_partition").alias("partition"),
                    F.col("kafka_offset").alias("offset"), F.col("kafka_timestamp").alias("timestamp"), "copies"))


def dashboard_table_refresh(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Daily summary table after the topic was applied to it in batches, by time of arrival."""
    path = f"{new_run_dir(utc(spark), 'summary')}/daily"
    messages = telemetry_messages(spark, data_dir)
    arrival = F.unix_micros("timestamp")
    first, last = messages.agg(F.coalesce(F.min(arrival), F.lit(0)), F.coalesce(F.max(arrival), F.lit(0))).first()
    step = (last - first) // batches + 1
    for start in range(first, last + 1, step):
        arrived = F.col("timestamp").between(F.timestamp_micros(F.lit(start)), F.timestamp_micros(F.lit(start + step - 1)))
        daily_summary.apply_batch(ingest.events(messages.where(arrived)), path, batch=start)
    return daily_summary.read_summary(spark, path)


def latency_against_last_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's daily latency next to the seven days before, from stored hourly summaries."""
    path = f"{new_run_dir(utc(spark), 'latency')}/hourly"
    latency_history.store_hourly_latency(telemetry_events(spark, data_dir), path)
    return latency_history.against_earlier_days(latency_history.read_hourly_latency(spark, path))


def model_release_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's releases side by side, by members that the stored events kept without having columns for them."""
    root, name = new_run_dir(utc(spark), "releases"), new_table_name("telemetry_events")
    tables.create_event_table(spark, name, f"{root}/events", later_members.TABLE_SCHEMA)
    tables.append_to_table(spark, name, later_members.keep_other_members(telemetry_events(spark, data_dir, payload=True)))
    return later_members.compare_releases(spark.table(name))


def fill_ingest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per day that the stores had, and those added because the ingest began late and was down for two days."""
    root = new_run_dir(utc(spark), "gaps")
    stores = gaps.PositionedStores(new_table_name("telemetry_events"), f"{root}/dlq")
    stores.create(spark, f"{root}/events")
    messages, at = telemetry_messages(spark, data_dir), F.col("timestamp")
    stores.append(spark, messages.where((at >= F.lit(FIRST_INGEST)) & ~((at >= F.lit(OUTAGE[0])) & (at < F.lit(OUTAGE[1])))))
    return gaps.fill_gaps(spark, messages, stores)


def run_replay(spark: SparkSession, repairs: DataFrame, messages: DataFrame, table_path: str,
               status_path: str) -> DataFrame:
    """Append replayed events that the event table lacks and record every changed status.

    Both tables only grow. Each step skips what is already stored, so a run
    after a stop at any point completes the earlier one.
    """
    status = replay.replay_status(repairs, messages).checkpoint()
    events = replay.replayed_events(status)
    if path_exists(spark, table_path):
        stored = spark.read.schema(events.schema).parquet(table_path)
        position = ["kafka_topic", "kafka_partition", "kafka_offset"]
        events = events.join(stored.select(*position), position, "left_anti")
    tables.write_partitioned(events, table_path)

    log = status.withColumn("recorded_at", F.current_timestamp())
    changed = log
    if path_exists(spark, status_path):
        last = replay.last_status(spark.read.schema(log.schema).parquet(status_path))
        same = [log[c].eqNullSafe(last[c]) for c in replay.STATUS_COLUMNS]
        changed = log.join(last, same, "left_anti")
    changed.write.mode("append").parquet(status_path)
    return replay.last_status(spark.read.schema(log.schema).parquet(status_path))


def dlq_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay status per repaired message position."""
    work_dir(utc(spark))
    root = new_run_dir(spark, "replay")
    out = run_replay(spark, catalog.payload_repairs(spark, data_dir), telemetry_messages(spark, data_dir),
                     f"{root}/events", f"{root}/status")
    return out.select(*replay.POS, "status", "attempt_used", "event_id")


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events encoded back into keyed JSON messages."""
    return encode.encode_messages(telemetry_events(spark, data_dir, envelope=True))


def anomaly_flag_model(spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE) -> DataFrame:
    """Fit on events that arrived before train_before, then score every valid message position."""
    work_dir(utc(spark))
    # Only what the model reads is shuffled; the checkpoint serves both the fit and the scoring.
    ev = (telemetry_events(spark, data_dir, envelope=True)
          .select("kafka_partition", "kafka_offset", "kafka_timestamp", "model_metadata")
          .dropDuplicates(["kafka_partition", "kafka_offset"]).checkpoint())
    model = anomaly.fit(ev.where(F.col("kafka_timestamp") < F.lit(train_before)))
    return (anomaly.score(model, ev)
            .select(F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"),
                    "score", "predicted"))

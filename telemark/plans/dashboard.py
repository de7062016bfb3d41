"""Dashboard reports and telemetry breakdowns over the telemetry topic's events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemark.operators import costs, quota, reports, telemetry_stats as stats
from telemark.plans.common import latency_events, telemetry_events
from telemark.session import table_path, work_dir


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures over all events: count, mean latency, flag counts, anomaly percent."""
    return reports.dashboard_kpis(telemetry_events(spark, data_dir))


def events_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per exact model name, largest first."""
    return reports.events_by_model(telemetry_events(spark, data_dir))


def latency_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean latency per model, two decimals, slowest first."""
    return reports.latency_by_model(telemetry_events(spark, data_dir))


def events_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per provider, largest first."""
    return reports.events_by_provider(telemetry_events(spark, data_dir))


def tokens_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prompt and completion token sums per model."""
    return reports.tokens_by_model(telemetry_events(spark, data_dir))


def events_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per application id, largest first (shows the skew)."""
    return reports.events_by_app(telemetry_events(spark, data_dir))


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model, provider and application counts plus the total, from one scan."""
    return reports.dashboard_rollup(telemetry_events(spark, data_dir))


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 newest events by event time, flattened."""
    return reports.recent_events(telemetry_events(spark, data_dir))


def latest_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stored rows whose raw timestamp text sorts last."""
    return reports.latest_raw_events(telemetry_events(spark, data_dir))


def hourly_model_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency percentiles per event-time hour and model."""
    return stats.hourly_model_latency(telemetry_events(spark, data_dir))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per model and fixed latency bucket."""
    return stats.latency_histogram(telemetry_events(spark, data_dir))


def anomaly_rate_by_model_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly anomaly share per model."""
    return stats.anomaly_rate_by_model_hour(telemetry_events(spark, data_dir))


def approx_distinct_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct applications per model and day."""
    return stats.approx_distinct_apps(telemetry_events(spark, data_dir))


def top_apps_by_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten applications with the most tokens per day."""
    return stats.top_apps_by_tokens(telemetry_events(spark, data_dir))


def guardrail_rates_by_app_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PII and policy rates per application, withheld under 10 events."""
    return stats.guardrail_rates_by_app_day(telemetry_events(spark, data_dir))


def org_region_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and tokens per org unit, region and environment."""
    return stats.org_region_usage(telemetry_events(spark, data_dir))


def model_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model names that differ only in case or surrounding blanks."""
    return stats.model_name_variants(telemetry_events(spark, data_dir))


def service_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency percentiles per service of the flat latency topic."""
    return stats.service_latency_percentiles(latency_events(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: late, very late, ahead and timeless events."""
    return stats.late_event_report(telemetry_events(spark, data_dir, envelope=True))


def timestamp_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: how event-time text is written and how much is unreadable."""
    return stats.timestamp_quality(telemetry_events(spark, data_dir, envelope=True))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-lag percentiles per arrival hour."""
    return stats.ingest_lag(telemetry_events(spark, data_dir, envelope=True))


def latency_slo_by_model_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event-time day and model: requests over the latency objective and their share."""
    return stats.latency_slo_by_model_day(telemetry_events(spark, data_dir))


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per episode of anomalous requests of an application."""
    return stats.anomaly_incidents(telemetry_events(spark, data_dir))


def token_cost_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily token cost per application, at the prices of the time."""
    work_dir(spark)
    return costs.token_cost_by_app(telemetry_events(spark, data_dir), spark.read.parquet(table_path(data_dir, "token_prices")))


def token_quota_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which an application would have met a quota of 10,000 tokens, and what was refused."""
    return quota.quota_trial(telemetry_events(spark, data_dir, envelope=True))

import json

from pyspark.sql import functions as F

from telemark.operators import ingest, telemetry_stats as stats
from telemark.sources.messages import read_messages
from tests.helpers import envelope


def ev(spark, sf001):
    return ingest.events(read_messages(spark, f"{sf001}/telemetry_messages.parquet"))


def test_latency_buckets(spark):
    p = [json.dumps({"event_id": str(i), "model_metadata": {"model_name": "m", "latency_ms": v}})
         for i, v in enumerate([-1, 0, 99, 100, 2499, 2500, 5000, 99999, None])]
    got = sorted((r.bucket_lo, r.events) for r in stats.latency_histogram(ingest.events(envelope(spark, p))).collect())
    assert got == [(-1, 1), (0, 2), (100, 1), (1000, 1), (2500, 1), (5000, 2)]


def test_model_name_variants(spark):
    p = [json.dumps({"event_id": str(i), "model_metadata": {"model_name": m}})
         for i, m in enumerate(["Atlas", " atlas", "atlas", "solo", "ÄBC", "äbc"])]
    got = sorted((r.normalized, r.model) for r in stats.model_name_variants(ingest.events(envelope(spark, p))).collect())
    assert got == [("atlas", " atlas"), ("atlas", "Atlas"), ("atlas", "atlas"), ("äbc", "ÄBC"), ("äbc", "äbc")]


def test_top_apps_by_tokens(spark):
    p = [json.dumps({"event_id": str(i), "app_id": f"a{i % 12}", "timestamp": "2026-10-05T10:00:00Z",
                     "model_metadata": {"prompt_tokens": i, "completion_tokens": None}}) for i in range(24)]
    rows = stats.top_apps_by_tokens(ingest.events(envelope(spark, p))).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, 11))
    assert rows[0].app_id == "a11" and rows[0].tokens == 11 + 23
    assert F is not None


def test_latency_slo(spark):
    p = [json.dumps({"event_id": str(i), "timestamp": "2026-10-05T10:00:00Z",
                     "model_metadata": {"model_name": "m", "latency_ms": v}})
         for i, v in enumerate([100, 2000, 2001, 9000, None])]
    r = stats.latency_slo_by_model_day(ingest.events(envelope(spark, p))).first()
    assert (r.events, r.latency_n, r.over_slo, r.over_slo_share) == (5, 4, 2, 0.5)

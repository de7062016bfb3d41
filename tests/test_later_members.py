"""Members beyond the event schema, kept as text and read later."""

import collections
import json

import pytest
from pyspark.sql import functions as F

from telemark.operators import ingest, later_members
from telemark.plans import tables
from telemark.plans.common import telemetry_events
from telemark.schemas import EVOLVED_EVENT_SCHEMA, EVOLVED_FIELDS

NEW = [f.name for f in EVOLVED_FIELDS]


def test_members_read_later_equal_those_read_at_once(spark):
    # Payloads made up for the test: lenient JSON, other types, repeated members, text after the event or cut off.
    payloads = ['{"event_id": "1", "model_version": "v1", "gpu_utilization_pct": 63.5, "x": {"y": [1, null]}}',
                "{'event_id': '2', 'model_version': 'v \"2\"', 'gpu_utilization_pct': 7}",
                '{"event_id": "3", "gpu_utilization_pct": "63.5", "model_version": null}',
                '{"event_id": "4", "model_version": "old", "model_version": "new"}',
                '{"event_id": "5", "model_version": "é\\n\\"", "gpu_utilization_pct": 1e3} and more',
                '{"event_id": "6", "model_version": "v6", "gpu_utilization_pct": 5.25, "user_context": {"org_unit": "it", "region"',
                '{"event_id": "7", "model_version": "v7", "model_metadata": {"latency_ms": 3, "provider":',
                '{"event_id": "8"}', '{"event_id": "9", "model_version": "", "gpu_utilization_pct": true}']
    messages = spark.createDataFrame([(k, p) for k, p in enumerate(payloads)], "n int, p string").select(
        "n", F.col("p").cast("binary").alias("value"))
    at_once = {r.n: (r.data.model_version, r.data.gpu_utilization_pct)
               for r in ingest.parse_messages(messages, EVOLVED_EVENT_SCHEMA).where(ingest.is_valid()).collect()}
    stored = later_members.keep_other_members(messages.select("n", F.col("value").cast("string").alias("payload")))
    rows = later_members.with_members(stored, EVOLVED_FIELDS).collect()
    assert len(at_once) == len(payloads) and {r.n: (r.model_version, r.gpu_utilization_pct) for r in rows} == at_once
    kept = {r.n: r.other_members for r in rows}
    assert kept[7] is None and json.loads(kept[0]) == {"model_version": "v1", "gpu_utilization_pct": 63.5, "x": {"y": [1, None]}}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_releases_equal_a_look_at_all_events(spark, data_root, which):
    groups = collections.defaultdict(list)
    for r in telemetry_events(spark, f"{data_root}/{which}", schema=EVOLVED_EVENT_SCHEMA).collect():
        call = r.model_metadata
        if r.event_timestamp and call and call.model_name is not None and r.model_version is not None:
            groups[call.model_name, r.model_version].append((r.event_timestamp, call.latency_ms, r.gpu_utilization_pct, call.is_anomaly_simulated))

    def mean(values):
        values = [v for v in values if v is not None]
        return pytest.approx(sum(values) / len(values)) if values else None

    expected, before = [], {}
    for first, version, model in sorted((min(e[0] for e in es), version, model) for (model, version), es in groups.items()):
        times, latencies, loads, flags = zip(*groups[model, version])
        latency = mean(latencies)
        expected.append((model, version, first, len(times), latency, mean(loads), mean([None if f is None else 100 * f for f in flags]),
                         *before.get(model, (None, None))))
        before[model] = version, latency
    found = tables.model_release_comparison(spark, f"{data_root}/{which}").collect()
    assert len(expected) > 3 and [tuple(r) for r in sorted(found, key=lambda r: (r.first_event_at, r.model_version, r.model))] == expected

import json

from pyspark.sql import types as T

from telemark.functions import strict_json
from telemark.operators import quality
from telemark.schemas import EVENT_SCHEMA
from tests.helpers import envelope


def test_strict_conformance():
    ok = json.dumps({"event_id": "a", "model_metadata": {"latency_ms": 5, "is_anomaly_simulated": False},
                     "extra": [1, 2]})
    assert strict_json.conforms(ok, EVENT_SCHEMA)
    assert strict_json.conforms('  {"event_id": "a"}  \n', EVENT_SCHEMA)
    for bad in ['{"event_id": 123}', '{"event_id": "a"} tail', "{'event_id': 'a'}",
                '{"event_id": "a", "model_metadata": {"latency_ms": 812.5}}',
                '{"event_id": "a", "model_metadata": {"prompt_tokens": "150"}}',
                '{"event_id": "a", "guardrail_flags": {"pii_detected": 1}}',
                '{"event_id": "a", "user_context": "x"}', '{"event_id": "a", "x": NaN}',
                '{"event_id": "a"', '[{"event_id": "a"}]']:
        assert not strict_json.conforms(bad, EVENT_SCHEMA), bad
    assert strict_json.conforms('{"x": 9223372036854775807}', T.StructType([T.StructField("x", T.LongType())]))
    assert not strict_json.conforms('{"x": 9223372036854775808}', T.StructType([T.StructField("x", T.LongType())]))


def test_dead_letter_reasons(spark):
    payloads = [None, "   ", "plain", '[{"event_id":"a"}]', '{"app_id":"x"}', '{"event_id":null}',
                '{"event_id":"a", BROKEN}', "{'app_id': 'x'}", '{"event_id":"ok"}']
    msgs = envelope(spark, payloads, keys=["k"] * 8 + [None])
    got = sorted(r.reason for r in quality.dead_letter_reasons(msgs).collect())
    assert got == sorted(["null_value", "empty", "not_object", "array", "no_event_id", "no_event_id",
                          "invalid_json", "invalid_json"])


def test_strict_rejects_and_drift(spark):
    payloads = ['{"event_id":"a"}', '{"event_id":1}', '{"event_id":"b"} x', '{"event_id":"c","model_version":"v2"}',
                "{'event_id':'d','model_version':'v3'}", '{"event_id":"e","EVENT_ID":"E","gpu_utilization_pct":1.5}']
    msgs = envelope(spark, payloads)
    rej = sorted(r.offset for r in quality.strict_rejects(msgs).collect())
    assert rej == [1, 2, 4]
    drift = sorted((r.member, r.messages) for r in quality.schema_drift_report(msgs).collect())
    assert drift == [("EVENT_ID", 1), ("gpu_utilization_pct", 1), ("model_version", 1)]

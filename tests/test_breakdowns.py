"""Breakdown jobs against brute-force Python over the same parsed events."""

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from telemark.operators import dedup, ingest, telemetry_stats as stats, topics
from telemark.sources.messages import read_messages


@pytest.fixture(scope="module")
def ev(spark, sf001):
    return ingest.events(read_messages(spark, f"{sf001}/telemetry_messages.parquet"), envelope=True).cache()


@pytest.fixture(scope="module")
def rows(ev):
    return ev.collect()


def hour_of(t):
    return t.replace(minute=0, second=0, microsecond=0)


def test_anomaly_rate_by_model_hour(ev, rows):
    want = collections.defaultdict(lambda: [0, 0, 0])
    for r in rows:
        if r.event_timestamp is None:
            continue
        mm = r.model_metadata
        k = (hour_of(r.event_timestamp), mm.model_name if mm else None)
        flag = mm.is_anomaly_simulated if mm else None
        want[k][0] += 1
        want[k][1] += flag is not None
        want[k][2] += flag is True
    got = {(r.hour_start, r.model): [r.events, r.flagged, r.anomalies]
           for r in stats.anomaly_rate_by_model_hour(ev).collect()}
    assert got == dict(want)


def test_approx_distinct_apps_is_exact_when_small(ev, rows):
    want = collections.defaultdict(set)
    counts = collections.Counter()
    for r in rows:
        if r.event_timestamp is None:
            continue
        k = (r.event_timestamp.date(), r.model_metadata.model_name if r.model_metadata else None)
        counts[k] += 1
        if r.app_id is not None:
            want[k].add(r.app_id)
    got = {(r.day, r.model): (r.apps_estimate, r.events) for r in stats.approx_distinct_apps(ev).collect()}
    assert got == {k: (len(want.get(k, ())), counts[k]) for k in counts}


def test_top_apps_and_guardrail_days(ev, rows):
    tok = collections.defaultdict(lambda: [0, 0])
    for r in rows:
        if r.event_timestamp is None or r.app_id is None:
            continue
        mm = r.model_metadata
        t = ((mm.prompt_tokens or 0) + (mm.completion_tokens or 0)) if mm else 0
        k = (r.event_timestamp.date(), r.app_id)
        tok[k][0] += t
        tok[k][1] += 1
    by_day = collections.defaultdict(list)
    for (day, app), (t, n) in tok.items():
        by_day[day].append((-t, app, n))
    want = {}
    for day, lst in by_day.items():
        for i, (t, app, n) in enumerate(sorted(lst)[:10]):
            want[(day, i + 1)] = (app, -t, n)
    got = {(r.day, r.rank): (r.app_id, r.tokens, r.requests) for r in stats.top_apps_by_tokens(ev).collect()}
    assert got == want
    g = {(r.day, r.app_id): r.events for r in stats.guardrail_rates_by_app_day(ev).collect()}
    assert g == {k: n for k, (t, n) in tok.items() if n >= 10}


def test_late_events_and_time_quality(ev, rows):
    got = {r.day: r for r in stats.late_event_report(ev).collect()}
    q = {r.day: r for r in stats.timestamp_quality(ev).collect()}
    days = collections.defaultdict(list)
    for r in rows:
        days[r.kafka_timestamp.date()].append(r)
    for day, rs in days.items():
        lags = [(r.kafka_timestamp - r.event_timestamp) for r in rs if r.event_timestamp is not None]
        g = got[day]
        assert g.events == len(rs)
        assert g.no_event_time == sum(r.event_timestamp is None for r in rs)
        assert g.late == sum(lag > dt.timedelta(hours=2) for lag in lags)
        assert g.very_late == sum(lag > dt.timedelta(days=7) for lag in lags)
        assert g.ahead == sum(lag < dt.timedelta(0) for lag in lags)
        assert g.max_lag_seconds == (math.floor(max(lags).total_seconds()) if lags else None)
        t = q[day]
        assert t.missing_time + t.unreadable_time + t.utc_text + t.offset_text + t.no_zone_text == t.events
        assert t.missing_time == sum(r.timestamp is None for r in rs)


def test_org_region_usage(ev, rows):
    want = collections.defaultdict(lambda: [0, 0, 0])
    for r in rows:
        uc, mm = r.user_context, r.model_metadata
        k = (uc.org_unit if uc else None, uc.region if uc else None, r.environment)
        want[k][0] += 1
        want[k][1] += (mm.prompt_tokens or 0) if mm else 0
        want[k][2] += (mm.completion_tokens or 0) if mm else 0
    got = {(r.org_unit, r.region, r.environment): [r.requests, r.prompt_tokens, r.completion_tokens]
           for r in stats.org_region_usage(ev).collect()}
    assert got == dict(want)


def test_dedup_matches_brute_force(ev, rows):
    best = {}
    copies = collections.Counter()
    for r in rows:
        if r.event_id == "":
            continue
        copies[r.event_id] += 1
        key = (r.kafka_timestamp, r.kafka_partition, r.kafka_offset)
        if r.event_id not in best or key < best[r.event_id]:
            best[r.event_id] = key
    got = {r.event_id: ((r.kafka_timestamp, r.kafka_partition, r.kafka_offset), r.copies)
           for r in dedup.dedup_events(ev).collect()}
    assert got == {k: (v, copies[k]) for k, v in best.items()}


def test_duplicate_delivery_counts(spark, sf001):
    msgs = read_messages(spark, f"{sf001}/telemetry_messages.parquet")
    raw = msgs.collect()
    pos = {}
    for r in raw:
        pos[(r.topic, r.partition, r.offset)] = (r.key, r.value)
    valid = ingest.events(topics.positions(msgs), envelope=True).select(
        F.col("kafka_topic").alias("topic"), F.col("kafka_partition").alias("partition"),
        F.col("kafka_offset").alias("offset"), "event_id")
    ids = collections.Counter(r.event_id for r in valid.collect() if r.event_id != "")
    got = topics.duplicate_delivery(ingest.parse_messages(msgs)).first()
    assert got.messages == len(raw) and got.positions == len(pos)
    assert got.payloads == len(set(pos.values()))
    assert got.dup_event_ids == sum(n - 1 for n in ids.values())


def _std_object(text):
    import json

    def no_constants(name):
        raise ValueError(name)
    try:
        v = json.loads(text, parse_constant=no_constants)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def test_dead_letter_reasons_match_brute_force(spark, sf001):
    from telemark.operators import quality
    msgs = read_messages(spark, f"{sf001}/telemetry_messages.parquet")
    dead = ingest.parse_messages(msgs).where(~ingest.is_valid()).select("key", "value").collect()
    want = collections.Counter()
    for r in dead:
        text = None if r.value is None else bytes(r.value).decode("utf-8")
        if text is None:
            reason = "null_value"
        elif text.strip(" \t\n\r\x0b\x0c") == "":
            reason = "empty"
        elif not text.lstrip(" \t\n\r\x0b\x0c").startswith(("{", "[")):
            reason = "not_object"
        elif text.lstrip(" \t\n\r\x0b\x0c").startswith("["):
            reason = "array"
        elif (o := _std_object(text)) is not None and o.get("event_id") is None:
            reason = "no_event_id"
        else:
            reason = "invalid_json"
        want[(None if r.key is None else bytes(r.key).decode("utf-8"), reason)] += 1
    got = {(r.key, r.reason): r.messages for r in quality.dead_letter_breakdown(msgs).collect()}
    assert got == dict(want)

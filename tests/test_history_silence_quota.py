"""Latency history, silences and quotas against plain Python over the same messages."""

import datetime as dt
import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from telemark.operators import ingest, latency_history, silence
from telemark.plans import dashboard, tables, topics
from telemark.session import new_run_dir
from telemark.sources.messages import read_messages
from tests.helpers import envelope

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def events(spark, folder):
    rows = ingest.events(read_messages(spark, f"{folder}/telemetry_messages.parquet"), envelope=True).collect()
    return [r for r in rows if r.event_timestamp is not None]


def in_rank(value, latencies, q):
    """Whether some rank of the value among sorted latencies is near enough to the percentile's."""
    low, high, want = bisect_left(latencies, value) + 1, bisect_right(latencies, value), math.ceil(q / 100 * len(latencies))
    return low <= high and max(low - want, want - high, 0) <= max(1, len(latencies) / 200)


def test_days_are_compared_with_the_week_before(spark, folder):
    by_day = defaultdict(list)
    for r in events(spark, folder):
        if r.model_metadata and r.model_metadata.model_name is not None and r.model_metadata.latency_ms is not None:
            by_day[r.event_timestamp.date(), r.model_metadata.model_name].append(r.model_metadata.latency_ms)
    found = tables.latency_against_last_week(spark, folder).collect()
    assert {(r.day, r.model) for r in found} == by_day.keys() and len(found) == len(by_day)
    for r in found:
        own = sorted(by_day[r.day, r.model])
        before = sorted(x for i in range(1, 8) for x in by_day.get((r.day - dt.timedelta(days=i), r.model), []))
        assert (r.requests, r.baseline_requests) == (len(own), len(before))
        for q in (50, 95, 99):
            assert in_rank(r[f"p{q}_latency_ms"], own, q)
            assert in_rank(r[f"baseline_p{q}_latency_ms"], before, q) if before else r[f"baseline_p{q}_latency_ms"] is None


def test_whole_hours_are_answered_from_summaries_that_came_in_parts(spark):
    # Made-up latencies of three hours; the second append has late ones for the first hour.
    def sent(hour, latencies):
        return ingest.events(envelope(spark, [
            f'{{"event_id":"e","timestamp":"2026-10-01T{hour:02}:30:00Z","model_metadata":{{"model_name":"m","latency_ms":{x}}}}}' for x in latencies]))

    path = f"{new_run_dir(spark, 't-latency')}/hourly"
    latency_history.store_hourly_latency(sent(1, range(0, 3000, 2)).union(sent(2, range(5000, 5100))), path)
    latency_history.store_hourly_latency(sent(1, range(1, 3000, 2)).union(sent(3, [9])), path)
    stored = latency_history.read_hourly_latency(spark, path)
    found = latency_history.latency_between(stored, dt.datetime(2026, 10, 1, 1), dt.datetime(2026, 10, 1, 2)).collect()
    assert [(r.model, r.requests) for r in found] == [("m", 3000)]
    assert all(in_rank(found[0][f"p{q}_latency_ms"], range(3000), q) for q in (50, 95, 99))
    assert latency_history.latency_between(stored, dt.datetime(2026, 10, 1, 1), dt.datetime(2026, 10, 2)).first().requests == 3101


def test_silences(spark, folder):
    rows = {(r.topic, r.partition, r.offset): (r.key, r.timestamp) for r in read_messages(spark, f"{folder}/telemetry_messages.parquet").collect()}
    newest, by_app = max(t for _, t in rows.values()), defaultdict(list)
    for key, at in rows.values():
        if key is not None:
            by_app[bytes(key).decode()].append(at)
    want = []
    for app, times in by_app.items():
        times.sort()
        if len(times) >= 10:
            for a, b in zip(times, [*times[1:], None]):
                length = (b or newest) - a
                if length * (len(times) - 1) > 5 * (times[-1] - times[0]):
                    want.append((app, a, b, length.total_seconds(), len(times)))
    assert sorted(map(tuple, topics.silent_applications(spark, folder).collect()), key=str) == sorted(want, key=str) and want


def test_a_silence_doesn_t_depend_on_blocks(spark):
    sent = envelope(spark, ["x"] * 12).unionByName(envelope(spark, ["x"], start=dt.datetime(2026, 10, 30, 12, 30), partition=1))
    later = envelope(spark, ["x"], keys=[None], start=dt.datetime(2026, 10, 30, 23), partition=2)
    for minutes in (1, 60, 100_000):
        found = silence.silent_applications(sent.unionByName(later), block_minutes=minutes).collect()
        assert sorted((r.silent_from.minute, r.silent_until and r.silent_until.minute, r.silent_s) for r in found) == [(0, 30, 1789.0), (30, None, 37800.0)]


def test_quotas(spark, folder):
    hours, want = defaultdict(list), []
    for r in events(spark, folder):
        if r.app_id is not None:
            m = r.model_metadata
            size = sum(max(x or 0, 0) for x in (m.prompt_tokens, m.completion_tokens)) if m else 0
            hour = r.event_timestamp.replace(minute=0, second=0, microsecond=0)
            hours[r.app_id, hour].append((r.event_timestamp, r.kafka_topic, r.kafka_partition, r.kafka_offset, size))
    for (app, hour), requests in hours.items():
        accepted, refused = 0, []
        for at, *_, size in sorted(requests):
            if accepted + size <= 10_000:
                accepted += size
            else:
                refused.append((at, size))
        if refused:
            want.append((app, hour, len(requests), len(refused), accepted, sum(s for _, s in refused), refused[0][0]))
    assert sorted(map(tuple, dashboard.token_quota_trial(spark, folder).collect())) == sorted(want) and want

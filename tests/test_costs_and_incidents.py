"""Costs and incidents against plain Python over the same parsed events."""

import datetime as dt
from collections import defaultdict

import pytest

from telemark.operators import ingest
from telemark.plans import dashboard
from telemark.sources.messages import read_messages
from tests.helpers import envelope


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def events(spark, folder):
    rows = ingest.events(read_messages(spark, f"{folder}/telemetry_messages.parquet")).collect()
    return [r for r in rows if r.event_timestamp is not None]


def test_each_request_is_charged_the_price_of_its_time(spark, folder):
    prices = defaultdict(set)
    for p in spark.read.parquet(f"{folder}/token_prices.parquet").collect():
        prices[p.model_name].add((p.effective_from, p.price_id, p.prompt_price or 0, p.completion_price or 0))
    want = defaultdict(lambda: [0, 0, 0.0])
    for r in events(spark, folder):
        m, group = r.model_metadata, want[r.event_timestamp.date(), r.app_id]
        held = [p for p in prices.get(m and m.model_name, ()) if p[0] <= r.event_timestamp]
        group[0] += 1
        if held:
            price = max(held, key=lambda p: p[:2])
            group[2] += ((m.prompt_tokens or 0) * price[2] + (m.completion_tokens or 0) * price[3]) / 1e6
        else:
            group[1] += 1
    found = dashboard.token_cost_by_app(spark, folder).collect()
    assert len(found) == len(want)
    for r in found:
        assert want[r.day, r.app_id] == [r.requests, r.unpriced_requests, pytest.approx(r.cost_usd)]


def test_prices_hold_across_far_off_days(spark):
    from telemark.operators import costs
    times = ["2026-10-01T00:00:00Z", "2026-10-02T12:00:00Z", "2026-10-02T11:59:59Z", "9999-12-30T00:00:00Z", "1970-01-01T00:00:00Z"]
    payload = '{"event_id":"%d","timestamp":"%s","app_id":"a","model_metadata":{"model_name":"m","prompt_tokens":1000000}}'
    requests = ingest.events(envelope(spark, [payload % x for x in enumerate(times)]))
    prices = spark.createDataFrame([(1, "m", dt.datetime(2026, 10, 1), 1.0, None), (2, "m", dt.datetime(2026, 10, 1), 2.0, None),
                                    (2, "m", dt.datetime(2026, 10, 1), 2.0, None), (3, "m", dt.datetime(2026, 10, 2, 12), 5.0, None)],
                                   "price_id bigint, model_name string, effective_from timestamp, prompt_price double, completion_price double")
    found = sorted((str(r.day), r.requests, r.unpriced_requests, r.cost_usd) for r in costs.token_cost_by_app(requests, prices).collect())
    assert found == [("1970-01-01", 1, 1, 0.0), ("2026-10-01", 1, 0, 2.0), ("2026-10-02", 2, 0, 7.0), ("9999-12-30", 1, 0, 5.0)]
    days = requests.selectExpr("model_metadata.model_name", "to_date(event_timestamp) as day").distinct()
    assert costs.price_days(prices, days).count() <= 6


def test_incidents_across_blocks(spark):
    from telemark.operators import telemetry_stats
    # Exactly an hour apart starts a new incident; a microsecond less doesn't, also from block to block.
    times = ["00:00:00", "00:00:00", "00:59:59.999999", "01:59:59.999999", "01:59:59.999999", "02:00:00", "02:59:59", "23:59:59"]
    payload = '{"event_id":"%d","timestamp":"2026-10-01T%sZ","model_metadata":{"model_name":"m%d","is_anomaly_simulated":true}}'
    anomalies = ingest.events(envelope(spark, [payload % (i, t, i % 2) for i, t in enumerate(times)]))
    for minutes in (1, 10, 100_000):
        found = sorted(telemetry_stats.anomaly_incidents(anomalies, block_minutes=minutes).collect(), key=lambda r: r.started_at)
        assert [(r.started_at.hour, r.ended_at.hour, r.anomalies, r.models) for r in found] == [(0, 0, 3, 2), (1, 2, 4, 2), (23, 23, 1, 1)]


def test_incidents_end_after_an_hour_without_anomalies(spark, folder):
    by_app = defaultdict(list)
    for r in events(spark, folder):
        if r.model_metadata and r.model_metadata.is_anomaly_simulated:
            by_app[r.app_id].append(r)
    want = []
    for app, rows in by_app.items():
        rows.sort(key=lambda r: r.event_timestamp)
        groups = [[rows[0]]]
        for before, r in zip(rows, rows[1:]):
            if r.event_timestamp - before.event_timestamp < dt.timedelta(hours=1):
                groups[-1].append(r)
            else:
                groups.append([r])
        for g in groups:
            latencies = [r.model_metadata.latency_ms for r in g if r.model_metadata.latency_ms is not None]
            want.append((app, g[0].event_timestamp, g[-1].event_timestamp, len(g),
                         len({r.model_metadata.model_name for r in g} - {None}), max(latencies, default=None)))
    found = [tuple(r) for r in dashboard.anomaly_incidents(spark, folder).collect()]
    assert sorted(found, key=str) == sorted(want, key=str) and found

"""Backlog episodes against a plain walk through every hour of each topic partition."""

import datetime as dt
from collections import Counter, defaultdict
from fractions import Fraction
from math import ceil

import pytest

from telemark.operators.backlog import backlog_episodes
from telemark.plans import topics
from telemark.sources.messages import read_messages
from tests.helpers import T0, envelope

HOUR = dt.timedelta(hours=1)


def walked(messages):
    hours = defaultdict(Counter)
    for topic, partition, _, t in {(r.topic, r.partition, r.offset, r.timestamp) for r in messages}:
        hours[topic, partition][t.replace(minute=0, second=0, microsecond=0)] += 1
    found = []
    for place, counts in hours.items():
        span = int((max(counts) - min(counts)) / HOUR) + 1
        capacity = ceil(Fraction(12, 10) * sum(counts.values()) / span)
        backlog, started, peak = 0, None, 0
        for hour in (min(counts) + i * HOUR for i in range(span)):
            backlog = max(0, backlog + counts[hour] - capacity)
            if backlog:
                started, peak = started or hour, max(peak, backlog)
            elif started:
                found.append((*place, started, hour, peak, capacity))
                started, peak = None, 0
        if started:
            found.append((*place, started, None, peak, capacity))
    return sorted(found, key=repr)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_episodes_equal_a_walk_through_the_hours(spark, data_root, which):
    folder = f"{data_root}/{which}"
    messages = [r for t in ("telemetry_messages", "latency_messages")
                for r in read_messages(spark, f"{folder}/{t}.parquet").select("topic", "partition", "offset", "timestamp").collect()]
    found = [tuple(r) for r in topics.backpressure_analysis(spark, folder).collect()]
    assert found and sorted(found, key=repr) == walked(messages)


def test_backlog_clears_in_an_empty_hour_or_lasts_to_the_end(spark):
    burst = envelope(spark, ["x"] * 50)
    late = envelope(spark, ["x"], start=T0 + 9 * HOUR, partition=0).selectExpr(
        "key", "value", "topic", "partition", "offset + 100 as offset", "timestamp", "timestampType")
    ends_behind = envelope(spark, ["x"], start=T0, partition=1).union(envelope(spark, ["x"] * 30, start=T0 + HOUR, partition=1).selectExpr(
        "key", "value", "topic", "partition", "offset + 1", "timestamp", "timestampType"))
    messages = burst.union(burst).union(late).union(ends_behind)
    found = [tuple(r) for r in backlog_episodes(messages).orderBy("partition").collect()]
    assert found == [("t", 0, T0, T0 + 7 * HOUR, 43, 7), ("t", 1, T0 + HOUR, None, 11, 19)]
    assert backlog_episodes(messages.limit(0)).count() == 0

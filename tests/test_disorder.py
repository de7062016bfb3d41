"""Event disorder against a plain walk through each topic partition."""

from collections import defaultdict

import pytest

from telemark.operators import ingest
from telemark.operators.disorder import event_disorder
from telemark.sources.messages import read_messages


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_delays_equal_a_walk_in_offset_order(spark, data_root, which):
    events = ingest.events(read_messages(spark, f"{data_root}/{which}/telemetry_messages.parquet"), envelope=True)
    partitions = defaultdict(dict)
    for r in events.collect():
        if r.event_timestamp is not None:
            partitions[r.kafka_topic, r.kafka_partition][r.kafka_offset] = r.event_timestamp
    want = {}
    for place, times in partitions.items():
        newest, delays = None, []
        for _, t in sorted(times.items()):
            newest = t if newest is None else max(newest, t)
            delays.append((newest - t).total_seconds())
        want[place] = (len(delays), *(sum(d > s for d in delays) for s in (0, 600, 7200, 86400)), pytest.approx(max(delays)))
    for block in (7, 100_000):
        found = {tuple(r)[:2]: tuple(r)[2:] for r in event_disorder(events, block).collect()}
        assert found == want

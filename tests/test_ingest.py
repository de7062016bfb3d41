import datetime as dt

from pyspark.sql import functions as F

from telemark.operators import encode, ingest
from telemark.schemas import EVENT_SCHEMA, EVENT_TABLE_COLUMNS
from telemark.sources.messages import read_messages
from tests.helpers import envelope

# Payloads and the route each must take (True = valid).
ROUTES = [
    ('{"event_id":"a","event_type":"x"}', True),
    ('{"event_id":"b", junk}', False),
    ('{"event_type":"no id"}', False),
    ("plain text", False),
    (None, False),
    ("", False),
    ("null", False),
    ('{"event_id":null}', False),
    ('[{"event_id":"e"}]', False),
    ('{"EVENT_ID":"f"}', False),
    ('{"event_id":""}', True),
    ('{"event_id":123}', True),
    ('{"event_id":"s","model_metadata":{"latency_ms":"slow"}}', True),
    ('{"event_id":"t","model_metadata":{"latency_ms":1.5}}', True),
    ("{'event_id':'q'}", True),
    ('{"event_id":"tr"} trailing', True),
    ('{"event_id":"h","app_id":"x"', False),
    ('{"event_id":"g","model_metadata":{"model_name":"m"},"guardrail_flags":{"pii_detected":tr', True),
]


def test_routes_follow_the_full_permissive_parse(spark):
    msgs = envelope(spark, [p for p, _ in ROUTES])
    valid = {r.offset for r in ingest.parse_messages(msgs).where(ingest.is_valid()).select("offset").collect()}
    assert valid == {i for i, (_, ok) in enumerate(ROUTES) if ok}
    ev = ingest.events(msgs)
    dead = ingest.dead_letters(msgs)
    assert ev.count() + dead.count() == len(ROUTES)
    assert {r.event_id for r in ev.collect()} == {"a", "", "123", "s", "t", "q", "tr", "g"}
    bad = ev.where(F.col("event_id") == "s").first()
    assert bad.model_metadata is None or bad.model_metadata.latency_ms is None


def test_dead_letters_keep_raw_key_and_payload(spark):
    msgs = envelope(spark, ["not json", None], keys=["k1", None])
    rows = sorted(ingest.dead_letters(msgs).collect(), key=lambda r: r.received_at)
    assert [(r.failed_key, r.failed_payload) for r in rows] == [("k1", "not json"), (None, None)]


def test_event_time_styles(spark):
    texts = {
        "2026-10-01T00:00:25.998273+00:00": dt.datetime(2026, 10, 1, 0, 0, 25, 998273),
        "2026-10-01T01:00:57.907Z": dt.datetime(2026, 10, 1, 1, 0, 57, 907000),
        "2026-09-30T21:35:10-03:00": dt.datetime(2026, 10, 1, 0, 35, 10),
        "2026-10-01T09:54:46+05:30": dt.datetime(2026, 10, 1, 4, 24, 46),
        "2026-10-01 02:10:24.559869": dt.datetime(2026, 10, 1, 2, 10, 24, 559869),
        "2026-02-30T00:00:00+00:00": None,
        "not-a-time": None, "": None, "31/10/2026 09:15": None, "2026-10-01": None, "yesterday": None,
    }
    payloads = ['{"event_id":"%d","timestamp":"%s"}' % (i, t) for i, t in enumerate(texts)]
    ev = {r.event_id: r for r in ingest.events(envelope(spark, payloads)).collect()}
    for i, (text, want) in enumerate(texts.items()):
        row = ev[str(i)]
        assert row.event_timestamp == want, text
        assert row.hour == (want.hour if want else None)


def test_valid_plus_malformed_is_input(spark, sf001):
    msgs = read_messages(spark, f"{sf001}/telemetry_messages.parquet")
    counts = {r.route: r.messages for r in ingest.route_counts(msgs).collect()}
    assert counts["valid"] + counts["malformed"] == msgs.count()
    assert counts["valid"] == ingest.events(msgs).count()
    assert counts["no_event_time"] == ingest.events(msgs).where("event_timestamp IS NULL").count()


def test_encode_then_parse_is_identity(spark, sf001):
    msgs = read_messages(spark, f"{sf001}/telemetry_messages.parquet")
    ev = ingest.events(msgs, envelope=True)
    enc = encode.encode_messages(ev)
    back = enc.select(F.from_json(F.col("value").cast("string"), EVENT_SCHEMA).alias("d"),
                      F.col("key").cast("string").alias("k")).select("d.*", "k")
    cols = [f.name for f in EVENT_SCHEMA.fields]
    assert back.select(*cols).exceptAll(ev.select(*cols)).count() == 0
    assert ev.select(*cols).exceptAll(back.select(*cols)).count() == 0
    assert back.where("k IS NOT NULL AND k != app_id").count() == 0
    assert back.where("k IS NULL AND app_id IS NOT NULL AND app_id != ''").count() == 0


def test_event_columns(spark):
    ev = ingest.events(envelope(spark, ['{"event_id":"a"}']))
    assert ev.columns == EVENT_TABLE_COLUMNS

from telemark.plans import catalog
from telemark.sources.messages import kafka_options, read_message_stream


def test_kafka_options():
    opts = kafka_options("broker:9092", "ai_telemetry_events", max_offsets_per_trigger=1000, min_partitions=48)
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "ai_telemetry_events",
                    "startingOffsets": "latest", "failOnDataLoss": "false",
                    "maxOffsetsPerTrigger": "1000", "minPartitions": "48"}


def test_single_archive_file_streams(spark, sf001):
    df = read_message_stream(spark, f"{sf001}/latency_messages.parquet")
    assert df.isStreaming


def test_maintenance_runs_every_step_and_isolates_failures(spark, sf001, monkeypatch):
    ok = {(r.table_name, r.step): (r.status, r["items"]) for r in catalog.table_maintenance(spark, sf001).collect()}
    assert {s for _, s in ok} == {"compact", "expire", "orphans"}
    assert all(v[0] == "ok" for v in ok.values())
    real = catalog._step_items

    def failing(step, *args):
        if step == "expire":
            raise RuntimeError("made-up failure for the test")
        return real(step, *args)
    monkeypatch.setattr(catalog, "_step_items", failing)
    got = {(r.table_name, r.step): (r.status, r["items"]) for r in catalog.table_maintenance(spark, sf001).collect()}
    for (t, s), v in got.items():
        assert v == (("failed", 0) if s == "expire" else ok[(t, s)])

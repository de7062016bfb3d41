import datetime as dt
import json
import re
import uuid
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter, functions as F

from telemark.operators import dedup, ingest, replay, tables
from telemark.schemas import EVOLVED_EVENT_SCHEMA
from telemark.session import new_run_dir
from telemark.sources.messages import read_messages
from tests.helpers import envelope

UTC = dt.timezone.utc


def name():
    return "t_" + uuid.uuid4().hex[:8]


def test_add_columns_only_when_missing(spark):
    n = name()
    tables.create_event_table(spark, n, new_run_dir(spark, "t-evo"))
    old = ingest.events(envelope(spark, ['{"event_id":"old","timestamp":"2026-10-01T00:00:00Z"}']))
    tables.append_to_table(spark, n, old)
    assert tables.add_missing_columns(spark, n) == ["model_version", "gpu_utilization_pct"]
    assert tables.add_missing_columns(spark, n) == []
    new = ingest.events(envelope(spark, ['{"event_id":"new","timestamp":"2026-10-02T00:00:00Z",'
                                         '"model_version":"v2","gpu_utilization_pct":"high"}']),
                        schema=EVOLVED_EVENT_SCHEMA)
    tables.append_to_table(spark, n, new)
    got = {r.event_id: (r.model_version, r.gpu_utilization_pct) for r in spark.table(n).collect()}
    assert got == {"old": (None, None), "new": ("v2", None)}
    desc = {r.col_name: r for r in tables.describe_table(spark, n).collect()}
    assert len(desc) == 15 and desc["hour"].is_partition and not desc["event_id"].is_partition
    assert desc["model_version"].comment and desc["gpu_utilization_pct"].data_type == "double"


def test_merge_schema_append_widens(spark):
    path = f"{new_run_dir(spark, 't-merge')}/t"
    spark.createDataFrame([("a", "x")], "event_id string, event_type string").write.parquet(path)
    spark.createDataFrame([("b", "y", 150)], "event_id string, event_type string, prompt_tokens int") \
        .write.mode("append").parquet(path)
    t = spark.read.option("mergeSchema", "true").parquet(path)
    assert len(t.columns) == 3 and t.count() == 2
    assert t.where("event_id = 'a'").first().prompt_tokens is None


def test_retention_rewrites_only_affected_partitions(spark):
    n = name()
    tables.create_event_table(spark, n, new_run_dir(spark, "t-ret"))
    texts = ["2026-10-01T05:10:00Z", "2026-10-01T05:40:00Z", "2026-10-09T23:59:00Z", "2026-10-10T00:30:00Z",
             "2026-10-20T00:00:00Z", None]
    payloads = [json.dumps({"event_id": str(i), "timestamp": t}) for i, t in enumerate(texts)]
    tables.append_to_table(spark, n, ingest.events(envelope(spark, payloads)))
    as_of = dt.datetime(2026, 10, 31, 0, 15, tzinfo=UTC)  # cutoff 2026-10-10 00:15
    assert tables.apply_retention(spark, n, f"{n}_current", as_of, 21) == {"rewritten": 0, "dropped": 2}
    for t in (n, f"{n}_current"):
        assert sorted(r.event_id for r in spark.table(t).collect()) == ["3", "4", "5"]
    # A later cutoff, between the two events of one hour.
    tables.append_to_table(spark, n, ingest.events(envelope(spark, ['{"event_id":"6","timestamp":"2026-10-10T00:50:00Z"}'])))
    later = as_of + dt.timedelta(minutes=30)
    assert tables.apply_retention(spark, n, f"{n}_current", later, 21) == {"rewritten": 1, "dropped": 0}
    for t in (n, f"{n}_current"):
        assert sorted(r.event_id for r in spark.table(t).collect()) == ["4", "5", "6"]


def test_compaction_leaves_large_files_alone(spark):
    root = new_run_dir(spark, "t-compact-large")
    schema = "data string, year int, month int, day int, hour int"
    for text in ["a", "b", "c", "".join(chr(33 + i * i % 89) + str(i) for i in range(20000))]:
        (spark.createDataFrame([(text, 2026, 10, 1, 0)], schema).write.mode("append")
         .partitionBy("year", "month", "day", "hour").parquet(f"{root}/t"))
    plan = tables.compact_table(spark, f"{root}/t", f"{root}/c", target_bytes=20000, min_input_files=3).collect()
    assert [(p.input_files, p.output_files) for p in plan] == [(3, 1)]
    assert sorted(r.data for r in spark.read.parquet(f"{root}/c").collect()) == ["a", "b", "c"]


def test_relayout_keeps_every_row(spark, sf001):
    ev = ingest.events(read_messages(spark, f"{sf001}/telemetry_messages.parquet"))
    root = new_run_dir(spark, "t-relayout")
    tables.write_partitioned(ev, f"{root}/hourly")
    hourly = spark.read.parquet(f"{root}/hourly")
    daily = tables.relayout(hourly, f"{root}/daily")
    cols = hourly.columns
    assert hourly.exceptAll(daily.select(*cols)).count() == 0 and daily.select(*cols).exceptAll(hourly).count() == 0


def test_compaction_keeps_rows_and_cuts_files(spark):
    root = new_run_dir(spark, "t-compact")
    df = spark.createDataFrame([(i, f"d{i}", 2026, 10, 1, 0) for i in range(5)],
                               "id int, data string, year int, month int, day int, hour int")
    for i in range(5):
        df.where(F.col("id") == i).write.mode("append").partitionBy("year", "month", "day", "hour") \
            .parquet(f"{root}/t")
    before = tables.file_metadata(spark, f"{root}/t").count()
    assert before >= 5
    plan = tables.compact_table(spark, f"{root}/t", f"{root}/c").collect()
    assert [(p.input_files, p.output_files) for p in plan] == [(5, 1)]
    after = tables.file_metadata(spark, f"{root}/c").count()
    assert after < before
    a = spark.read.parquet(f"{root}/t")
    b = spark.read.parquet(f"{root}/c").select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dedup_keeps_earliest_and_is_idempotent(spark):
    payloads = ['{"event_id":"x","app_id":"1"}', '{"event_id":"x","app_id":"2"}', '{"event_id":""}',
                '{"event_id":"y"}']
    ev = ingest.events(envelope(spark, payloads), envelope=True)
    once = dedup.dedup_events(ev)
    got = {r.event_id: (r.app_id, r.copies) for r in once.collect()}
    assert got == {"x": ("1", 2), "y": (None, 1)}
    twice = dedup.dedup_events(once.drop("copies"))
    assert {r.event_id: r.kafka_offset for r in twice.collect()} == {r.event_id: r.kafka_offset for r in once.collect()}


def test_replay_statuses(spark):
    # Made-up topic with two dead-lettered messages and one valid one.
    msgs = envelope(spark, ['{"event_id":"v1"}', "broken", "also broken", "third"])
    t = dt.datetime(2026, 10, 30)
    reps = spark.createDataFrame([
        (1, "t", 0, 0, 1, '{"event_id":"z"}', t),           # message was valid
        (2, "t", 0, 1, 1, '{"event_id":"r1"', t),           # cut off
        (3, "t", 0, 1, 2, '{"event_id":"r1"}', t + dt.timedelta(minutes=1)),
        (3, "t", 0, 1, 2, '{"event_id":"r1"}', t + dt.timedelta(minutes=1)),  # repeated row
        (4, "t", 0, 2, 1, '{"event_id":"r1"}', t + dt.timedelta(minutes=2)),  # same id, later
        (5, "t", 0, 3, 1, '{"event_id":"v1"}', t),           # id already ingested
        (6, "t", 0, 9, 1, '{"event_id":"q"}', t),            # no such message
        (7, "t", 1, 0, 4, '{"event_id":"late"}', t),         # beyond the attempt limit
    ], "repair_id bigint, topic string, partition int, offset bigint, attempt int, corrected_value string, "
       "submitted_at timestamp")
    msgs = msgs.unionByName(envelope(spark, ["bad"], partition=1))
    got = {(r.partition, r.offset): (r.status, r.attempt_used, r.event_id)
           for r in replay.replay_status(reps, msgs).collect()}
    assert got == {(0, 0): ("not_dead_lettered", None, None), (0, 1): ("replayed", 2, "r1"),
                   (0, 2): ("duplicate", 1, "r1"), (0, 3): ("duplicate", 1, "v1"),
                   (0, 9): ("unknown_message", None, None), (1, 0): ("invalid", None, None)}


def test_commits_from_ingest(spark):
    from telemark.operators import commits
    path = f"{new_run_dir(spark, 't-commits')}/events"
    for day in (1, 2, 3):
        p = [json.dumps({"event_id": f"{day}-{i}", "timestamp": f"2026-10-0{day}T01:00:00Z"}) for i in range(day)]
        ev = ingest.events(envelope(spark, p), ingested_at=dt.datetime(2026, 10, day, 2))
        tables.write_partitioned(ev, path)
    c = tables.commits_from_ingest(spark.read.parquet(path), "events")
    hist = commits.commit_history(c).orderBy("seq").collect()
    assert [h.seq for h in hist] == [1, 2, 3]
    summ = {r.committed_at.day: r.total_records for r in commits.commit_summary(c).collect()}
    assert summ == {1: 1, 2: 3, 3: 6}
    n = name()
    tables.create_event_table(spark, n, new_run_dir(spark, "t-drop"))
    tables.drop_table(spark, n)
    tables.drop_table(spark, n)
    assert not spark.catalog.tableExists(n)


def test_replay_rerun_adds_nothing(spark, sf001):
    from telemark.plans.tables import run_replay
    from telemark.sources import catalog
    root = new_run_dir(spark, "t-replay")
    reps = catalog.payload_repairs(spark, sf001)
    msgs = read_messages(spark, f"{sf001}/telemetry_messages.parquet")
    first = run_replay(spark, reps, msgs, f"{root}/events", f"{root}/status").collect()
    replayed = sum(r.status == "replayed" for r in first)
    assert spark.read.parquet(f"{root}/events").count() == replayed
    second = run_replay(spark, reps, msgs, f"{root}/events", f"{root}/status").collect()
    assert spark.read.parquet(f"{root}/events").count() == replayed
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert len({(r.topic, r.partition, r.offset) for r in first}) == len(first)


def test_retention_job_keeps_exactly_the_unexpired(spark, sf001):
    from telemark.plans.tables import row_retention
    got = {tuple(r[:4]): r.rows for r in row_retention(spark, sf001).collect()}
    ev = ingest.events(read_messages(spark, f"{sf001}/telemetry_messages.parquet"))
    cut = dt.datetime(2026, 10, 10, tzinfo=UTC)
    keep = ev.where(F.col("event_timestamp").isNull() | (F.col("event_timestamp") >= F.lit(cut)))
    want = {tuple(r[:4]): r["count"] for r in keep.groupBy("year", "month", "day", "hour").count().collect()}
    assert got == want


def test_replay_completes_a_stopped_run(spark):
    from telemark.plans.tables import run_replay
    root = new_run_dir(spark, "t-replay-stop")
    # Made-up broken messages, and two different repairs that share an id.
    msgs = envelope(spark, ["broken", "also broken"])
    t = dt.datetime(2026, 10, 30)
    reps = spark.createDataFrame([(1, "t", 0, 0, 1, '{"event_id":"a"}', t), (1, "t", 0, 1, 1, '{"event_id":"b"}', t)],
                                 "repair_id bigint, topic string, partition int, offset bigint, attempt int, "
                                 "corrected_value string, submitted_at timestamp")
    # A run that stopped after it had appended one event and before it recorded any status.
    half = replay.replayed_events(replay.replay_status(reps.where("offset = 0"), msgs))
    tables.write_partitioned(half, f"{root}/events")
    for _ in range(2):
        got = run_replay(spark, reps, msgs, f"{root}/events", f"{root}/status").collect()
        assert sorted((r.offset, r.status, r.event_id) for r in got) == [(0, "replayed", "a"), (1, "replayed", "b")]
        assert sorted(r.event_id for r in spark.read.parquet(f"{root}/events").collect()) == ["a", "b"]
    assert spark.read.parquet(f"{root}/status").count() == 2


def test_duplicate_delivery_counts(spark):
    from telemark.operators import topics
    # Offsets 0 and 1 carry the same message, offset 1 arrives twice, and two tombstones are alike.
    msgs = envelope(spark, ['{"event_id":"a"}', '{"event_id":"a"}', '{"event_id":""}', None, None, '{"event_id":"b"}'])
    msgs = msgs.unionByName(msgs.where("offset = 1"))
    got = topics.duplicate_delivery(ingest.parse_messages(msgs)).first()
    assert tuple(got) == ("t", 7, 6, 1, 4, 2, 1)


def test_appends_widen_the_table_for_every_reader(spark):
    n = name()
    spark.createDataFrame([("a", "x", 1)], "event_id string, event_type string, tokens bigint").write.saveAsTable(n)
    batch = spark.createDataFrame([("b", 7, 1.5, {"k": 1})], "Event_ID string, tokens int, share double, extra map<string,int>")
    assert tables.append_widening(spark, n, batch) == ["share", "extra"]
    assert tables.append_widening(spark, n, batch) == []
    rows = sorted(((r.event_id, r.event_type, r.tokens, r.share, r.extra) for r in spark.table(n).collect()), key=str)
    assert rows == [("a", "x", 1, None, None)] + [("b", None, 7, 1.5, {"k": 1})] * 2
    for kind in ("new int, tokens string", "new int, New int", "new int, tokens decimal(20,0)", "new void"):
        with pytest.raises(ValueError, match="doesn't fit"):
            tables.append_widening(spark, n, spark.createDataFrame([], kind))
    assert "new" not in spark.table(n).columns and spark.table(n).count() == 3
    assert tables.append_widening(spark, n, spark.sql("select 'c' as event_id, null as tokens")) == []


def test_live_partitions_are_compacted_in_place(spark):
    n, root = name(), new_run_dir(spark, "t-live")
    tables.create_event_table(spark, n, f"{root}/events")
    hours = ["2026-10-01T05:00:00Z", "2026-10-01T06:00:00Z", None]
    for i in range(6):
        # The second hour gets too few files to be worth a rewrite.
        events = [{"event_id": f"{i}-{k}" * 40, "timestamp": t} for t in hours for k in range(30) if i < 3 or t != hours[1]]
        tables.append_to_table(spark, n, ingest.events(envelope(spark, [json.dumps(e) for e in events * 2])).coalesce(1))
    def layout():
        files = tables._partition_files(spark.table(n), n).collect()
        return Counter(r.partition.hour for r in files), {r.file_path for r in files}
    before, (counts, files) = spark.table(n).collect(), layout()
    assert counts == {5: 6, 6: 3, None: 6}
    size = sum(r.file_size_in_bytes for r in tables._partition_files(spark.table(n), n).where("partition.hour = 5").collect())
    plan = tables.compact_partitions(spark, n, f"{root}/compacted", target_bytes=size // 3 + 1, min_input_files=5).collect()
    assert sorted((str(p.hour), p.input_files, p.output_files) for p in plan) == [("5", 6, 3), ("None", 6, 3)]
    assert sorted(map(str, spark.table(n).collect())) == sorted(map(str, before))
    counts, left = layout()
    assert counts == {5: 3, 6: 3, None: 3} and len(left & files) == 3
    # Appends go on, and a table without small files is left as it is.
    tables.append_to_table(spark, n, ingest.events(envelope(spark, ['{"event_id":"later","timestamp":"2026-10-01T05:30:00Z"}'])))
    assert spark.table(n).count() == len(before) + 1
    assert tables.compact_partitions(spark, n, f"{root}/again", target_bytes=1000).isEmpty()


@pytest.mark.parametrize("job", ["live", "copy"])
def test_compaction_neither_sorts_nor_shuffles_rows_by_their_old_file(spark, job, monkeypatch):
    n, root = name(), new_run_dir(spark, "t-once")
    tables.create_event_table(spark, n, f"{root}/events")
    for i in range(5):
        tables.append_to_table(spark, n, ingest.events(envelope(spark, [f'{{"event_id":"{i}","timestamp":"2026-10-01T05:00:00Z"}}'])))
    plans, write = [], DataFrameWriter.parquet
    def parquet(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return write(writer, *args, **kwargs)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    # As with a list of files too long for the planner to broadcast it by itself.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        if job == "live":
            tables.compact_partitions(spark, n, f"{root}/compacted")
        else:
            tables.compact_table(spark, f"{root}/events", f"{root}/compacted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0]
    assert not re.search(r"(SortMergeJoin \[|Sort \[|hashpartitioning\()_?input#", plans[0])
    assert spark.read.parquet(f"{root}/compacted").count() == 5


def test_files_near_the_target_stay_whole(spark):
    part = {"year": 2026, "month": 10, "day": 1, "hour": 0}
    rows = [("t", f"f{i}", part, 10, size, None) for i, size in enumerate([60, 70, 90, 50, 40, 99])]
    files = spark.createDataFrame(rows, "table_name string, file_path string, partition struct<year:int,month:int,day:int,hour:int>, "
                                        "record_count bigint, file_size_in_bytes bigint, deleted_snapshot_id bigint")
    plan = tables.plan_compaction(files, 100, 3)
    found = {r.file_path: (r.first, r.last, r.starts_at) for r in tables.output_files(files, plan, 100).collect()}
    assert found == {"f0": (0, 2, 0), "f1": (0, 2, 60), "f3": (0, 2, 130), "f4": (0, 2, 180), "f2": (3, 3, 0), "f5": (4, 4, 0)}


def test_compaction_job_keeps_every_event(spark, sf001):
    from telemark.plans.catalog import compacted_table
    n = compacted_table(spark, sf001)
    ev = ingest.events(read_messages(spark, f"{sf001}/telemetry_messages.parquet")).drop("ingested_at")
    stored = spark.table(n).select(*ev.columns)
    assert ev.exceptAll(stored).isEmpty() and stored.exceptAll(ev).isEmpty()
    counts = tables._partition_files(spark.table(n), n).groupBy("partition").count()
    assert counts.where("count >= 5").isEmpty() and not counts.where("count = 1").isEmpty()

"""Gaps of the ingest, found from what is stored."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from telemark.operators import gaps, ingest
from telemark.plans import tables as jobs
from telemark.plans.common import new_table_name
from telemark.schemas import DEAD_LETTER_SCHEMA, ENVELOPE_SCHEMA, EVENT_TABLE_COLUMNS
from telemark.session import new_run_dir
from telemark.sources.messages import read_messages
from tests.helpers import envelope


def new_stores(spark):
    root = new_run_dir(spark, "t-gaps")
    stores = gaps.PositionedStores(new_table_name("t_gaps"), f"{root}/dlq")
    stores.create(spark, f"{root}/events")
    return stores


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def assert_complete(spark, stores, messages):
    """Both stores hold what one full ingest of the messages would have stored."""
    columns = [c for c in EVENT_TABLE_COLUMNS if c != "ingested_at"]
    assert same_rows(spark.table(stores.events).select(*columns), ingest.events(messages).select(*columns))
    columns = [c for c in DEAD_LETTER_SCHEMA.fieldNames() if c != "dlq_processed_at"]
    assert same_rows(stores.read_dead_letters(spark).select(*columns), ingest.dead_letters(messages).select(*columns))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_days_equal_a_count_of_the_archive(spark, data_root, which):
    messages = read_messages(spark, f"{data_root}/{which}/telemetry_messages.parquet")
    counts = {}
    for at, valid in ingest.parse_messages(messages).select("timestamp", ingest.is_valid()).collect():
        stored = at >= dt.datetime(2026, 10, 8) and not dt.datetime(2026, 10, 15) <= at < dt.datetime(2026, 10, 17)
        counts.setdefault(at.date(), Counter()).update({"all": 1, "stored": stored, "events": not stored and valid, "dead": not stored and not valid})
    found = {tuple(r) for r in jobs.fill_ingest_gaps(spark, f"{data_root}/{which}").collect()}
    assert found == {(day, c["all"], c["stored"], c["events"], c["dead"]) for day, c in counts.items()}


def test_stores_are_complete_afterwards_and_a_second_run_adds_nothing(spark, data_root):
    messages = read_messages(spark, f"{data_root}/odd/telemetry_messages.parquet")
    stores = new_stores(spark)
    stores.append(spark, messages.where("offset % 3 = 0"))
    added = gaps.fill_gaps(spark, messages, stores).agg(F.sum("added_events") + F.sum("added_dead_letters")).first()[0]
    assert added == messages.where("offset % 3 != 0").count()
    assert_complete(spark, stores, messages)
    again = gaps.fill_gaps(spark, messages, stores).collect()
    assert {(r.added_events, r.added_dead_letters) for r in again} == {(0, 0)} and all(r.messages == r.stored for r in again)
    assert_complete(spark, stores, messages)


def test_repeated_rows_and_runs_that_broke_off(spark, monkeypatch):
    # Made-up messages: the first is archived three times and stored once, the others are missing.
    messages = envelope(spark, ['{"event_id": "a"}', '{"event_id": "a"}', "cut off {", None])
    messages = messages.union(messages.where("offset = 0")).union(messages.where("offset = 0"))
    stores = new_stores(spark)
    stores.append(spark, messages.where("offset = 0").limit(1))

    def breaks_off(*args, **kwargs):
        raise RuntimeError("made-up failure between the two writes")

    with monkeypatch.context() as m:
        m.setattr(ingest, "dead_letters", breaks_off)
        with pytest.raises(RuntimeError, match="made-up"):
            gaps.fill_gaps(spark, messages, stores)
    assert [tuple(r)[1:] for r in gaps.fill_gaps(spark, messages, stores).collect()] == [(6, 4, 0, 2)]
    assert_complete(spark, stores, messages)


def test_an_empty_topic_has_no_gaps(spark):
    assert gaps.fill_gaps(spark, spark.createDataFrame([], ENVELOPE_SCHEMA), new_stores(spark)).isEmpty()

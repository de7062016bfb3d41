"""The daily summary: batches add up to one pass over all events, and count once however often they are applied."""

import pytest
from pyspark.sql import functions as F

from telemark.operators import daily_summary, ingest
from telemark.plans import tables
from telemark.plans.common import telemetry_events
from telemark.session import new_run_dir
from tests.helpers import envelope
from tests.oracle import spark_rows


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_batches_add_up_to_all_events(spark, data_root, which):
    folder = f"{data_root}/{which}"
    refreshed = spark_rows(tables.dashboard_table_refresh(spark, folder, batches=3))
    assert refreshed and refreshed == spark_rows(daily_summary.daily_sums(telemetry_events(spark, folder)))


def test_a_batch_changes_only_its_days_and_counts_once(spark):
    # Made-up events; the second batch has a late one for the first day.
    def batch(*events):
        return ingest.events(envelope(spark, [
            f'{{"event_id":"{i}","timestamp":"{day}T10:00:00Z","model_metadata":{{"latency_ms":{latency}}}}}'
            for i, (day, latency) in enumerate(events)]))

    path = f"{new_run_dir(spark, 't-summary')}/daily"
    first, second = batch(("2026-10-01", 5), ("2026-10-02", 7)), batch(("2026-10-01", 1), ("2026-10-03", "null"), ("soon", 2))
    daily_summary.apply_batch(first, path, 1)
    daily_summary.apply_batch(second, path, 2)
    files = spark.read.parquet(path).select(F.col("_metadata.file_path")).distinct().count()
    daily_summary.apply_batch(second, path, 2)
    assert spark.read.parquet(path).select(F.col("_metadata.file_path")).distinct().count() == files
    found = {r.day and r.day.day: (r.events, r.latency_count, r.latency_sum) for r in daily_summary.read_summary(spark, path).collect()}
    assert found == {1: (2, 2, 6), 2: (1, 1, 7), 3: (1, 0, 0), None: (1, 1, 2)}
    touched = spark.read.parquet(path).where("batch = 2").select("day").distinct().collect()
    assert {r.day and r.day.day for r in touched} == {1, 3, None}

"""Catalog, file and topic jobs against their DuckDB statements, on clean and odd tables."""

import pytest

from telemark.plans import catalog, topics
from tests.oracle import diff, duck, duck_rows, spark_rows

CASES = [
    (catalog.commit_history, catalog.COMMIT_HISTORY_SQL),
    (catalog.commit_summary, catalog.COMMIT_SUMMARY_SQL),
    (catalog.commit_activity, catalog.COMMIT_ACTIVITY_SQL),
    (catalog.expired_commits, catalog.EXPIRED_COMMITS_SQL),
    (catalog.commit_record_check, catalog.COMMIT_RECORD_CHECK_SQL),
    (catalog.snapshot_ancestry, catalog.SNAPSHOT_ANCESTRY_SQL),
    (catalog.file_layout, catalog.FILE_LAYOUT_SQL),
    (catalog.compact_files, catalog.COMPACT_FILES_SQL),
    (catalog.table_storage_summary, catalog.TABLE_STORAGE_SUMMARY_SQL),
    (catalog.expired_files, catalog.EXPIRED_FILES_SQL),
    (catalog.orphan_files, catalog.ORPHAN_FILES_SQL),
    (catalog.missing_files, catalog.MISSING_FILES_SQL),
    (catalog.rollback_preview, catalog.ROLLBACK_PREVIEW_SQL),
    (topics.topic_partition_stats, topics.TOPIC_PARTITION_STATS_SQL),
    (topics.consumer_lag, topics.CONSUMER_LAG_SQL),
    (topics.hot_key_report, topics.HOT_KEY_REPORT_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, which, job, sql):
    d = f"{data_root}/{which}"
    a = spark_rows(job(spark, d))
    b = duck_rows(duck(d), sql)
    assert a == b, diff(a, b)

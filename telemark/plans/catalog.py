"""Catalog inspection and maintenance jobs over commit, file and storage metadata."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from telemark.operators import commits as C, files as Fi, ingest, tables
from telemark.operators.lookback import DEFAULT_AS_OF
from telemark.plans.common import new_table_name, telemetry_messages, utc
from telemark.session import new_run_dir, work_dir
from telemark.sources import catalog

ROLLBACK_TARGET = datetime(2026, 10, 30, tzinfo=timezone.utc)
COMPACTED_CONSUMERS = 5


def _snapshots(spark, data_dir):
    return catalog.snapshots(utc(spark), data_dir)


def _files(spark, data_dir):
    return catalog.data_files(utc(spark), data_dir)


def _objects(spark, data_dir):
    return catalog.storage_objects(utc(spark), data_dir)


def commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every commit with its position in its table's commit order and the newest-20 flag."""
    return C.commit_history(_snapshots(spark, data_dir))


COMMIT_HISTORY_SQL = """
SELECT table_name, snapshot_id, timezone('UTC', committed_at) AS committed_at, operation, parent_id,
       CAST(row_number() OVER (PARTITION BY table_name ORDER BY committed_at, snapshot_id) AS INTEGER) AS seq,
       row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC) <= 20 AS is_newest20
FROM table_snapshots
"""


def commit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five newest commits per table with added files and total records."""
    return C.commit_summary(_snapshots(spark, data_dir))


COMMIT_SUMMARY_SQL = """
SELECT table_name, snapshot_id, timezone('UTC', committed_at) AS committed_at, operation,
       CASE WHEN regexp_full_match(summary['added-data-files'], '[+-]?[0-9]+')
            THEN TRY_CAST(summary['added-data-files'] AS BIGINT) END AS added_files,
       CASE WHEN regexp_full_match(summary['total-records'], '[+-]?[0-9]+')
            THEN TRY_CAST(summary['total-records'] AS BIGINT) END AS total_records
FROM (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC) AS r
      FROM table_snapshots) WHERE r <= 5
"""


def commit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits and records written per table, day and operation."""
    return C.commit_activity(_snapshots(spark, data_dir))


_INT = "COALESCE(CASE WHEN regexp_full_match(summary['{k}'], '[+-]?[0-9]+') THEN TRY_CAST(summary['{k}'] AS BIGINT) END, 0)"

COMMIT_ACTIVITY_SQL = f"""
SELECT table_name, CAST(timezone('UTC', committed_at) AS DATE) AS day, operation, CAST(count(*) AS BIGINT) AS commits,
       CAST(sum({_INT.format(k='added-records')}) AS BIGINT) AS added_records,
       CAST(sum({_INT.format(k='deleted-records')}) AS BIGINT) AS deleted_records,
       CAST(sum({_INT.format(k='added-data-files')}) AS BIGINT) AS added_files
FROM table_snapshots GROUP BY 1, 2, 3
"""


def expired_commits(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Commits older than the seven-day cutoff beyond each table's five newest."""
    return C.expired_commits(_snapshots(spark, data_dir), as_of)


EXPIRED_COMMITS_SQL = """
SELECT table_name, snapshot_id, timezone('UTC', committed_at) AS committed_at, operation
FROM (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC) AS r
      FROM table_snapshots)
WHERE committed_at < TIMESTAMPTZ '2026-10-24 00:00:00+00' AND r > 5
"""


def commit_record_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running added-minus-deleted records against each commit's reported total."""
    return C.commit_record_check(_snapshots(spark, data_dir))


COMMIT_RECORD_CHECK_SQL = f"""
SELECT table_name, snapshot_id, running_records, reported_records,
       running_records = reported_records AS agrees
FROM (SELECT table_name, snapshot_id,
             CAST(sum({_INT.format(k='added-records')} - {_INT.format(k='deleted-records')})
                  OVER (PARTITION BY table_name ORDER BY committed_at, snapshot_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_records,
             CASE WHEN regexp_full_match(summary['total-records'], '[+-]?[0-9]+')
                  THEN TRY_CAST(summary['total-records'] AS BIGINT) END AS reported_records
      FROM table_snapshots)
"""


def snapshot_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's current lineage from its newest commit; side-branch commits flagged."""
    return C.snapshot_ancestry(_snapshots(spark, data_dir))


SNAPSHOT_ANCESTRY_SQL = """
WITH RECURSIVE heads AS (
  SELECT table_name, snapshot_id FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC) AS r
    FROM table_snapshots) WHERE r = 1
), lineage(table_name, snapshot_id, depth) AS (
  SELECT table_name, snapshot_id, 0 FROM heads
  UNION ALL
  SELECT s.table_name, p.snapshot_id, l.depth + 1
  FROM lineage l JOIN table_snapshots s ON s.snapshot_id = l.snapshot_id
  JOIN table_snapshots p ON p.snapshot_id = s.parent_id AND p.table_name = s.table_name
)
SELECT t.table_name, t.snapshot_id, l.depth IS NOT NULL AS in_lineage, CAST(l.depth AS INTEGER) AS depth
FROM table_snapshots t LEFT JOIN (SELECT snapshot_id, min(depth) AS depth FROM lineage GROUP BY 1) l
  ON l.snapshot_id = t.snapshot_id
"""


def file_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live data files with format, records, size in MB and partition."""
    return Fi.file_layout(_files(spark, data_dir))


FILE_LAYOUT_SQL = """
SELECT table_name, file_path, file_format, record_count,
       CAST(file_size_in_bytes AS DOUBLE) / 1024 / 1024 AS size_mb,
       partition.year AS year, partition.month AS month, partition.day AS day, partition.hour AS hour
FROM table_files WHERE deleted_snapshot_id IS NULL
"""


def compact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored event table, and return the bin-pack plan over the catalog's live files.

    The catalog's files are listed but not stored here, so the same rules are carried
    out on an event table that several consumers filled, each with its topic partitions.
    """
    compacted_table(spark, data_dir)
    return Fi.plan_compaction(_files(spark, data_dir))


def compacted_table(spark: SparkSession, data_dir: str, consumers: int = COMPACTED_CONSUMERS) -> str:
    """The event table after as many appends as there are consumers, and its compaction."""
    work_dir(utc(spark))
    root, name = new_run_dir(spark, "compaction"), new_table_name("telemetry_events")
    tables.create_event_table(spark, name, f"{root}/events")
    messages = telemetry_messages(spark, data_dir)
    for consumer in range(consumers):
        tables.append_to_table(spark, name, ingest.events(messages.where(F.col("partition") % consumers == consumer)))
    tables.compact_partitions(spark, name, f"{root}/compacted")
    return name


COMPACT_FILES_SQL = """
SELECT table_name, partition.year AS year, partition.month AS month, partition.day AS day,
       partition.hour AS hour, CAST(count(*) AS BIGINT) AS input_files,
       CAST(sum(file_size_in_bytes) AS BIGINT) AS input_bytes,
       CAST(sum(record_count) AS BIGINT) AS input_records,
       CAST(ceil(sum(file_size_in_bytes) / 134217728.0) AS BIGINT) AS output_files
FROM table_files
WHERE deleted_snapshot_id IS NULL AND file_size_in_bytes < 100663296
GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 5
"""


def table_storage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: live files, records and bytes, small files, removed bytes, partitions."""
    return Fi.table_storage_summary(_files(spark, data_dir))


TABLE_STORAGE_SUMMARY_SQL = """
SELECT table_name,
       CAST(count(*) FILTER (WHERE deleted_snapshot_id IS NULL) AS BIGINT) AS live_files,
       CAST(COALESCE(sum(record_count) FILTER (WHERE deleted_snapshot_id IS NULL), 0) AS BIGINT) AS live_records,
       CAST(COALESCE(sum(file_size_in_bytes) FILTER (WHERE deleted_snapshot_id IS NULL), 0) AS BIGINT) AS live_bytes,
       CAST(count(*) FILTER (WHERE deleted_snapshot_id IS NULL AND file_size_in_bytes < 100663296) AS BIGINT)
         AS small_files,
       CAST(count(*) FILTER (WHERE deleted_snapshot_id IS NOT NULL) AS BIGINT) AS removed_files,
       CAST(COALESCE(sum(file_size_in_bytes) FILTER (WHERE deleted_snapshot_id IS NOT NULL), 0) AS BIGINT)
         AS removed_bytes,
       CAST(count(DISTINCT partition) FILTER (WHERE deleted_snapshot_id IS NULL) AS BIGINT) AS partitions
FROM table_files GROUP BY 1
"""


def expired_files(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Removed files no retained commit references once expired commits are dropped."""
    return Fi.expired_files(_files(spark, data_dir), _snapshots(spark, data_dir), as_of)


EXPIRED_FILES_SQL = """
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY committed_at, snapshot_id) AS seq,
         NOT (committed_at < TIMESTAMPTZ '2026-10-24 00:00:00+00'
              AND row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC) > 5)
           AS retained
  FROM table_snapshots
)
SELECT f.table_name, f.file_path, f.file_size_in_bytes, timezone('UTC', d.committed_at) AS deleted_at
FROM table_files f
JOIN s d ON d.snapshot_id = f.deleted_snapshot_id AND d.table_name = f.table_name
LEFT JOIN s a ON a.snapshot_id = f.added_snapshot_id AND a.table_name = f.table_name
WHERE NOT EXISTS (
  SELECT 1 FROM s r WHERE r.table_name = f.table_name AND r.retained
    AND r.seq >= COALESCE(a.seq, 1) AND r.seq < d.seq)
"""


def orphan_files(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Unreferenced storage objects older than three days.

    The job reports and never deletes: removing objects is left to the
    storage owner's own tooling, fed from this list.
    """
    return Fi.orphan_files(_objects(spark, data_dir), _files(spark, data_dir),
                           _snapshots(spark, data_dir), as_of)


ORPHAN_FILES_SQL = """
SELECT o.path, o.size, timezone('UTC', o.modification_time) AS modification_time FROM storage_objects o
WHERE o.modification_time < TIMESTAMPTZ '2026-10-28 00:00:00+00'
  AND o.path NOT IN (SELECT file_path FROM table_files)
  AND o.path NOT IN (SELECT manifest_list FROM table_snapshots)
"""


def missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referenced data files and manifest lists absent from storage."""
    return Fi.missing_files(_objects(spark, data_dir), _files(spark, data_dir), _snapshots(spark, data_dir))


MISSING_FILES_SQL = """
SELECT table_name, file_path AS path, 'data' AS kind, deleted_snapshot_id IS NULL AS live
FROM table_files WHERE file_path NOT IN (SELECT path FROM storage_objects)
UNION ALL
SELECT table_name, manifest_list, 'manifest_list', true
FROM table_snapshots WHERE manifest_list NOT IN (SELECT path FROM storage_objects)
"""


def rollback_preview(spark: SparkSession, data_dir: str, target: datetime = ROLLBACK_TARGET) -> DataFrame:
    """Files that rolling every table back to an earlier time would restore or drop, and the commit to return to."""
    return Fi.rollback_changes(_files(spark, data_dir), _snapshots(spark, data_dir), _objects(spark, data_dir), target)


ROLLBACK_PREVIEW_SQL = """
WITH f AS (SELECT *, deleted_snapshot_id IS NULL AS live_now,
                  NOT EXISTS (SELECT 1 FROM table_snapshots s WHERE s.snapshot_id = added_snapshot_id
                              AND s.committed_at > TIMESTAMPTZ '2026-10-30 00:00:00+00')
                  AND (deleted_snapshot_id IS NULL
                       OR EXISTS (SELECT 1 FROM table_snapshots s WHERE s.snapshot_id = deleted_snapshot_id
                                  AND s.committed_at > TIMESTAMPTZ '2026-10-30 00:00:00+00')) AS live_then
           FROM table_files)
SELECT table_name, file_path, CASE WHEN live_now THEN 'dropped' ELSE 'restored' END AS change, record_count,
       file_path IN (SELECT path FROM storage_objects) AS in_storage,
       (SELECT s.snapshot_id FROM table_snapshots s
        WHERE s.table_name = f.table_name AND s.committed_at <= TIMESTAMPTZ '2026-10-30 00:00:00+00'
        ORDER BY s.committed_at DESC, s.snapshot_id DESC LIMIT 1) AS target_snapshot_id
FROM f WHERE live_now <> live_then
"""


MAINTENANCE_STEPS = ["compact", "expire", "orphans"]


def _step_items(step: str, snapshots: DataFrame, files: DataFrame, objects: DataFrame,
                as_of: datetime) -> DataFrame:
    """Items a maintenance step selects, as (table_name, items)."""
    if step == "compact":
        rows = Fi.plan_compaction(files).select("table_name")
    elif step == "expire":
        rows = C.expired_commits(snapshots, as_of).select("table_name")
    else:
        locations = (Fi.referenced_paths(files, snapshots)
                     .select("table_name", Fi.table_location(F.col("path")).alias("location"))
                     .where(F.col("location") != "").distinct())
        orphans = Fi.orphan_files(objects, files, snapshots, as_of)
        rows = (orphans.select(Fi.table_location(F.col("path")).alias("location"))
                .join(locations, "location").select("table_name"))
    return rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("items"))


def table_maintenance(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Compaction planning, commit expiry and orphan listing for every table, in order.

    Each step runs once over all tables. If a step fails it is retried table
    by table, so one bad table marks only its own row failed; later steps and
    other tables still run. Nothing is deleted.
    """
    snapshots = _snapshots(spark, data_dir)
    files = _files(spark, data_dir)
    objects = _objects(spark, data_dir)
    names = [r.table_name for r in snapshots.select("table_name").distinct().collect()]
    rows = []
    for step in MAINTENANCE_STEPS:
        try:
            counts = {r.table_name: r["items"] for r in
                      _step_items(step, snapshots, files, objects, as_of).collect()}
            rows += [(t, step, "ok", int(counts.get(t, 0))) for t in names]
        except Exception:
            for t in names:
                try:
                    one = _step_items(step, snapshots.where(F.col("table_name") == t),
                                      files.where(F.col("table_name") == t), objects, as_of).collect()
                    rows.append((t, step, "ok", int(one[0]["items"]) if one else 0))
                except Exception:
                    rows.append((t, step, "failed", 0))
    return spark.createDataFrame(rows, "table_name string, step string, status string, items bigint")

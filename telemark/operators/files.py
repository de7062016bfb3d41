"""Data-file jobs: layout, compaction planning and rewrite, expiry, orphans.

Input file metadata has the columns of a catalog's files relation:
file_path, table_name, file_format, partition (struct of year, month, day,
hour), record_count, file_size_in_bytes, added_snapshot_id and
deleted_snapshot_id (NULL while the file is live).
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, functions as F

from telemark.operators.commits import mark_expired, with_sequence

TARGET_FILE_BYTES = 134_217_728
MIN_INPUT_FILES = 5
SMALL_FILE_FRACTION = 0.75
ORPHAN_MIN_AGE = timedelta(days=3)
PART_FIELDS = ["year", "month", "day", "hour"]


def _live():
    return F.col("deleted_snapshot_id").isNull()


def _part_cols():
    return [F.col(f"partition.{p}").alias(p) for p in PART_FIELDS]


def file_layout(files: DataFrame) -> DataFrame:
    return (files.where(_live())
            .select("table_name", "file_path", "file_format", "record_count",
                    (F.col("file_size_in_bytes") / 1024 / 1024).cast("double").alias("size_mb"),
                    *_part_cols()))


def is_small(target_bytes: int) -> Column:
    """Whether a data file is small enough to be worth merging."""
    return F.col("file_size_in_bytes") < F.lit(int(target_bytes * SMALL_FILE_FRACTION))


def plan_compaction(files: DataFrame, target_bytes: int = TARGET_FILE_BYTES,
                    min_input_files: int = MIN_INPUT_FILES) -> DataFrame:
    """Partitions with at least min_input_files small live files, and their output file count."""
    return (files.where(_live() & is_small(target_bytes))
            .groupBy("table_name", *_part_cols())
            .agg(F.count(F.lit(1)).alias("input_files"),
                 F.sum("file_size_in_bytes").cast("bigint").alias("input_bytes"),
                 F.sum("record_count").cast("bigint").alias("input_records"))
            .where(F.col("input_files") >= min_input_files)
            .withColumn("output_files", F.ceil(F.col("input_bytes") / F.lit(target_bytes)).cast("bigint")))


def table_storage_summary(files: DataFrame) -> DataFrame:
    live = _live()
    small = live & is_small(TARGET_FILE_BYTES)
    return (files.groupBy("table_name")
            .agg(F.count_if(live).alias("live_files"),
                 F.coalesce(F.sum(F.when(live, F.col("record_count"))), F.lit(0)).cast("bigint").alias("live_records"),
                 F.coalesce(F.sum(F.when(live, F.col("file_size_in_bytes"))), F.lit(0)).cast("bigint")
                 .alias("live_bytes"),
                 F.count_if(small).alias("small_files"),
                 F.count_if(~live).alias("removed_files"),
                 F.coalesce(F.sum(F.when(~live, F.col("file_size_in_bytes"))), F.lit(0)).cast("bigint")
                 .alias("removed_bytes"),
                 F.count_distinct(F.when(live, F.col("partition"))).alias("partitions")))


def expired_files(files: DataFrame, commits: DataFrame, as_of: datetime) -> DataFrame:
    """Removed files that no retained commit references once expired commits are dropped.

    A file is referenced by its table's commits from its added commit up to,
    not including, its deleted commit. With ``kept`` = running count of
    retained commits in commit order, a file is unreferenced exactly when
    kept(deleted - 1) == kept(added - 1).
    """
    seq = with_sequence(mark_expired(commits, as_of))
    from pyspark.sql import Window
    w = Window.partitionBy("table_name").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    marks = seq.select("table_name", "snapshot_id", "committed_at", "seq",
                       F.sum(F.when(~F.col("expired"), 1).otherwise(0)).over(w).alias("kept"),
                       (~F.col("expired")).cast("int").alias("retained"))
    added = marks.select("table_name", F.col("snapshot_id").alias("added_snapshot_id"),
                         (F.col("kept") - F.col("retained")).alias("kept_before_add"))
    deleted = marks.select("table_name", F.col("snapshot_id").alias("deleted_snapshot_id"),
                           (F.col("kept") - F.col("retained")).alias("kept_before_delete"),
                           F.col("committed_at").alias("deleted_at"))
    removed = files.where(~_live())
    joined = (removed.join(added, ["table_name", "added_snapshot_id"], "left")
              .join(deleted, ["table_name", "deleted_snapshot_id"], "inner"))
    return (joined.where(F.col("kept_before_delete") == F.coalesce(F.col("kept_before_add"), F.lit(0)))
            .select("table_name", "file_path", "file_size_in_bytes", "deleted_at"))


def referenced_paths(files: DataFrame, commits: DataFrame) -> DataFrame:
    """Every path table metadata references: data files (live or removed) and manifest lists."""
    return (files.select("table_name", F.col("file_path").alias("path"), F.lit("data").alias("kind"),
                         _live().alias("live"))
            .unionByName(commits.select("table_name", F.col("manifest_list").alias("path"),
                                        F.lit("manifest_list").alias("kind"), F.lit(True).alias("live"))))


def orphan_files(objects: DataFrame, files: DataFrame, commits: DataFrame, as_of: datetime,
                 min_age: timedelta = ORPHAN_MIN_AGE) -> DataFrame:
    """Stored objects no metadata references, older than the age guard (reports only)."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    refs = referenced_paths(files, commits).select("path")
    return (objects.where(F.col("modification_time") < F.lit(as_of - min_age))
            .join(refs, "path", "left_anti")
            .select("path", "size", "modification_time"))


def missing_files(objects: DataFrame, files: DataFrame, commits: DataFrame) -> DataFrame:
    """Referenced paths that are absent from storage."""
    return (referenced_paths(files, commits)
            .join(objects.select("path"), "path", "left_anti")
            .groupBy("path").agg(F.first("table_name").alias("table_name"), F.first("kind").alias("kind"),
                                 F.max("live").alias("live"))
            .select("table_name", "path", "kind", "live"))


def rollback_changes(files: DataFrame, commits: DataFrame, objects: DataFrame, target: datetime) -> DataFrame:
    """Data files that would come back or drop out if every table went back to its state at ``target``.

    A file is live from its adding commit up to its removing one; commits the
    history no longer lists count as older than ``target``. Files of `files` that
    are live in both states, or in neither, are left out. Nothing is changed.
    """
    later = commits.where(F.col("committed_at") > F.lit(target)).select("snapshot_id")
    marked = files
    for side in ("added", "deleted"):
        marked = marked.join(later.select(F.col("snapshot_id").alias(f"{side}_snapshot_id"), F.lit(True).alias(f"{side}_later")),
                             f"{side}_snapshot_id", "left")
    was_live = F.col("added_later").isNull() & (_live() | F.col("deleted_later").isNotNull())
    changed = marked.where(was_live != _live()).select(
        "table_name", "file_path", F.when(_live(), "dropped").otherwise("restored").alias("change"), "record_count")
    targets = (commits.where(F.col("committed_at") <= F.lit(target)).groupBy("table_name")
               .agg(F.max_by("snapshot_id", F.struct("committed_at", "snapshot_id")).alias("target_snapshot_id")))
    stored = objects.select(F.col("path").alias("file_path"), F.lit(True).alias("stored"))
    return (changed.join(stored, "file_path", "left").join(targets, "table_name", "left")
            .select("table_name", "file_path", "change", "record_count", F.col("stored").isNotNull().alias("in_storage"),
                    "target_snapshot_id"))


def table_location(path) -> F.Column:
    """A table's root: the path prefix before '/data/' or '/metadata/'."""
    return F.regexp_extract(path, r"^(.*?)/(data|metadata)/", 1)

"""Commit history jobs over a commit-shaped DataFrame.

Input columns: snapshot_id, table_name, parent_id, committed_at, operation,
summary (map of text). A catalog's snapshots relation has this shape; for a
plain Parquet table, ``tables.commits_from_ingest`` derives it.
Commit order within a table is committed_at, ties by snapshot_id.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, Window, functions as F

from telemark.functions.events import summary_long
from telemark.session import work_dir

RETAIN_LAST = 5
MAX_AGE_DAYS = 7


def _order():
    return [F.col("committed_at").asc(), F.col("snapshot_id").asc()]


def with_sequence(commits: DataFrame) -> DataFrame:
    """Add seq (1-based position in commit order) and n (commits of the table)."""
    w = Window.partitionBy("table_name").orderBy(*_order())
    return (commits.withColumn("seq", F.row_number().over(w).cast("int"))
            .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("table_name"))))


def commit_history(commits: DataFrame, newest: int = 20) -> DataFrame:
    seq = with_sequence(commits)
    return seq.select("table_name", "snapshot_id", "committed_at", "operation", "parent_id", "seq",
                      (F.col("seq") > F.col("n") - newest).alias("is_newest20"))


def _newest_first():
    return Window.partitionBy("table_name").orderBy(F.col("committed_at").desc(), F.col("snapshot_id").desc())


def commit_summary(commits: DataFrame, n: int = 5) -> DataFrame:
    """The n newest commits per table with added files and total records from the summary."""
    return (commits.withColumn("_r", F.row_number().over(_newest_first())).where(F.col("_r") <= n)
            .select("table_name", "snapshot_id", "committed_at", "operation",
                    summary_long(F.col("summary"), "added-data-files").alias("added_files"),
                    summary_long(F.col("summary"), "total-records").alias("total_records")))


def _zero_long(key):
    return F.coalesce(summary_long(F.col("summary"), key), F.lit(0))


def commit_activity(commits: DataFrame) -> DataFrame:
    return (commits.groupBy("table_name", F.to_date("committed_at").alias("day"), "operation")
            .agg(F.count(F.lit(1)).alias("commits"),
                 F.sum(_zero_long("added-records")).cast("bigint").alias("added_records"),
                 F.sum(_zero_long("deleted-records")).cast("bigint").alias("deleted_records"),
                 F.sum(_zero_long("added-data-files")).cast("bigint").alias("added_files")))


def expiry_cutoff(as_of: datetime, max_age_days: int = MAX_AGE_DAYS) -> datetime:
    """Midnight UTC of the date max_age_days before as_of's date."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    d = as_of.astimezone(timezone.utc).date() - timedelta(days=max_age_days)
    return datetime.combine(d, time(0), tzinfo=timezone.utc)


def mark_expired(commits: DataFrame, as_of: datetime, retain_last: int = RETAIN_LAST,
                 max_age_days: int = MAX_AGE_DAYS) -> DataFrame:
    """Add ``expired``: older than the cutoff and not among the table's newest retain_last."""
    cut = expiry_cutoff(as_of, max_age_days)
    return (commits.withColumn("_r", F.row_number().over(_newest_first()))
            .withColumn("expired", (F.col("committed_at") < F.lit(cut)) & (F.col("_r") > retain_last))
            .drop("_r"))


def expired_commits(commits: DataFrame, as_of: datetime, retain_last: int = RETAIN_LAST,
                    max_age_days: int = MAX_AGE_DAYS) -> DataFrame:
    return (mark_expired(commits, as_of, retain_last, max_age_days).where("expired")
            .select("table_name", "snapshot_id", "committed_at", "operation"))


def commit_record_check(commits: DataFrame) -> DataFrame:
    """Running added-minus-deleted records against each commit's reported total."""
    w = (Window.partitionBy("table_name").orderBy(*_order())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    delta = _zero_long("added-records") - _zero_long("deleted-records")
    out = (commits.withColumn("running_records", F.sum(delta).over(w).cast("bigint"))
           .withColumn("reported_records", summary_long(F.col("summary"), "total-records")))
    return out.select("table_name", "snapshot_id", "running_records", "reported_records",
                      (F.col("running_records") == F.col("reported_records")).alias("agrees"))


def snapshot_ancestry(commits: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Current lineage of each table: its head commit and the head's ancestors.

    Parent links are followed by pointer doubling: after step j every lineage
    commit within 2^j steps of the head is known, so a lineage of length L
    takes about log2(L) rounds of equi-joins. Each round's result is
    checkpointed to the shared work folder to keep plans short.
    """
    spark = commits.sparkSession
    if checkpoint:
        work_dir(spark)
    nodes = commits.select("table_name", "snapshot_id", "parent_id", "committed_at")
    # A parent counts only when it is a commit of the same table.
    parents = nodes.select("table_name", F.col("snapshot_id").alias("parent_id"))
    linked = (nodes.join(parents, ["table_name", "parent_id"], "left_semi")
              .select("snapshot_id", F.col("parent_id").alias("up")))
    head = (nodes.withColumn("_r", F.row_number().over(_newest_first())).where(F.col("_r") == 1)
            .select("snapshot_id", F.lit(0).alias("depth")))
    # jump: commit -> its ancestor 2^j steps up (absent when beyond the root)
    jump = linked
    found = head

    def cut(df):
        return df.checkpoint() if checkpoint else df.cache()

    found = cut(found)
    jump = cut(jump)
    step = 1
    while True:
        nxt = (found.join(jump, "snapshot_id")
               .select(F.col("up").alias("snapshot_id"), (F.col("depth") + step).alias("depth")))
        grown = cut(found.unionByName(nxt).groupBy("snapshot_id").agg(F.min("depth").alias("depth")))
        if grown.count() == found.count():
            break
        found = grown
        jump = cut(jump.alias("a").join(jump.alias("b"), F.col("a.up") == F.col("b.snapshot_id"))
                   .select(F.col("a.snapshot_id"), F.col("b.up")))
        step *= 2
    return (commits.select("table_name", "snapshot_id")
            .join(found, "snapshot_id", "left")
            .select("table_name", "snapshot_id", F.col("depth").isNotNull().alias("in_lineage"),
                    F.col("depth").cast("int").alias("depth")))

import datetime as dt

from telemark.operators import commits, files

UTC = dt.timezone.utc


def snapshots(spark, rows):
    return spark.createDataFrame(
        [(sid, t, parent, ts, op, f"m{sid}", summ) for sid, t, parent, ts, op, summ in rows],
        "snapshot_id bigint, table_name string, parent_id bigint, committed_at timestamp, operation string, "
        "manifest_list string, summary map<string,string>")


def test_expiry_keeps_newest_five(spark):
    base = dt.datetime(2026, 10, 1)
    rows = [(i, "t", i - 1 if i else None, base + dt.timedelta(hours=i), "append", {}) for i in range(8)]
    out = commits.expired_commits(snapshots(spark, rows), dt.datetime(2026, 10, 31, tzinfo=UTC)).collect()
    assert sorted(r.snapshot_id for r in out) == [0, 1, 2]


def test_expiry_cutoff_is_midnight():
    assert commits.expiry_cutoff(dt.datetime(2026, 10, 31, 15, 30, tzinfo=UTC)) == \
        dt.datetime(2026, 10, 24, tzinfo=UTC)


def test_ancestry_with_side_branch(spark):
    t = dt.datetime(2026, 10, 1)
    h = dt.timedelta(hours=1)
    # 1 <- 2 <- 3 (rolled back) ; 2 <- 4 <- 5 (head); 6 points at a commit of another table
    rows = [(1, "a", None, t, "append", {}), (2, "a", 1, t + h, "append", {}), (3, "a", 2, t + 2 * h, "append", {}),
            (4, "a", 2, t + 3 * h, "append", {}), (5, "a", 4, t + 4 * h, "append", {}),
            (6, "b", 1, t, "append", {}), (7, "b", 6, t + h, "append", {})]
    got = {r.snapshot_id: (r.in_lineage, r.depth) for r in commits.snapshot_ancestry(snapshots(spark, rows)).collect()}
    assert got == {5: (True, 0), 4: (True, 1), 2: (True, 2), 1: (True, 3), 3: (False, None),
                   7: (True, 0), 6: (True, 1)}


def test_record_check_and_summary_text(spark):
    t = dt.datetime(2026, 10, 1)
    rows = [(1, "a", None, t, "append", {"added-records": "10"}),
            (2, "a", 1, t + dt.timedelta(hours=1), "delete", {"deleted-records": "3", "total-records": "7"}),
            (3, "a", 2, t + dt.timedelta(hours=2), "append", {"added-records": "x1", "total-records": "9"})]
    got = {r.snapshot_id: (r.running_records, r.reported_records, r.agrees)
           for r in commits.commit_record_check(snapshots(spark, rows)).collect()}
    assert got == {1: (10, None, None), 2: (7, 7, True), 3: (7, 9, False)}


def test_orphans_never_include_referenced_files(spark):
    t = dt.datetime(2026, 10, 1)
    snaps = snapshots(spark, [(1, "a", None, t, "append", {})])
    fl = spark.createDataFrame([("p/data/f1", "a", 0, "PARQUET", (2026, 10, 1, 0), 1, 10, 1, None)],
                               "file_path string, table_name string, content int, file_format string, "
                               "partition struct<year:int,month:int,day:int,hour:int>, record_count bigint, "
                               "file_size_in_bytes bigint, added_snapshot_id bigint, deleted_snapshot_id bigint")
    objs = spark.createDataFrame([("p/data/f1", 10, t), ("m1", 5, t), ("p/data/stray", 3, t),
                                  ("p/data/new", 3, dt.datetime(2026, 10, 30))],
                                 "path string, size bigint, modification_time timestamp")
    out = [r.path for r in files.orphan_files(objs, fl, snaps, dt.datetime(2026, 10, 31, tzinfo=UTC)).collect()]
    assert out == ["p/data/stray"]

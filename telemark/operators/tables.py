"""Event-table definition, schema evolution, retention and re-layout."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from telemark.operators.files import MIN_INPUT_FILES, TARGET_FILE_BYTES, is_small, plan_compaction
from telemark.operators.lookback import hour_number, stored_hour
from telemark.schemas import EVENT_TABLE_SCHEMA, EVOLVED_FIELDS, PARTITION_COLUMNS, ddl


def create_event_table(spark: SparkSession, name: str, location: str,
                       schema: T.StructType = EVENT_TABLE_SCHEMA) -> None:
    """Create the hour-partitioned event table if it does not exist (idempotent)."""
    data_cols = T.StructType([f for f in schema.fields if f.name not in PARTITION_COLUMNS])
    parts = T.StructType([f for f in schema.fields if f.name in PARTITION_COLUMNS])
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl(data_cols)}, {ddl(parts)}) USING parquet "
              f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION '{location}'")


def add_missing_columns(spark: SparkSession, name: str,
                        fields: list[T.StructField] = EVOLVED_FIELDS) -> list[str]:
    """Add the given columns, with comments, only where missing. Data files are not rewritten."""
    present = {c.lower() for c in spark.table(name).columns}
    missing = [f for f in fields if f.name.lower() not in present]
    if missing:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({ddl(T.StructType(missing))})")
    return [f.name for f in missing]


def rebalanced(df: DataFrame, partition_by) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    Without it every task writes a file for every partition it holds, which
    for hourly partitions means tasks x hours small files. The rebalance hint
    lets adaptive execution split a hot partition across tasks and merge
    small ones, so files come out near the advisory size without skew.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def append_to_table(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Append rows by column name, in any case (missing columns as NULL), to a catalog table."""
    target = spark.table(name).schema
    given = {c.lower() for c in rows.columns}
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name.lower() in given
            else F.lit(None).cast(f.dataType).alias(f.name) for f in target.fields]
    parts = [c for c in PARTITION_COLUMNS if c in target.fieldNames()]
    rebalanced(rows.select(*cols), parts).write.insertInto(name)


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Columns, type text, comments and partition flags of a catalog table."""
    cols = spark.catalog.listColumns(name)
    rows = [(c.name, c.dataType, c.description, bool(c.isPartition)) for c in cols]
    return spark.createDataFrame(rows, "col_name string, data_type string, comment string, is_partition boolean")


def write_partitioned(events: DataFrame, path: str, partition_by: list[str] = PARTITION_COLUMNS,
                      mode: str = "append") -> None:
    rebalanced(events, list(partition_by)).write.mode(mode).partitionBy(*partition_by).parquet(path)


def retention_cutoff(as_of: datetime, retention_days: int) -> datetime:
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of - timedelta(days=retention_days)


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0].data_type.rstrip("/")


def apply_retention(spark: SparkSession, name: str, view: str, as_of: datetime, retention_days: int = 21) -> dict:
    """Drop events older than the retention period from an hourly event table that is read through ``view``.

    One statement replaces the view by one without the expired events, so
    readers never see a half-applied policy. Storage follows: expired hours
    are dropped from the table, and the hour that holds the cutoff gets its
    kept rows in a new folder. No data file is deleted or overwritten; the
    orphan clean-up finds what is left. Events without event time are kept.
    """
    cut = retention_cutoff(as_of, retention_days).astimezone(timezone.utc)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {name} WHERE event_timestamp IS NULL "
              f"OR event_timestamp >= TIMESTAMP '{cut:%Y-%m-%d %H:%M:%S.%f}+00:00'")

    def partition(hour):
        return "PARTITION (" + ", ".join(f"{c}={hour[c]}" for c in PARTITION_COLUMNS) + ")"

    table = spark.table(name)
    expired = table.where(stored_hour() < F.lit(hour_number(cut))).select(*PARTITION_COLUMNS).distinct().collect()
    cut_hour = table.where(stored_hour() == F.lit(hour_number(cut)))
    rewritten = not cut_hour.where(F.col("event_timestamp") < F.lit(cut)).isEmpty()
    if rewritten:
        folder = f"{table_location(spark, name)}/_rewrite-{uuid.uuid4().hex[:12]}"
        cut_hour.where(F.col("event_timestamp") >= F.lit(cut)).drop(*PARTITION_COLUMNS).write.parquet(folder)
        hour = {"year": cut.year, "month": cut.month, "day": cut.day, "hour": cut.hour}
        spark.sql(f"ALTER TABLE {name} {partition(hour)} SET LOCATION '{folder}'")
    if expired:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(map(partition, expired))}")
    spark.catalog.refreshTable(name)
    return {"rewritten": int(rewritten), "dropped": len(expired)}


def relayout(events: DataFrame, path: str, partition_by: list[str] = ("year", "month", "day")) -> DataFrame:
    """Write the rows into a new location with coarser partitions; the source is untouched."""
    rebalanced(events, list(partition_by)).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return events.sparkSession.read.schema(events.schema).parquet(path)


def file_metadata(spark: SparkSession, path: str, table_name: str = "table") -> DataFrame:
    """Per-file metadata of a partitioned Parquet table, shaped like a catalog's files relation."""
    df = spark.read.parquet(path)
    parts = [c for c in PARTITION_COLUMNS if c in df.columns]
    return (df.select(F.col("_metadata.file_path").alias("file_path"),
                      F.col("_metadata.file_size").alias("file_size_in_bytes"), *parts)
            .groupBy("file_path", "file_size_in_bytes", *parts)
            .agg(F.count(F.lit(1)).alias("record_count"))
            .select(F.lit(table_name).alias("table_name"), "file_path", F.lit(0).alias("content"),
                    F.lit("PARQUET").alias("file_format"),
                    F.struct(*[F.col(p).cast("int").alias(p) if p in parts else F.lit(None).cast("int").alias(p)
                               for p in PARTITION_COLUMNS]).alias("partition"),
                    "record_count", "file_size_in_bytes",
                    F.lit(None).cast("bigint").alias("added_snapshot_id"),
                    F.lit(None).cast("bigint").alias("deleted_snapshot_id")))


def compact_table(spark: SparkSession, path: str, out_path: str, target_bytes: int = 134_217_728,
                  min_input_files: int = 5) -> DataFrame:
    """Rewrite each partition the bin-pack plan selects into its planned number of files.

    Only the small files that the plan counts are rewritten; those near the
    target size stay as they are. The rewrite goes to ``out_path``, a separate
    location; the source table is untouched and every row is kept as it is.
    Returns the plan.
    """
    files = file_metadata(spark, path)
    plan = plan_compaction(files, target_bytes, min_input_files)
    targets = output_files(files.where(is_small(target_bytes)), plan, target_bytes)
    (to_output_files(spark.read.parquet(path), targets)
     .write.mode("errorifexists").partitionBy(*PARTITION_COLUMNS).parquet(out_path))
    return plan


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a catalog table if it exists (files of an external table stay in place)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def commits_from_ingest(events: DataFrame, table_name: str = "events") -> DataFrame:
    """A commit-shaped view of a plain Parquet event table.

    Each append of the ingest stamps one ``ingested_at`` value, so grouping by
    it gives one row per append: a synthetic snapshot id, the commit time, the
    operation and a summary with added files and records and the running
    total. It shows appends only and offers no time travel; a catalog with
    its own snapshots relation can pass that instead.
    """
    per = (events.select("ingested_at", F.col("_metadata.file_path").alias("file_path"))
           .groupBy("ingested_at")
           .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("file_path").alias("files")))
    w = Window.orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, 0)
    sid = F.xxhash64(F.lit(table_name), F.col("ingested_at"))
    return (per.withColumn("total", F.sum("records").over(w))
            .withColumn("snapshot_id", sid)
            .withColumn("parent_id", F.lag(sid).over(Window.orderBy("ingested_at")))
            .select("snapshot_id", F.lit(table_name).alias("table_name"), "parent_id",
                    F.col("ingested_at").alias("committed_at"), F.lit("append").alias("operation"),
                    F.concat(F.lit("ingest/"), F.col("ingested_at").cast("string")).alias("manifest_list"),
                    F.create_map(F.lit("added-data-files"), F.col("files").cast("string"),
                                 F.lit("added-records"), F.col("records").cast("string"),
                                 F.lit("total-records"), F.col("total").cast("string")).alias("summary")))


#: Types that a stored column can take in without loss, by the column's type.
_FITS = {
    "smallint": {"tinyint"},
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
    "timestamp": {"date"},
}


def missing_columns(table: T.StructType, batch: T.StructType) -> list[T.StructField]:
    """The columns that a batch has and a table lacks; names are compared without regard to case.

    Raises an error if a column of both has a type in the batch that the stored
    column couldn't hold without loss, or if the batch's own names differ only in case.
    A column that is only NULL fits any type, but can't be added, as it has none.
    """
    stored = {f.name.lower(): f.dataType for f in table.fields}
    names = [f.name.lower() for f in batch.fields]
    faults = [f"{n} is there twice" for n in sorted(set(names)) if names.count(n) > 1]
    missing = []
    for field in batch.fields:
        kind, own = field.dataType.simpleString(), stored.get(field.name.lower())
        if own is None:
            if kind == "void":
                faults.append(f"{field.name} has no type")
            missing.append(T.StructField(field.name, field.dataType, True, field.metadata))
        elif kind not in {own.simpleString(), "void", *_FITS.get(own.simpleString(), ())}:
            faults.append(f"{field.name} is {kind}, not {own.simpleString()}")
    if faults:
        raise ValueError(f"the batch doesn't fit the table: {'; '.join(faults)}")
    return missing


def append_widening(spark: SparkSession, name: str, rows: DataFrame) -> list[str]:
    """Append rows to a catalog table, which first gains the columns that only the rows have.

    No data file is rewritten: earlier rows read NULL in the new columns. Nothing is
    changed if a column's type doesn't fit (see `missing_columns`). Returns the new columns.
    """
    added = add_missing_columns(spark, name, missing_columns(spark.table(name).schema, rows.schema))
    append_to_table(spark, name, rows)
    return added


def _partition_files(table: DataFrame, name: str) -> DataFrame:
    """Data files of a partitioned table as a catalog's files relation shows them."""
    rows = table.select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size_in_bytes"), *PARTITION_COLUMNS)
    return (rows.groupBy("file_path", "file_size_in_bytes", *PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("record_count"))
            .select(F.lit(name).alias("table_name"), "file_path", F.struct(*PARTITION_COLUMNS).alias("partition"), "record_count",
                    "file_size_in_bytes", F.lit(None).cast("bigint").alias("deleted_snapshot_id")))


def output_files(files: DataFrame, plan: DataFrame, target_bytes: int) -> DataFrame:
    """For each data file of the planned partitions, the output files that its rows go to.

    A partition's small files are laid end to end, in order of their paths, and cut into
    output files of equal length: a file begins ``starts_at`` bytes in, and output files
    ``first`` to ``last`` are ``length`` bytes long. Files near the target size stay whole.
    Output files are numbered from 0 over all partitions.
    """
    before = Window.orderBy(*PARTITION_COLUMNS).rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("output_files").over(before), F.lit(0))
    merged = plan.select(F.struct(*PARTITION_COLUMNS).alias("planned"), first.alias("first"), (first + F.col("output_files") - 1).alias("last"),
                         (F.col("input_bytes") / F.col("output_files")).alias("length"), F.sum("output_files").over(Window.partitionBy()).alias("merged"))
    same = reduce(and_, (F.col("partition")[c].eqNullSafe(F.col("planned")[c]) for c in PARTITION_COLUMNS))
    chosen = files.join(merged, same).withColumn("small", is_small(target_bytes))
    earlier = Window.partitionBy("partition").orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    small = chosen.where("small").withColumn("starts_at", F.coalesce(F.sum("file_size_in_bytes").over(earlier), F.lit(0)))
    alone = F.col("merged") + F.row_number().over(Window.orderBy("file_path")) - 1
    large = (chosen.where("not small").withColumns({"first": alone, "last": alone, "starts_at": F.lit(0), "length": F.col("file_size_in_bytes").cast("double")}))
    return small.unionByName(large).select("file_path", "first", "last", "starts_at", "length", (F.col("file_size_in_bytes") / F.col("record_count")).alias("row_bytes"))


def to_output_files(table: DataFrame, targets: DataFrame) -> DataFrame:
    """The table's rows from the data files in ``targets``, one Spark partition per output file.

    ``targets`` comes from `output_files`. It is broadcast: it has one row per data file,
    and Spark's driver lists these files anyway to read the table. So each row is shuffled
    once, to its output file, and no task has to sort a share of the whole table, which
    would grow with it.
    """
    count = targets.agg(F.max("last") + 1).first()[0] or 1
    target = F.struct("first", "last", "starts_at", "length", "row_bytes").alias("_target")
    # A row's place among its partition's bytes tells the output file.
    place = F.col("_target.starts_at") + F.col("_row") * F.col("_target.row_bytes")
    number = F.least(F.col("_target.first") + F.floor(place / F.col("_target.length")), F.col("_target.last"))
    return (table.select("*", F.col("_metadata.file_path").alias("_input"), F.col("_metadata.row_index").alias("_row"))
            .join(F.broadcast(targets.select(F.col("file_path").alias("_input"), target)), "_input")
            .repartitionById(count, number.cast("int")).select(*table.columns))


def compact_partitions(spark: SparkSession, name: str, folder: str, target_bytes: int = TARGET_FILE_BYTES,
                       min_input_files: int = MIN_INPUT_FILES) -> DataFrame:
    """Merge the small files of a live event table, partition by partition.

    Partitions with at least ``min_input_files`` small files are written anew to
    ``folder``, in files of about ``target_bytes``. Only when all are written does the
    table turn to them, one partition after the other. Each holds the same rows before
    and after, so readers see no difference, and a run that stops halfway leaves a table
    that the next run completes. The old files stay where they are until they are
    expired. Rows that are appended to these partitions meanwhile would be lost, so run
    it between appends. Returns the plan: per partition, its input files, bytes and
    records and the number of output files.
    """
    table = spark.table(name)
    files = _partition_files(table, name).checkpoint()
    plan = plan_compaction(files, target_bytes, min_input_files).checkpoint()
    if plan.isEmpty():
        return plan
    targets = output_files(files, plan, target_bytes).checkpoint()
    to_output_files(table, targets).write.partitionBy(*PARTITION_COLUMNS).parquet(folder)
    for p in plan.select(*PARTITION_COLUMNS).toLocalIterator():
        spec = ", ".join(f"{c}={'null' if p[c] is None else p[c]}" for c in PARTITION_COLUMNS)
        path = "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if p[c] is None else p[c]}" for c in PARTITION_COLUMNS)
        spark.sql(f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION '{folder}/{path}'")
    spark.catalog.refreshTable(name)
    return plan

"""Small helpers shared by the corpus operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemark.session import new_run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    This cuts the lineage in a way that survives lost executors, and gives the
    planner the table's real size, so that it broadcasts only small tables.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, rows: int = 256) -> None:
    """Hand long texts to Python in batches of few rows, to bound a task's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)

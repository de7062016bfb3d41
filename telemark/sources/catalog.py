"""Readers of the table catalog's metadata: commits, data files, storage listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "table_snapshots")


def data_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "table_files")


def storage_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "storage_objects")


def payload_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payload_repairs")

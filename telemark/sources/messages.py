"""Message sources: archived topics, file landing zones and Kafka.

Every source yields the envelope of ``schemas.ENVELOPE_SCHEMA``; the parse,
routing and enrichment that follow do not depend on where messages came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from telemark.schemas import ENVELOPE_SCHEMA


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Bounded read of an archived topic (Parquet in the envelope layout)."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_location(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The file source wants a folder or a glob; a single archived file is turned
    into a one-file glob by bracketing its last character.
    """
    if _is_file(spark, path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_message_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of a landing folder of envelope files."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_location(spark, path))


def kafka_options(servers: str, topic: str, starting_offsets: str = "latest",
                  fail_on_data_loss: bool = False,
                  max_offsets_per_trigger: int | None = None,
                  min_partitions: int | None = None) -> dict[str, str]:
    """Reader options of a Kafka subscription.

    ``min_partitions`` splits large topic partitions across more tasks, which
    matters when one key (and so one partition) carries a large share.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, **kwargs) -> DataFrame:
    """Unbounded read of a Kafka topic (needs the Kafka connector on the classpath)."""
    reader = spark.readStream.format("kafka")
    for k, v in kafka_options(servers, topic, **kwargs).items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in ENVELOPE_SCHEMA.fields])


def land_messages(messages: DataFrame, landing_dir: str, files: int | None = None,
                  mode: str = "append") -> None:
    """Write envelope rows as Parquet files into a landing folder.

    Rows are range-partitioned on arrival time, so each file holds one slice of
    the topic's time line and a stream over the folder reads them in slices.
    """
    out = messages.select(*[f.name for f in ENVELOPE_SCHEMA.fields])
    if files:
        out = out.repartitionByRange(files, F.col("timestamp"), F.col("partition"), F.col("offset"))
    out.write.mode(mode).parquet(landing_dir)

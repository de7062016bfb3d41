"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, data_dir) and works on all documents that the
one before kept. Its result is written as Parquet and read again, so a lost
executor never costs more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.llm import bpe, exact_dedup, jobs, mixing, near_dedup, quality
from telemark.llm.tables import saved, small_batches
from telemark.session import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores under 0.5.

    A null text counts as an empty one, and empty texts are scored like others. Each row
    is judged by itself, so repeated rows stay or go together.
    """
    model = jobs.fitted_quality(spark, docs, data_dir)
    return docs.where(quality.quality_score(spark, model) >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Null and empty texts are duplicates of each other. Of rows that repeat a doc_id or
    lack one, too, one of each group stays.
    """
    return near_dedup.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents of each language and source to their target weights.

    The mix is as large as `docs`. A document that is taken for several epochs
    becomes as many equal rows; only sources above their target lose documents.
    """
    key = F.xxhash64("doc_id", "text")  # tells rows apart that repeat or lack a doc_id
    plan = mixing.mix(docs.withColumn("doc_id", key), jobs.MIX_LEVELS, jobs.MIX_WEIGHTS, max_epochs=jobs.MIX_EPOCHS)
    return mixing.rows_taken(docs, plan, key)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each text: doc_id, lang, source, ids and n_tokens.

    Null and empty texts have no ids. Repeated rows are encoded each.
    """
    small_batches(spark)
    return (docs.select("doc_id", "lang", "source", bpe.encoded(bpe.read_ranks()).alias("ids"))
            .withColumn("n_tokens", F.size("ids")))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

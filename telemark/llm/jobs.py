"""Ready-made corpus jobs of (spark, data_dir) over the stored tables.

They read `documents` (doc_id, text, lang, source), `labels` (doc_id, quality)
`pages` (page_id, html) and `embeddings` (vec_id, label, embedding) from `<data_dir>/<table>.parquet`.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.llm import bpe, exact_dedup, fingerprints, hard_negatives, mixing, near_dedup, phrases, quality, secret_scan, sharding, token_files, warc
from telemark.llm.successors import map_with_next
from telemark.llm.tables import small_batches
from telemark.session import table_path

#: Branches of the training mix; what isn't listed weighs 1 among its siblings.
MIX_LEVELS = ["lang", "source"]
MIX_WEIGHTS = {("en",): 5.0}
MIX_EPOCHS = 4

SHARDS = [f"shard-{i:03d}" for i in range(128)]
TOKENIZER_FILE = "byte_bpe_50k.json"

#: What `exact_copy_groups` returns, in DuckDB's SQL.
EXACT_COPY_GROUPS_SQL = """
with texts as (select doc_id, coalesce(text, '') as text from documents)
select doc_id, max(doc_id) over same as keep_id, count(*) over same as group_size,
       doc_id = max(doc_id) over same as kept, sha256(text) as text_sha256
from texts window same as (partition by text)
"""


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for evaluation: a third of all, by checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def fitted_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """The quality model of a data folder, which never sees held-out labels."""
    small_batches(spark)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return quality.fit_quality(docs, labels.where(~held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document: doc_id, held_out, score and predicted (1 from a score of 0.5)."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = fitted_quality(spark, docs, data_dir)
    return (docs.select("doc_id", held_out().alias("held_out"), quality.quality_score(spark, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each group that stays."""
    return exact_dedup.exact_copies(spark.read.parquet(table_path(data_dir, "documents")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_dedup.near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document goes into a training mix as large as the corpus, four times at most."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return mixing.mix(docs, MIX_LEVELS, MIX_WEIGHTS, max_epochs=MIX_EPOCHS)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again: number of ids, and digests of ids and decoded bytes."""
    small_batches(spark)
    ranks = bpe.read_ranks()

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        codec = bpe.codec(ranks)
        rows = []
        for ids in map(codec.encode, texts):
            rows.append((len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(codec.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return docs.select("doc_id", digests("text").alias("digest")).select("doc_id", "digest.*")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited text of it, and compare them.

    The edited text has its last quarter replaced by as much of the beginning of
    the next document. The likeness of both, and of the next document, shows how
    far fingerprints tell a revision from another text.
    """
    small_batches(spark)

    def compare(documents: Iterable[tuple]) -> Iterator[tuple]:
        text, mark = None, None
        for doc_id, own, following in documents:
            own, following = own or "", following or ""
            if mark is None or own is not text:
                mark = fingerprints.fingerprint(fingerprints.paragraphs(own))
            quarter = len(own) // 4
            edited = own[:len(own) - quarter] + following[:quarter]
            edited_mark = fingerprints.fingerprint(fingerprints.paragraphs(edited))
            next_mark = fingerprints.fingerprint(fingerprints.paragraphs(following))
            yield (doc_id, len(own), sha256(edited.encode()).hexdigest(), fingerprints.as_text(mark), fingerprints.as_text(edited_mark),
                   fingerprints.likeness(mark, edited_mark), fingerprints.likeness(mark, next_mark))
            text, mark = following, next_mark

    return map_with_next(spark.read.parquet(table_path(data_dir, "documents")), compare,
                         "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                         "near_edited double, near_next double")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files, look every document up and read its ids back."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)) as f:
        files = token_files.write_token_files(docs, f.read())
    found = token_files.find_documents(files, docs)
    return token_files.read_payloads(files, found).select("doc_id", "start", F.col("tokens").alias("n_tokens"), "ids_crc32")


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language, over all documents."""
    return phrases.collocations(spark.read.parquet(table_path(data_dir, "documents")))


def training_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth row of `embeddings` (vec_id, label, embedding).

    Each seventh row passes for one of the next label, as mislabelled rows are what makes
    mining hard. Components are compared in steps of 1/256; rows with one that is null or
    not finite take no part.
    """
    rows = spark.read.parquet(table_path(data_dir, "embeddings"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(x.cast("double") * 256)))
    return hard_negatives.hard_negatives(rows.select("vec_id", label.alias("label"), steps.alias("vector")), F.col("vec_id") % 50 == 0)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: finds of each pattern, their digest, and all spans.

    Spans are written as kind:start:end, joined by commas. The digest covers those of the
    patterns alone, so it only changes with the text.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = docs.select("doc_id", secret_scan.secret_spans(spark, secret_scan.fit_secrets(docs)).alias("found"))

    def of(*kinds: str):
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    *patterns, _ = secret_scan.KINDS
    return found.select("doc_id", *(F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in patterns),
                        F.sha2(written(of(*patterns)), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard that each document belongs to."""
    return sharding.place(spark.read.parquet(table_path(data_dir, "documents")), SHARDS)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and read each record's payload length, digest and type back."""
    files = warc.write_archives(spark.read.parquet(table_path(data_dir, "pages")))
    return warc.read_archives(files, payloads=False).where("last").select(
        warc.page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_of("refers_to").alias("refers_to"))

"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Every different fingerprint gets a row of Hamming distances to many reference
fingerprints (pivots). By the triangle inequality two fingerprints can only be
within d bits if no pivot distance differs by more than d, so pairs are
discarded by their largest coordinate difference and only survivors verified.

Pairs are formed without a cross join: of four 16-bit blocks, two fingerprints
that differ in at most two bits share at least two whole blocks. In buckets of
such a key that hold very many fingerprints, pairs would grow with the square
of the bucket; there, each fingerprint is listed under itself and its one-bit
neighbours instead. Two fingerprints share a listing exactly if they differ in
at most two bits, so linking each listing to one member loses nothing.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from telemark.llm.components import components
from telemark.llm.tables import saved, small_batches

SHINGLE_WORDS = 3
#: The block keys and the one-bit listings hold for this distance.
MAX_BITS = 2
PIVOTS = 16
#: Buckets with more fingerprints than this are linked by listings, not pairs.
PAIRED_BUCKET = 64
_HASH_SEED = 42
_PART = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included.

    A to Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    counts, total = np.zeros(64, dtype=np.int64), max(1, len(words) - shingle_words + 1)
    for start in range(0, total, _PART):
        part = words[start:start + _PART + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(min(shingle_words, len(part))))))
        if len(part) < shingle_words:
            shingles = iter([b" ".join(part)])
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprint_column(text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column with the SimHash of each whole text."""

    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(F.col(text))


def _pivot_distances(fingerprint: Column) -> list[Column]:
    """Hamming distances to the pivots, which are hashes of 0, 1, 2, ..."""
    pivots = [xxh64_intdigest(i.to_bytes(8, "little"), _HASH_SEED) for i in range(PIVOTS)]
    return [F.bit_count(fingerprint.bitwiseXOR(F.lit(int(np.uint64(p).astype(np.int64))))).cast("tinyint").alias(f"pivot_{i}")
            for i, p in enumerate(pivots)]


def _block_keys() -> list[int]:
    """For each two of four 16-bit blocks, the signed mask that keeps them."""
    masks = [(0xFFFF << 16 * i) | (0xFFFF << 16 * j) for i, j in combinations(range(4), 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(fingerprints: DataFrame, paired_bucket: int = PAIRED_BUCKET) -> DataFrame:
    """Links (a, b) between the different values of column `fingerprint`.

    They connect all values that differ in at most two bits: every such pair of
    smaller buckets, and in larger ones a star for each one-bit listing.
    """
    table = saved(fingerprints.select("fingerprint").distinct()
                  .select("fingerprint", *_pivot_distances(F.col("fingerprint"))), "pivot-distances")
    keys = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("block"))
                     for i, m in enumerate(_block_keys())))
    listed = table.select("*", F.explode(keys).alias("key")).select("*", "key.mask", "key.block").drop("key")
    sizes = saved(listed.groupBy("mask", "block").agg(F.count("*").alias("members")).where("members > 1"), "bucket-sizes")
    shared = listed.join(sizes, ["mask", "block"])

    small = shared.where(F.col("members") <= paired_bucket)
    a, b = small.alias("a"), small.alias("b")
    apart = F.greatest(*(F.abs(F.col(f"a.pivot_{i}") - F.col(f"b.pivot_{i}")) for i in range(PIVOTS)))
    pairs = a.join(b, (F.col("a.mask") == F.col("b.mask")) & (F.col("a.block") == F.col("b.block"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint")) & (apart <= MAX_BITS)
                   & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= MAX_BITS))
    pairs = pairs.select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))

    flips = F.array(F.lit(0).cast("bigint"), *(F.lit(1 << i if i < 63 else -(1 << 63)).cast("bigint") for i in range(64)))
    large = (shared.where(F.col("members") > paired_bucket).select("fingerprint").distinct()
             .select("fingerprint", F.explode(flips).alias("flip"))
             .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("listing")))
    centres = large.groupBy("listing").agg(F.min("fingerprint").alias("centre"), F.max("fingerprint").alias("last")).where("centre < last")
    stars = large.join(centres, "listing").where("fingerprint > centre").select(F.col("centre").alias("a"), F.col("fingerprint").alias("b"))
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most two bits, directly or by way of others.

    Returns one row per row of `docs` (doc_id, text): doc_id, fingerprint (16
    hexadecimal digits) and component_id, the smallest doc_id of the group. A
    null text counts as empty; empty texts have fingerprint 0 and link like any
    other. Rows with a null doc_id belong to a group but never name it.
    """
    small_batches(docs.sparkSession)
    marked = saved(docs.select("doc_id", fingerprint_column("text", shingle_words).alias("fingerprint")), "fingerprints")
    roots = components(fingerprint_links(marked)).withColumnRenamed("node", "fingerprint")
    firsts = (marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
              .join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    groups = firsts.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Written first, so that the rows of a very common fingerprint can be spread over tasks in the join.
    named = saved(firsts.select("fingerprint", "root").join(groups, "root").select("fingerprint", "component_id"), "groups")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of each near-duplicate group of `docs`, with all its columns.

    The row with the smallest doc_id stays, one without a doc_id only if all are. Of rows
    that share it any one stays.
    """
    # Rows are written with a number of their own, as a doc_id may be missing or repeated.
    numbered = saved(docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*(docs[c] for c in docs.columns)).alias("row")), "numbered")
    groups = near_duplicates(numbered.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text")), shingle_words)
    ids = numbered.select("number", F.col("row.doc_id").alias("doc_id"))
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "number")
    kept = (groups.select(F.col("doc_id").alias("number"), "component_id").join(ids, "number")
            .groupBy("component_id").agg(F.min_by("number", first).alias("number")))
    return numbered.join(kept, "number", "left_semi").select("row.*")

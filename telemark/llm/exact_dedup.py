"""Exact deduplication by deterministic block naming.

Texts are cut into blocks of fixed size. Blocks get integer names such that
equal blocks share a name and different ones never do: a name is a hash class
and the block's place in the sort order of the different blocks of that class.
Adjacent names are then named in pairs, over and over, until one name stands
for each whole text. Two texts are equal exactly if their last names are.

Everything is DataFrame operations. Only the first naming moves text, once and
combined before the shuffle; the later ones move pairs of integers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark.llm.tables import saved

BLOCK_BYTES = 16384


def named(items: DataFrame, content: list[str], hash_class: Callable[..., Column] = F.xxhash64) -> DataFrame:
    """Add `name_class` and `name_rank`, which together name each row's `content` columns.

    Classes that hold more than one content are rare; only their contents are
    sorted and ranked. In all others the rank is 1.
    """
    classed = items.withColumn("name_class", hash_class(*content))
    mixed = saved(classed.select("name_class", *content).distinct()
                  .groupBy("name_class").count().where("count > 1").select("name_class"), "mixed-classes")
    if mixed.isEmpty():
        return classed.withColumn("name_rank", F.lit(1))
    ranks = saved(classed.join(mixed, "name_class", "left_semi").select("name_class", *content).distinct()
                  .withColumn("name_rank", F.row_number().over(Window.partitionBy("name_class").orderBy(*content))),
                  "block-ranks")
    a, b = classed.alias("a"), ranks.alias("b")
    same = F.col("a.name_class") == F.col("b.name_class")
    for c in content:
        same &= F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    return a.join(b, same, "left").select("a.*", F.coalesce("b.name_rank", F.lit(1)).alias("name_rank"))


def text_identities(docs: DataFrame, block_bytes: int = BLOCK_BYTES,
                    hash_class: Callable[..., Column] = F.xxhash64) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, text_sha256 and its last name.

    The last name is (rounds, name_class, name_rank). The digest tells rows
    that repeat a doc_id apart while their names are put together.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    sized = docs.select("doc_id", F.sha2(data, 256).alias("text_sha256"), data.alias("data"),
                        F.greatest(F.lit(1), F.ceil(F.octet_length(data) / block_bytes)).cast("int").alias("names"))
    blocks = sized.select("doc_id", "text_sha256", "names", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.col("names") - 1),
        lambda i: F.substring(F.col("data"), i * block_bytes + 1, F.lit(block_bytes)))).alias("place", "block"))
    name = ["name_class", "name_rank"]
    first = saved(named(blocks, ["block"], hash_class).drop("block"), "block-names")
    current, whole, rounds = first, first.where("names = 1").withColumn("rounds", F.lit(0)), 0
    while not (rest := current.where("names > 1")).isEmpty():
        rounds += 1
        left = F.col("place") % 2 == 0
        pairs = rest.groupBy("doc_id", "text_sha256", "names", F.floor(F.col("place") / 2).cast("int").alias("pair")).agg(
            *(F.max(F.when(left if side == "left" else ~left, F.col(c))).alias(f"{side}_{c}")
              for side in ("left", "right") for c in name))
        current = saved(named(pairs, [f"{side}_{c}" for side in ("left", "right") for c in name], hash_class)
                        .select("doc_id", "text_sha256", F.ceil(F.col("names") / 2).cast("int").alias("names"),
                                F.col("pair").alias("place"), *name), "pair-names")
        whole = whole.unionByName(current.where("names = 1").withColumn("rounds", F.lit(rounds)))
    long_rows = first.where("names > 1 and place = 0").select("doc_id", "text_sha256").alias("d")
    long_names = whole.where("rounds > 0").alias("w")
    joined = long_rows.join(long_names, F.col("d.doc_id").eqNullSafe(F.col("w.doc_id"))
                            & (F.col("d.text_sha256") == F.col("w.text_sha256"))).select("d.*", "rounds", *name)
    return whole.where("rounds = 0").select("doc_id", "text_sha256", "rounds", *name).unionByName(joined)


def exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES,
                 hash_class: Callable[..., Column] = F.xxhash64) -> DataFrame:
    """Which row stays of each group of equal texts: the one with the largest doc_id.

    Texts are compared as they are; a null text is an empty one. Returns one row
    per row of `docs`: doc_id, keep_id, group_size, kept, text_sha256. Rows that
    repeat both doc_id and text are all marked alike; a null doc_id stays only
    if its whole group has none. An empty table gives an empty result.
    """
    identity = ["rounds", "name_class", "name_rank"]
    rows = saved(text_identities(docs, block_bytes, hash_class), "identities")
    # Written first, so that a large group's rows can be spread over tasks in the join.
    groups = saved(rows.groupBy(*identity).agg(F.max("doc_id").alias("largest_id"), F.count("*").alias("members"))
                   .where("members > 1"), "copy-groups")
    keep = F.when(F.col("members").isNull(), F.col("doc_id")).otherwise(F.col("largest_id"))
    return rows.join(groups, identity, "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("members", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of `docs` for each different text, with all its columns.

    Of rows that repeat both doc_id and text any one stays.
    """
    kept = saved(exact_copies(docs).where("kept").groupBy("doc_id", "text_sha256").agg(F.count("*").alias("rows")), "kept-texts")
    digest = F.sha2(F.coalesce(docs["text"], F.lit("")).cast("binary"), 256)

    def rows_of(texts: DataFrame) -> DataFrame:
        return docs.join(texts, docs["doc_id"].eqNullSafe(texts["doc_id"]) & (digest == texts["text_sha256"]), "left_semi")

    repeated = kept.where("rows > 1")
    if repeated.isEmpty():
        return rows_of(kept)
    row = F.struct(*(docs[c] for c in docs.columns))
    one_each = (rows_of(repeated).groupBy("doc_id", F.coalesce("text", F.lit("")).alias("text")).agg(F.first(row).alias("row"))
                .select("row.*"))
    return rows_of(kept.where("rows = 1")).unionByName(one_each)

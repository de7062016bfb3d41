"""Mixing sources to target weights by hierarchical budgeting.

Documents hang in a tree, for instance domain, language, source. Weights pass a
token budget down the tree. A branch that has too few tokens for its share
leaves the rest to its siblings, in proportion to their weights; only what all
siblings together cannot take goes to the branches above. Each leaf then gives
whole seeded epochs of its documents and a token-prefix of the next one. The
prefix ends where it is nearest to the budget, before or after a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark.llm.tables import saved

#: Parts of a leaf's random order that are summed on their own, so that no task
#: holds a whole leaf.
ORDER_PARTS = 4096


#: Characters of scripts that put no blanks between words: Thai to Myanmar, Khmer, Tai,
#: Balinese, Kana, Bopomofo, Han, Yi and Javanese.
UNSPACED = (r"\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{1950}-\x{1AAF}\x{1B00}-\x{1B7F}\x{3005}-\x{312F}\x{31A0}-\x{31FF}"
            r"\x{3400}-\x{4DBF}\x{4E00}-\x{A4CF}\x{A980}-\x{A9DF}\x{AA60}-\x{AADF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}")


def words(text: str = "text") -> Column:
    """Number of words, the default measure of a text's tokens.

    In scripts without blanks between words, each character counts as one.
    """
    # The first repetition only saves time: it takes most letters by one comparison.
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(rf"\S[!-\x{{DFF}}]*+[^\s{UNSPACED}]*+")).cast("bigint")


def _path(levels: list[str], depth: int) -> Column:
    """The node at a depth as a JSON list; nulls are names of their own."""
    return F.to_json(F.array(*(F.col(c).cast("string") for c in levels[:depth]))) if depth else F.lit("[]")


def _shares(children: DataFrame) -> DataFrame:
    """Divide each parent's budget among its children (parent, node, weight, capacity, available).

    Children are filled in order of capacity per weight. While a child can't
    take its share of what is left, it gets its capacity; all others share the
    remaining budget by weight.
    """
    ordered = Window.partitionBy("parent").orderBy("need", "node")
    before, onward = ordered.rowsBetween(Window.unboundedPreceding, -1), ordered.rowsBetween(0, Window.unboundedFollowing)
    weighed = children.where("weight > 0").withColumn("need", F.col("capacity") / F.col("weight"))
    level = (F.col("available") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (weighed.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("need") > F.col("level"), F.col("level"))).over(Window.partitionBy("parent")))
            .select("node", F.coalesce(F.least("capacity", F.col("weight") * F.col("level")), "capacity").alias("available")))


def leaf_budgets(leaves: DataFrame, depth: int, weights: dict[tuple, float], total: float) -> DataFrame:
    """Budgets (node, available) of leaves given as node_0 (the root) to node_<depth> and capacity."""
    spark = leaves.sparkSession
    listed = spark.createDataFrame([(list(map(_text, path)), float(w)) for path, w in weights.items()],
                                   "path array<string>, weight double").select(F.to_json("path").alias("node"), "weight")
    budgets = leaves.groupBy(F.col("node_0").alias("node")).agg(F.least(F.lit(float(total)), F.sum("capacity")).alias("available"))
    for d in range(1, depth + 1):
        children = (leaves.groupBy(F.col(f"node_{d - 1}").alias("parent"), F.col(f"node_{d}").alias("node"))
                    .agg(F.sum("capacity").alias("capacity"))
                    .join(listed, "node", "left").fillna(1.0, ["weight"])
                    .join(budgets.withColumnRenamed("node", "parent"), "parent"))
        budgets = _shares(children)
    return budgets


def _text(name: object) -> str | None:
    return None if name is None else str(name)


def mix(docs: DataFrame, levels: list[str], weights: dict[tuple, float], share: float = 1.0,
        max_epochs: int = 1, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """How often to take each document so that sources reach their target weights.

    `levels` are columns of `docs` from the top of the tree down. `weights` maps
    paths, such as ("web", "en"), to weights among siblings; others weigh 1, and
    a weight of 0 takes none. The budget is `share` of all tokens, and no
    document is taken more than `max_epochs` times.

    Returns one row per row of `docs`: doc_id, the levels, n_tokens and times.
    Null names form branches of their own. A document without tokens adds
    nothing and is taken 0 times. Rows with equal doc_id are ordered by their tokens.
    """
    depth = len(levels)
    sized = saved(docs.select("doc_id", *levels, (words() if tokens is None else tokens).alias("n_tokens"),
                              *(_path(levels, d).alias(f"node_{d}") for d in range(depth + 1))), "document-tokens")
    leaf = f"node_{depth}"
    leaves = saved(sized.where("n_tokens > 0").groupBy(*(f"node_{d}" for d in range(depth + 1)))
                   .agg(F.sum("n_tokens").alias("leaf_tokens"))
                   .withColumn("capacity", F.col("leaf_tokens") * F.lit(float(max_epochs))), "leaves")
    total = share * (leaves.agg(F.sum("leaf_tokens")).first()[0] or 0)
    # A small margin keeps rounding from taking a token off a full epoch.
    budget = F.floor(F.coalesce("available", F.lit(0.0)) + 1e-3)
    plan = saved(leaves.join(leaf_budgets(leaves, depth, weights, total).withColumnRenamed("node", leaf), leaf, "left")
                 .select(leaf, F.floor(budget / F.col("leaf_tokens")).cast("int").alias("epochs"),
                         (budget % F.col("leaf_tokens")).alias("prefix")), "leaf-plan")

    # Every document has a place in the random order of its leaf's last epoch. One of more
    # than twice the prefix would always miss it by more than an empty prefix does, so it
    # has no part in the sums and doesn't end the prefix for those behind it.
    order = F.xxhash64("doc_id", F.col("epochs") + F.lit(seed))
    placed = (sized.where("n_tokens > 0").join(plan, leaf).withColumn("place", order)
              .withColumn("part", F.floor(F.col("place") / F.lit(2 ** 64 // ORDER_PARTS)).cast("int"))
              .withColumn("counted", F.when(F.col("n_tokens") <= 2 * F.col("prefix"), F.col("n_tokens")).otherwise(0)))
    parts = placed.groupBy(leaf, "part").agg(F.sum("counted").alias("part_tokens"))
    earlier = Window.partitionBy(leaf).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(leaf, "part", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("tokens_before"))
    within = Window.partitionBy(leaf, "part").orderBy("place", "doc_id", "n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    taken = placed.join(starts, [leaf, "part"]).withColumn("tokens_up_to", F.col("tokens_before") + F.sum("counted").over(within))
    nearer = (F.col("counted") > 0) & (F.col("tokens_up_to") - F.col("counted") / 2 <= F.col("prefix"))
    columns = ["doc_id", *levels, "n_tokens"]
    return taken.select(*columns, (F.col("epochs") + nearer.cast("int")).alias("times")).unionByName(
        sized.where("n_tokens = 0").select(*columns, F.lit(0).alias("times")))


def rows_taken(docs: DataFrame, plan: DataFrame, key: Column | None = None) -> DataFrame:
    """The rows of `docs` as often as a plan made by `mix` takes them, with all their columns.

    `key` is what the plan has as doc_id, the column doc_id by default. Rows that
    share a key are all taken as often as the one taken most.
    """
    chosen = plan.where("times > 0").groupBy(F.col("doc_id").alias("taken_key")).agg(F.max("times").alias("times"))
    # Whole rows stay in one column meanwhile, so that their names can't clash with others.
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), (docs["doc_id"] if key is None else key).alias("row_key"))
    return (rows.join(chosen, F.col("row_key").eqNullSafe(F.col("taken_key")))
            .select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*"))

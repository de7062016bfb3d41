"""Collocations: phrases of two or three words that occur together more often than apart.

Counts come from a weighted de Bruijn graph. Its nodes are word pairs, and an edge leads
from a pair to the one a word further on, so that an edge is a run of three words, the
longest phrase. Texts are only read for edges. A pair occurs as often as edges leave it
and pieces of text end with it, a word as often as pairs begin with it and pieces end
with it.

A pair that one edge enters and one edge leaves, each as often as the pair occurs, only
passes a path on. It is compacted into the path: its count is that of the path's edges,
so it needs no row of its own, and it is never a phrase, as a longer one has its count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark.llm.tables import saved, small_batches

MIN_COUNT = 10
#: A phrase is dropped if a longer one holds it and occurs at least this often, in percent of the phrase.
CONTAINED_PERCENT = 50
NO_LANGUAGE = "und"

#: Bytes of text for each bucket of word pairs, which bounds what a task sums at once. Edges
#: of a bucket are also dealt out by their last word, so that no pair is too common for a task.
BUCKET_BYTES = 1 << 23
_SALTS = 8

#: Ends a piece of text; no UTF-8 text has this byte.
_END = b"\xff"
_MARKED = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", _END * 10 + b" ")
#: Words of one language that a task counts together.
_COUNTED_WORDS = 1 << 21
_PART_BYTES = 1 << 20
_ID_BITS = 21
_MASK = (1 << _ID_BITS) - 1
#: Parts in which each language's phrases are ranked before they are ranked together.
_RANKED_PARTS = 64

_PACKED = "runs binary, size int, times array<bigint>"


def _pack(phrases: pa.Array, times: pa.Array, bounds: np.ndarray) -> dict[str, pa.Array]:
    """Columns of `_PACKED` with a row for the phrases between each two bounds."""
    offsets = pa.array(bounds, pa.int32())
    lines = [t.encode() for t in pc.binary_join(pa.ListArray.from_arrays(offsets, phrases), "\n").to_pylist()]
    return {"runs": pa.array([pa.compress(t, "zstd", asbytes=True) for t in lines], pa.binary()),
            "size": pa.array(map(len, lines), pa.int32()), "times": pa.ListArray.from_arrays(offsets, times)}


def _unpack(table: pa.Table) -> pa.Table:
    """Different phrases and their times over all rows of a packed table."""
    lines = [pa.decompress(r, s, "zstd", asbytes=True) for r, s in zip(table["runs"].to_pylist(), table["size"].to_pylist())]
    phrases = pc.split_pattern(pa.array([b"\n".join(lines)], pa.large_binary()).cast(pa.large_string()), "\n").flatten()
    times = pc.list_flatten(table["times"].combine_chunks())
    return pa.table({"phrase": phrases, "times": times}).group_by("phrase", use_threads=False).aggregate([("times", "sum")]).rename_columns(
        ["phrase", "times"])


class _Edges:
    """Counts the edges in a stream of texts, as runs of three words; where a piece ends, words are empty."""

    def __init__(self, buckets: int) -> None:
        self.buckets = buckets
        self.carried: list[bytes] = []
        self._start()

    def _start(self) -> None:
        self.ids = defaultdict(count().__next__)
        self.ids[_END]
        self.parts = [self._numbered(self.carried)]
        self.words = len(self.carried)

    def _numbered(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.ids.__getitem__, words), np.int64, len(words))

    def add(self, texts: list[bytes]) -> Iterator[dict[str, pa.Array]]:
        data, start = _END.join([*texts, b""]).lower().translate(_MARKED), 0
        while start < len(data):
            # Parts end at a blank or a piece's end, so that no word is cut.
            end = min((e for e in (data.find(c, start + _PART_BYTES) + 1 for c in (b" ", _END)) if e), default=len(data))
            words = data[start:end].replace(_END, b" \xff ").split()
            self.parts.append(self._numbered(words))
            self.words, self.carried, start = self.words + len(words), (self.carried + words)[-2:], end
            if self.words >= _COUNTED_WORDS or len(self.ids) >= 1 << (_ID_BITS - 1):
                yield self.counted()
                self._start()

    def counted(self) -> dict[str, pa.Array]:
        """The edges but for those that begin with the last two words, packed by bucket and salt."""
        ids = np.concatenate(self.parts)
        first, second, third = ids[:-2], ids[1:-1], ids[2:]
        runs, times = np.unique(((first << _ID_BITS | second) << _ID_BITS | np.where(second == 0, 0, third))[first > 0], return_counts=True)
        words = [runs >> shift & _MASK for shift in (2 * _ID_BITS, _ID_BITS, 0)]
        codes = np.fromiter(map(crc32, self.ids), np.uint64, len(self.ids))
        pair = (codes[words[0]] * np.uint64(0x9E3779B97F4A7C15) ^ codes[words[1]] * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(20)
        place = (pair % np.uint64(self.buckets) * np.uint64(_SALTS) + codes[words[2]] % np.uint64(_SALTS)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        places, starts = np.unique(place[order], return_index=True)
        names = pa.array([b"", *list(self.ids)[1:]], pa.binary()).cast(pa.string())
        phrases = pc.binary_join_element_wise(*(names.take(pa.array(w[order])) for w in words), " ")
        return {"bucket": pa.array(places // _SALTS, pa.int32()), "salt": pa.array(places % _SALTS, pa.int32())} | _pack(
            phrases, pa.array(times[order], pa.int64()), np.append(starts, len(order)))


def _edges(buckets: int):
    def count_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_lang: dict[str, _Edges] = defaultdict(lambda: _Edges(buckets))
        for batch in batches:
            texts: dict[str, list[bytes]] = defaultdict(list)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                texts[lang].append(text)
            for lang, own in texts.items():
                for packed in by_lang[lang].add(own):
                    yield _with_lang(lang, packed)
        for lang, edges in by_lang.items():
            for packed in (*edges.add([b"", b""]), edges.counted()):
                yield _with_lang(lang, packed)

    return count_edges


def _with_lang(lang: str, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_pydict({"lang": pa.repeat(pa.scalar(lang), size)} | columns)


def _summed(min_count: int, pack: bool):
    """Sum a bucket's runs: those that are frequent, and what flows to the runs that are a word shorter."""

    def sum_runs(key: tuple, table: pa.Table) -> pa.Table:
        runs = _unpack(table)
        whole = pc.and_(pc.greater_equal(runs["times"], min_count), pc.invert(pc.ends_with(runs["phrase"], " ")))
        frequent = runs.filter(whole)
        shorter = pc.list_element(pc.split_pattern(runs["phrase"], " ", max_splits=1, reverse=True), 0)
        flow = pa.table({"phrase": shorter, "times": runs["times"]}).group_by("phrase", use_threads=False).aggregate([("times", "sum")])
        phrases, times = flow["phrase"].combine_chunks().cast(pa.string()), flow["times_sum"].combine_chunks()
        found = {"phrase": frequent["phrase"].cast(pa.string()), "total": frequent["times"], "whole": pa.repeat(True, len(frequent))}
        if pack:
            passed = _pack(phrases, times, np.array([0, len(flow)]))
        else:
            passed = {"phrase": phrases, "total": times, "whole": pa.repeat(False, len(flow))}
        parts = [pa.table(found), pa.table(passed)]
        rows = pa.concat_tables(parts, promote_options="default")
        keys = {"lang": pa.repeat(key[0], len(rows)), "bucket": pa.repeat(key[1], len(rows))}
        return pa.table(keys | {c: rows[c] for c in rows.column_names})

    return sum_runs


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """How often runs of one to three words occur in each language: lang, phrase, words and times.

    `docs` needs text and lang; null texts count as empty, and documents without a
    language share one of their own, `und`. A to Z are lower-cased, blanks and tabs
    separate words, punctuation and line breaks end a piece. Only runs that occur at
    least `min_count` times are listed. The row with 0 words counts all words.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    buckets = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // bucket_bytes
    edges = texts.mapInArrow(_edges(buckets), f"lang string, bucket int, salt int, {_PACKED}")
    runs = saved(edges.groupBy("lang", "bucket", "salt").applyInArrow(
        _summed(min_count, pack=True), f"lang string, bucket int, phrase string, total bigint, whole boolean, {_PACKED}"), "word-runs")
    pairs = saved(runs.where("runs is not null").groupBy("lang", "bucket").applyInArrow(
        _summed(min_count, pack=False), "lang string, bucket int, phrase string, total bigint, whole boolean"), "word-pairs")
    words = saved(pairs.where("not whole").groupBy("lang", "phrase").agg(F.sum("total").alias("total")), "words")

    def counted(rows: DataFrame, size: int) -> DataFrame:
        return rows.select("lang", "phrase", F.lit(size).alias("words"), F.col("total").alias("times"))

    return (counted(runs.where("whole"), 3).union(counted(pairs.where("whole"), 2)).union(counted(words.where(F.col("total") >= min_count), 1))
            .union(counted(words.groupBy("lang", F.lit("").alias("phrase")).agg(F.sum("total").alias("total")), 0)))


def _joined(words: int) -> Column:
    """The phrase's first (or, if negative, last) words."""
    return F.substring_index("phrase", " ", words)


def branching_pairs(counts: DataFrame) -> DataFrame:
    """The graph's pairs that aren't compacted: lang, phrase, times and longer, the count of the most frequent edge at them."""
    edges = counts.where("words = 3")
    entering = edges.groupBy("lang", _joined(-2).alias("phrase")).agg(F.max("times").alias("most_in"))
    leaving = edges.groupBy("lang", _joined(2).alias("phrase")).agg(F.max("times").alias("most_out"))
    nodes = (counts.where("words = 2").join(entering, ["lang", "phrase"], "left").join(leaving, ["lang", "phrase"], "left")
             .fillna(0, ["most_in", "most_out"]))
    passes_on = (F.col("most_in") == F.col("times")) & (F.col("most_out") == F.col("times"))
    return nodes.where(~passes_on).select("lang", "phrase", "times", F.greatest("most_in", "most_out").alias("longer"))


def _score(together: Column, first: Column, rest: Column) -> Column:
    """A million times the square of a phrase's count by the product of its parts' counts, rounded down."""
    a, l, r = (c.cast("decimal(15,0)") for c in (together, first, rest))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)


def collocations(docs: DataFrame, best: int = 2000, min_count: int = MIN_COUNT, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Each language's `best` phrases of two or three words that occur at least `min_count` times.

    Returns lang, rank, phrase, a (its count), l and r (the counts of its two parts), n
    (all words of the language) and score, a million times a * a / (l * r). Of a phrase's
    cuts into two parts the one with the lowest score counts, at a tie the first. A pair
    inside a longer phrase that occurs at least half as often is dropped. Ties go to the
    more frequent phrase, then to the first in byte order. See `phrase_counts` for
    what is a word; an empty table gives no rows.
    """
    counts = saved(phrase_counts(docs, min_count, bucket_bytes), "phrase-counts")
    pairs = saved(branching_pairs(counts), "branching-pairs")

    def times_of(rows: DataFrame, part: Column, table: DataFrame, name: str) -> DataFrame:
        found = table.select("lang", F.col("phrase").alias("part"), F.col("times").alias(name))
        return rows.withColumn("part", part).join(found, ["lang", "part"], "left").drop("part")

    single = counts.where("words = 1")
    two = pairs.where(F.col("longer") * 100 < F.col("times") * CONTAINED_PERCENT).select("lang", "phrase", "times")
    three = counts.where("words = 3").select("lang", "phrase", "times")
    # A pair without a row of its own was compacted into this very path.
    for size, name in ((2, "head"), (-2, "tail")):
        three = times_of(three, _joined(size), pairs, name).fillna({name: 0}).withColumn(name, F.greatest(name, "times"))
    ends = two.withColumns({"head": F.lit(0), "tail": F.lit(0)}).unionByName(three)
    ends = times_of(times_of(ends, _joined(1), single, "first"), _joined(-1), single, "last")

    def cut(l: str, r: str) -> Column:
        return F.struct(_score(F.col("times"), F.col(l), F.col(r)).alias("score"), F.col(l).alias("l"), F.col(r).alias("r"))

    early, late = F.col("early"), F.col("late")
    scored = (ends.withColumn("tail", F.when(F.col("tail") > 0, F.col("tail")).otherwise(F.col("last")))
              .withColumn("early", cut("first", "tail")).withColumn("late", F.when(F.col("head") > 0, cut("head", "last")))
              .select("lang", "phrase", F.col("times").alias("a"), F.when(late["score"] < early["score"], late).otherwise(early).alias("cut"))
              .select("lang", "phrase", "a", "cut.*"))
    # Ranks within parts leave a bounded number of rows for the ranks of a whole language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(_RANKED_PARTS))
    ahead = (scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)))
             .where(F.col("rank") <= best))
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= best)
    totals = counts.where("words = 0").select("lang", F.col("times").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

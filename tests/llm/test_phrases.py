import random
import re
from collections import Counter, defaultdict

import pytest

from telemark.llm import phrases
from telemark.llm.jobs import common_phrases
from telemark.llm.phrases import collocations, phrase_counts
from tests.llm.rows import SCHEMA, odd_rows, table


def slow_collocations(docs, best=2000, min_count=10):
    """Count every phrase by itself, and compare each with all longer ones."""
    by_lang = defaultdict(Counter)
    for text, lang in docs:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        f = by_lang["und" if lang is None else lang]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            f.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in by_lang.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        found, longer = [], Counter()
        for p, c in f.items():
            if len(p) == 3 and c >= min_count:
                for inner in (p[:2], p[1:]):
                    longer[inner] = max(longer[inner], c)
        for p, a in f.items():
            if len(p) > 1 and a >= min_count and not (len(p) == 2 and longer[p] and 100 * longer[p] >= 50 * a):
                score, _, l, r = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        rows += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:best], 1)]
    return rows


def texts(seed, documents, words=150):
    """Made-up texts in which some words follow each other more often than not."""
    rng = random.Random(seed)
    for _ in range(documents):
        out = []
        while len(out) < words:
            w = min(int(rng.expovariate(0.08)), 90)
            out += [f"w{w}", f"W{w + 1}"] if w % 3 == 0 else [f"é{w}", "of", f"w{w * 7 % 11}"] if w % 7 == 0 else [f"w{w}"]
        yield "".join(w + rng.choice([" "] * 12 + ["\t", "  ", ", ", ".\n", "\x0b", "\x1f", " ! "]) for w in out)


@pytest.mark.parametrize("bucket_bytes", [1 << 24, 3000])
def test_collocations_equal_a_plain_count(spark, bucket_bytes, monkeypatch):
    docs = [(t, rng) for rng, seed in (("en", 1), ("de", 2), (None, 3)) for t in texts(seed, 60)] + [(None, "en"), ("", None)]
    docs += [("all rights reserved by the made up company " * 3, "en")] * 30
    df = spark.createDataFrame([(i, t, lang, "s", 0) for i, (t, lang) in enumerate(docs)], SCHEMA)
    for best in (5, 2000):
        found = [tuple(r) for r in collocations(df, best=best, bucket_bytes=bucket_bytes).collect()]
        assert sorted(found) == sorted(slow_collocations(docs, best)) and found


def test_streams_cut_anywhere_give_the_same_edges(monkeypatch):
    data = [t.encode() for t in texts(5, 20)] + [b"one long word" + b"x" * 500, b""]

    def counted():
        edges, total = phrases._Edges(3), Counter()
        for packed in (*edges.add(data), *edges.add([b"", b""]), edges.counted()):
            rows = phrases._unpack(phrases.pa.table({k: packed[k] for k in ("runs", "size", "times")})) if len(packed["runs"]) else None
            for phrase, times in zip(rows["phrase"].to_pylist(), rows["times"].to_pylist()) if rows else ():
                total[phrase] += times
        return total

    whole = counted()
    monkeypatch.setattr(phrases, "_PART_BYTES", 70)
    monkeypatch.setattr(phrases, "_COUNTED_WORDS", 90)
    assert counted() == whole and sum(whole.values()) > 2000


def test_stored_documents(spark, sf001):
    docs = [(r.text, r.lang) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert sorted(map(tuple, common_phrases(spark, sf001).collect())) == sorted(slow_collocations(docs))


def test_counts_of_odd_rows(spark):
    found = collocations(table(spark, odd_rows() * 2, clashing=True), min_count=2).collect()
    assert sorted(map(tuple, found)) == sorted(slow_collocations([(t, (*r, "en")[0]) for _, t, *r in odd_rows() * 2], min_count=2))
    empty = spark.createDataFrame([], SCHEMA)
    assert collocations(empty).count() == 0 and phrase_counts(empty).count() == 0

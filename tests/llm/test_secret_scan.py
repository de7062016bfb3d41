"""All passwords, tokens and keys in these tests are made up."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from telemark.llm import secret_scan as scan
from telemark.llm.jobs import document_secrets
from tests.llm.rows import SCHEMA, invented, odd_rows, table


def slow_patterns(text):
    """The patterns as they are described: match, then drop what is too short."""
    key = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in k) for k in ("password", "passwd", "secret", "token", "api_?key"))
    found = [(m.start(), 0, m.end()) for m in re.finditer(rf"({key})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def hexadecimal(rng, length=40):
    return "".join(rng.choice("0123456789abcdef") for _ in range(length))


def mixed(rng, length=22):
    return "".join(rng.choice("abcdefghkmnpqrstuvwxyzABCDEFGHKLMNPQRSTUVWXYZ23456789") for _ in range(length - 2)) + "7x"


def settings(seed, documents=60):
    """Texts with secrets among numbers that are none."""
    rng = random.Random(seed)
    return [f'{invented(30, seed * 1000 + i)} call 555-{rng.randrange(10000)} or pay {rng.randrange(10 ** 15, 10 ** 16)} '
            + (f'{rng.choice(["token", "password", "secret"])} = "{rng.choice([hexadecimal, mixed])(rng)}" ' if i % 2 else "") + invented(20, i)
            for i in range(documents)]


PIECES = ["token", "TOKEN", "apikey", "API_Key", "ſecret", "toKen", "secret", "=", ":", " ", '"', "'", "abcdefgh", "abc", "AKIA", "AKIA1234",
          "ABCDEFGH", "0123456789abcdef", "é", "\n", "-", "_"]


def test_patterns_equal_their_description():
    rng = random.Random(2)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(1, 30))) for _ in range(4000)]
    for text in texts:
        assert [s[:3] for s in scan.pattern_spans(text)] == slow_patterns(text)
    assert sum(map(bool, map(slow_patterns, texts))) > 500


def test_stretches_hold_every_token_that_can_begin_a_secret():
    rng = random.Random(4)
    for _ in range(500):
        text = "".join(rng.choice(PIECES + ["\t", "aB", "1", "xyzabcde"]) for _ in range(40))
        found = {start + sum(map(len, tokens[:i])) for start, tokens in scan.stretches(text) for i, t in enumerate(tokens) if scan._can_begin(t)}
        assert found == {m.start() for m in re.finditer("[A-Za-z0-9]+", text) if scan._can_begin(m[0])}


def test_tags_are_the_best_of_all_sequences():
    rng = np.random.default_rng(1)
    for length in (1, 2, 5):
        model = scan.SecretModel(rng.normal(size=(scan._FEATURES, 3)), rng.normal(size=(3, 3)) + scan._no_steps())
        features, allowed = rng.integers(0, scan._FEATURES, (length, 12)), scan._allowed(["abc12345"] * length)
        scores = model.weights[features].sum(axis=1) + allowed

        def value(tags):
            return sum(scores[i, t] for i, t in enumerate(tags)) + sum(model.steps[a, b] for a, b in zip(tags, tags[1:]))

        assert value(model.tags(features, allowed)) == pytest.approx(max(map(value, product(range(3), repeat=length))))


def test_held_out_secrets_are_found_without_the_patterns():
    model = scan.fit_field([e for t in settings(1) for e in scan.examples(t)])
    for text in settings(2):
        assert sorted(model.spans(text)) == [(begin, end) for _, kind, end, begin in scan.pattern_spans(text) if kind == 0]
    text = f'export CLIENT_KEY_VALUE = "{mixed(random.Random(9))}" on page 12345678'
    assert not scan.pattern_spans(text) and [text[s:e] for s, e in model.spans(text)] == [mixed(random.Random(9))]


def test_documents(spark, sf001):
    rows = {r.doc_id: r for r in document_secrets(spark, sf001).collect()}
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        base, r = slow_patterns(text), rows[i]
        written = ",".join(f"{scan.KINDS[k]}:{s}:{e}" for s, k, e in base)
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(b[1] == k for b in base) for k in range(3)]
        assert r.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert ",".join(s for s in r.spans.split(",") if not s.startswith("model")) == written
    assert sum(r.n_assign for r in rows.values()) > 5


def test_odd_rows_and_empty_tables(spark):
    docs = table(spark, odd_rows() + [(50 + i, t) for i, t in enumerate(settings(3, 20))], clashing=True)
    model = scan.fit_secrets(docs)
    found = docs.select("doc_id", scan.secret_spans(spark, model).alias("found")).collect()
    assert len(found) == docs.count() and all(bool(r.found) == (r.doc_id is not None and r.doc_id >= 50 and r.doc_id % 2 == 1) for r in found)
    empty = spark.createDataFrame([], SCHEMA)
    model = scan.fit_secrets(empty)
    assert empty.select(scan.secret_spans(spark, model)).count() == 0 and not list(model.spans("token = 12345678abcdefgh"))

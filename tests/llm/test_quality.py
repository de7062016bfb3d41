import os
import random
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemark.llm.jobs import held_out, quality_scores
from telemark.llm.quality import NEIGHBOURS, TERMS, _fitted, fit_quality, quality_score
from tests.llm.rows import SCHEMA, invented, odd_rows, table

LABELS = "doc_id bigint, quality int"


def test_held_out_labels_are_predicted(spark, sf001):
    scores = quality_scores(spark, sf001)
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    marked = scores.where("held_out").join(labels.where("quality is not null"), "doc_id").select("predicted", "quality").collect()
    assert len(marked) > 100 and sum(r.predicted == r.quality for r in marked) / len(marked) > 0.97
    assert scores.where(F.col("held_out") != held_out()).isEmpty()


def test_odd_rows_get_scores(spark):
    good = [(100 + i, invented(80, i)) for i in range(20)]
    # Made-up junk: shouted words and one word over and over.
    bad = [(200 + i, f"WORD{i}!! " * 60) for i in range(20)]
    labels = spark.createDataFrame([*((i, 1) for i, _ in good), *((i, 0) for i, _ in bad), (1, None), (None, 1), (999, 0)], LABELS)
    docs = table(spark, good + bad + odd_rows(), clashing=True)
    model = fit_quality(docs, labels)
    rows = docs.select("doc_id", quality_score(spark, model).alias("found")).collect()
    assert len(rows) == docs.count() and all(0 <= r.found <= 1 for r in rows)
    assert all((r.found >= 0.5) == (r.doc_id < 200) for r in rows if r.doc_id and r.doc_id >= 100)


def test_without_labels_or_documents(spark):
    empty, none = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], LABELS)
    model = fit_quality(empty, none)
    assert [r[0] for r in table(spark, [(1, "a")]).select(quality_score(spark, model)).collect()] == [0.5]
    assert empty.select(quality_score(spark, model)).count() == 0


def test_random_letters_are_told_from_words(spark):
    # Made-up junk: the letters of good texts are replaced at random.
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice(["ba", "ne", "ri", "so", "tu", "lan", "mer"]) for _ in range(rng.randrange(1, 4))) for _ in range(300)]
    good = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(120)]
    bad = ["".join(rng.choice(ascii_lowercase) if c != " " else c for c in text) for text in good]
    rows = [(i, text) for i, text in enumerate(good + bad)]
    labels = spark.createDataFrame([(i, int(i < len(good))) for i, _ in rows if i % 2], LABELS)
    docs = table(spark, rows)
    found = docs.select("doc_id", quality_score(spark, fit_quality(docs, labels)).alias("found")).collect()
    assert sum((r.found >= 0.5) == (r.doc_id < len(good)) for r in found) / len(found) > 0.98


def test_votes_equal_a_comparison_with_every_neighbour():
    rng = np.random.default_rng(2)
    terms, labels = rng.random((90, TERMS)).astype(np.float32), rng.integers(0, 2, 90).astype(float)
    model = _fitted(terms, labels)
    others = rng.random((20, TERMS)).astype(np.float32)
    for row, score in zip(others, model.scores(others)):
        latent = (row - model.mean) @ model.projection
        near = sorted(((float(latent @ v) / float(np.linalg.norm(latent)), label) for v, label in zip(model.vectors, labels)), reverse=True)[:NEIGHBOURS]
        weights = [max(s, 1e-6) for s, _ in near]
        assert score == pytest.approx(sum(w * label for w, (_, label) in zip(weights, near)) / sum(weights), rel=1e-4)

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemark.llm import hard_negatives as hn
from telemark.llm.jobs import training_negatives

SCHEMA = "vec_id bigint, label int, vector array<bigint>"


def slow_negatives(rows, is_anchor, positives=5, negatives=3):
    """Compare every anchor with every row."""
    found = []
    for anchor, label, v in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, other, w in rows if i != anchor)
        for p, i, _ in [s for s in scored if s[2]][:positives]:
            window = [(-s, j) for s, j, same in scored if not same and 50 * -p <= 100 * -s <= 95 * -p]
            found += [(anchor, i, rank, j, -p, s) for rank, (s, j) in enumerate(window[:negatives], 1)]
    return sorted(found)


def test_pairs_over_equal_all_products():
    rng = np.random.default_rng(3)
    for dims, spread in ((64, 1.0), (5, 1.0), (64, 0.8), (100, 0.9)):
        # With a spread under 1, later dimensions matter little and are left out of the index.
        vectors = np.floor(rng.normal(size=(300, dims)) * 100 * spread ** np.arange(dims))
        vectors[50:70] = vectors[7]
        anchors, products = vectors[:40], vectors[:40] @ vectors.T
        for share in (-1.0, 0.0, 0.2, 0.5, 0.9):
            thresholds = share * (anchors ** 2).sum(axis=1)
            a, b, scores = hn.pairs_over(anchors, vectors, thresholds)
            want = products >= thresholds[:, None]
            assert len(a) == want.sum() and want[a, b].all() and (scores == products[a, b]).all()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_stored_vectors(spark, data_root, which):
    rows = []
    for r in spark.read.parquet(f"{data_root}/{which}/embeddings.parquet").collect():
        if r.label is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            rows.append((r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, [math.floor(256 * x) for x in r.embedding]))
    found = sorted(map(tuple, training_negatives(spark, f"{data_root}/{which}").collect()))
    assert found == slow_negatives(rows, lambda i: i % 50 == 0) and found


def test_ties_small_groups_and_odd_rows(spark):
    rng = np.random.default_rng(5)
    rows = [(i, i % 3, [int(x) for x in rng.integers(-3, 4, 6)]) for i in range(120)]
    rows += [(200 + i, i % 4, [3, 3, 3, 0, 0, 0]) for i in range(30)] + [(300, 8, [3, 3, 2, 0, 0, 0]), (301, 8, [3, 2]), (302, 9, [0] * 6), (303, 9, [])]
    odd = [(None, 1, [1]), (400, None, [1]), (401, 1, None), (402, 1, [1, None])]
    df = spark.createDataFrame(rows + odd, SCHEMA).withColumns({"is_anchor": F.lit(1), "path": F.lit("")})
    for chunk_rows in (7, 4096):
        found = sorted(map(tuple, hn.hard_negatives(df, F.col("vec_id") % 5 == 0, chunk_rows=chunk_rows).collect()))
        assert found == slow_negatives(rows, lambda i: i % 5 == 0) and found


def test_empty_tables_and_vectors_that_are_too_long(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    with pytest.raises(Exception, match="too long for exact scores"):
        hn.hard_negatives(spark.createDataFrame([(1, 1, [2 ** 40])], SCHEMA), F.lit(True))

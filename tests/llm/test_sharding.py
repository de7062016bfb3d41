from collections import Counter

import pytest

from telemark.llm.sharding import place, placement_table
from tests.llm.rows import SCHEMA, odd_rows, table

NAMES = [f"s{i}" for i in range(20)]


def test_shards_own_equal_parts_whatever_their_order():
    owners = [NAMES[i] for i in placement_table(NAMES, 5003)]
    assert set(Counter(owners).values()) == {250, 251}
    assert owners == [NAMES[::-1][i] for i in placement_table(NAMES[::-1], 5003)]


def test_losing_a_shard_moves_little_else():
    before = [NAMES[i] for i in placement_table(NAMES, 5003)]
    after = [NAMES[:-1][i] for i in placement_table(NAMES[:-1], 5003)]
    moved = sum(a != b and a != NAMES[-1] for a, b in zip(before, after))
    assert moved < 0.05 * len(before)


def test_every_row_is_placed(spark):
    docs = table(spark, odd_rows() + [(1000 + i, "x") for i in range(4000)], clashing=True)
    found = place(docs, NAMES, size=5003).collect()
    owners = placement_table(NAMES, 5003)
    assert len(found) == docs.count() and all(r.shard == NAMES[owners[r.slot]] for r in found)
    assert min(Counter(r.shard for r in found).values()) > 120
    assert len({r.shard for r in found if r.doc_id is None}) == 1
    assert place(spark.createDataFrame([], SCHEMA), NAMES).count() == 0


def test_shards_must_be_different_names():
    for shards in ([], ["a", "a"], NAMES):
        with pytest.raises(ValueError):
            placement_table(shards, 19)

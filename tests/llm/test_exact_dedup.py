from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from telemark.llm.exact_dedup import exact_copies, without_copies
from tests.llm.rows import SCHEMA, invented, odd_rows, table


def expected(rows):
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[t or ""].append(i)
    result = []
    for t, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        result += [(i, keep, len(ids), i == keep, sha256(t.encode()).hexdigest()) for i in ids]
    return sorted(result, key=str)


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_equal_texts_form_groups_whatever_their_blocks(spark):
    base = "x" * 7 + "abcdefg" * 3 + "y" * 5
    rows = odd_rows() + [(20, base), (21, base), (22, base[:-1]), (23, base + "y"), (24, base[7:] + base[:7]), (25, "x" * 7)]
    short = [(i, t, *r) for i, t, *r in rows if len(t or "") < 1000]
    assert found(exact_copies(table(spark, short, clashing=True), block_bytes=7)) == expected(short)
    assert found(exact_copies(table(spark, rows), block_bytes=4096)) == expected(rows)


def test_contents_of_one_hash_class_keep_different_names(spark):
    rows = [(i, invented(1 + i % 9, i % 13)) for i in range(60)]
    few_classes = lambda *columns: F.pmod(F.xxhash64(*columns), F.lit(3))
    assert found(exact_copies(table(spark, rows), block_bytes=5, hash_class=few_classes)) == expected(rows)


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_kept_documents_have_all_columns(spark):
    docs = table(spark, [(1, "a", None, None), (2, "a"), (3, None), (4, "b")], clashing=True)
    kept = without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]


def test_every_text_stays_once(spark):
    rows = odd_rows() + [(5, "two"), (30, "two"), (None, "three"), (None, "three"), (31, None), (31, "")]
    kept = without_copies(table(spark, rows, clashing=True)).collect()
    assert sorted(r.text or "" for r in kept) == sorted({t or "" for _, t, *_ in rows})
    assert {(r.doc_id, r.text or "") for r in kept} == {(i, t) for t in {t or "" for _, t, *_ in rows}
                                                        for i in [max((j for j, u, *_ in rows if j and (u or "") == t), default=None)]}

from collections import defaultdict

from telemark.llm.mixing import mix, rows_taken, words
from tests.llm.rows import SCHEMA, invented, odd_rows, table

LEVELS = ["lang", "source"]


def taken(df):
    total = defaultdict(int)
    for r in df.collect():
        total[r.lang, r.source] += r.times * r.n_tokens
    return total


def test_shortage_goes_to_siblings_before_other_branches(spark):
    sizes = {("en", "a"): 10, ("en", "b"): 400, ("de", "a"): 300, ("de", "b"): 300}
    rows, i = [], 0
    for (lang, source), words in sizes.items():
        for _ in range(words):
            rows.append((i := i + 1, "word", lang, source))
    result = mix(table(spark, rows, clashing=True), LEVELS, {("en",): 1.0, ("de",): 1.0}, share=400 / 1010)
    assert taken(result) == {("en", "a"): 10, ("en", "b"): 190, ("de", "a"): 100, ("de", "b"): 100}
    result = mix(table(spark, rows), LEVELS, {("en",): 9.0}, share=800 / 1010)
    assert taken(result) == {("en", "a"): 10, ("en", "b"): 400, ("de", "a"): 195, ("de", "b"): 195}


def test_epochs_repeat_whole_sources_then_a_prefix(spark):
    rows = [(i, invented(5, i), "en", "small") for i in range(10)] + [(100 + i, invented(5, i), "en", "large") for i in range(90)]
    result = mix(table(spark, rows), LEVELS, {}, max_epochs=4)
    assert taken(result) == {("en", "small"): 200, ("en", "large"): 300}
    assert {r.times for r in result.where("source = 'small'").collect()} == {4}
    assert {r.times for r in result.where("source = 'large'").collect()} == {0, 1}
    again = mix(table(spark, rows[::-1]), LEVELS, {}, max_epochs=4)
    assert sorted(result.collect()) == sorted(again.collect())
    other = mix(table(spark, rows), LEVELS, {}, max_epochs=4, seed=1)
    assert sorted(result.collect()) != sorted(other.collect())


def test_long_documents_leave_no_gap(spark):
    def total(sizes, share):
        rows = [(i, "word " * n, "en", "s") for i, n in enumerate(sizes)]
        return [taken(mix(table(spark, rows), LEVELS, {}, share=share, seed=seed))["en", "s"] for seed in range(3)]

    assert total([1000], 0.9) == [1000] * 3
    assert total([1000] + [1] * 200, 0.1) == [120] * 3


def test_scripts_without_blanks_count_by_character(spark):
    texts = {"two words, really": 3, " Größe\n это\tκαι 한국어 문장 ": 5, "漢字かな交じり文": 8, "ภาษาไทย": 7, "see 東京 2024": 4, "𠀀𠀁": 2, "": 0, None: 0}
    found = table(spark, list(enumerate(texts))).select("text", words()).collect()
    assert {t: n for t, n in found} == texts


def test_odd_rows_and_weights(spark):
    rows = odd_rows()
    result = mix(table(spark, rows), LEVELS, {("en", "s"): 0.0, (None,): 2.0})
    found = result.collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if r.times} == {11}
    assert mix(spark.createDataFrame([], SCHEMA), LEVELS, {}).count() == 0
    docs = table(spark, rows, clashing=True)
    kept = rows_taken(docs, mix(docs, LEVELS, {}))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, t, *_ in rows if t and t.strip()}

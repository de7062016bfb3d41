import random
from datetime import datetime, timedelta

from telemark.llm.url_filters import judge

START = datetime(2026, 1, 1)
ENTRIES = "rule string, action string, dated_at timestamp, action_note string"
CAPTURES = "page_id bigint, url string, fetched_at timestamp, html string, rule string, action string"


def day(n):
    return None if n is None else START + timedelta(days=n)


def judged(spark, captures, entries):
    found = judge(spark.createDataFrame([(i, u, day(d), "", "x", "y") for i, u, d in captures], CAPTURES),
                  spark.createDataFrame([(r, a, day(d), None) for r, a, d in entries], ENTRIES)).collect()
    return sorted(((r.page_id, r.action, r.rule) for r in found), key=str)


def test_the_list_of_the_fetch_day_decides(spark):
    entries = [("bad.example", "block", 10), ("bad.example", "remove", 20), ("bad.example", "block", 30),
               ("Good.Bad.Example", "allow", 12), ("site.test/a/page", "block", 5), (None, "block", 1), ("x.test", None, 1), ("y.test", "block", None)]
    captures = [(1, "http://bad.example/x", 9), (2, "http://bad.example/x", 10), (3, "https://WWW.bad.example:80/?q=1", 19),
                (4, "http://bad.example/", 20), (5, "//u@bad.example.#top", 31), (6, "http://good.bad.example/x", 11),
                (7, "http://a.good.bad.example/x", 15), (8, "http://notbad.example/", 15), (9, "http://site.test/A/page?x#y", 6),
                (10, "http://site.test/a/page/more", 6), (11, None, 6), (12, "no url", 6), (13, "http://bad.example/", None),
                (2, "http://bad.example/x", 10), (None, "http://bad.example/x", 11)]
    block, rule = "block", "bad.example"
    want = [(1, None, None), (2, block, rule), (2, block, rule), (3, block, rule), (4, None, None), (5, block, rule), (6, block, rule),
            (7, "allow", "good.bad.example"), (8, None, None), (9, block, "site.test/a/page"), (10, None, None), (11, None, None),
            (12, None, None), (13, None, None), (None, block, rule)]
    assert judged(spark, captures, entries) == sorted(want, key=str)


def test_random_histories_equal_a_search_through_the_list(spark):
    rng = random.Random(4)
    hosts = ["a.test", "b.a.test", "c.b.a.test", "d.test"]
    entries = [(rng.choice(hosts), rng.choice(["block", "allow", "remove"]), rng.randrange(60)) for _ in range(50)]
    captures = [(i, f"http://{rng.choice(hosts)}/p", rng.randrange(70)) for i in range(300)]
    want = []
    for i, url, fetched in captures:
        host, found = url.split("/")[2], (None, None)
        for rule in sorted(hosts, key=len):
            dated = [(d, a) for r, a, d in entries if r == rule and d <= fetched]
            if dated and (host == rule or host.endswith("." + rule)):
                last = max(d for d, _ in dated)
                action = min(a for d, a in dated if d == last)
                found = (action, rule) if action != "remove" else found
        want.append((i, *found))
    assert judged(spark, captures, entries) == sorted(want, key=str)


def test_empty_tables(spark):
    assert judged(spark, [], [("a.test", "block", 1)]) == []
    assert judged(spark, [(1, "http://a.test", 1)], []) == [(1, None, None)]

"""Small document tables for the corpus tests; all texts are made up here."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
#: Extra columns whose names the operations also use.
CLASHING = "score double, fingerprint string, kept boolean, times int, names int, node_0 string, smallest int, block string"


def invented(words, seed, vocabulary=400):
    """A text of pseudo-words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" + rng.choice(["", "", "", ".", ","]) for _ in range(words))


def table(spark, rows, clashing=False):
    """Documents from (doc_id, text[, lang, source]) rows."""
    full = [(i, t, *(rest or ("en", "s")), len(t or "")) for i, t, *rest in rows]
    df = spark.createDataFrame(full, SCHEMA)
    if clashing:
        for column in CLASHING.split(", "):
            name, kind = column.split()
            df = df.selectExpr("*", f"cast(null as {kind}) as {name}")
    return df


def odd_rows():
    """Null and empty texts, null names, a very long text, repeated rows and equal texts."""
    long = invented(60_000, 1)
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one"), (5, "one"), (6, "One two"), (7, long), (8, long),
            (9, long + "x"), (10, "é ü 漢字 🙂 " * 9), (None, "one"), (None, None), (11, "a b  c\r\nd", None, None)]

import os

import pytest
import tiktoken

from telemark.llm.bpe import Codec, codec, decoded, encoded, read_ranks, safe_parts
from tests.llm.rows import SCHEMA, invented, odd_rows, table


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of rank files")
    return read_ranks()


def test_parts_encode_like_the_whole(ranks):
    whole: tiktoken.Encoding = Codec(ranks)._encoding
    texts = [t or "" for _, t, *_ in odd_rows() if len(t or "") < 1000]
    texts += [invented(300, 2), "a  b   c \n d\n  e \t f's  't it's   x  ", " ", "   ", "x" * 50 + " " * 50 + "y", "12 345!?   z"]
    for text in texts:
        for size in (1, 2, 3, 10, 100):
            parts = list(safe_parts(text, size))
            assert "".join(parts) == text
            assert [i for p in parts for i in whole.encode_ordinary(p)] == whole.encode_ordinary(text)


def test_round_trip_of_odd_rows(spark, ranks):
    docs = table(spark, odd_rows(), clashing=True).select("doc_id", "text", encoded(ranks).alias("ids"))
    for r in docs.select("*", decoded(ranks).alias("data")).collect():
        assert bytes(r.data).decode() == (r.text or "")
        assert len(r.text or "") > 1000 or r.ids == codec(ranks).encode(r.text)
    assert spark.createDataFrame([], SCHEMA).select(encoded(ranks)).count() == 0


def test_texts_without_a_safe_boundary(ranks):
    for text in ("a" * 300_000, " " * 300_000, "é" * 100_000):
        assert codec(ranks).decode(codec(ranks).encode(text)) == text.encode()

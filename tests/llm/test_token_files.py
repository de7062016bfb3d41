import os
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from telemark.llm.perfect_hash import build, slots
from telemark.llm.token_encoder import TextEncoder
from telemark.llm.token_files import find_documents, read_payloads, write_token_files
from tests.llm.rows import SCHEMA, invented, odd_rows, table


@pytest.fixture(scope="module")
def tokenizer_json():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        return f.read()


def whole_ids(tokenizer_json, dtype="<u4"):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return lambda text: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, dtype=dtype).tobytes()


def test_perfect_hash_fills_every_slot_once():
    for n in (1, 2, 3, 17, 1000, 20_000):
        keys = np.random.default_rng(n).choice(10 ** 9, n, replace=False) - 5 * 10 ** 8
        salt, displacements = build(keys)
        assert sorted(slots(keys, n, salt, displacements)) == list(range(n))


def test_words_encode_like_the_whole_text(tokenizer_json):
    encoder, whole, rng = TextEncoder(tokenizer_json), whole_ids(tokenizer_json, "<u2"), random.Random(3)
    pieces = ["a", "bc", "'s", "!", "9", "é", "漢", "🙂", " ", " ", " ", "  ", "\n", "\r", "\t", "\x1c", " ", "<|endoftext|>"]
    for text in ["".join(rng.choices(pieces, k=rng.randrange(14))) for _ in range(3000)] + [invented(500, 1)]:
        assert encoder.encode(text) == whole(text)


def test_forgetting_words_changes_nothing(tokenizer_json, monkeypatch):
    monkeypatch.setattr("telemark.llm.token_encoder.REMEMBERED_WORDS", 10)
    encoder, whole = TextEncoder(tokenizer_json), whole_ids(tokenizer_json, "<u2")
    for i in range(20):
        assert encoder.encode(invented(30, i)) == whole(invented(30, i))


def test_documents_are_found_and_read_back(spark, tokenizer_json, monkeypatch):
    monkeypatch.setattr("telemark.llm.token_files.PART_KEYS", 30)
    rows = [(i * 7, invented(i % 40, i)) for i in range(200)]
    rows += [(10_000 + i, t) for i, (_, t, *_) in enumerate(odd_rows())]
    files = write_token_files(table(spark, random.Random(1).sample(rows, len(rows)), clashing=True), tokenizer_json)
    assert files.parts == 8
    found = find_documents(files, table(spark, [(i, None) for i, _ in rows] + [(5, None), (7, None), (None, None), (-3, None)]))
    read = {r.doc_id: r for r in read_payloads(files, found, bytes, "ids binary").collect()}
    whole, start = whole_ids(tokenizer_json), 0
    assert len(read) == len(rows)
    for doc_id, text in sorted(rows):
        ids = whole(text) + b"\x02\x00\x00\x00"
        assert (read[doc_id].start, read[doc_id].tokens, bytes(read[doc_id].ids)) == (start, len(ids) // 4, ids)
        start += len(ids) // 4
    sums = {r.doc_id: r.ids_crc32 for r in read_payloads(files, found).collect()}
    assert sums == {i: crc32(r.ids) for i, r in read.items()}


def test_repeated_and_missing_ids_and_empty_tables(spark, tokenizer_json):
    files = write_token_files(table(spark, [(1, "a"), (1, "b b"), (None, "c"), (2, None)]), tokenizer_json)
    found = read_payloads(files, find_documents(files, table(spark, [(1, None), (2, None)]))).collect()
    assert {(r.doc_id, r.start, r.tokens) for r in found} == {(1, 0, 2), (2, 5, 1)} or \
        {(r.doc_id, r.start, r.tokens) for r in found} == {(1, 2, 2), (2, 7, 1)}
    empty = spark.createDataFrame([], SCHEMA)
    files = write_token_files(empty, tokenizer_json)
    assert read_payloads(files, find_documents(files, empty)).count() == 0

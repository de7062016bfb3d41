import gzip
import random
from hashlib import sha256

import pytest

from telemark.llm.files import open_file
from telemark.llm.warc import CHUNK_BYTES, page_of, read_archives, write_archives

PAGES = "page_id bigint, url string, html string, digest string, path string"


def pages():
    """Repeated, empty, missing and large payloads; one text that looks like a record."""
    large = "".join(chr(random.Random(1).randrange(32, 1000)) for _ in range(9)) * 40_000
    texts = [None, "", "short", "short", "x" * 99, "x" * 99, "y" * 100, "y" * 100, "é" * 50, "é" * 50, large, large, large,
             "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 9, "a\r\n\r\nb"]
    rows = [(i * 3, f"http://a.test/{i}", t) for i, t in enumerate(texts)]
    return rows + [(500, None, "z" * 200), (500, "a b\nc", "z" * 200), (501, "http://é.test", "z" * 200), (None, "u", "z" * 200)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, None, None) for r in rows], PAGES)


def test_records_are_read_back_with_their_digests(spark):
    rows = pages()
    random.Random(2).shuffle(rows)
    want = []
    for i, _, t in rows:
        data = (t or "").encode()
        same = [j for j, _, u in rows if (u or "") == (t or "") and j is not None]
        first = min(same) if len(data) >= 100 and i is not None and min(same) < i else None
        want.append((i, len(data), sha256(data).hexdigest(), "response" if first is None else "revisit", first))
    files = write_archives(frame(spark, rows))
    found = read_archives(files, payloads=False).where("last").select(
        page_of("record_id"), "payload_bytes", "payload_digest", "record_type", page_of("refers_to")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_chunks_carry_the_digest_so_far(spark):
    files = write_archives(frame(spark, [r for r in pages() if r[0] not in (None, 500)]))
    payloads = {}
    for r in read_archives(files, chunk_bytes=1000).orderBy("record_id", "chunk").collect():
        if r.record_type == "response":
            payloads[r.record_id] = data = payloads.get(r.record_id, b"") + bytes(r.data)
            assert len(r.data) <= 1000 and r.payload_bytes == len(data) and r.payload_digest == sha256(data).hexdigest()
    texts = {i: (t or "").encode() for i, _, t in pages()}
    assert payloads and all(texts[int(k.rpartition(":")[2])] == v for k, v in payloads.items())


def test_payloads_larger_than_a_chunk_are_written_in_parts(spark):
    text = "".join(map(chr, range(200, 900))) * 5000
    assert len(text) > 3 * CHUNK_BYTES
    rows = read_archives(write_archives(frame(spark, [(1, "u", text)]))).orderBy("chunk").collect()
    assert len(rows) > 3 and b"".join(bytes(r.data) for r in rows) == text.encode()


def test_a_damaged_payload_is_an_error(spark, tmp_path):
    files = write_archives(frame(spark, [(1, "u", "q" * 300)]))
    with open_file(files.first().path) as f, gzip.open(f) as stream:
        data = stream.read()
    damaged = tmp_path / "damaged.warc.gz"
    damaged.write_bytes(gzip.compress(data.replace(b"q" * 300, b"q" * 299 + b"r")))
    with pytest.raises(Exception, match="differs from its digest"):
        read_archives(spark.createDataFrame([(str(damaged),)], "path string")).collect()


def test_no_pages(spark):
    assert read_archives(write_archives(spark.createDataFrame([], PAGES))).count() == 0

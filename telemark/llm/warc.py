"""Web pages in WARC archives, read back as a table of payload chunks.

Records are gzip members of files in the shared folder. Pages with a payload
that another page has already are written as revisits of that page. Reading
streams each record, and so does writing: a payload of any size becomes rows of a record identifier
and a chunk number, each with the length and digest of the payload so far, and
is never held as a whole.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from hashlib import sha256
from itertools import chain
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.llm.files import create_file, open_file
from telemark.llm.tables import saved, small_batches
from telemark.session import new_run_dir

#: Payloads shorter than this are always stored.
REVISIT_BYTES = 100
FILE_BYTES = 1 << 30
CHUNK_BYTES = 1 << 20

CHUNKS = ("record_id string, record_type string, refers_to string, chunk int, last boolean, "
          "payload_bytes bigint, payload_digest string, data binary")
_RECORD = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _write_record(out, headers: dict[str, str], length: int, block: Iterable[bytes]) -> None:
    """Write a record as one gzip member; its block of `length` bytes comes in parts."""
    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=3, mtime=0) as member:
        member.write("\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {length}", "", ""]).encode())
        for part in block:
            member.write(part)
        member.write(b"\r\n\r\n")


def _write_page(out, page_id: int | None, url: str | None, html: str, digest: str, length: int, first: int | None, date: str) -> None:
    """Write a page, its payload of `length` bytes a chunk at a time."""
    headers = {"WARC-Type": "response" if first is None else "revisit", "WARC-Date": date,
               "WARC-Record-ID": f"<{_RECORD}{'' if page_id is None else page_id}>",
               "WARC-Target-URI": re.sub(r"[\s\x00-\x1f\x7f]", lambda c: quote(c[0]), url or "about:blank"),
               "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http;msgtype=response"}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    if first is None:
        chunks = (html[i:i + CHUNK_BYTES].encode() for i in range(0, len(html), CHUNK_BYTES))
        _write_record(out, headers, len(http) + length, chain([http], chunks))
    else:
        _write_record(out, headers | {"WARC-Refers-To": f"<{_RECORD}{first}>", "WARC-Profile": _REVISIT_PROFILE}, len(http), [http])


def write_archives(pages: DataFrame) -> DataFrame:
    """Write pages (page_id, url, html) to archives and return their table (path, records).

    A null html is an empty payload. Of the pages with equal payloads of at least
    `REVISIT_BYTES`, that with the smallest page_id is stored as a response, the
    others as revisits of it; rows that repeat the smallest page_id are stored again.
    """
    spark = pages.sparkSession
    small_batches(spark)
    folder, date = new_run_dir(spark, "archives"), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    payloads = pages.select("page_id", "url", html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"), F.octet_length(html).alias("length"))
    repeated = saved(payloads.where(F.col("length") >= REVISIT_BYTES).groupBy("digest")
                     .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages")).where("pages > 1")
                     .select("digest", "first_id"), "repeated-payloads")
    marked = payloads.join(repeated, "digest", "left").withColumn("first_id", F.expr("if(page_id > first_id, first_id, null)"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, out, records = None, None, 0
        for batch in batches:
            ids, firsts = (batch[c].astype("Int64").astype(object).where(batch[c].notna(), None) for c in ("page_id", "first_id"))
            for row in zip(ids, batch["url"], batch["html"], batch["digest"], batch["length"], firsts):
                if out is None:
                    path, out = create_file(folder, "pages.warc.gz")
                    about = b"format: WARC File Format 1.1\r\n"
                    _write_record(out, {"WARC-Type": "warcinfo", "WARC-Date": date, "WARC-Record-ID": f"<urn:file:{path.rsplit('/', 1)[-1]}>",
                                        "Content-Type": "application/warc-fields"}, len(about), [about])
                _write_page(out, *row, date)
                records += 1
                if out.tell() >= FILE_BYTES:
                    out.close()
                    yield pd.DataFrame({"path": [path], "records": [records]})
                    out, records = None, 0
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "records": [records]})

    return saved(marked.select("page_id", "url", "html", "digest", "length", "first_id").mapInPandas(write, "path string, records bigint"), "archive-files")


def _headers(stream) -> dict[str, str]:
    """Header lines up to the empty one, with lower-case names."""
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def record_chunks(stream, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """The rows of `CHUNKS` of an uncompressed archive stream.

    Raises an error if a payload's digest isn't the recorded one.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        headers = _headers(stream)
        length, kind = int(headers["content-length"]), headers["warc-type"]
        if kind not in ("response", "revisit"):
            while length > 0 and (data := stream.read(min(length, chunk_bytes))):
                length -= len(data)
            continue
        stream.readline()
        left = int(_headers(stream)["content-length"])
        record, refers_to = headers["warc-record-id"].strip("<>"), headers.get("warc-refers-to", "").strip("<>") or None
        recorded = headers["warc-payload-digest"].partition(":")[2]
        if kind == "revisit":
            yield record, kind, refers_to, 0, True, left, recorded, None
            continue
        digest, done, chunk = sha256(), 0, 0
        while True:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise ValueError(f"the payload of {record} is cut off")
            digest.update(data)
            left, done = left - len(data), done + len(data)
            if not left and digest.hexdigest() != recorded:
                raise ValueError(f"the payload of {record} differs from its digest")
            yield record, kind, refers_to, chunk, not left, done, digest.hexdigest(), data
            chunk += 1
            if not left:
                break


def read_archives(files: DataFrame, payloads: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of archives (path); without `payloads`, data is left null."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in CHUNKS.split(", ")]
        for path in (p for batch in batches for p in batch["path"]):
            rows, held = [], 0
            with open_file(path) as file, gzip.open(file) as stream:
                for row in record_chunks(stream, chunk_bytes):
                    rows.append(row if payloads else (*row[:-1], None))
                    held += len(row[-1] or b"") if payloads else 0
                    if held >= 4 * chunk_bytes or len(rows) >= 5000:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
            yield pd.DataFrame(rows, columns=names)

    partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path").repartition(partitions, "path").mapInPandas(read, CHUNKS)


def page_of(record: str) -> Column:
    """The page_id in a record identifier column."""
    return F.expr(f"try_cast(substring({record}, {len(_RECORD) + 1}) as bigint)")

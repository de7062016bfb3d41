"""Token ids in binary shard files, with a minimal perfect hash index by document.

Shard files hold nothing but ids, as little-endian unsigned integers of two
bytes, or four for vocabularies that need them, in ascending order of doc_id. The index maps a doc_id to its place in constant
time: it is split into parts by a hash of doc_id, and each part is a minimal
perfect hash over its keys whose slots hold a fingerprint of the key, the shard
and the place in it. The fingerprint rejects documents that were never written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark.llm.files import create_file, open_file
from telemark.llm.perfect_hash import build, mixed_bits, slots
from telemark.llm.tables import saved, small_batches
from telemark.llm.token_encoder import text_encoder
from telemark.session import new_run_dir

END_OF_DOCUMENT = 2
#: Keys in a part of the index, about; one part is built and looked up in memory.
PART_KEYS = 50_000

_SLOT = np.dtype([("fingerprint", "<u4"), ("shard", "<u4"), ("first", "<u8"), ("tokens", "<u8")])
_FINGERPRINT_SALT = 1 << 20


@dataclass
class TokenFiles:
    """A written set of shards.

    `shards`: shard, path, tokens_before (in earlier shards). `index`: part,
    salt, displacements, slots. `parts` is the number of parts, `dtype` the type
    of an id in the shard files.
    """

    shards: DataFrame
    index: DataFrame
    parts: int
    dtype: str


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed_bits(keys, _FINGERPRINT_SALT) >> np.uint64(32)).astype(np.uint32)


def _part(parts: int, key: str = "doc_id") -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int = END_OF_DOCUMENT) -> TokenFiles:
    """Encode the whole texts of `docs` (doc_id, text), each followed by `end_id`, and write them.

    A null text counts as empty. Where a doc_id repeats, every row is written
    and the index leads to the first; rows without a doc_id are written but
    can't be looked up.
    """
    spark = docs.sparkSession
    small_batches(spark)
    folder = new_run_dir(spark, "token-shards")
    dtype = text_encoder(tokenizer_json).dtype
    end, size = np.array([end_id], dtype=dtype).tobytes(), np.dtype(dtype).itemsize

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, path, out, first = TaskContext.get().partitionId(), None, None, 0
        encoder = text_encoder(tokenizer_json)
        for batch in batches:
            if out is None:
                path, out = create_file(folder, f"shard-{shard:06d}")
            lengths = []
            for text in batch["text"]:
                data = encoder.encode(text) + end
                out.write(data)
                lengths.append(len(data) // size)
            tokens = np.array(lengths, dtype=np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "shard": shard, "path": path,
                                "first": first + np.cumsum(tokens) - tokens, "tokens": tokens})
            first += int(tokens.sum())
        if out is not None:
            out.close()

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", "text")
    entries = saved(ordered.mapInPandas(write, "doc_id bigint, shard int, path string, first bigint, tokens bigint"), "token-entries")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = saved(entries.groupBy("shard", "path").agg(F.sum("tokens").alias("tokens"))
                   .select("shard", "path", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("tokens_before")), "shards")

    keyed = entries.where("doc_id is not null")
    parts = max(1, -(-keyed.count() // PART_KEYS))

    def index_part(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "shard", "first"]).drop_duplicates("doc_id")
        keys = rows["doc_id"].to_numpy(dtype=np.int64)
        salt, displacements = build(keys)
        table = np.zeros(len(keys), dtype=_SLOT)
        at = slots(keys, len(keys), salt, displacements)
        table["fingerprint"][at] = _fingerprints(keys)
        for column in ("shard", "first", "tokens"):
            table[column][at] = rows[column].to_numpy()
        return pd.DataFrame({"part": rows["part"].iloc[:1], "salt": salt, "displacements": displacements.tobytes(), "slots": table.tobytes()})

    firsts = keyed.groupBy("doc_id").agg(F.min(F.struct("shard", "first", "tokens")).alias("place")).select("doc_id", "place.*")
    index = saved(firsts.withColumn("part", _part(parts)).groupBy("part")
                  .applyInPandas(index_part, "part int, salt int, displacements binary, slots binary"), "token-index")
    return TokenFiles(shards, index, parts, dtype)


def find_documents(files: TokenFiles, keys: DataFrame) -> DataFrame:
    """Where the ids of each different doc_id of `keys` are: doc_id, shard, path, first, tokens, start.

    `first` counts ids within the shard, `start` over all shards. Documents that
    were not written are left out.
    """

    def look_up(asked: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        result = pd.DataFrame({"doc_id": asked["doc_id"]})
        if index.empty or asked.empty:
            return result.iloc[:0].assign(shard=0, first=0, tokens=0)
        part, wanted = index.iloc[0], asked["doc_id"].to_numpy(dtype=np.int64)
        table = np.frombuffer(part["slots"], dtype=_SLOT)
        place = table[slots(wanted, len(table), int(part["salt"]), np.frombuffer(part["displacements"], dtype=np.int32))]
        for column in ("shard", "first", "tokens"):
            result[column] = place[column].astype(np.int64)
        return result[place["fingerprint"] == _fingerprints(wanted)]

    asked = keys.where("doc_id is not null").select("doc_id").distinct().withColumn("part", _part(files.parts))
    found = asked.groupBy("part").cogroup(files.index.groupBy("part")).applyInPandas(
        look_up, "doc_id bigint, shard int, first bigint, tokens bigint")
    return found.join(files.shards, "shard").withColumn("start", F.col("tokens_before") + F.col("first")).drop("tokens_before")


def read_payloads(files: TokenFiles, found: DataFrame, summarise: Callable[[bytes], object] = crc32,
                  column: str = "ids_crc32 bigint") -> DataFrame:
    """Read the ids of found documents from the shard files, in file order.

    `summarise` turns a document's ids, as little-endian unsigned 32-bit integers,
    into the value of `column`; `bytes` and a binary column return them all.
    """
    name, dtype, size = column.split()[0], files.dtype, np.dtype(files.dtype).itemsize

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, file = None, None
        for batch in batches:
            values = []
            for row in batch.itertuples(index=False):
                if row.path != path:
                    path, file = row.path, open_file(row.path)
                file.seek(size * row.first)
                ids = np.frombuffer(file.read(size * row.tokens), dtype=dtype)
                values.append(summarise(ids.astype("<u4").tobytes()))
            yield batch[["doc_id", "start", "tokens"]].assign(**{name: values})

    ordered = found.repartitionByRange("shard", "first").sortWithinPartitions("shard", "first")
    return ordered.mapInPandas(read, f"doc_id bigint, start bigint, tokens bigint, {column}")

"""Placing documents on shards by a permutation-filled lookup table.

Every shard has a preference order over the slots of a prime-sized table, given
by an offset and a step hashed from its name. The shards take turns claiming
their next free slot until the table is full, so all get nearly equal parts, and
adding or removing a shard moves few documents. A document's slot is a hash of
its key; the broadcast table then names its shard.
"""

from __future__ import annotations

import json
from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime, over a hundred times the shards it is meant for. It bounds the broadcast.
TABLE_SIZE = 65537


def placement_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the position of its shard in `shards`, whose order doesn't matter."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be different names, at least one and no more than slots")
    digests = [blake2b(name.encode(), digest_size=16).digest() for name in shards]
    next_slot = [int.from_bytes(d[:8], "little") % size for d in digests]
    steps = [int.from_bytes(d[8:], "little") % (size - 1) + 1 for d in digests]
    turns, table, free = sorted(range(len(shards)), key=shards.__getitem__), [-1] * size, size
    while free:
        for shard in turns[:free]:
            slot = next_slot[shard]
            while table[slot] >= 0:
                slot = (slot + steps[shard]) % size
            table[slot], next_slot[shard], free = shard, (slot + steps[shard]) % size, free - 1
    return table


def place(docs: DataFrame, shards: list[str], key: str = "doc_id", size: int = TABLE_SIZE) -> DataFrame:
    """The shard of each row of `docs`: its key, slot and shard.

    Equal keys share a shard, null keys too. An empty table gives an empty result.
    """
    table = json.dumps(placement_table(shards, size))
    slots = (docs.sparkSession.range(1).select(F.posexplode(F.from_json(F.lit(table), "array<int>")).alias("slot", "owner"))
             .select("slot", F.element_at(F.array(*map(F.lit, shards)), F.col("owner") + 1).alias("shard")))
    placed = docs.select(F.col(key).alias("key"), F.pmod(F.xxhash64(key), F.lit(size)).cast("int").alias("slot"))
    return placed.join(F.broadcast(slots), "slot").select(F.col("key").alias(key), "slot", "shard")

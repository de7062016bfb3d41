"""Minimal perfect hashing of 64-bit keys by hash and displace.

`n` keys get the slots 0 to n - 1, each exactly one. Keys fall into small
buckets; a bucket's displacement is the first that puts all its keys on free
slots, largest buckets first. Buckets of one key name their slot outright.
"""

from __future__ import annotations

import numpy as np

_KEYS_PER_BUCKET = 2
_MOST_TRIES = 1 << 20
_MASK = 2 ** 64 - 1
#: Odd multipliers that spread a displacement and a key over the slots.
_SPREAD, _MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def mixed_bits(keys: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit hash of each key."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _buckets(keys: np.ndarray, n: int, salt: int) -> np.ndarray:
    return (mixed_bits(keys, 2 * salt) % np.uint64(n // _KEYS_PER_BUCKET + 1)).astype(np.int64)


def build(keys: np.ndarray) -> tuple[int, np.ndarray]:
    """Salt and displacements for keys without repeats."""
    for salt in range(64):
        displacements = _displacements(keys, salt)
        if displacements is not None:
            return salt, displacements
    raise ValueError("keys repeat")


def _displacements(keys: np.ndarray, salt: int) -> np.ndarray | None:
    n = len(keys)
    bucket, bits = _buckets(keys, n, salt), mixed_bits(keys, 2 * salt + 1)
    result = np.zeros(n // _KEYS_PER_BUCKET + 1, dtype=np.int32)
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0]) if n else np.empty(0, int)
    sizes = np.diff(np.r_[starts, n])
    bits, taken = bits[order].tolist(), bytearray(n)
    alone = []
    for b in np.argsort(-sizes, kind="stable").tolist():
        start, size = int(starts[b]), int(sizes[b])
        if size == 1:
            alone.append(start)
            continue
        members = bits[start:start + size]
        for d in range(_MOST_TRIES):
            shift, chosen = d * _SPREAD & _MASK, []
            for key in members:
                slot = (((key ^ shift) * _MIX & _MASK) >> 32) % n
                if taken[slot] or slot in chosen:
                    break
                chosen.append(slot)
            else:
                break
        else:
            return None
        for slot in chosen:
            taken[slot] = 1
        result[bucket[order[start]]] = d
    free = (x for x in range(n) if not taken[x])
    for start in alone:
        result[bucket[order[start]]] = -next(free) - 1
    return result


def slots(keys: np.ndarray, n: int, salt: int, displacements: np.ndarray) -> np.ndarray:
    """The slot of each key; for keys that weren't built in, any slot."""
    d = displacements[_buckets(keys, n, salt)].astype(np.int64)
    with np.errstate(over="ignore"):
        shift = np.maximum(d, 0).astype(np.uint64) * np.uint64(_SPREAD)
        spread = ((mixed_bits(keys, 2 * salt + 1) ^ shift) * np.uint64(_MIX)) >> np.uint64(32)
    return np.where(d < 0, -d - 1, (spread % np.uint64(n)).astype(np.int64))

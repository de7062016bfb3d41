"""Document fingerprints by a homomorphic multiset hash of paragraphs.

Every paragraph is hashed to a wide vector; a document's fingerprint is the sum
of its paragraphs' vectors, lane by lane modulo 2 ** 32. So the order of the
paragraphs doesn't matter, and adding or removing one is one vector addition.

The first lanes are uniform: they agree only for equal multisets of paragraphs.
The others count a paragraph's word pairs, each with a random sign in one lane,
so that the angle between two fingerprints tells how alike the documents are.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from hashlib import shake_128
from itertools import chain
from zlib import crc32

import numpy as np

EXACT_LANES = 32
LIKENESS_LANES = 224
LANES = EXACT_LANES + LIKENESS_LANES


def paragraphs(text: str | None) -> list[str]:
    """A text's lines; none for an empty one."""
    return text.split("\n") if text else []


def fingerprint(parts: list[str]) -> np.ndarray:
    """The sum of the vectors of these paragraphs."""
    result = np.zeros(LANES, dtype=np.uint32)
    if not parts:
        return result
    data = [p.encode() for p in parts]
    exact = np.frombuffer(b"".join(shake_128(p).digest(4 * EXACT_LANES) for p in data), dtype="<u4")
    result[:EXACT_LANES] = exact.reshape(-1, EXACT_LANES).sum(axis=0, dtype=np.uint64) % 2 ** 32
    words = [p.split() for p in data]
    hashes = np.fromiter(map(crc32, chain.from_iterable(words)), dtype=np.uint64)
    if len(hashes):
        following = np.append(hashes[1:], np.uint64(0))
        following[np.cumsum([len(w) for w in words if w]) - 1] = 0  # pairs end with their paragraph
        with np.errstate(over="ignore"):
            pairs = (hashes * np.uint64(0x9E3779B97F4A7C15)) ^ (following * np.uint64(0xC2B2AE3D27D4EB4F))
            pairs = (pairs ^ (pairs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        lanes = ((pairs >> np.uint64(40)) % np.uint64(LIKENESS_LANES)).astype(np.int64)
        signs = 1.0 - 2.0 * (pairs >> np.uint64(63)).astype(np.float64)
        counts = np.bincount(lanes, weights=signs, minlength=LIKENESS_LANES).astype(np.int64)
        result[EXACT_LANES:] = counts % 2 ** 32
    return result


def edited(document: np.ndarray, removed: list[str], added: list[str]) -> np.ndarray:
    """The fingerprint after paragraphs were removed and added."""
    return document - fingerprint(removed) + fingerprint(added)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """1 for equal fingerprints, else the cosine of their counted lanes, 0 at least."""
    if np.array_equal(a, b):
        return 1.0
    x, y = (v[EXACT_LANES:].astype(np.int32).astype(np.float64) for v in (a, b))
    norms = np.sqrt((x @ x) * (y @ y))
    return float(min(1.0, max(0.0, x @ y / norms))) if norms else 0.0


def as_text(document: np.ndarray) -> str:
    """A fingerprint as text, for storing and comparing."""
    return b64encode(document.astype("<u4").tobytes()).decode()


def from_text(stored: str) -> np.ndarray:
    """The fingerprint that `as_text` wrote."""
    return np.frombuffer(b64decode(stored), dtype="<u4").astype(np.uint32)

"""Byte-level BPE encoding and decoding with local rank files."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How texts are split before byte pairs are merged, for the public rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PART_CHARACTERS = 1 << 16

_SAFE_CUT = re.compile(r"(?<=\S) ")


def safe_parts(text: str, size: int = PART_CHARACTERS) -> Iterator[str]:
    """Cut a long text into parts of about `size` characters that encode like the whole.

    Every match of the split pattern that reaches a blank after a non-blank
    ends there, and none looks back, so a cut before such a blank changes no
    match. Where there is none, the part goes on to the next one.
    """
    start = 0
    while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's content; by default that of the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


class Codec:
    """Encodes texts to ids and ids back to bytes; a null text counts as empty."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                                           mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})

    def encode(self, text: str | None) -> list[int]:
        ids: list[int] = []
        for part in safe_parts(text or ""):
            ids += self._encoding.encode_ordinary(part)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return self._encoding.decode_bytes(ids)


@lru_cache(maxsize=2)
def codec(ranks: bytes) -> Codec:
    """The codec of a rank file, built once per process."""
    return Codec(ranks)


def encoded(ranks: bytes, text: str = "text") -> Column:
    """Column with the token ids of each whole text."""

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(codec(ranks).encode)

    return encode(F.col(text))


def decoded(ranks: bytes, ids: str = "ids") -> Column:
    """Column with the bytes that each list of ids stands for; null stays null."""

    @F.pandas_udf("binary")
    def decode(lists: pd.Series) -> pd.Series:
        return lists.map(lambda x: None if x is None else codec(ranks).decode([int(i) for i in x]))

    return decode(F.col(ids))

"""Fast encoding of whole texts with a tokenizer file of the tokenizers library."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

#: Words whose ids a process remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
_LONGEST_REMEMBERED = 40

#: Blanks where a split before every blank would part a run of white space.
_RUN = re.compile(r"\s (?:\s|\Z)")
_AFTER_TEXT = re.compile(r"(?<=\S)(?= )")
#: A word and a punctuation mark, perhaps with the first word of the next line.
_PLAIN = re.compile(r"([^\W\d_]+)([.,;:!?]?)(?:\n([^\W\d_]+)([.,;:!?]?))?")


def _byte_characters() -> dict[int, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes have the
    characters from 256 on, in order.
    """
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {b: 256 + i for i, b in enumerate(hidden)}


class _Remembered(dict):
    """Values of a function by its argument, worked out when first asked for; those of long ones aren't kept."""

    def __init__(self, function: Callable[[str], bytes]):
        super().__init__()
        self._function = function

    def __missing__(self, key: str) -> bytes:
        value = self._function(key)
        if len(key) <= _LONGEST_REMEMBERED:
            self[key] = value
        return value


class TextEncoder:
    """Encodes texts for byte-level BPE files that split before a word's blank.

    Such files never merge bytes across a blank that follows text, nor letters
    with punctuation or line breaks. So a text is encoded by its words, each with
    the blank before it, and a word that was met before is looked up. The ids
    equal those of the whole text.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        if json.loads(tokenizer_json)["model"].get("type") != "BPE" or '"ByteLevel"' not in tokenizer_json:
            raise ValueError("the tokenizer file isn't a byte-level BPE one")

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        #: The type of an id in `encode`'s result: two bytes where the vocabulary allows.
        self.dtype = "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self._format = "H" if self.dtype == "<u2" else "I"
        self._merge, self._characters = self._tokenizer.model.tokenize, _byte_characters()
        self._blank = chr(self._characters[ord(" ")])
        self._marks = {mark: self._bytes(mark) for mark in ("", ".", ",", ";", ":", "!", "?", "\n")}
        self._letters, self._words = _Remembered(self._merged), _Remembered(self._first_time)

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._format}", *ids)

    def _bytes(self, text: str) -> bytes:
        return self._packed(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids) if text else b""

    def _merged(self, letters: str) -> bytes:
        """The ids of a word of letters, with or without a blank before it, which is never split before merging."""
        characters = (letters.replace(" ", self._blank) if letters.isascii()
                      else letters.encode().decode("latin-1").translate(self._characters))
        return self._packed([token.id for token in self._merge(characters)])

    def _first_time(self, word: str) -> bytes:
        """The ids of a blank and a word, which may hold punctuation and a line break."""
        found = _PLAIN.fullmatch(word) if len(word) <= _LONGEST_REMEMBERED else None
        if not found or not found[1].isalpha() or not (found[3] or "a").isalpha():
            return self._bytes(" " + word)
        ids = self._letters[" " + found[1]] + self._marks[found[2]]
        return ids + self._marks["\n"] + self._letters[found[3]] + self._marks[found[4]] if found[3] else ids

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned integers of `dtype`; none for an empty text."""
        if not text:
            return b""
        if _RUN.search(text):
            first, *rest = _AFTER_TEXT.split(text)
            words = [w[1:] for w in rest]
        else:
            first, *words = text.split(" ")
        if len(self._words) > REMEMBERED_WORDS:
            self._words.clear()
            self._letters.clear()
        return b"".join([self._bytes(first), *map(self._words.__getitem__, words)])


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of a tokenizer file's content, built once per process."""
    return TextEncoder(tokenizer_json)

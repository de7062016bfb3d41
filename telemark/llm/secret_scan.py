"""Secrets in texts: passwords, tokens and keys that must not reach a training corpus.

Three patterns find what is written in a known way. A linear-chain conditional random
field adds what they miss. It tags each token as a secret's begin, its inside, or outside,
by the token's shape, the words around it and the look of the whole file, and Viterbi's
algorithm picks the best tags. The field learns from a sample of the same documents, where
the patterns' finds are the secrets.

Only letters and digits that mix, eight at least, can begin a secret, and a secret has no
blanks. So every other token is outside, whatever the field says, and tags are only sought
in stretches without blanks that have such a token.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.llm.tables import small_batches

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Kinds of finds, in the order in which those with one start are listed.
KINDS = ["assign", "access", "hex", "model"]
SPANS = "array<struct<kind: string, start: int, end: int>>"

#: Most documents that the field learns from, and most stretches taken from each.
MAX_DOCUMENTS = 20_000
MAX_STRETCHES = 8
MIN_LENGTH = 8

_BLANKS = " \t\n\r\x0b\x0c"
_MIXED = re.compile(r"[0-9]|[a-z][A-Z]")
_BLANK = re.compile(f"[{_BLANKS}]")
_TOKEN = re.compile(r"[A-Za-z0-9]+|[^A-Za-z0-9]")
_WORD = re.compile(rf"[A-Za-z0-9_-]+|[^{_BLANKS}]")
_OUTSIDE, _BEGIN, _INSIDE = range(3)
_FEATURES = 1 << 16
_PER_TOKEN = 12
_TRAINED_TOKENS = 32
_ROUNDS = 120
_IMPOSSIBLE = -1e9


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """What the patterns find: start, kind, end, and where the secret itself begins."""
    found = [(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= MIN_LENGTH]
    found += [(m.start(), kind, m.end(), m.start()) for kind, pattern in ((1, _ACCESS), (2, _HEX)) for m in pattern.finditer(text)]
    return sorted(found)


def _can_begin(token: str) -> bool:
    return len(token) >= MIN_LENGTH and _MIXED.search(token) is not None


def stretches(text: str) -> Iterator[tuple[int, list[str]]]:
    """Stretches without blanks in which a secret can begin: their start and tokens."""
    done = 0
    while mixed := _MIXED.search(text, done):
        start = max(done, *(text.rfind(b, done, mixed.start()) + 1 for b in _BLANKS))
        blank = _BLANK.search(text, mixed.end())
        done = blank.start() if blank else len(text)
        if done - start >= MIN_LENGTH:
            tokens = _TOKEN.findall(text, start, done)
            if any(map(_can_begin, tokens)):
                yield start, tokens


def _shape(token: str) -> str:
    """Kinds of characters in a token, and whether it can be hexadecimal."""
    kinds = "".join(k for k, pattern in (("a", "[a-z]"), ("A", "[A-Z]"), ("0", "[0-9]")) if re.search(pattern, token))
    return (kinds or token) + ("x" if len(token) > 1 and re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", token) else "")


def _file_look(text: str) -> str:
    """How often a file assigns values, and whether it has braces."""
    share = 1000 * text.count("=") / (len(text) + 1)
    return f"{int(np.log2(1 + share))}{'{' in text}"


def token_features(text: str, start: int, tokens: list[str], look: str) -> np.ndarray:
    """Numbers of each token's features: its shape, its neighbours and the file's look."""
    end = start + sum(map(len, tokens))
    before = _WORD.findall(text, max(0, start - 60), start)[-3:]
    after = _WORD.findall(text, end, end + 30)[:1]
    around = ["", "", "", *before, *tokens, *after, ""]
    first = len(around) - len(tokens) - len(after) - 1
    names = [t.lower() if len(t) < 16 and t.isalpha() else _shape(t) for t in around]
    rows = np.empty((len(tokens), _PER_TOKEN), dtype=np.int64)
    for i, token in enumerate(tokens):
        at, shape, length = first + i, _shape(token), min(len(token), 64)
        size = int(2 * np.log2(length))
        rows[i] = [crc32(f.encode()) % _FEATURES for f in (
            "any", f"shape {shape}", f"size {size}", f"both {shape} {size}", f"varied {int(4 * len(set(token)) / min(length, 16))} {size}",
            f"-1 {names[at - 1]}", f"-2 {names[at - 2]}", f"-3 {names[at - 3]}", f"-1-2 {names[at - 2]} {names[at - 1]}",
            f"+1 {names[at + 1]}", f"file {look}", f"-1 shape {names[at - 1]} {shape}")]
    return rows


def _allowed(tokens: list[str]) -> np.ndarray:
    """Scores that rule out impossible tags: 0, or a very low number."""
    scores = np.zeros((len(tokens), 3))
    scores[[not _can_begin(t) for t in tokens], _BEGIN] = _IMPOSSIBLE
    scores[0, _INSIDE] = _IMPOSSIBLE
    return scores


@dataclass
class SecretModel:
    """Weights of the field: for each feature and tag, and for each tag after another."""

    weights: np.ndarray
    steps: np.ndarray

    def tags(self, features: np.ndarray, allowed: np.ndarray) -> list[int]:
        """The best sequence of tags, by Viterbi's algorithm."""
        scores = self.weights[features].sum(axis=1) + allowed
        best, came_from = scores[0], []
        for row in scores[1:]:
            paths = best[:, None] + self.steps
            came_from.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        tags = [int(best.argmax())]
        for back in reversed(came_from):
            tags.append(int(back[tags[-1]]))
        return tags[::-1]

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Start and end of each secret that the field sees in a text."""
        look = None
        for start, tokens in stretches(text):
            look = look or _file_look(text)
            bounds = start + np.cumsum([0, *map(len, tokens)])
            begun = None
            for i, tag in enumerate([*self.tags(token_features(text, start, tokens, look), _allowed(tokens)), _OUTSIDE]):
                if tag != _INSIDE and begun is not None:
                    yield int(bounds[begun]), int(bounds[i])
                    begun = None
                begun = i if tag == _BEGIN else begun


def _no_steps() -> np.ndarray:
    steps = np.zeros((3, 3))
    steps[_OUTSIDE, _INSIDE] = _IMPOSSIBLE
    return steps


def examples(text: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Features, allowed tags and tags of stretches, with the patterns' finds as secrets; first those that have one."""
    secrets = [(begin, end) for _, _, end, begin in pattern_spans(text)]
    look, found = _file_look(text), []
    for start, tokens in stretches(text):
        tags, at = np.zeros(len(tokens), dtype=np.int64), start
        for i, token in enumerate(tokens):
            if any(begin <= at and at + len(token) <= end for begin, end in secrets):
                tags[i] = _INSIDE if i and tags[i - 1] else _BEGIN if _can_begin(token) else _OUTSIDE
            at += len(token)
        found.append((start, tokens, tags))
        if len(found) > 4 * MAX_STRETCHES:
            found = sorted(found, key=lambda f: (-f[2].max(), crc32("".join(f[1]).encode())))[:MAX_STRETCHES]
    for start, tokens, tags in sorted(found, key=lambda f: (-f[2].max(), crc32("".join(f[1]).encode())))[:MAX_STRETCHES]:
        part = slice(0, _TRAINED_TOKENS)
        yield token_features(text, start, tokens, look)[part], _allowed(tokens)[part], tags[part]


def fit_field(sequences: list[tuple[np.ndarray, np.ndarray, np.ndarray]], rounds: int = _ROUNDS, decay: float = 1e-3) -> SecretModel:
    """The field under which the tags of these sequences are likeliest, with small weights preferred."""
    model = SecretModel(np.zeros((_FEATURES, 3)), _no_steps())
    if not any(tags.any() for _, _, tags in sequences):
        model.weights[crc32(b"any") % _FEATURES, _OUTSIDE] = 1.0
        return model
    count, length = len(sequences), max(len(tags) for _, _, tags in sequences)
    features = np.zeros((count, length, _PER_TOKEN), dtype=np.int64)
    allowed, wanted, real = np.zeros((count, length, 3)), np.zeros((count, length, 3)), np.zeros((count, length), dtype=bool)
    for i, (own, possible, tags) in enumerate(sequences):
        features[i, :len(tags)], allowed[i, :len(tags)], real[i, :len(tags)] = own, possible, True
        wanted[i, np.arange(len(tags)), tags] = 1
    used, features = np.unique(features, return_inverse=True)
    features = features.reshape(count, length, _PER_TOKEN)
    weights, steps = np.zeros((len(used), 3)), np.zeros((3, 3))
    wanted_steps = np.einsum("nli,nlj->ij", wanted[:, :-1], wanted[:, 1:])
    means, squares = [np.zeros_like(weights), np.zeros_like(steps)], [np.zeros_like(weights), np.zeros_like(steps)]

    def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis=axis, keepdims=True)
        return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))

    for step in range(1, rounds + 1):
        scores, moves = weights[features].sum(axis=2) + allowed, steps + _no_steps()
        # What lies behind a sequence's end has no scores and no moves, so it changes nothing.
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for i in range(1, length):
            moved = log_sum(forward[:, i - 1, :, None] + moves, 1) + scores[:, i]
            forward[:, i] = np.where(real[:, i, None], moved, forward[:, i - 1])
        for i in range(length - 2, -1, -1):
            moved = log_sum(moves + (scores[:, i + 1] + backward[:, i + 1])[:, None, :], 2)
            backward[:, i] = np.where(real[:, i + 1, None], moved, 0)
        total = log_sum(forward[:, -1], 1)
        likely = np.exp(forward + backward - total[:, None, None]) * real[:, :, None]
        pairs = forward[:, :-1, :, None] + moves + (scores + backward)[:, 1:, None, :] - total[:, None, None, None]
        likely_steps = (np.exp(np.minimum(pairs, 0)) * real[:, 1:, None, None]).sum(axis=(0, 1))
        gap = wanted - likely
        slopes = [np.stack([np.bincount(features.ravel(), np.repeat(gap[:, :, t].ravel(), _PER_TOKEN), len(used)) for t in range(3)], axis=1),
                  wanted_steps - likely_steps]
        for k, values in enumerate((weights, steps)):
            slope = slopes[k] / count - decay * values
            means[k] = 0.9 * means[k] + 0.1 * slope
            squares[k] = 0.99 * squares[k] + 0.01 * slope ** 2
            values += 0.1 * (means[k] / (1 - 0.9 ** step)) / (np.sqrt(squares[k] / (1 - 0.99 ** step)) + 1e-8)
    model.weights[used] = weights
    model.steps = steps + _no_steps()
    return model


def fit_secrets(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> SecretModel:
    """Learn the field from at most `max_documents` documents (doc_id, text), chosen by a hash of doc_id.

    Rows without a doc_id or text aren't learnt from. Without any pattern's find the field sees no secrets.
    """
    small_batches(docs.sparkSession)
    chosen = (docs.where("doc_id is not null").select(F.col("doc_id").alias("chosen_id")).distinct()
              .orderBy(F.xxhash64("chosen_id"), "chosen_id").limit(max_documents))

    def learnt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, k, f.ravel().tolist(), a.ravel().tolist(), t.tolist())
                    for i, text in zip(batch["doc_id"], batch["text"]) for k, (f, a, t) in enumerate(examples(text))]
            yield pd.DataFrame(rows, columns=["doc_id", "k", "features", "allowed", "tags"])

    rows = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id"), "left_semi")
            .mapInPandas(learnt, "doc_id bigint, k int, features array<int>, allowed array<double>, tags array<int>")
            .toPandas().sort_values(["doc_id", "k"], kind="stable"))
    return fit_field([(np.array(f).reshape(-1, _PER_TOKEN), np.array(a).reshape(-1, 3), np.array(t))
                      for f, a, t in zip(rows["features"], rows["allowed"], rows["tags"])])


def text_spans(text: str, model: SecretModel) -> list[tuple[str, int, int]]:
    """All finds in a text: the patterns' ones, and those of the field that touch none of them."""
    known = pattern_spans(text)
    found = [(start, kind, end) for start, kind, end, _ in known]
    found += [(start, 3, end) for start, end in model.spans(text) if not any(s < end and start < e for s, _, e, _ in known)]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def secret_spans(spark: SparkSession, model: SecretModel, text: str = "text") -> Column:
    """Column with the secrets of each whole text: kind, start and end, in characters; none for null texts."""
    small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in text_spans(t or "", shared.value)] for t in texts], dtype=object)

    return spans(F.col(text))

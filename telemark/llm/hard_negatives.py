"""Hard negatives: rows of another label that are almost as close to an anchor as its positives.

Scores are inner products of integer vectors. Both searches, for positives and for
negatives, are threshold joins in the style of L2AP. The rows lie in files in the shared
folder. A task takes a block of anchors, streams all rows past it, a chunk at a time, and
builds an inverted index of each chunk: for every group of dimensions, the rows listed
there. A row isn't listed under its last dimensions if their norms show that these alone
can't reach the threshold. Scores add up group by group, and a pair is dropped as soon as
the norms of what remains can't lift it over the threshold. Thresholds start high and are
lowered until every window is full or has been searched down to its end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.llm.files import create_file, open_file
from telemark.llm.tables import saved
from telemark.session import new_run_dir

POSITIVES = 5
NEGATIVES = 3
#: Bounds of a negative's score, in percent of the positive's.
WINDOW_PERCENT = (50, 95)
#: Where thresholds lie in what is left of a window, from its lower end (0) to its upper (1).
THRESHOLDS = (0.8, 0.6, 0.3, 0.0)

#: Anchors and rows that a task compares at a time.
ANCHOR_BLOCK = 1024
CHUNK_ROWS = 4096
FILE_ROWS = 1 << 18
_GROUP = 8
_EXACT = 1 << 53


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as rows of equal length; short ones end with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _write_chunks(folder: str, dimensions: int, chunk_rows: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, rows = None, None, 0
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_rows):
                part = batch.slice(start, chunk_rows)
                matrix = _matrix(part["vector"], dimensions)
                if (matrix ** 2).sum(axis=1).max() >= _EXACT:
                    raise ValueError("a vector is too long for exact scores")
                if out is None:
                    path, out = create_file(folder, "vectors")
                for values in (part["vec_id"].to_numpy(), part["label"].to_numpy(), matrix.astype(np.int32 if abs(matrix).max() < 2 ** 31 else np.int64)):
                    np.save(out, values)
                rows += part.num_rows
                if rows >= FILE_ROWS:
                    out.close()
                    yield pa.RecordBatch.from_pydict({"path": [path], "rows": [rows]})
                    out, rows = None, 0
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "rows": [rows]})

    return write


def _chunks(paths: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for path in paths:
        with open_file(path) as file:
            while file.tell() < file.size():
                ids, labels, matrix = (np.load(file, allow_pickle=False) for _ in range(3))
                yield ids, labels, matrix.astype(np.float64)


def _remaining_norms(matrix: np.ndarray) -> np.ndarray:
    """For each row, the norm of what follows the first 0, 1, 2, ... groups of dimensions."""
    squares = np.add.reduceat(matrix ** 2, range(0, matrix.shape[1], _GROUP), axis=1)
    return np.sqrt(np.cumsum(np.pad(squares, ((0, 0), (0, 1)))[:, ::-1], axis=1)[:, ::-1])


def pairs_over(anchors: np.ndarray, rows: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs (anchor, row, score) whose score reaches the anchor's threshold."""
    own, other = _remaining_norms(anchors), _remaining_norms(rows)
    groups, least = own.shape[1] - 1, thresholds.min()
    # A row is listed under its first groups of dimensions, up to where the rest can't reach any threshold.
    listed = (other * own.max(axis=0) >= least - 0.5)[:, :-1].sum(axis=1)
    order = np.argsort(-listed, kind="stable")
    rows, other, listed = rows[order], other[order], listed[order]
    scores, needed = np.zeros((len(anchors), len(rows))), thresholds - 0.5
    a = b = None
    for g in range(groups):
        dims, length = slice(g * _GROUP, (g + 1) * _GROUP), int((listed > g).sum())
        if a is None:
            scores[:, :length] += anchors[:, dims] @ rows[:length, dims].T
            if g % 2 and least > 0:
                open_pairs = scores + np.outer(own[:, g + 1], other[:, g + 1]) >= needed[:, None]
                if np.count_nonzero(open_pairs) * 20 < open_pairs.size:
                    # Few pairs are left: from here on each is followed by itself. What an unlisted
                    # row hasn't added yet is at most its remaining norm where its listing ended.
                    a, b = np.nonzero(open_pairs | _unlisted(scores, own, other, listed, g + 1, needed))
                    found = np.einsum("ij,ij->i", anchors[a, :dims.stop], rows[b, :dims.stop])
        else:
            found += np.einsum("ij,ij->i", anchors[a, dims], rows[b, dims])
            left = found + own[a, g + 1] * other[b, g + 1] >= needed[a]
            a, b, found = a[left], b[left], found[left]
    if a is None:
        a, b = np.nonzero(scores + own[:, listed] * other[np.arange(len(rows)), listed] >= needed[:, None])
        found = scores[a, b]
        cut = np.nonzero(listed[b] < groups)[0]
        for part in np.array_split(cut, len(cut) // 100_000 + 1):
            found[part] = np.einsum("ij,ij->i", anchors[a[part]], rows[b[part]])
    reached = found >= thresholds[a]
    return a[reached], order[b[reached]], found[reached]


def _unlisted(scores: np.ndarray, own: np.ndarray, other: np.ndarray, listed: np.ndarray, done: int, needed: np.ndarray) -> np.ndarray:
    """Pairs that may still reach their threshold although the row's listing ended before the groups done."""
    open_pairs = np.zeros(scores.shape, dtype=bool)
    ended = np.nonzero(listed < done)[0]
    open_pairs[:, ended] = scores[:, ended] + own[:, listed[ended]] * other[ended, listed[ended]] >= needed[:, None]
    return open_pairs


class _Windows:
    """The best rows of each window; an anchor has several, each with bounds for the score."""

    def __init__(self, low: np.ndarray, high: np.ndarray, size: int) -> None:
        self.low, self.high, self.size = low, high, size
        self.scores = np.full((*low.shape, size), -np.inf)
        self.ids = np.zeros((*low.shape, size), dtype=np.int64)

    def add(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray, pending: np.ndarray) -> None:
        fits = (scores[:, None] >= self.low[anchors]) & (scores[:, None] <= self.high[anchors]) & pending[anchors]
        pair, window = np.nonzero(fits)
        place = anchors[pair] * self.low.shape[1] + window
        held = np.isfinite(self.scores)
        place = np.concatenate([np.repeat(np.arange(self.low.size), held.sum(axis=2).ravel()), place])
        scores, ids = np.concatenate([self.scores[held], scores[pair]]), np.concatenate([self.ids[held], ids[pair]])
        order = np.lexsort((ids, -scores, place))
        place, scores, ids = place[order], scores[order], ids[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        best = rank < self.size
        at = np.unravel_index(place[best], self.low.shape)
        self.scores[(*at, rank[best])], self.ids[(*at, rank[best])] = scores[best], ids[best]


def _search(paths: list[str], ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, windows: _Windows, same_label: bool) -> None:
    """Fill the anchors' windows with rows of the same label, or of others, by threshold joins."""
    pending = windows.low <= windows.high
    for fraction in THRESHOLDS:
        # What was found above an earlier threshold is found again; windows start anew.
        windows.scores[pending] = -np.inf
        floor = np.where(pending, np.ceil(windows.low + fraction * (windows.high - windows.low)), np.inf)
        chosen = np.nonzero(pending.any(axis=1))[0]
        if not len(chosen):
            return
        for row_ids, row_labels, rows in _chunks(paths):
            # A full window needs only what beats, or ties with, its last row.
            least = np.maximum(floor, np.where(pending, windows.scores[:, :, -1], np.inf)).min(axis=1)
            a, b, scores = pairs_over(anchors[chosen], rows, least[chosen])
            a = chosen[a]
            fits = ((labels[a] == row_labels[b]) == same_label) & (ids[a] != row_ids[b])
            a, b, scores = a[fits], b[fits], scores[fits]
            if len(a):
                windows.add(a, scores, row_ids[b], pending)
        pending &= ~(windows.scores[:, :, -1] >= floor)


def _mine(paths: list[str], dimensions: int, longest: float, positives: int, negatives: int, percent: tuple[int, int]):
    def block(batch: pa.Table) -> pa.RecordBatch:
        ids, labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
        anchors = _matrix(batch["vector"].combine_chunks(), dimensions)
        reach = np.ceil(np.sqrt((anchors ** 2).sum(axis=1, keepdims=True)) * longest) + 1
        near = _Windows(-reach, reach, positives)
        _search(paths, ids, labels, anchors, near, same_label=True)

        known = np.isfinite(near.scores[:, 0])
        score = np.where(known, near.scores[:, 0], 0).astype(np.int64)
        low, high = -(-score * percent[0] // 100), score * percent[1] // 100
        hard = _Windows(low.astype(np.float64), np.where(known, high, low - 1).astype(np.float64), negatives)
        _search(paths, ids, labels, anchors, hard, same_label=False)
        a, p, rank = np.nonzero(np.isfinite(hard.scores))
        return pa.RecordBatch.from_pydict({
            "anchor_id": ids[a], "positive_id": near.ids[a, 0, p], "rank": (rank + 1).astype(np.int32), "negative_id": hard.ids[a, p, rank],
            "positive_score": score[a, p], "negative_score": hard.scores[a, p, rank].astype(np.int64)})

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= ANCHOR_BLOCK:
                table = pa.Table.from_batches(held)
                yield block(table.slice(0, ANCHOR_BLOCK))
                held = table.slice(ANCHOR_BLOCK).to_batches()
        if sum(b.num_rows for b in held):
            yield block(pa.Table.from_batches(held))

    return mine


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   percent: tuple[int, int] = WINDOW_PERCENT, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The hardest negatives for each anchor and each of its nearest positives.

    `vectors` has vec_id, label and vector, an array of whole numbers. An anchor's
    positives are the `positives` other rows of its label with the highest scores. For
    each, the `negatives` best rows of other labels are returned whose score lies within
    `percent` of the positive's: anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score. Ties go to the smaller vec_id.

    Rows with a null in any of the three columns, or in the vector, take no part. Short
    vectors count as ending with zeros. Rows that repeat a vec_id are rows of their own,
    but never partners of each other. Vectors of 2 ** 26.5 or longer, whose scores couldn't
    be exact, raise an error.
    """
    spark = vectors.sparkSession
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    rows = saved(vectors.where(usable).select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
                                              F.col("vector").cast("array<double>").alias("vector"), anchor.alias("is_anchor")), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    dimensions, longest = rows.agg(F.max(F.size("vector")), F.max(square)).first()
    if not dimensions:
        dimensions, longest = 1, 0.0
    folder = new_run_dir(spark, "vector-chunks")
    files = saved(rows.select("vec_id", "label", "vector").mapInArrow(_write_chunks(folder, dimensions, chunk_rows), "path string, rows bigint"), "vector-files")
    paths = [r.path for r in files.orderBy("path").collect()]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (rows.where("is_anchor").select("vec_id", "label", "vector").repartition(tasks, "vec_id")
            .mapInArrow(_mine(paths, dimensions, longest ** 0.5, positives, negatives, percent),
                        "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"))

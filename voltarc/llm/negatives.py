"""Hard negatives for training text embeddings: vectors of another label that lie almost as close as the right ones.

Components are whole numbers after scaling, so inner products are exact.
Several candidates share one wide number: each is shifted to components of at
least zero and gets a field of bits of its own, and one multiplication for each
component of the anchor gives the products of all of them, which are then read
from their fields. Doubles hold such numbers exactly up to 2^53, and matrix
products of doubles are fast; larger components use Python's integers.

Anchors are searched a bounded part at a time against all vectors. Each task
keeps the best few vectors of every anchor in the part and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.grid import dense_ordinal
from ..session import ensure_checkpoint_dir

#: Anchors searched in one pass over all vectors.
ANCHORS_PER_PASS = 50_000
#: Scores beyond this size count as this size.
GREATEST_SCORE = 1 << 56
_ANCHOR_BLOCK, _ROW_BLOCK, _FIRST_ROWS = 256, 8192, 256
#: Vectors with a component of this size or more are multiplied apart from the others.
_WIDE = 1 << 12


def _packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    size = anchors.shape[1]
    if not anchors.size or not rows.size:
        return np.zeros((len(anchors), len(rows)), np.int64)
    low_a, low_r = (int(x.min()) for x in (anchors, rows))
    bound = size * (int(anchors.max()) - low_a) * (int(rows.max()) - low_r)
    width = max(1, bound.bit_length())
    fields = 52 // width if max(np.abs(anchors).max(), np.abs(rows).max()) < _WIDE else 0
    if not fields:
        anchors, rows = (np.array([[int(x) for x in v] for v in m], object).reshape(m.shape) for m in (anchors, rows))
        fields = 4
    anchors, rows = anchors - low_a, rows - low_r
    packed = rows[::fields].copy()
    for k in range(1, fields):
        part = rows[k::fields]
        packed[: len(part)] += part * (1 << (k * width))
    products = anchors @ packed.T
    whole = np.int64 if products.dtype == np.float64 else object
    products = products.astype(whole)
    out = np.empty((len(anchors), len(rows)), whole)
    for k in range(fields):
        out[:, k::fields] = (products[:, : len(rows[k::fields])] >> (k * width)) & ((1 << width) - 1)
    out += low_r * anchors.sum(1).astype(whole)[:, None] + (low_a * rows.sum(1).astype(whole) + size * low_a * low_r)[None, :]
    return np.clip(out, -GREATEST_SCORE, GREATEST_SCORE).astype(np.int64)


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The inner product of every anchor with every row; both hold whole numbers as doubles."""
    wide_a, wide_r = (np.abs(x).max(1, initial=0) >= _WIDE for x in (anchors, rows))
    if not wide_a.any() and not wide_r.any():
        return _packed_products(anchors, rows)
    out = np.empty((len(anchors), len(rows)), np.int64)
    for a in (wide_a, ~wide_a):
        for r in (wide_r, ~wide_r):
            out[np.ix_(a, r)] = _packed_products(anchors[a], rows[r])
    return out


def _matrix(vectors: pa.Array, size: int | None = None) -> np.ndarray:
    """Vectors as rows of 256 times their components, rounded down; cut or filled with zeros to ``size`` components."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.floor(256 * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    size = int(lengths.max(initial=0)) if size is None else size
    if (lengths == size).all():
        return flat.reshape(len(lengths), size)
    row = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lengths), size))
    out[row[at < size], at[at < size]] = flat[at < size]
    return out


class _Anchors:
    """A part of the anchors, and for each of them bounds of the scores to look for, one pair per slot."""

    def __init__(self, rows: pa.Table):
        rows = rows.combine_chunks()
        self.numbers, self.ids, self.labels = (rows.column(c).to_numpy() for c in ("number", "vec_id", "label"))
        self.vectors = _matrix(pa.concat_arrays(rows.column("embedding").chunks)) if rows.num_rows else np.empty((0, 0))
        self.bound(np.full((len(self.ids), 1), -GREATEST_SCORE), np.full((len(self.ids), 1), GREATEST_SCORE))

    def bound(self, low: np.ndarray, high: np.ndarray) -> None:
        self.low, self.high = low, high


class _Best:
    """The ``count`` best vectors so far of every anchor and slot: highest score first, then smallest id."""

    def __init__(self, anchors: _Anchors, count: int):
        self.anchors, self.count = anchors, count
        shape = (anchors.low.shape[1], len(anchors.ids), count)
        self.scores = np.full(shape, -GREATEST_SCORE - 1)
        self.ids = np.full(shape, np.iinfo(np.int64).max)

    def offer(self, of: np.ndarray, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray | None) -> None:
        """Takes in the scores of the anchors ``of`` (rows) with vectors (columns)."""
        for slot, (best, names) in enumerate(zip(self.scores, self.ids)):
            least = np.maximum(best[of, -1], self.anchors.low[of, slot])
            hit = (scores >= least[:, None]) & (scores <= self.anchors.high[of, slot][:, None])
            if allowed is not None:
                hit &= allowed
            a, r = np.nonzero(hit)
            found, name, a = scores[a, r], ids[r], of[a]
            better = (name != self.anchors.ids[a]) & ((found > best[a, -1]) | (name < names[a, -1]))
            a, found, name = a[better], found[better], name[better]
            if not len(a):
                continue
            touched = np.unique(a)
            a = np.r_[a, np.repeat(touched, self.count)]
            found, name = np.r_[found, best[touched].ravel()], np.r_[name, names[touched].ravel()]
            turn = np.lexsort((name, -found, a))
            a = a[turn]
            place = np.arange(len(a)) - np.searchsorted(a, a)
            kept = place < self.count
            best[a[kept], place[kept]], names[a[kept], place[kept]] = found[turn][kept], name[turn][kept]

    def rows(self) -> pa.RecordBatch:
        slot, a, place = np.nonzero(self.scores >= -GREATEST_SCORE)
        values = (self.anchors.numbers[a], slot.astype(np.int32), self.scores[slot, a, place], self.ids[slot, a, place])
        return pa.RecordBatch.from_arrays([*map(pa.array, values)], ["number", "slot", "score", "vec_id"])


def _search(vectors: DataFrame, anchors: _Anchors, same_label: bool, count: int) -> DataFrame:
    """For each anchor and slot the ``count`` best vectors of its label, or of other labels: ``number slot score vec_id place``."""
    spark = vectors.sparkSession
    sent = spark.sparkContext.broadcast(anchors)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = sent.value
        best = _Best(anchors, count)
        for batch in batches:
            labels, ids = (batch.column(c).to_numpy() for c in ("label", "vec_id"))
            rows = _matrix(batch.column("embedding"), anchors.vectors.shape[1])
            groups = [(np.flatnonzero(anchors.labels == x), np.flatnonzero(labels == x)) for x in np.unique(labels)] if same_label else [(np.arange(len(anchors.ids)), np.arange(len(ids)))]
            for of, members in groups:
                for k in range(0, len(of), _ANCHOR_BLOCK):
                    block = of[k : k + _ANCHOR_BLOCK]
                    # The first few rows raise the bar for all that follow.
                    for some in np.split(members, [_FIRST_ROWS, *range(_ROW_BLOCK, len(members), _ROW_BLOCK)]):
                        if len(some):
                            other = None if same_label else anchors.labels[block][:, None] != labels[some][None, :]
                            best.offer(block, inner_products(anchors.vectors[block], rows[some]), ids[some], other)
        yield best.rows()

    # As many tasks as run at once: each gives the best of all that it reads, so fewer rows are left to compare.
    found = vectors.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(look, "number long, slot int, score long, vec_id long")
    order = Window.partitionBy("number", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """The best vectors of other labels that score ``least_percent`` to ``most_percent`` % of an anchor's positive.

    ``vectors`` has ``vec_id label embedding``. Components count as 256 times their
    value, rounded down; a score is the inner product, a missing component counts
    as 0. An anchor's positives are the ``positives`` best other vectors of its
    label. Returns ``anchor_id positive_id rank negative_id positive_score
    negative_score``; higher scores come first, ties by smaller ``vec_id``.

    Rows with a null id, label or vector, or with a null or infinite component or
    NaN, take no part. Repeated rows count each, but no vector of the anchor's own
    id is its positive or negative.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    typed = [F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding"]
    numbered = dense_ordinal(vectors.where(is_anchor).select(*typed), "vec_id", "number").select("number", "vec_id", "label", "embedding")
    vectors = vectors.select(*typed)
    passes = -(-numbered.count() // ANCHORS_PER_PASS)
    found = [_mine_part(vectors, numbered.where(F.col("number").between(k * ANCHORS_PER_PASS, (k + 1) * ANCHORS_PER_PASS - 1)),
                        positives, negatives, least_percent, most_percent) for k in range(max(1, passes))]
    return reduce(DataFrame.union, found)


def _mine_part(vectors: DataFrame, part: DataFrame, positives: int, negatives: int, least_percent: int, most_percent: int) -> DataFrame:
    anchors = _Anchors(part.toArrow())
    right = _search(vectors, anchors, True, positives).select("number", (F.col("place") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    known = right.toArrow()
    # Without a positive, or with one below zero, the bounds leave nothing between them.
    low, high = np.full((2, len(anchors.ids), positives), GREATEST_SCORE)
    high -= 1
    turn = np.argsort(anchors.numbers)
    at = turn[np.searchsorted(anchors.numbers, known.column("number").to_numpy(), sorter=turn)], known.column("slot").to_numpy()
    score = known.column("positive_score").to_numpy()
    low[at], high[at] = -(-least_percent * score // 100), most_percent * score // 100
    anchors.bound(low, high)
    wrong = _search(vectors, anchors, False, negatives)
    return part.select("number", F.col("vec_id").alias("anchor_id")).join(right, "number").join(wrong, ["number", "slot"]).select(
        "anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score")).checkpoint()

"""Draws documents whose words look like a target text collection, by importance resampling on hashed n-grams.

Every run of one to three words falls into a hashed bucket. How much more
frequent a bucket is in the target than in the documents is its gain; the gains
of a document's runs add up to its weight, and seeded Gumbel noise turns a plain
choice of the highest scores into a draw without replacement. The scores are
written once. Counting jobs over them narrow the range that holds the last score
to be drawn until one value is left, so no row is sorted but the drawn ones.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.grid import dense_ordinal
from ..session import ensure_checkpoint_dir
from ..tables import table_path
from .text import LETTER_OR_DIGIT, LOWER, sums_by_row, text_blocks, word_spans

BUCKETS = 10_000
#: Each counting job cuts the range that holds the cutoff into this many parts.
_PARTS = 16
#: Words up to this many bytes are hashed together, longer ones one at a time.
_SHORT_WORD = 48


def _crc_step() -> np.ndarray:
    """What the CRC-32 polynomial makes of each byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_STEP = _crc_step()


def _shift_tables() -> list[np.ndarray]:
    """For k = 0, 1, ...: a CRC moved on by 2^k zero bytes, looked up by each of its four bytes."""
    crc = np.arange(256, dtype=np.uint32)[None, :] << (np.arange(4, dtype=np.uint32) * 8)[:, None]
    tables = [_STEP[crc & 0xFF] ^ (crc >> np.uint32(8))]
    while len(tables) < 31:
        tables.append(_look_up(tables[-1], tables[-1]))
    return tables


def _look_up(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 0xFF] ^ table[1][(crc >> 8) & 0xFF] ^ table[2][(crc >> 16) & 0xFF] ^ table[3][crc >> 24]


_SHIFTS = _shift_tables()


def _append(crc: np.ndarray, tail: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRCs of texts that end in a text of known CRC and length, given the CRCs of what comes before it."""
    crc = crc.copy()
    for k in range(int(length.max(initial=0)).bit_length()):
        some = np.flatnonzero(length >> k & 1)
        crc[some] = _look_up(_SHIFTS[k], crc[some])
    return crc ^ tail


def _word_crcs(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    length = end - begin
    crc = np.full(len(begin), 0xFFFFFFFF, np.uint32)
    left = np.flatnonzero(length <= _SHORT_WORD)
    k = 0
    while len(left := left[length[left] > k]):
        now = crc[left]
        crc[left] = _STEP[(now ^ data[begin[left] + k]) & 0xFF] ^ (now >> np.uint32(8))
        k += 1
    crc = ~crc
    for w in np.flatnonzero(length > _SHORT_WORD):
        crc[w] = zlib.crc32(data[begin[w] : end[w]])
    return crc


def run_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words before each text (one more than texts) and, for runs of 1, 2 and 3 words, the word each begins at and its bucket."""
    data = LOWER[data]
    begin, end, first = word_spans(data, offsets, LETTER_OR_DIGIT)
    crc, length = _word_crcs(data, begin, end), end - begin + 1
    blank = np.full(len(crc), zlib.crc32(b" "), np.uint32)
    after_blank = _append(blank, crc, length - 1)
    last = np.repeat(first[1:], np.diff(first))  # where the word's text ends
    found, at = [(np.arange(len(crc)), crc % BUCKETS)], np.arange(len(crc))
    for size in (2, 3):
        inside = at + size - 1 < last[at]
        at, crc = at[inside], crc[inside]
        crc = _append(crc, after_blank[at + size - 1], length[at + size - 1])
        found.append((at, crc % BUCKETS))
    return first, found


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many word runs of all texts fall into each bucket. What reaches the driver is one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for _, data, offsets in text_blocks(batches):
            for _, buckets in run_buckets(data, offsets)[1]:
                total += np.bincount(buckets, minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    for row in counted.collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent each bucket is in the target, one run added to every bucket."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1.0) * all_source / ((s + 1.0) * all_target) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def _noise(seed: int, doc_id: int | None) -> int:
    """Thousandths of a Gumbel variate, drawn by a hash of the seed and the id."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document."""
    sent = docs.sparkSession.sparkContext.broadcast(gains)
    names = ["doc_id", "n_words", "n_features", "weight", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            first, runs = run_buckets(data, offsets)
            features, weight = np.zeros(rows.num_rows, np.int64), np.zeros(rows.num_rows, np.int64)
            for at, buckets in runs:
                bounds = np.searchsorted(at, first)
                features += np.diff(bounds)
                weight += sums_by_row(sent.value[buckets], bounds)
            noise = np.array([_noise(seed, x) for x in rows.column("doc_id").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, (np.diff(first), features, weight, weight + noise))], names)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(score, ", ".join(f"{c} long" for c in names))


def nth_greatest(rows: DataFrame, value: str, n: int) -> tuple[int, int]:
    """The ``n``-th greatest value of a column of integers, and how many rows are greater. ``n`` counts from 1.

    Each job counts the rows in equal parts of the range that still holds the value.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    above = 0
    while low < high:
        step = -(-(high - low + 1) // _PARTS)
        inside = rows.where(F.col(value).between(low, high))
        part = F.expr(f"cast((cast({value} as decimal(20,0)) - {low}BD) div {step}BD as int)")
        counts = {r.part: r.n for r in inside.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
        part = _PARTS - 1
        while above + counts.get(part, 0) < n:
            above += counts.get(part, 0)
            part -= 1
        low, high = low + part * step, min(high, low + (part + 1) * step - 1)
    return low, above


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draws ``percent`` % of the documents of at least ``least_words`` words, those most like ``target`` preferred.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased. Returns ``doc_id``, ``n_features`` (word runs), ``weight``, ``score``
    and ``rank`` (1 for the highest score; null for documents not drawn) of every
    row. A null or empty text has no words, and weight 0. Equal scores rank by
    ``doc_id``; repeated rows count each. A row without ``doc_id`` is never drawn.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = score_documents(docs, gains, seed).checkpoint()
    eligible = scored.where((F.col("n_words") >= least_words) & F.col("doc_id").isNotNull())
    wanted = eligible.count() * percent // 100
    result = lambda rows, rank: rows.select("doc_id", "n_features", "weight", "score", rank.cast("long").alias("rank"))
    if not wanted:
        return result(scored, F.lit(None))
    score, above = nth_greatest(eligible, "score", wanted)
    doc_id, _ = nth_greatest(eligible.where(F.col("score") == score).withColumn("turned", F.bitwise_not("doc_id")), "turned", wanted - above)
    drawn = _drawn(score, ~doc_id, least_words)
    ranked = dense_ordinal(scored.where(drawn).withColumn("place", F.struct((-F.col("score")).alias("s"), "doc_id")), "place", "rank")
    # Repeated rows at the cutoff are alike in every column, so any of them may be the last one drawn.
    rank = F.when(F.col("rank") < wanted, F.col("rank") + 1)
    return result(ranked, rank).unionByName(result(scored.where(~drawn), F.lit(None)))


def _drawn(score: int, doc_id: int, least_words: int) -> Column:
    """True for rows up to the last place drawn, never null."""
    before = (F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") <= doc_id))
    return F.coalesce(before & (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull(), F.lit(False))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its likeness to the benchmark texts, and the twentieth of them drawn by it."""
    return resample(*(spark.read.parquet(table_path(folder, t)) for t in ("documents", "benchmark")))

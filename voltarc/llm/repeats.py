"""Removes passages that repeat an earlier document, found by fixed-block anchors.

Every document is cut into non-overlapping blocks of ``(width + 1) // 2``
words, and every rolling window of that size probes the blocks of all other
documents. A shared passage of ``width`` words always holds a whole block of
either document, so it cannot be missed. Only windows around a hit are then
extended: they are looked up at their full width, and runs of confirmed windows
are the maximal exact repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import table_path
from . import lookup
from .text import NOT_BLANK, covered, span_hashes, sums_by_row, text_blocks, window_hashes, window_starts, word_spans

_LAST = np.iinfo(np.int64).max


def _groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A sorting order, the first place of each group of equal values in it, and each place's group."""
    turn = np.argsort(values)
    new = np.r_[True, values[turn][1:] != values[turn][:-1]]
    return turn, np.flatnonzero(new), np.cumsum(new) - 1


def in_other_text(hashes: np.ndarray, ids: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Whether another text has the same window and one of the two is a block (lowest bit set)."""
    turn, first, group = _groups(hashes >> np.uint32(1))
    mine, block = ids[turn], (hashes[turn] & np.uint32(1)) > 0
    extremes = lambda x, y: (np.minimum.reduceat(x, first)[group] != mine) | (np.maximum.reduceat(y, first)[group] != mine)
    any_block = np.maximum.reduceat(block, first)[group]
    # Texts without a block count as the text itself, so that only blocks of others differ from it.
    low, high = np.where(block, mine, _LAST), np.where(block, mine, -_LAST)
    out = np.empty(len(hashes), bool)
    out[turn] = (any_block & extremes(low, high)) | (block & extremes(mine, mine))
    return out


def in_earlier_text(hashes: np.ndarray, ids: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Whether a text of smaller order has the same window."""
    turn, first, group = _groups(hashes)
    out = np.empty(len(hashes), bool)
    out[turn] = np.minimum.reduceat(orders[turn], first)[group] < orders[turn]
    return out


class _Windows:
    """The windows of a block of texts: anchors, and the full windows around those that were hit."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, width: int, buckets: int):
        self.data, self.offsets, self.width, self.buckets = data, offsets, width, buckets
        self.begin, self.end, self.first = word_spans(data, offsets, NOT_BLANK)
        self.words = span_hashes(data, self.begin, self.end)

    def bucket(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) % np.uint64(self.buckets)).astype(np.uint16 if self.buckets < 1 << 16 else np.uint32)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First word, text, bucket and packed hash of every rolling window of the size of a block."""
        size = (self.width + 1) // 2
        starts, rows = window_starts(self.first, size)
        hashes = window_hashes(self.words, size)[starts]
        is_block = (starts - self.first[rows]) % size == 0
        return starts, rows, self.bucket(hashes), (hashes.astype(np.uint32) & np.uint32(0xFFFFFFFE)) | is_block.astype(np.uint32)

    def extended(self, flagged: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The same for every full window that holds an anchor that was hit, with its whole hash."""
        starts, rows, buckets, _ = self.anchors()
        hit = np.zeros(len(self.words) + 1, np.int64)
        hit[1:][starts[lookup.flags_of(flagged, rows, buckets)]] = 1
        hits, inner = np.cumsum(hit), self.width - (self.width + 1) // 2 + 1
        starts, rows = window_starts(self.first, self.width)
        near = hits[starts + inner] > hits[starts]
        starts, rows = starts[near], rows[near]
        # The bucket comes from a hash of its own, so that equal hashes in one bucket agree in more than 64 bits.
        return starts, rows, self.bucket(window_hashes(~self.words, self.width)[starts]), window_hashes(self.words, self.width)[starts]


def _ids(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return rows.column("key").to_numpy(), rows.column("doc_id").cast(pa.int64()).fill_null(_LAST).to_numpy()


def remove_repeats(docs: DataFrame, width: int = 13) -> DataFrame:
    """Drops from each text every word in a ``width``-word window that also begins in a document of smaller ``doc_id``.

    Words are separated by ASCII white space. Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the kept words
    joined by one blank. A null or empty text has no words and an empty
    ``kept_text``. Rows without ``doc_id`` count as later than all others; rows
    of equal ``doc_id`` never remove each other's words. Other columns are ignored.
    """
    buckets = lookup.bucket_count(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))

    def ask_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            _, of, to, hashes = _Windows(data, offsets, width, buckets).anchors()
            yield from lookup.questions(of, to, hashes, *_ids(rows))

    def ask_extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            _, of, to, hashes = _Windows(data, offsets, width, buckets).extended(rows.column("anchors"))
            yield from lookup.questions(of, to, hashes, *_ids(rows))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            found = _Windows(data, offsets, width, buckets)
            starts, of, to, _ = found.extended(rows.column("anchors"))
            gone = covered(starts[lookup.flags_of(rows.column("repeats"), of, to)], width, len(found.words))
            text, bounds = _joined(found, ~gone)
            kept = pa.LargeStringArray.from_buffers(rows.num_rows, pa.py_buffer(bounds), pa.py_buffer(text)).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(found.first)), pa.array(sums_by_row(gone, found.first)), kept],
                ["doc_id", "n_words", "n_removed", "kept_text"])

    anchors = lookup.answers(texts.mapInArrow(ask_anchors, lookup.QUESTIONS), np.uint32, in_other_text)
    marked = texts.join(anchors.withColumnRenamed("flagged", "anchors"), "key", "left")
    repeats = lookup.answers(marked.mapInArrow(ask_extended, lookup.QUESTIONS), np.uint64, in_earlier_text)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept_text string"
    return marked.join(repeats.withColumnRenamed("flagged", "repeats"), "key", "left").mapInArrow(remove, schema)


def _joined(found: _Windows, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of each text's kept words joined by one blank, and the bounds of the texts."""
    begin, end = found.begin[kept], found.end[kept]
    rows = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))[kept]
    steps = np.zeros(len(found.data) + 2, np.int8)
    more = np.r_[rows[1:] == rows[:-1], False][: len(rows)]  # a blank follows unless it is the text's last kept word
    steps[begin] += 1
    np.subtract.at(steps, end + more, 1)
    keep = np.cumsum(steps[:-2], dtype=np.int8) > 0
    text = found.data.copy()
    text[end[more]] = 0x20
    return text[keep], np.r_[0, np.cumsum(keep, dtype=np.int64)][found.offsets]


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 13-word passages of earlier ones: word counts and a digest of what is kept."""
    kept = remove_repeats(spark.read.parquet(table_path(folder, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

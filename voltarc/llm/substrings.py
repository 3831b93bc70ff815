"""Removes byte strings that occur earlier in the corpus, by merging Burrows-Wheeler transforms.

Comparing all suffixes of a corpus in one place doesn't scale, so texts first
pick anchors: the least hash among the grams of each string. Equal strings have
equal anchors at the same offset. Only anchors that occur again matter, and
their surroundings (contexts) meet in one bucket. There, equal contexts are put
together, and the transforms of what remains are merged shard by shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import table_path
from . import lookup
from .leaks import suffix_array
from .text import covered, mix, span_hashes, sums_by_row, text_blocks, window_starts

_LAST = np.iinfo(np.int64).max
#: Letters of a shard whose suffixes are sorted together before the merge.
_SHARD_LETTERS = 1 << 16


def merged_groups(letters: np.ndarray, bounds: np.ndarray, depth: int) -> np.ndarray:
    """For every position of the strings between ``bounds``, the group of positions with the same next ``depth`` letters.

    Each string must end with a letter of its own, from 256 on. Every shard of strings gets its suffix order and
    transform (the letter before each suffix). Then the interleave of the shards is refined: one round sorts by two more letters, by dealing
    out the interleaved transform stably by them, and splits the groups whose letters or former groups differ. The place of a suffix
    that is alone in its group is final, and so is that of longer ones which end with it: later rounds leave them out.
    """
    cuts = [0]
    while cuts[-1] < len(bounds) - 1:
        cuts.append(max(cuts[-1] + 1, int(np.searchsorted(bounds, bounds[cuts[-1]] + _SHARD_LETTERS, "right")) - 1))
    before = np.arange(-1, len(letters) - 1)
    before[bounds[:-1]] = bounds[1:] - 1  # strings are cyclic
    orders = []
    for a, b in zip(cuts, cuts[1:]):
        part = letters[bounds[a] : bounds[b]]
        ranks = np.where(part < 256, part + 1, part - part[part >= 256].min(initial=1 << 30) + 257)
        orders.append(suffix_array(ranks, bounds[a : b + 1] - bounds[a], int(np.diff(bounds[a : b + 1]).max())) + bounds[a])
    suffixes = np.concatenate(orders)
    transform = np.minimum(letters[before[suffixes]], 256)
    row = np.empty(len(letters), np.int32 if len(letters) < 1 << 31 else np.int64)
    row[suffixes] = np.arange(len(letters))
    longer = row[before[suffixes]]  # where the suffix with one more letter stands in its shard
    end = 1 << 16
    pairs = np.where((transform < 256) & (transform[longer] < 256), transform[longer] << 8 | transform, end)
    single = (np.where(transform < 256, transform, end), longer)
    interleave, groups = np.arange(len(letters)), np.zeros(len(letters), row.dtype)
    for transform, longer in [single] * (depth % 2) + [(pairs, longer[longer])] * (depth // 2):
        letter = transform[interleave]
        plain = np.flatnonzero(letter < end)  # an end letter is always alone
        if not len(plain):
            return np.arange(len(letters))
        letter = letter[plain].astype(np.uint16)
        turn = np.argsort(letter, kind="stable")
        letter, turn = letter[turn], plain[turn]
        groups = groups[turn]
        new = np.r_[True, (letter[1:] != letter[:-1]) | (groups[1:] != groups[:-1]), True]
        shared = np.flatnonzero(~(new[1:] & new[:-1]))
        interleave, groups = longer[interleave[turn[shared]]], np.cumsum(new[:-1], dtype=row.dtype)[shared]
    out = np.arange(len(letters)) + len(letters) + 1
    out[suffixes[interleave]] = groups
    return out


class _Repeats:
    """What one length of strings needs: anchors of texts, and the verdict on their contexts."""

    def __init__(self, length: int, buckets: int):
        self.length, self.buckets = length, buckets
        self.gram = max(1, length // 3)
        self.span = length - self.gram + 1  # grams in a string, and most strings with one anchor
        self.record = np.dtype([("anchor", np.uint64), ("at", np.int64), ("strings", np.uint16), ("offset", np.uint16), ("text", np.uint8, self.span - 1 + length)])
        self.flag = np.dtype(f"V{(self.span + 7) // 8}")

    def anchors(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """First string, number of strings, text, bucket, hash and distance from the first string of every anchor."""
        starts, rows = window_starts(offsets, self.length)
        if not len(starts):
            return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint16), np.empty(0, np.uint64), np.empty(0, np.int64))
        begin = np.arange(len(data) - self.gram + 1)
        hashes = span_hashes(data, begin, begin + self.gram)
        least = (hashes & ~np.uint64(0xFFFFFFFF)) | begin.astype(np.uint64)  # the first of equal ones wins
        size = 1
        while size < self.span:
            step = min(size, self.span - size)
            least = np.minimum(least[:-step], least[step:])
            size += step
        anchor = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (rows[1:] != rows[:-1])])
        hashes = mix(hashes[anchor[new]])
        bucket = ((hashes >> np.uint64(32)) % np.uint64(self.buckets)).astype(np.uint16 if self.buckets < 1 << 16 else np.uint32)
        return starts[new], np.diff(np.r_[new, len(starts)]), rows[new], bucket, hashes, anchor[new] - starts[new]

    def contexts(self, data: np.ndarray, offsets: np.ndarray, flagged: pa.Array) -> tuple[np.ndarray, ...]:
        """The anchors that occur again, and their contexts as records."""
        starts, count, rows, bucket, hashes, offset = self.anchors(data, offsets)
        again = lookup.flags_of(flagged, rows, bucket)
        starts, count, rows, bucket, hashes = (x[again] for x in (starts, count, rows, bucket, hashes))
        offset = offset[again]
        out = np.zeros(len(starts), self.record)
        out["anchor"], out["at"], out["strings"], out["offset"] = hashes, starts - offsets[rows], count, offset
        size = self.record["text"].shape[0]
        following = np.lib.stride_tricks.sliding_window_view(np.r_[data, np.zeros(size, np.uint8)], size)
        out["text"] = following[starts] * (np.arange(size) < (count + self.length - 1)[:, None])
        return starts, count, rows, bucket, out

    def may_repeat(self, records: np.ndarray) -> np.ndarray:
        """Whether another context has the same anchor and the same half of what a string holds beside it.

        A string reaches beyond its anchor's gram by ``length - gram`` bytes, so by half of them on one side at least.
        """
        half, size = (self.length - self.gram + 1) // 2, records["text"].shape[1]
        out = np.zeros(len(records), bool)
        offset = records["offset"].astype(np.int64)
        for begin in (offset - half, offset + self.gram):
            whole = np.flatnonzero((begin >= 0) & (begin + half <= size))
            key = records["anchor"][whole]
            for k in range(half):
                key = mix(key + records["text"][whole, begin[whole] + k])
            out[whole] |= occurs_again(key, key, key)
        return out

    def judge(self, records: np.ndarray, ids: np.ndarray, orders: np.ndarray) -> np.ndarray:
        """For every context, a bit for each of its strings that also begins earlier."""
        texts, strings = records["text"], records["strings"].astype(np.int64)
        weights = np.random.default_rng(3).integers(0, (1 << 64) - 1, texts.shape[1], dtype=np.uint64)
        whole = np.zeros(len(records), np.uint64)
        for k, w in enumerate(weights):
            whole += mix(texts[:, k] + w)
        whole = mix(whole ^ mix(records["anchor"] + records["strings"]))
        turn = np.lexsort((records["at"], orders, whole))
        new = np.r_[True, whole[turn][1:] != whole[turn][:-1]]
        leader = np.empty(len(records), np.int64)
        leader[turn] = turn[np.flatnonzero(new)][np.cumsum(new) - 1]
        later = (orders != orders[leader]) | (records["at"] != records["at"][leader])
        bits = later[:, None] & (np.arange(self.flag.itemsize * 8) < strings[:, None])
        first = turn[new]
        mixed = first[self.may_repeat(records[first])]
        if len(mixed):
            sizes = strings[mixed] + self.length  # with the end letter
            bounds = np.r_[0, np.cumsum(sizes)]
            letters = np.empty(bounds[-1], np.int32)
            inside = np.arange(texts.shape[1]) < (sizes - 1)[:, None]
            ends = np.zeros(len(letters), bool)
            ends[bounds[1:] - 1] = True
            letters[~ends], letters[ends] = texts[mixed][inside], 256 + np.arange(len(mixed))
            groups = merged_groups(letters, bounds, self.length)
            owner = np.repeat(np.arange(len(mixed)), strings[mixed])
            k = np.arange(len(owner)) - np.repeat(np.cumsum(strings[mixed]) - strings[mixed], strings[mixed])
            group, order, at = groups[bounds[owner] + k], orders[mixed][owner], records["at"][mixed][owner] + k
            turn = np.lexsort((at, order, group))
            new = np.r_[True, group[turn][1:] != group[turn][:-1]]
            least = turn[np.flatnonzero(new)][np.cumsum(new) - 1]
            earlier = (order[turn] != order[least]) | (at[turn] != at[least])
            bits[mixed[owner[turn[earlier]]], k[turn[earlier]]] = True
        return np.packbits(bits, axis=1).ravel()


def occurs_again(hashes: np.ndarray, ids: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Whether the same hash stands anywhere else."""
    turn = np.argsort(hashes)
    same = np.r_[False, hashes[turn][1:] == hashes[turn][:-1], False]
    out = np.empty(len(hashes), bool)
    out[turn] = same[1:] | same[:-1]
    return out


def remove_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """Drops every byte covered by a string of ``length`` bytes that also starts earlier: in a smaller ``doc_id``, or before it in the same text.

    Texts count as UTF-8 and matches never cross them. Returns per row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (runs of removed bytes) and ``kept``, the remaining bytes. A null text is empty. Rows without ``doc_id`` count as
    later than all others; rows of equal ``doc_id`` count as one text for the order of starts.
    """
    buckets = lookup.bucket_count(docs.sparkSession)
    way = _Repeats(length, buckets)
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    ids = lambda rows: (rows.column("key").to_numpy(), rows.column("doc_id").cast(pa.int64()).fill_null(_LAST).to_numpy())

    def ask_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            _, _, of, to, hashes, _ = way.anchors(data, offsets)
            yield from lookup.questions(of, to, hashes.astype(np.uint32), *ids(rows))

    def ask_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            _, _, of, to, records = way.contexts(data, offsets, rows.column("anchors"))
            yield from lookup.questions(of, to, records, *ids(rows))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            starts, count, of, to, _ = way.contexts(data, offsets, rows.column("anchors"))
            flags = lookup.flags_of(rows.column("repeats"), of, to, way.flag)
            bits = np.unpackbits(flags.view(np.uint8).reshape(len(flags), -1), axis=1) if len(flags) else np.zeros((0, 1), np.uint8)
            context, k = np.nonzero(bits)
            gone = covered(starts[context] + k, length, len(data))
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            first = offsets[:-1][offsets[:-1] < offsets[1:]]
            begins[first] = gone[first]
            bounds = np.r_[0, np.cumsum(~gone)][offsets]
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), rows.num_rows, [None, pa.py_buffer(bounds), pa.py_buffer(data[~gone])]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array(sums_by_row(gone, offsets)), pa.array(sums_by_row(begins, offsets)), kept],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    anchors = lookup.answers(texts.mapInArrow(ask_anchors, lookup.QUESTIONS), np.uint32, occurs_again)
    marked = texts.join(anchors.withColumnRenamed("flagged", "anchors"), "key", "left")
    repeats = lookup.answers(marked.mapInArrow(ask_contexts, lookup.QUESTIONS), way.record, way.judge, way.flag)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    return marked.join(repeats.withColumnRenamed("flagged", "repeats"), "key", "left").mapInArrow(remove, schema)


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without strings of 100 bytes that occur earlier: sizes and a digest of what is kept."""
    kept = remove_repeated_bytes(spark.read.parquet(table_path(folder, "documents")))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

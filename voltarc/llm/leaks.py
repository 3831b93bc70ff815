"""Finds benchmark text in documents with suffix arrays.

Each block of documents is a shard with its own suffix array over words. Every
suffix of every benchmark item is looked up in it by binary search, which gives
all places where the item's next ``window`` words occur, and from there the
longest verbatim match. Words compare by their hashes, so any total order of
words serves and no shared vocabulary is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..tables import table_path
from .text import LETTER_OR_DIGIT, LOWER, covered, span_hashes, sums_by_row, text_blocks, text_bytes, word_spans

_RESULT = "n_words long, n_hit long, items array<string>, longest_match long, longest_at long, hits binary"
_ADDED = [x.split()[0] for x in _RESULT.split(", ")]

#: Matches are extended in lots of about this many.
_PAIRS = 1 << 19


@dataclass
class _Items:
    """Word hashes of a part of the benchmark, end to end, with each item's name and bounds."""

    names: np.ndarray
    words: np.ndarray
    first: np.ndarray


def _read_items(benchmark: DataFrame, part_bytes: int) -> Iterator[_Items]:
    """The benchmark in parts of at most ``part_bytes`` bytes of text, or one item."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("name"), "text").where("name is not null and text is not null")
    names, texts, size = [], [], 0

    def part() -> _Items:
        data, offsets = text_bytes(pa.array(texts, pa.large_string()))
        data = LOWER[data]
        begin, end, first = word_spans(data, offsets, LETTER_OR_DIGIT)
        return _Items(np.array(names), span_hashes(data, begin, end), first)

    for name, text in rows.toLocalIterator():
        if size and size + len(text.encode()) > part_bytes:
            yield part()
            names, texts, size = [], [], 0
        names.append(name)
        texts.append(text)
        size += len(text.encode())
    if texts:
        yield part()


def suffix_array(words: np.ndarray, first: np.ndarray, depth: int) -> np.ndarray:
    """Word positions in the order of the suffixes beginning there, compared over at least ``depth`` words.

    ``words`` are ranks from 1; a text's end sorts before any word. Each pass
    triples the compared length by sorting on the ranks of three neighbours, and
    only suffixes that are still tied take part in it.
    """
    size = len(words)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(size)  # words up to the end of the text
    rank, order, reach = words.astype(np.uint64), np.arange(size), 1
    tied = np.arange(size)
    while True:
        padded = np.r_[rank, np.zeros(1, np.uint64)]
        part = lambda k: np.where(left[tied] > k, padded[np.minimum(tied + k, size)], np.uint64(0))
        bits = np.uint64(int(rank.max()).bit_length() if size else 1)
        if 3 * int(bits) <= 64:
            key, grown = (padded[tied] << bits | part(reach)) << bits | part(2 * reach), 3
        else:
            key, grown = padded[tied] << bits | part(reach), 2
        # Suffixes that no longer tie keep their places; the tied ones are sorted within theirs.
        turn = np.argsort(key)
        places = np.sort(rank[tied]) if reach > 1 else None
        tied, key = tied[turn], key[turn]
        new = np.r_[True, key[1:] != key[:-1]] if len(key) else np.zeros(0, bool)
        if places is None:
            slots = np.arange(len(tied))
        else:
            group = np.r_[True, places[1:] != places[:-1]] if len(places) else np.zeros(0, bool)
            at = np.flatnonzero(group)
            slots = places.astype(np.int64) - 1 + np.arange(len(places)) - np.repeat(at, np.diff(np.r_[at, len(places)]))
        order[slots] = tied
        starts = np.flatnonzero(new)
        sizes = np.diff(np.r_[starts, len(tied)])
        rank = rank.copy()
        rank[tied] = np.repeat(slots[starts] + 1, sizes).astype(np.uint64)
        tied = tied[np.repeat(sizes > 1, sizes)]
        reach *= grown
        if reach >= depth or not len(tied):
            return order


class _Shard:
    """The words of a block of documents and their suffix array."""

    def __init__(self, words: np.ndarray, first: np.ndarray, depth: int):
        self.known, ranks = np.unique(words, return_inverse=True)
        self.words = np.r_[ranks + 1, 0].astype(np.int64)
        self.last = np.repeat(first[1:], np.diff(first))
        self.order = suffix_array(self.words[:-1], first, depth)

    def ranks(self, words: np.ndarray) -> np.ndarray:
        """This shard's ranks of other words; -1 where it lacks the word."""
        at = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        return np.where(self.known[at] == words, at + 1, -1)

    def common(self, at: np.ndarray, query: np.ndarray, start: np.ndarray, limit: np.ndarray, known: int = 0) -> np.ndarray:
        """How many words the suffixes at ``at`` and the query's at ``start`` share, up to ``limit``; they share the first ``known``."""
        length = np.full(len(at), known)
        live = np.flatnonzero((limit > known) & (at < len(self.last)))
        while len(live):
            k = length[live]
            same = (at[live] + k < self.last[at[live]]) & (self.words[at[live] + k] == query[start[live] + k])
            live = live[same]
            length[live] += 1
            live = live[length[live] < limit[live]]
        return length

    def bound(self, query: np.ndarray, start: np.ndarray, width: np.ndarray, after: bool) -> np.ndarray:
        """Binary search: the first place whose suffix isn't less (or, ``after``, is greater) over ``width`` words."""
        low, high = np.zeros(len(start), np.int64), np.full(len(start), len(self.order))
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            at, begin = self.order[middle], start[open_]
            k = self.common(at, query, begin, width[open_])
            equal = k == width[open_]
            k = np.minimum(k, width[open_] - 1)
            own = np.where(at + k < self.last[at], self.words[at + k], 0)
            up = np.where(equal, after, own < query[begin + k])
            low[open_], high[open_] = np.where(up, middle + 1, low[open_]), np.where(up, high[open_], middle)
        return low


def _search(words: np.ndarray, first: np.ndarray, items: _Items, window: int) -> tuple[np.ndarray, ...]:
    """Which document words lie in item windows, and for each document and item that share one, places of matches.

    These are the first word, the item and the length of each match, the longest among them. A match that could begin
    one word earlier is part of a longer one and is left out, so a run of equal words costs its length, not its square.
    """
    lengths = np.diff(items.first)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    left = np.repeat(items.first[1:], lengths) - np.arange(len(owner))
    width = np.minimum(window, lengths[owner])
    shard = _Shard(words, first, int(lengths.max(initial=1)))
    query = shard.ranks(items.words)
    unknown = np.r_[0, np.cumsum(query < 0)]
    start = np.flatnonzero(left >= width)
    start = start[unknown[start + width[start]] == unknown[start]]
    low, high = (shard.bound(query, start, width[start], after) for after in (False, True))
    start, low, high = (x[low < high] for x in (start, low, high))
    # The word before each place: 0 where a document begins, and a rank that no document has where an item begins.
    before = np.r_[0, shard.words[:-2]]
    before[first[:-1][np.diff(first) > 0]] = 0
    ranks = len(shard.known) + 2
    asked = np.where((left[start] < lengths[owner[start]]) & (query[start - 1] > 0), query[start - 1], ranks - 1)
    hit, found = np.zeros(len(words), bool), [np.empty((3, 0), np.int64)]
    for w in np.unique(width[start]):
        mine = np.flatnonzero(width[start] == w)
        lows, one, group = np.unique(low[mine], return_index=True, return_inverse=True)  # equal windows share their places
        sizes = high[mine][one] - lows
        ends = np.cumsum(sizes)
        at = shard.order[np.arange(ends[-1]) + np.repeat(lows - ends + sizes, sizes)]
        hit |= covered(at, int(w), len(words))
        key = np.repeat(np.arange(len(lows)) * ranks, sizes) + before[at]
        turn = np.argsort(key)
        at, key = at[turn], key[turn]
        same = group * ranks + asked[mine]
        # Of the places of its window, each item word takes those before and after the ones with the same word before them.
        begin = np.r_[(ends - sizes)[group], np.searchsorted(key, same, "right")]
        count = np.r_[np.searchsorted(key, same), ends[group]] - begin
        source = np.r_[start[mine], start[mine]]
        for part in np.split(np.arange(len(count)), np.flatnonzero(np.diff(np.cumsum(count) // _PAIRS)) + 1):
            n = count[part]
            place = at[np.arange(n.sum()) + np.repeat(begin[part] - np.cumsum(n) + n, n)]
            item = np.repeat(source[part], n)
            found.append(_longest(first, place, owner[item], shard.common(place, query, item, left[item], int(w))))
    return hit, *np.concatenate(found, axis=1)


def _longest(first: np.ndarray, at: np.ndarray, item: np.ndarray, match: np.ndarray) -> np.ndarray:
    """Place, item and length of the longest match, the first of equal ones, for each document and item."""
    doc = np.searchsorted(first, at, "right")
    turn = np.lexsort((at, -match, item, doc))
    doc, rows = doc[turn], np.stack([at, item, match])[:, turn]
    return rows[:, np.r_[True, (doc[1:] != doc[:-1]) | (rows[1, 1:] != rows[1, :-1])][: len(at)]]


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, keep: list[str] | None = None,
               part_bytes: int = 16 << 20) -> DataFrame:
    """Marks the document words that lie in a verbatim occurrence of ``window`` consecutive words of a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased. An item of fewer words counts as one window, one without words
    or without ``item_id`` as none; a null text has no words. ``keep`` names the
    columns of ``docs`` to return (all by default; the added ones replace any of
    the same name). Added are ``n_words``, ``n_hit``, ``items`` (sorted ids of items
    that occur), ``longest_match`` and ``longest_at`` (words of the longest
    verbatim match, and the document word where it begins; null without one) and
    ``hits`` (a bit for each word).

    The benchmark is sent to the executors in parts of at most ``part_bytes``
    bytes of text. Each further part takes one more pass, written out between.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in _ADDED]
    parts = list(_read_items(benchmark, part_bytes)) or [_Items(np.empty(0, str), np.empty(0, np.uint64), np.zeros(1, np.int64))]
    if len(parts) > 1:
        ensure_checkpoint_dir(docs.sparkSession)
    state = docs.select(*dict.fromkeys([*keep, "text"]))
    for number, items in enumerate(parts):
        last = number == len(parts) - 1
        state = _pass(state, items, window, [*dict.fromkeys(keep if last else [*keep, "text"])], number > 0)
        if not last:
            state = state.checkpoint()
    return state


def _pass(docs: DataFrame, items: _Items, window: int, keep: list[str], resumed: bool) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(items)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in keep), *_marks(rows, data, offsets, sent.value, window, resumed)], [*keep, *_ADDED])

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep), _RESULT])
    return docs.mapInArrow(mark, schema)


def _marks(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, items: _Items, window: int, resumed: bool) -> list[pa.Array]:
    data = LOWER[data]
    begin, end, first = word_spans(data, offsets, LETTER_OR_DIGIT)
    count, size = rows.num_rows, len(begin)
    none = np.empty(0, np.int64)
    search = size and len(items.words)
    hit, at, item, match = _search(span_hashes(data, begin, end), first, items, window) if search else (np.zeros(size, bool), none, none, none)
    owner = np.searchsorted(first, at, "right") - 1
    names = [set() for _ in range(count)]
    for pair in np.unique(owner * max(1, len(items.names)) + item):
        names[pair // len(items.names)].add(str(items.names[pair % len(items.names)]))
    longest: list[tuple[int, int] | None] = [None] * count
    best = np.lexsort((at, -match, owner))
    for k in best[np.flatnonzero(np.r_[True, owner[best][1:] != owner[best][:-1]])] if len(best) else ():
        longest[owner[k]] = (int(match[k]), int(at[k] - first[owner[k]]))
    if resumed:
        for r, (bits, known, length, place) in enumerate(zip(*(rows.column(c).to_pylist() for c in ("hits", "items", "longest_match", "longest_at")), strict=True)):
            words = slice(first[r], first[r + 1])
            hit[words] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=first[r + 1] - first[r]) > 0
            names[r].update(known)
            if length and (longest[r] is None or length > longest[r][0]):
                longest[r] = (length, place)
    bits = [np.packbits(hit[first[r] : first[r + 1]]).tobytes() for r in range(count)]
    return [pa.array(np.diff(first)), pa.array(sums_by_row(hit, first)), pa.array([sorted(x) for x in names], pa.list_(pa.string())),
            pa.array([x and x[0] for x in longest], pa.int64()), pa.array([x and x[1] for x in longest], pa.int64()), pa.array(bits, pa.binary())]


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten or more consecutive words of a benchmark item, how many words, and of which items."""
    docs, benchmark = (spark.read.parquet(table_path(folder, t)) for t in ("documents", "benchmark"))
    found = find_leaks(docs, benchmark, keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        "longest_match", "longest_at")

"""Byte-level BPE encoding and decoding with a vocabulary file of the ``tokenizers`` format.

Words that a task has not met yet are merged together: an index maps each pair
of neighbouring symbols to all its positions in those words, and the pairs are
merged in ascending order of rank, each at all its positions at once, which
updates only the lists of the neighbouring pairs.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import table_path
from .text import SMALL_BLOCK_BYTES, text_blocks

#: How the byte-level pre-tokenizer splits text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for texts of ASCII characters only, which are split faster so.
ASCII_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
#: A task remembers the ids of words up to this many bytes, and forgets them when it ends.
REMEMBERED_BYTES = 48 << 20
#: What Python needs to hold a word and its ids, beside their characters.
_WORD_BYTES = 220


def _byte_of_character() -> dict[str, int]:
    """The vocabulary writes printable Latin-1 bytes as themselves and the others as characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """Merge ranks, token ids and token bytes of one vocabulary file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, added = spec["model"], spec["added_tokens"]
        if model["type"] != "BPE" or spec["normalizer"] or spec["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
            raise ValueError("not a byte-level BPE vocabulary without normalizer and prefix space")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens that take in white space or whole words are not supported")
        byte = _byte_of_character()
        ids = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {(ids[a], ids[b]): k for k, (a, b) in enumerate(merges)}
        self.pairs = [(ids[a], ids[b], ids[a + b]) for a, b in merges]
        self.of_byte = [0] * 256
        for c, b in byte.items():
            self.of_byte[b] = ids[c]
        self.added = {t["content"]: t["id"] for t in added}
        tokens = {i: bytes(byte[c] for c in t) for t, i in ids.items()} | {i: t.encode() for t, i in self.added.items()}
        table = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.lengths = np.array([len(t) for t in table], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(table), np.uint8)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if added else None
        self.forget()

    def forget(self) -> None:
        """Frees the words met so far; workers outlive their tasks."""
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def merge(self, words: Iterable[str]) -> Iterator[bytes]:
        """The ids of each word as 32-bit integers, by one pass over the pairs of all words in ascending order of rank."""
        ids, bounds = [-1], [1]
        for word in words:
            ids += map(self.of_byte.__getitem__, word.encode())
            ids.append(-1)  # no pair crosses it
            bounds.append(len(ids))
        before, after = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
        places: dict[int, list[int]] = defaultdict(list)
        rank_of = self.ranks.get
        for k, pair in enumerate(zip(ids, ids[1:])):
            if (rank := rank_of(pair)) is not None:
                places[rank].append(k)
        waiting = list(places)
        heapq.heapify(waiting)

        def found(rank: int | None, at: int) -> None:
            if rank is not None:
                if rank not in places:
                    heapq.heappush(waiting, rank)
                places[rank].append(at)

        while waiting:
            rank = heapq.heappop(waiting)
            left, right, merged = self.pairs[rank]
            positions = places.pop(rank)
            for k in sorted(positions) if left == right else positions:  # only such pairs can overlap; the leftmost wins
                if ids[k] != left or ids[j := after[k]] != right:
                    continue  # another merge took one of the two
                ids[k], ids[j] = merged, -2
                start, end = before[k], after[j]
                after[k], before[end] = end, k
                found(rank_of((ids[start], merged)), start)
                found(rank_of((merged, ids[end])), k)
        flat = np.array(ids, np.int32)
        kept = flat != -2
        cuts = np.r_[0, np.cumsum(kept)][bounds] * 4
        data = flat[kept].tobytes()
        return (data[a : b - 4] for a, b in zip(cuts.tolist(), cuts[1:].tolist()))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers. Strings of added tokens in a text become these tokens."""
        split = []
        for text in texts:
            words = (ASCII_WORD if text.isascii() else WORD).findall
            split.append([part if k % 2 else words(part) for k, part in enumerate(self.marks.split(text) if self.marks else [text])])
        met = set(chain.from_iterable(part for parts in split for part in parts[::2]))
        new = [w for w in met if w not in self.known]
        needed = sum(map(len, new)) * 3 + len(new) * _WORD_BYTES
        if self.known and self.known_bytes + needed > REMEMBERED_BYTES:
            self.forget()
            new = list(met)
            needed = sum(map(len, new)) * 3 + len(new) * _WORD_BYTES
        self.known.update(zip(new, self.merge(new)))
        self.known_bytes += needed
        known = self.known.__getitem__
        mark = lambda part: self.added[part].to_bytes(4, "little")
        return [b"".join(mark(part) if k % 2 else b"".join(map(known, part)) for k, part in enumerate(parts)) for parts in split]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Texts of lists of ids that lie end to end. Bytes that are no UTF-8 become U+FFFD."""
        lengths = self.lengths[ids]
        ends = np.r_[0, np.cumsum(lengths)]
        data = self.bytes[np.repeat(self.starts[ids] - ends[:-1], lengths) + np.arange(ends[-1])]
        bounds = ends[offsets]
        texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(bounds), pa.py_buffer(data))
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            texts = pa.array([data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])], pa.string())
        return texts.cast(pa.string())


@lru_cache(2)
def _vocabulary(definition_file: str) -> Vocabulary:
    with open(SparkFiles.get(definition_file), encoding="utf-8") as f:
        return Vocabulary(f.read())


def _ship(spark: SparkSession, vocabulary_file: str) -> str:
    """Sends the file to every executor, also to those that start later; returns its name there."""
    spark.sparkContext.addFile(vocabulary_file)
    return vocabulary_file.rstrip("/").rpartition("/")[2]


def encode(docs: DataFrame, vocabulary_file: str, keep: list[str], restore: bool = False) -> DataFrame:
    """The columns ``keep`` of each document and ``ids``, the tokens of its whole text. A null text has none.

    With ``restore`` the same task decodes them at once, into ``restored``, which spares a second pass through Python.
    """
    name = _ship(docs.sparkSession, vocabulary_file)
    added = {"ids": "array<int>"} | ({"restored": "string"} if restore else {})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(name)
        try:
            for rows, _, _ in text_blocks(batches, limit=SMALL_BLOCK_BYTES):
                ids = vocabulary.encode([x or "" for x in rows.column("text").to_pylist()])
                offsets = np.r_[0, np.cumsum([len(x) // 4 for x in ids])].astype(np.int32)
                flat = np.frombuffer(b"".join(ids), np.int32)
                made = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))]
                if restore:
                    made.append(vocabulary.decode(flat, offsets))
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in keep), *made], [*keep, *added])
        finally:
            vocabulary.forget()

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep), *(f"{c} {kind}" for c, kind in added.items())])
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, schema)


def decode(tokens: DataFrame, vocabulary_file: str) -> DataFrame:
    """Replaces the column ``ids`` by ``text``, the text that these tokens stand for. Null ids give an empty text."""
    name = _ship(tokens.sparkSession, vocabulary_file)
    keep = [c for c in tokens.columns if c != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                rows = batch.slice(row, 500)
                ids = rows.column("ids")
                offsets = np.r_[0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy())]
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in keep), _vocabulary(name).decode(ids.flatten().to_numpy(), offsets)], [*keep, "text"])

    schema = ", ".join([*(f"`{c}` {tokens.schema[c].dataType.simpleString()}" for c in keep), "text string"])
    return tokens.mapInArrow(run, schema)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenized_documents(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token counts of every document, and digests of its ids and of the text decoded from them.

    ``vocabulary_file`` defaults to ``byte_bpe_50k.json`` in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    file = vocabulary_file or default_vocabulary()
    tokens = encode(spark.read.parquet(table_path(folder, "documents")), file, ["doc_id"], restore=True)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                         F.sha2("restored", 256).alias("decoded_sha256"))

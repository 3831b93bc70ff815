"""Near-duplicate documents by b-bit MinHash.

Documents with equal shingle sets are put together first. For the distinct sets,
bands of minima propose candidates: those with an equal band form a bucket. Each
bucket's sets are compared where they meet. Packed low bits of the minima
estimate the similarity, what passes is confirmed on the full sets, and only
links that join two groups are returned. Large buckets are cut into blocks of
bounded size that share one member, the hub; afterwards only members outside the
bucket's main group still have to meet the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, new_run_folder
from ..tables import table_path
from .text import LOWER, NOT_BLANK, mix, span_hashes, text_blocks, text_bytes, window_hashes, window_starts, word_spans

#: 32 bands of 4 minima: a pair of similarity 0.75 shares none of them with probability 5e-6.
BANDS, BAND_ROWS = 32, 4
_BITS = 4
_PACKED = BANDS * BAND_ROWS * _BITS // 64
_MULTIPLIERS, _MASKS = np.random.default_rng(7).integers(0, 1 << 32, (2, BANDS * BAND_ROWS), dtype=np.uint32) | np.uint32(1)
#: An estimate this far below the threshold is over five standard errors off.
_MARGIN = 0.22
#: Sets and shingles that a block of a bucket holds on average, at most.
_BLOCK_SETS, _BLOCK_SHINGLES = 256, 1 << 20
#: Bytes of each shingle hash that travel to the buckets.
_HASH_BYTES = 5


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes of the distinct word shingles of each text, in order. Texts of fewer words have one shingle, those of none none."""
    data = LOWER[data]
    begin, end, first = word_spans(data, offsets, NOT_BLANK)
    words, counts = span_hashes(data, begin, end), np.diff(first)
    starts, rows = window_starts(first, width)
    hashes = [window_hashes(words, width)[starts]]
    rows = [rows]
    for size in range(1, width):
        short = np.flatnonzero(counts == size)
        if len(short):
            rows.append(short)
            hashes.append(mix(window_hashes(words, size)[first[short]] + np.uint64(size)))
    rows, hashes = np.concatenate(rows), np.concatenate(hashes)
    turn = np.argsort(hashes)
    turn = turn[np.argsort(rows[turn].astype(np.uint16), kind="stable")]
    rows, hashes = rows[turn], hashes[turn]
    new = np.r_[True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])][: len(rows)]
    return rows[new], hashes[new]


def _set_hashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each set of shingle hashes."""
    total = np.r_[np.uint64(0), np.cumsum(mix(hashes + np.uint64(99)))]
    return (total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per document: size and hash of its shingle set, packed low bits of its minima, and its bands."""
    names = ["doc_id", "n_shingles", "set_hash", "bits", "bands"]

    def lists(values: np.ndarray) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(pa.array(values.view(np.int64).ravel()), values.shape[1]).cast(pa.list_(pa.int64()))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            owner, hashes = shingle_sets(data, offsets, width)
            bounds = np.searchsorted(owner, np.arange(rows.num_rows + 1))
            sizes = np.diff(bounds)
            filled = np.flatnonzero(sizes)
            minima = np.zeros((BANDS * BAND_ROWS, rows.num_rows), np.uint32)
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            if len(filled):
                for k in range(len(minima)):
                    minima[k, filled] = np.minimum.reduceat((short ^ _MASKS[k]) * _MULTIPLIERS[k], bounds[filled])
            spread = mix(minima.T.astype(np.uint64) + np.uint64(1))
            low = (spread & np.uint64((1 << _BITS) - 1)).reshape(rows.num_rows, _PACKED, 64 // _BITS)
            bits = np.bitwise_or.reduce(low << (np.arange(64 // _BITS, dtype=np.uint64) * np.uint64(_BITS)), axis=2)
            bands = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(rows.num_rows, 0)
            for k in range(BAND_ROWS):
                bands = mix(bands * np.uint64(31) + spread[:, k::BAND_ROWS])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sizes), pa.array(_set_hashes(hashes, bounds)), lists(bits), lists(bands)], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {kind}, n_shingles long, set_hash long, bits array<long>, bands array<long>")


def estimated_similarity(bits: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Share of equal minima by their packed low bits, corrected for those that are equal by chance."""
    differ = bits ^ others
    differ |= differ >> np.uint64(1)
    differ |= differ >> np.uint64(2)
    unequal = np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(axis=1, dtype=np.int64)
    chance = 2.0**-_BITS
    return (1 - unequal / (BANDS * BAND_ROWS) - chance) / (1 - chance)


def _likely(members: DataFrame, percent: int) -> DataFrame:
    """Members of cells for which the packed bits of another one of their cell, of another label, promise enough similarity.

    ``members`` has ``node``, ``set_hash``, ``bits``, ``label`` and ``cell``. Only these few bytes of a set travel to its cells.
    """

    def compare(cell: pa.Table) -> pa.Table:
        group = cell.column("label").to_numpy()
        bits = cell.column("bits").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(group), _PACKED)
        likely = np.zeros(len(group), bool)
        for k in range(len(group) - 1):
            similar = (group[k + 1 :] != group[k]) & (estimated_similarity(bits[k], bits[k + 1 :]) >= percent / 100 - _MARGIN)
            likely[k] |= similar.any()
            likely[k + 1 :] |= similar
        return cell.select(["node", "set_hash", "bits", "label", "cell"]).filter(pa.array(likely))

    return members.groupBy("cell").applyInArrow(compare, "node long, set_hash long, bits array<long>, label long, cell long")


def _links(docs: DataFrame, placed: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join the groups of similar sets which meet in a cell.

    ``placed`` has ``node``, ``set_hash``, ``bits``, ``label`` (sets of equal label are joined already) and ``cells``.
    """

    def add_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            owner, hashes = shingle_sets(data, offsets, width)
            bounds = np.searchsorted(owner, np.arange(rows.num_rows + 1))
            cut = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES])
            sets = pa.Array.from_buffers(pa.binary(), rows.num_rows, [None, pa.py_buffer((bounds * _HASH_BYTES).astype(np.int32)), pa.py_buffer(cut)])
            meant = _set_hashes(hashes, bounds) == rows.column("set_hash").to_numpy()  # a doc_id can have several texts
            names = ["node", "label", "bits", "cells"]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in names), sets], [*names, "shingles"]).filter(pa.array(meant))

    def join_groups(cell: pa.Table) -> pa.Table:
        nodes, group = cell.column("node").to_numpy(), cell.column("label").to_numpy().copy()
        bits = cell.column("bits").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(nodes), _PACKED)
        sets = cell.column("shingles").to_pylist()
        sizes = np.array([len(x) // _HASH_BYTES for x in sets])
        hashes = np.zeros((sizes.sum(), 8), np.uint8)
        hashes[:, :_HASH_BYTES] = np.frombuffer(b"".join(sets), np.uint8).reshape(-1, _HASH_BYTES)
        _, shingles = np.unique(hashes.view(np.uint64).ravel(), return_inverse=True)
        sets = np.split(shingles, np.cumsum(sizes)[:-1])
        inside = np.zeros(len(shingles), bool)
        a, b = [], []
        for k in range(len(nodes) - 1):
            others = k + 1 + np.flatnonzero(group[k + 1 :] != group[k])
            others = others[estimated_similarity(bits[k], bits[others]) >= percent / 100 - _MARGIN]
            if not len(others):
                continue
            inside[sets[k]] = True
            both = np.array([np.count_nonzero(inside[sets[j]]) for j in others])
            inside[sets[k]] = False
            similar = others[100 * both >= percent * (sizes[k] + sizes[others] - both)]
            joined, first = np.unique(group[similar], return_index=True)
            a += [nodes[k]] * len(first)
            b += nodes[similar[first]].tolist()
            group[np.isin(group, joined)] = group[k]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    texts = docs.join(placed, docs["doc_id"] == placed["node"]).select("node", "set_hash", "label", "bits", "cells", "text")
    sets = texts.mapInArrow(add_sets, "node long, label long, bits array<long>, cells array<long>, shingles binary")
    return sets.select("node", "label", "bits", "shingles", F.explode("cells").alias("cell")).groupBy("cell").applyInArrow(join_groups, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node that it reaches over links ``a``, ``b``; nodes without links are left out.

    Alternates large-star and small-star steps, which hang nodes onto ever smaller neighbours, until nothing changes.
    """
    smaller = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links, seen = smaller(links).checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).union(links.select("b", "b").distinct())
        seen = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        least = least.repartition("a")  # a shuffle of its own lets Spark split the join where a node has very many links
        links = smaller(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least))
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = smaller(links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)).checkpoint()


def near_duplicates(docs: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """Groups documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent`` %.

    Words are separated by ASCII white space, A-Z lower-cased; a text of fewer words is one shingle. Returns per row
    ``doc_id`` (a long), ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over links) and ``kept``, true for that document.
    Texts without words are linked with nothing. Rows of equal ``doc_id`` count as one document; rows without one stay
    alone, with a null ``component_id``, and are kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = _sketches(docs, width).checkpoint()
    real = sketches.where("n_shingles > 0 and doc_id is not null")
    sets = real.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("node"), F.min_by("bits", "doc_id").alias("bits"), F.min_by("bands", "doc_id").alias("bands")).checkpoint()
    member = sets.select("node", "set_hash", "n_shingles", F.explode("bands").alias("band"))
    buckets = member.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node", "set_hash")).alias("members"), F.min("node").alias("hub"), F.sum("n_shingles").alias("size")).where("n > 1")
    buckets = buckets.groupBy("n", "members").agg(F.min(F.struct("band", "hub", "size")).alias("x"))  # one of those with the same members
    blocks = F.ceil(F.greatest(F.col("n") / _BLOCK_SETS, F.col("x.size") / _BLOCK_SHINGLES))
    live = member.join(buckets.select("x.band", "x.hub", blocks.alias("blocks")), "band").withColumn("block", F.expr("pmod(xxhash64(node), blocks)")).drop("n_shingles").checkpoint()

    def compared(cells: DataFrame, labels: DataFrame | None) -> DataFrame:
        members = cells.distinct().join(sets.select("node", "set_hash", "bits"), ["node", "set_hash"])
        members = members.withColumn("label", F.col("node")) if labels is None else members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        likely = _likely(members.select("node", "set_hash", "bits", "label", "cell"), percent)
        placed = likely.groupBy("node", "set_hash").agg(F.collect_set("cell").alias("cells"), F.first("bits").alias("bits"), F.first("label").alias("label"))
        candidates = f"{new_run_folder(docs.sparkSession, 'candidates')}/sets"
        placed.write.parquet(candidates)
        # Read back, the list has a known size: Spark broadcasts it if it is small, and then no text moves.
        return _links(docs, docs.sparkSession.read.parquet(candidates), width, percent).checkpoint()

    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    cell = F.xxhash64("band", "p", "q").alias("cell")
    first = live.select("*", F.lit(0).alias("p"), F.col("block").alias("q")).where("node != hub").union(live.where("node = hub").select("*", F.lit(0), every("blocks")))
    links = compared(first.select("node", "set_hash", cell), None)
    labels = components(links)
    cut = live.where("blocks > 1")
    if not cut.isEmpty():
        named = cut.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        main = named.groupBy("band", "label").agg(F.count("*").alias("n")).groupBy("band").agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("n")).where("n > main.n")
        outside = F.ceil(F.col("blocks") * (F.col("n") - F.col("main.n")) / F.col("n"))
        left = named.join(main, "band").withColumn("outside", outside)
        meet = left.select("node", "set_hash", "band", every("outside").alias("p"), F.col("block").alias("q")).union(
            left.where("label != main.label").select("node", "set_hash", "band", F.expr("pmod(xxhash64(node, 1), outside)"), every("blocks")))
        links = links.union(compared(meet.select("node", "set_hash", cell), labels))
        labels = components(links)
    of_set = sets.select("set_hash", "n_shingles", "node").join(labels, "node", "left").select("set_hash", "n_shingles", F.coalesce("label", "node").alias("component_id"))
    grouped = sketches.join(of_set, ["set_hash", "n_shingles"], "left")
    component = F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component_id"))).otherwise(F.col("doc_id"))
    return grouped.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies; the first of each group is kept."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")))

"""Questions about hashed windows, answered where equal hashes meet, without moving the texts.

Sending one row for every window of a corpus would cost many times the
corpus. Here each block of texts sends its hashes packed by bucket, with no
positions: a window is known by its rank among the windows that its text sent
to that bucket. The answer is one flag for each of them in the same order, and
whoever holds the text works out the ranks again from the text alone. Lost
executors only repeat work, since nothing depends on how texts were blocked.

The number of buckets is the memory knob: a bucket is held by one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

QUESTIONS = "bucket int, ids binary, orders binary, counts binary, hashes binary"


def bucket_count(spark: SparkSession) -> int:
    """One bucket for each shuffle partition."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _cells(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Binary cells, one for the values between each two cuts."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def questions(rows: np.ndarray, buckets: np.ndarray, hashes: np.ndarray, ids: np.ndarray,
              orders: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Packs the windows of a block of texts by bucket.

    ``rows`` (ascending), ``buckets`` and ``hashes`` describe the windows,
    ``ids`` and ``orders`` the texts.
    """
    if not len(rows):
        return
    turn = np.argsort(buckets, kind="stable")
    rows, buckets = rows[turn], buckets[turn]
    runs = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]) | (buckets[1:] != buckets[:-1])])
    of_run = buckets[runs]
    cuts = np.r_[np.flatnonzero(np.r_[True, of_run[1:] != of_run[:-1]]), len(runs)]
    texts, counts = rows[runs], np.diff(np.r_[runs, len(rows)]).astype(np.int32)
    yield pa.RecordBatch.from_arrays(
        [pa.array(of_run[cuts[:-1]].astype(np.int32)), _cells(ids[texts], cuts), _cells(orders[texts], cuts),
         _cells(counts, cuts), _cells(hashes[turn], np.r_[runs, len(rows)][cuts])],
        ["bucket", "ids", "orders", "counts", "hashes"])


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of several ranges, end to end."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))


def _column(table: pa.Table, name: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype)


def answers(asked: DataFrame, kind: type, verdict: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
            flag: np.dtype = np.dtype(np.uint8)) -> DataFrame:
    """Flags the windows for which ``verdict(hashes, ids, orders)`` holds: ``key`` and ``flagged``, one row per text.

    ``kind`` is the numpy type of the hashes, ``flag`` that of an answer; one without any bit set flags nothing. Texts without a flagged window get
    no row. Answers travel packed by the texts they go to, as questions do by bucket.
    """
    homes = bucket_count(asked.sparkSession)

    def judge(table: pa.Table) -> pa.Table:
        ids, counts = _column(table, "ids", np.int64), _column(table, "counts", np.int32).astype(np.int64)
        of = np.repeat(np.arange(len(ids)), counts)
        flags = verdict(_column(table, "hashes", kind), ids[of], _column(table, "orders", np.int64)[of])
        starts = np.cumsum(counts) - counts
        flags = np.ascontiguousarray(flags).view(flag)
        some = np.flatnonzero(np.add.reduceat(flags.view(np.uint8).reshape(len(flags), -1).any(1), starts, dtype=np.int64))
        home = ids[some] % homes
        turn = np.argsort(home, kind="stable")
        some, home = some[turn], home[turn]
        cuts = np.r_[np.flatnonzero(np.r_[True, home[1:] != home[:-1]][: len(home)]), len(home)]
        ends = np.r_[0, np.cumsum(counts[some])]
        return pa.table({
            "home": pa.array(home[cuts[:-1]].astype(np.int32)),
            "bucket": pa.array(np.full(len(cuts) - 1, table.column("bucket")[0].as_py(), np.int32)),
            "ids": _cells(ids[some], cuts), "counts": _cells(counts[some].astype(np.int32), cuts),
            "flags": _cells(flags[_ranges(starts[some], counts[some])], ends[cuts])})

    def gather(table: pa.Table) -> pa.Table:
        ids, counts = _column(table, "ids", np.int64), _column(table, "counts", np.int32)
        buckets = np.repeat(table.column("bucket").to_numpy(), [len(x) // 8 for x in table.column("ids").to_pylist()])
        turn = np.argsort(ids, kind="stable")
        ids, lengths = ids[turn], counts[turn].astype(np.int64)
        cuts = np.r_[np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]][: len(ids)]), len(ids)]
        flags = _column(table, "flags", flag)[_ranges((np.cumsum(counts, dtype=np.int64) - counts)[turn], lengths)]
        return pa.table({"key": pa.array(ids[cuts[:-1]]), "buckets": _cells(buckets[turn].astype(np.int32), cuts),
                         "counts": _cells(counts[turn], cuts), "flags": _cells(flags, np.r_[0, np.cumsum(lengths)][cuts])})

    packed = asked.groupBy("bucket").applyInArrow(judge, "home int, bucket int, ids binary, counts binary, flags binary")
    found = packed.groupBy("home").applyInArrow(gather, "key long, buckets binary, counts binary, flags binary")
    return found.select("key", F.struct("buckets", "counts", "flags").alias("flagged"))


def flags_of(flagged: pa.StructArray, rows: np.ndarray, buckets: np.ndarray, flag: np.dtype = np.dtype(bool)) -> np.ndarray:
    """The flag of every window, given those windows' texts and buckets in the order in which they were asked."""
    out = np.zeros(len(rows), flag)
    known = np.flatnonzero(flagged.is_valid().to_numpy(zero_copy_only=False))
    if not len(known) or not len(rows):
        return out
    cells = pa.table(flagged.take(pa.array(known)).flatten(), ["buckets", "counts", "flags"])
    width = int(buckets.max()) + 1
    turn = np.argsort(buckets, kind="stable")
    turn = turn[np.argsort(rows[turn].astype(np.uint16), kind="stable")]
    place = rows[turn] * width + buckets[turn]
    holders = np.repeat(known, [len(x) // 4 for x in cells.column("buckets").to_pylist()])
    first = np.searchsorted(place, holders * width + _column(cells, "buckets", np.int32))
    at = _ranges(first, _column(cells, "counts", np.int32).astype(np.int64))
    out[turn[at]] = _column(cells, "flags", flag)
    return out

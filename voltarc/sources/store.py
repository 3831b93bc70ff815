"""Partitioned Parquet writes with per-load replacement.

Plain Parquet folders have no transactions, so "replace the load of these
days" is built from Spark's own write modes:

1. the files of the leaves the loaded days already hold are listed (a
   directory listing of those leaves only; no file is read);
2. the new rows are written with dynamic partition overwrite, which replaces
   exactly the leaves that receive rows, each with new file names;
3. leaves listed in step 1 that received no new files are overwritten with an
   empty file, so no stale rows of a replaced load survive.

Rows are rebalanced on the partition columns before the write: adaptive
execution splits a hot leaf over several tasks and packs small leaves
together, and every file is sorted by time, so Parquet row groups carry
tight time ranges for pruning.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from ..profiles import ARCHIVE_ZSTD_LEVEL

#: Rows that one task sorts for the files of one time range; with a larger number its memory grows.
RANGE_ROWS = 2_000_000
_SEGMENT = re.compile(r"/([A-Za-z_]+)=([^/]+)")


def zstd_writer(df: DataFrame):
    return df.write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", str(ARCHIVE_ZSTD_LEVEL))


def _value(name: str, text: str):
    if name == "load_day":
        return date.fromisoformat(text)
    return int(text)


def _leaf_of(path: str, partitions: list[str]) -> tuple | None:
    found = dict(_SEGMENT.findall(path))
    if not all(p in found for p in partitions):
        return None
    return tuple(_value(p, found[p]) for p in partitions)


def leaf_files(
    spark: SparkSession, table: str, partitions: list[str], keys: Iterable[tuple[int, date]]
) -> dict[tuple, set[str]]:
    """Files of the leaves of ``table`` whose (sub_sys, load_day) is among ``keys``.

    Only directory listings of the matching leaves are made; no file is opened.
    """
    keys = set(keys)
    if not keys:
        return {}
    subs = ",".join(sorted({str(s) for s, _ in keys}))
    days = ",".join(sorted({d.isoformat() for _, d in keys}))
    parts = []
    for p in partitions:
        if p == "sub_sys":
            parts.append(f"sub_sys={{{subs}}}")
        elif p == "load_day":
            parts.append(f"load_day={{{days}}}")
        else:
            parts.append(f"{p}=*")
    pattern = f"{table.rstrip('/')}/" + "/".join(parts)
    try:
        # The binary-file source lists paths without opening any file.
        files = spark.read.format("binaryFile").option("basePath", table).load(pattern).inputFiles()
    except AnalysisException:
        return {}
    found: dict[tuple, set[str]] = {}
    s_at, d_at = partitions.index("sub_sys"), partitions.index("load_day")
    for f in files:
        leaf = _leaf_of(f, partitions)
        if leaf is not None and (leaf[s_at], leaf[d_at]) in keys:
            found.setdefault(leaf, set()).add(f)
    return found


def existing_leaves(spark: SparkSession, table: str, partitions: list[str], keys: Iterable[tuple[int, date]]) -> set[tuple]:
    """Leaves of ``table`` that hold files for the given (sub_sys, load_day) keys."""
    return set(leaf_files(spark, table, partitions, keys))


def leaf_path(table: str, partitions: list[str], leaf: tuple) -> str:
    segs = [f"{p}={v.isoformat() if isinstance(v, date) else v}" for p, v in zip(partitions, leaf)]
    return f"{table.rstrip('/')}/" + "/".join(segs)


def write_empty_leaves(spark: SparkSession, table: str, partitions: list[str], leaves: Iterable[tuple], data_schema: StructType) -> None:
    """Overwrite each leaf with a single empty Parquet file carrying ``data_schema``."""
    leaves = sorted(leaves)
    if not leaves:
        return

    def one(leaf):
        zstd_writer(spark.createDataFrame([], data_schema)).mode("overwrite").parquet(leaf_path(table, partitions, leaf))

    with ThreadPoolExecutor(max_workers=min(8, len(leaves))) as pool:
        list(pool.map(one, leaves))


def data_schema_of(df: DataFrame, partitions: list[str]) -> StructType:
    return StructType([f for f in df.schema.fields if f.name not in partitions])


def write_partitioned(
    df: DataFrame,
    table: str,
    partitions: list[str],
    mode: str = "replace",
    replaced_keys: Iterable[tuple[int, date]] = (),
    required_keys: Iterable[tuple[int, date]] = (),
    cluster_by: str | None = "time",
    layout: str = "rebalance",
    counts: tuple[Observation, list[Column]] | None = None,
) -> set[tuple]:
    """Write ``df`` under ``table`` partitioned by ``partitions``; returns the leaves written.

    ``mode``: ``replace`` (the loads named by ``replaced_keys`` end up holding
    exactly ``df``'s rows), ``append`` (add rows, touch nothing else) or
    ``ignore`` (write only if ``table`` does not exist yet).
    ``layout``: ``rebalance`` (default) hashes rows on the partition columns
    and lets adaptive execution split large leaves over several tasks and
    merge small ones, so file sizes follow the data without an extra pass;
    ``range`` splits by partition columns and ``cluster_by`` into disjoint
    time slices of bounded size at the cost of a counting and a sampling pass; ``hash`` puts each leaf in one
    task (only for outputs whose leaves are known to be small); ``as_is``
    leaves rows in the tasks that hold them. Files are sorted by ``cluster_by``
    inside. ``counts`` takes an observation and its aggregates, computed while
    the rows are written.
    ``required_keys``: (sub_sys, load_day) pairs that must exist afterwards,
    as an empty leaf when they receive no rows (for tables keyed by those two
    columns only).
    """
    spark = df.sparkSession
    replaced_keys = set(replaced_keys)
    listed_keys = replaced_keys | set(required_keys)
    before = leaf_files(spark, table, partitions, listed_keys) if mode == "replace" else {}
    order = list(partitions) + ([cluster_by] if cluster_by and cluster_by in df.columns else [])
    if layout == "range":
        # Adaptive execution merges small ranges but splits no large one, and leaves a stated number as it is.
        ranges = -(-df.count() // RANGE_ROWS)
        stated = [ranges] if ranges > int(spark.conf.get("spark.sql.shuffle.partitions")) else []
        laid_out = df.repartitionByRange(*stated, *order).sortWithinPartitions(*order)
    elif layout == "rebalance":
        laid_out = df.hint("rebalance", *partitions).sortWithinPartitions(*order)
    elif layout == "as_is":
        laid_out = df.sortWithinPartitions(*order)
    else:
        laid_out = df.repartition(*partitions).sortWithinPartitions(*order)
    if counts:
        # Behind the last shuffle, each written row is counted once, whatever tasks run again.
        laid_out = laid_out.observe(counts[0], *counts[1])
    writer = zstd_writer(laid_out).partitionBy(*partitions)
    if mode == "replace":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode in ("append", "ignore"):
        writer = writer.mode(mode)
    else:
        raise ValueError(f"unknown write mode {mode!r}")
    writer.parquet(table)
    if mode != "replace":
        return set()
    # Dynamic overwrite gives every written leaf new file names, so new names mark the leaves written.
    after = leaf_files(spark, table, partitions, listed_keys)
    written = {leaf for leaf, files in after.items() if files - before.get(leaf, set())}
    stale = {leaf for leaf in before if leaf[partitions.index("sub_sys")] is not None and leaf not in written
             and (leaf[partitions.index("sub_sys")], leaf[partitions.index("load_day")]) in replaced_keys}
    if partitions == ["sub_sys", "load_day"]:
        stale |= {k for k in set(required_keys) if k not in written and k not in after}
    write_empty_leaves(spark, table, partitions, stale, data_schema_of(df, partitions))
    return written


def read_partitioned(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Read a partitioned table under a declared schema (partition columns included)."""
    return spark.read.schema(schema).option("basePath", table).parquet(table)


def archive_read_schema(archive_schema: StructType) -> StructType:
    """Archive schema plus its ``year`` and ``month`` partition columns."""
    return StructType(list(archive_schema.fields) + [StructField("year", IntegerType(), True), StructField("month", IntegerType(), True)])



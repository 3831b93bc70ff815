"""Upkeep of the archive: packing small files, and correcting timestamps written in another time zone.

Both rewrite whole leaves through ``sources.rewrite``, so they can be stopped
and started again at any point.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import to_time_normal
from ..operators.archive import with_partition_keys
from ..profiles import ANALOG
from ..sources.layout import ARCHIVE_PARTITIONS, archive_side, archive_table
from ..sources.rewrite import FILE_BYTES, file_sizes, rewrite_leaves
from .archive import finish_stopped_rewrites, read_archive_with_partitions


def _rows_of(rows: DataFrame, leaves: list[tuple]) -> DataFrame:
    """Rows of the given leaves; the lists of values prune the folders, the join picks the exact leaves."""
    for k, name in enumerate(ARCHIVE_PARTITIONS):
        rows = rows.where(F.col(name).isin(sorted({leaf[k] for leaf in leaves})))
    keys = rows.sparkSession.createDataFrame(leaves, "sub_sys int, year int, month int, load_day date")
    return rows.join(F.broadcast(keys), ARCHIVE_PARTITIONS, "left_semi")  # one row for each leaf


def compact_month(spark: SparkSession, archive_root: str, family: str, year: int, month: int, file_bytes: int = FILE_BYTES) -> list[tuple]:
    """Rewrite one month's leaves that have more files than their size needs; returns these leaves.

    Rows, partitions and compression stay as they are, and other months are not read. A second run finds nothing to do.
    """
    finish_stopped_rewrites(spark, archive_root, family)
    table = archive_table(archive_root, family)
    files = file_sizes(spark, f"{table}/sub_sys=*/year={year}/month={month}/load_day=*", table)
    part = lambda name: F.regexp_extract("path", f"/{name}=([^/]+)/", 1)
    sizes = files.groupBy(part("sub_sys").cast("int").alias("sub_sys"), part("load_day").cast("date").alias("load_day")).agg(F.count("*").alias("n"), F.sum("length").alias("bytes"))
    # A copy may come out a little larger than the files that it packs, hence one file to spare for large leaves.
    needed = F.when(F.col("bytes") * 2 < file_bytes, 1).otherwise(F.ceil(F.col("bytes") / file_bytes) + 1)
    leaves = sorted((r.sub_sys, year, month, r.load_day) for r in sizes.where(F.col("n") > needed).collect())
    if leaves:
        rows = _rows_of(read_archive_with_partitions(spark, archive_root, family), leaves)
        rewrite_leaves(rows, table, archive_side(archive_root, family, "rewrites"), leaves, file_bytes)
    return leaves


def repair_times(spark: SparkSession, archive_root: str, family: str = ANALOG, first_day: date | None = None, last_day: date | None = None) -> list[tuple]:
    """Set ``time_normal`` of every archived row to the UTC wall clock of ``time`` and move it to that month's leaf.

    Only load days in the optional range are examined. Leaves without a wrong row that receive none are not touched. Returns the rewritten leaves.
    """
    finish_stopped_rewrites(spark, archive_root, family)
    archived = read_archive_with_partitions(spark, archive_root, family)
    if first_day is not None:
        archived = archived.where(F.col("load_day") >= F.lit(first_day))
    if last_day is not None:
        archived = archived.where(F.col("load_day") <= F.lit(last_day))
    right = to_time_normal("time")
    wrong = archived.where(F.col("time").isNotNull() & ~F.col("time_normal").eqNullSafe(right))
    source = wrong.select(*ARCHIVE_PARTITIONS)
    target = wrong.select("sub_sys", F.year(right).alias("year"), F.month(right).alias("month"), "load_day")
    leaves = sorted(tuple(r) for r in source.unionByName(target).distinct().collect())  # at most all leaves of the archive
    if leaves:
        fixed = _rows_of(archived, leaves).withColumn("time_normal", F.coalesce(right, F.col("time_normal")))
        rewrite_leaves(with_partition_keys(fixed), archive_table(archive_root, family), archive_side(archive_root, family, "rewrites"), leaves)
    return leaves

"""Rewriting archive leaves in place so that a stop at any point loses and doubles nothing.

Parquet folders have no transactions, and overwriting a leaf removes its files
before the new ones are in place. So a rewrite first keeps a complete copy of
the new rows, then records in a log that the copy is ready, then overwrites
the leaves from it, and records that it is done. A run stopped before the
first record has not touched the table; one stopped later is finished from
its copy, however often that takes. Whoever writes to the table calls
``finish_rewrites`` first, so an old copy never replaces newer rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import delete_own_folder
from .layout import ARCHIVE_PARTITIONS
from .store import write_empty_leaves, zstd_writer

#: Each file is sorted by one task, and rows take about twenty times as much memory as in a compressed file.
FILE_BYTES = 32 << 20
READY, DONE = "ready", "done"
LOG_SCHEMA = "run string, state string, sub_sys int, year int, month int, load_day date, row_count bigint, first_task int, tasks int"


def file_sizes(spark: SparkSession, pattern: str, base: str) -> DataFrame:
    """``path`` and ``length`` of every file under a path pattern; no file is opened."""
    try:
        return spark.read.format("binaryFile").option("basePath", base).load(pattern).select("path", "length")
    except AnalysisException:
        return spark.createDataFrame([], "path string, length bigint")


def packed_tasks(leaf_bytes: dict[tuple, int], file_bytes: int = FILE_BYTES) -> dict[tuple, tuple[int, int]]:
    """The first task and the number of tasks that write each leaf.

    A large leaf gets one task for each ``file_bytes``; small neighbours share one up to that size.
    """
    plan, task, held = {}, 0, 0
    for leaf, size in sorted(leaf_bytes.items()):
        if held and held + size > file_bytes:
            task, held = task + 1, 0
        count = max(1, -(-size // file_bytes))
        plan[leaf] = (task, count)
        task, held = (task + count, 0) if count > 1 else (task, held + size)
    return plan


def _keep_copy(rows: DataFrame, copy: str) -> None:
    zstd_writer(rows).parquet(copy)


def _record(spark: SparkSession, log: str, rows: list[tuple]) -> None:
    # One small file for each record: it appears at once when the write commits.
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{log}/records")


def _put_back(spark: SparkSession, table: str, copy: str, plan: list[tuple]) -> None:
    """Overwrite every leaf of the plan from the copy; leaves without rows end up empty."""
    rows = spark.read.parquet(copy)
    filled = [p for p in plan if p[4]]
    if filled:
        leaves = spark.createDataFrame(filled, "sub_sys int, year int, month int, load_day date, row_count bigint, first_task int, tasks int")
        task = F.col("first_task") + F.pmod(F.xxhash64("num_sign", "time"), F.col("tasks")).cast("int")
        # One row for each leaf, already held by the driver: a bounded side.
        dealt = rows.join(F.broadcast(leaves.drop("row_count")), ARCHIVE_PARTITIONS).withColumn("_task", task)
        dealt = dealt.repartitionById(max(p[5] + p[6] for p in filled), F.col("_task")).select(*rows.columns)
        writer = zstd_writer(dealt.sortWithinPartitions(*ARCHIVE_PARTITIONS, "time")).partitionBy(*ARCHIVE_PARTITIONS)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table)
    data = rows.drop(*ARCHIVE_PARTITIONS).schema
    write_empty_leaves(spark, table, ARCHIVE_PARTITIONS, [p[:4] for p in plan if not p[4]], data)


def rewrite_leaves(rows: DataFrame, table: str, log: str, leaves: Iterable[tuple], file_bytes: int = FILE_BYTES) -> None:
    """Make the given leaves, and those that ``rows`` belong to, hold exactly ``rows`` (partition columns included).

    ``rows`` may be read from the same leaves. Files come to about ``file_bytes``.
    """
    spark = rows.sparkSession
    run = uuid.uuid4().hex[:12]
    copy = f"{log}/copies/{run}"
    _keep_copy(rows, copy)
    counts = {tuple(r)[:4]: r.n for r in spark.read.parquet(copy).groupBy(*ARCHIVE_PARTITIONS).agg(F.count("*").alias("n")).collect()}
    copied = file_sizes(spark, copy, copy).agg(F.sum("length")).first()[0] or 0
    total = max(1, sum(counts.values()))
    tasks = packed_tasks({leaf: copied * n // total for leaf, n in counts.items()}, file_bytes)
    plan = [(*leaf, counts.get(leaf, 0), *tasks.get(leaf, (0, 0))) for leaf in sorted({*leaves, *counts})]
    if plan:
        _record(spark, log, [(run, READY, *p) for p in plan])
        _put_back(spark, table, copy, plan)
        _record(spark, log, [(run, DONE, *plan[0])])
    delete_own_folder(spark, copy)


def finish_rewrites(spark: SparkSession, table: str, log: str) -> list[str]:
    """Finish rewrites of ``table`` that were stopped after their copy was ready; returns their names.

    Their copies stay under ``log``: only a run that made a folder removes it.
    """
    try:
        records = spark.read.schema(LOG_SCHEMA).parquet(f"{log}/records")
    except AnalysisException:
        return []
    done = records.where(F.col("state") == DONE).select("run")
    plans: dict[str, list[tuple]] = {}
    for r in records.where(F.col("state") == READY).join(done, "run", "left_anti").select(*records.columns).collect():
        plans.setdefault(r.run, []).append(tuple(r)[2:])
    for run, plan in plans.items():
        _put_back(spark, table, f"{log}/copies/{run}", plan)
        _record(spark, log, [(run, DONE, *plan[0])])
    return list(plans)

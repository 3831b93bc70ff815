"""Continuous analog archive load from arriving staged files.

Each micro-batch is merged on its own (distinct event and state rows, codes
padded, only rows inside the archive range), then anti-joined with what the
archive already holds for the same (sub_sys, load_day) loads, and only rows
not yet archived are appended. The anti-join reads just the touched leaves
and, within them, the batch's span of ``time``; archive files are sorted by
time, so Parquet skips the other row groups. A batch costs its own size plus
that slice, not a whole day.

Copies arriving in different batches are caught by the anti-join, and a
batch replayed after a restart finds its rows already archived, so every row
appears exactly once. Set-aside rows (out of range, or not storable) are
written per batch id and overwritten on replay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.archive import with_partition_keys
from ..plans.archive import ARCHIVE_SCHEMAS, ArchiveRange, finish_stopped_rewrites, merged_once
from ..profiles import ANALOG, ANALOG_SUBSYSTEMS
from ..schemas import ANALOG_EVENT, ANALOG_READING_COLUMNS, ANALOG_STATE
from ..sources.layout import ARCHIVE_PARTITIONS, EVENT, STATE, archive_side, archive_table, staging_kind
from ..sources.store import archive_read_schema, write_partitioned, zstd_writer

MATCH_COLUMNS = ANALOG_READING_COLUMNS + ["sub_sys", "load_day"]


def archived_slice(spark: SparkSession, archive_root: str, loads: list) -> DataFrame | None:
    """Archived rows of the given loads (``sub_sys load_day lo hi``), each with ``lo <= time <= hi``, listing only their leaves."""
    table = archive_table(archive_root, ANALOG)
    subs = ",".join(sorted({str(r.sub_sys) for r in loads}))
    days = ",".join(sorted({r.load_day.isoformat() for r in loads}))
    pattern = f"{table}/sub_sys={{{subs}}}/year=*/month=*/load_day={{{days}}}"
    try:
        rows = spark.read.schema(archive_read_schema(ARCHIVE_SCHEMAS[ANALOG])).option("basePath", table).parquet(pattern)
    except AnalysisException:
        return None
    spans = [(F.col("sub_sys") == r.sub_sys) & (F.col("load_day") == F.lit(r.load_day)) & F.col("time").between(r.lo, r.hi) for r in loads]
    return rows.where(reduce(lambda x, y: x | y, spans)).select(*MATCH_COLUMNS)


def load_batch(spark: SparkSession, batch: DataFrame, archive_root: str, batch_id: int,
               rng: ArchiveRange = ArchiveRange()) -> None:
    """Archive one micro-batch of staged rows (columns of the event shape plus ``kind``)."""
    rows = batch.where(F.col("sub_sys").isin(list(ANALOG_SUBSYSTEMS)))
    event, state = (rows.where(F.col("kind") == kind).drop("kind") for kind in (EVENT, STATE))
    with merged_once(event, state, ANALOG, rng) as parts:
        zstd_writer(parts["set_aside"]).mode("overwrite").parquet(
            f"{archive_side(archive_root, ANALOG, 'stream_set_aside')}/batch_id={batch_id}"
        )
        admitted = parts["admitted"]
        loads = admitted.groupBy("sub_sys", "load_day").agg(F.min("time").alias("lo"), F.max("time").alias("hi")).collect()
        if not loads:
            return
        finish_stopped_rewrites(spark, archive_root, ANALOG)
        existing = archived_slice(spark, archive_root, loads)
        fresh = admitted
        if existing is not None:
            a, e = admitted.alias("a"), existing.alias("e")
            same = reduce(lambda x, y: x & y, [F.col(f"a.{c}").eqNullSafe(F.col(f"e.{c}")) for c in MATCH_COLUMNS])
            fresh = a.join(e, same, "left_anti")
        write_partitioned(with_partition_keys(fresh), archive_table(archive_root, ANALOG), ARCHIVE_PARTITIONS, "append")


def start_archive_stream(
    spark: SparkSession,
    staging_root: str,
    archive_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    rng: ArchiveRange = ArchiveRange(),
) -> StreamingQuery:
    """Start the stream over staged analog event and state files; returns the running query."""

    def source(kind: str, schema):
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        rows = reader.parquet(staging_kind(staging_root, ANALOG, kind))
        return rows.select(F.lit(kind).alias("kind"), *MATCH_COLUMNS)

    arrivals = source(EVENT, ANALOG_EVENT).unionByName(source(STATE, ANALOG_STATE))
    writer = arrivals.writeStream.foreachBatch(lambda b, i: load_batch(spark, b, archive_root, i, rng))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

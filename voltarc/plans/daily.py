"""The scheduled daily run: stage the four subsystems for one load day, then archive both families."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..profiles import ANALOG, DISCRETE
from ..schemas import ANALOG_EVENT, ANALOG_STATE, DISCRETE_STATE
from ..session import read_once, run_together
from ..sources.layout import EVENT, PAGES, STATE
from ..sources.staged import staged_scan
from . import staging
from .archive import ArchiveRange, archive_staged, read_archive_with_partitions


def run_day(spark: SparkSession, analog_readings: DataFrame, discrete_readings: DataFrame, root: str, day: date,
            rng: ArchiveRange = ArchiveRange()) -> DataFrame:
    """Stage 10 (event-first), 80 (snapshots), 16 and 85 (hourly) for ``day``, then archive them.

    Staging finishes before the archive loads start, and the loads read only
    what this run staged. Every write replaces the day of all four subsystems,
    also of one that has no rows this time, and leaves other days untouched.
    ``rng`` is the range that the archive admits. Returns, per subsystem, the
    rows staged and the rows archived.
    """
    on_day = F.col("load_day") == F.lit(day)

    def stage_analog() -> None:
        with read_once(analog_readings.where(on_day)) as analog:
            # Subsystems 10 and 80 share one write per kind; 80 copies the pages 10 derives in the same run.
            events = staging.analog_event_tables(analog, sub_sys=10, page_copy_to=None, days=[day])
            snapshots = staging.analog_snapshot_tables(analog, events.tables[PAGES][0], sub_sys=80, days=[day])
            staging.write_staging(root, events, snapshots)

    def stage_discrete() -> None:
        with read_once(discrete_readings.where(on_day)) as discrete:
            staging.write_staging(root, staging.discrete_tables(discrete, days=[day]))

    run_together(stage_analog, stage_discrete)

    staged_counts = []
    for sub, kind, schema in ((10, EVENT, ANALOG_EVENT), (80, STATE, ANALOG_STATE)):
        staged_counts.append(
            staged_scan(spark, root, ANALOG, kind, schema, first_day=day, last_day=day).where(F.col("sub_sys") == sub)
            .groupBy("sub_sys", "load_day").count()
        )
    staged_counts.append(
        staged_scan(spark, root, DISCRETE, STATE, DISCRETE_STATE, first_day=day, last_day=day)
        .groupBy("sub_sys", "load_day").count()
    )

    run_together(*(partial(archive_staged, spark, root, f"{root}/archive", family, first_day=day, last_day=day, rng=rng) for family in (ANALOG, DISCRETE)))

    archived = None
    for family in (ANALOG, DISCRETE):
        part = (
            read_archive_with_partitions(spark, f"{root}/archive", family)
            .where(F.col("load_day") == F.lit(day))
            .groupBy("sub_sys", "load_day").agg(F.count("*").cast("bigint").alias("archived_rows"))
        )
        archived = part if archived is None else archived.unionByName(part)

    subs = spark.createDataFrame([(s, day) for s in (10, 16, 80, 85)], "sub_sys int, load_day date")
    staged = staged_counts[0].unionByName(staged_counts[1]).unionByName(staged_counts[2]).withColumnRenamed("count", "staged_rows")
    return (
        subs.join(staged, ["sub_sys", "load_day"], "left")
        .join(archived, ["sub_sys", "load_day"], "left")
        .select(
            "sub_sys", "load_day",
            F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows"),
            F.coalesce("archived_rows", F.lit(0)).cast("bigint").alias("archived_rows"),
        )
    )

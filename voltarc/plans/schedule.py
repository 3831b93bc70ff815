"""Loads that a schedule asks for: into the archive of each year, and of the days that are still missing."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.time import SECONDS_PER_DAY
from ..operators.archive import with_partition_keys
from ..profiles import ARCHIVE_END, ARCHIVE_START, FAMILY_SUBSYSTEMS
from ..session import run_together
from ..sources.layout import ARCHIVE_PARTITIONS, STAGE_PARTITIONS, archive_side, archive_table
from ..sources.staged import run_keys_of
from ..sources.store import read_partitioned, write_partitioned
from .archive import ARCHIVE_SCHEMAS, OUT_OF_RANGE, ArchiveRange, archive_load, merged_once, read_archive_with_partitions

YEARLY_PARTITIONS = ["archive_year", *ARCHIVE_PARTITIONS]
KEPT, LOADED, MISSING = "kept", "loaded", "missing"


@dataclass
class YearlyRange(ArchiveRange):
    """Admits readings of the year of their load day; ``exceptions`` names years whose archive has another range."""

    exceptions: dict[int, tuple[datetime, datetime]] = field(default_factory=lambda: {ARCHIVE_START.year: (ARCHIVE_START, ARCHIVE_END)})

    def admits_input(self) -> Column:
        midnight = lambda day: F.unix_date(day).cast("bigint") * SECONDS_PER_DAY
        first = F.trunc("load_day", "year")
        start, end = midnight(first), midnight(F.add_months(first, 12))
        for year, bounds in self.exceptions.items():
            low, high = (int((b - datetime(1970, 1, 1)).total_seconds()) for b in bounds)
            start, end = (F.when(F.year("load_day") == year, F.lit(x).cast("bigint")).otherwise(y) for x, y in ((low, start), (high, end)))
        return F.coalesce((F.col("time") >= start) & (F.col("time") < end), F.lit(False))

    admits = admits_input


def archive_by_year(event: DataFrame, state: DataFrame, archive_root: str, family: str, rng: YearlyRange | None = None) -> dict[tuple[int, int], tuple[int, int]]:
    """Load every (sub_sys, load_day) into the archive of its year; a year's archive begins with its first load.

    All years are written at once, each below ``archive_year=Y``, and a rerun replaces the days that it loads. Returns the
    archived and the rejected (out of range) merged rows of each (sub_sys, year), counted while they were written.
    """
    year = F.year("load_day")
    with merged_once(event, state, family, rng or YearlyRange()) as parts:
        keys = run_keys_of(parts["all"])
        groups = sorted({(sub, day.year) for sub, day in keys})
        if not groups:
            return {}

        def counts(name: str, also: Column) -> tuple[Observation, list[Column]]:
            return Observation(name), [F.count_if(also & (F.col("sub_sys") == s) & (year == y)).alias(f"{s}/{y}") for s, y in groups]

        archived, rejected = counts("archived", F.lit(True)), counts("rejected", F.col("reason") == OUT_OF_RANGE)
        admitted = with_partition_keys(parts["admitted"]).withColumn("archive_year", year)
        run_together(
            lambda: write_partitioned(admitted, archive_table(archive_root, family), YEARLY_PARTITIONS, replaced_keys=keys, counts=archived),
            lambda: write_partitioned(parts["set_aside"], archive_side(archive_root, family, "set_aside"), STAGE_PARTITIONS, replaced_keys=keys, counts=rejected))
        found = [x[0].get for x in (archived, rejected)]
    return {(s, y): tuple(x.get(f"{s}/{y}", 0) for x in found) for s, y in groups}


def read_year(spark: SparkSession, archive_root: str, family: str, year: int) -> DataFrame:
    """The rows of one year's archive."""
    schema = ARCHIVE_SCHEMAS[family]
    return read_partitioned(spark, f"{archive_table(archive_root, family)}/archive_year={year}", schema).select(*schema.names)


def archived_counts(spark: SparkSession, archive_root: str, family: str, first_day: date, last_day: date) -> DataFrame:
    """Archived rows per (sub_sys, load_day) of a range; only partition columns are read."""
    try:
        rows = read_archive_with_partitions(spark, archive_root, family)
    except AnalysisException:
        rows = spark.createDataFrame([], "sub_sys int, load_day date")
    return rows.where(F.col("load_day").between(first_day, last_day)).groupBy(*STAGE_PARTITIONS).agg(F.count("*").alias("archived_rows"))


def catch_up(event: DataFrame, state: DataFrame, archive_root: str, family: str, first_day: date, last_day: date,
             rng: ArchiveRange = ArchiveRange()) -> dict[tuple[int, date], str]:
    """Load the scheduled days that the archive has no rows of; returns what became of each (sub_sys, load_day).

    ``kept``: archived before, left as it is. ``loaded``: staged, and loaded now. ``missing``: never staged.
    """
    spark = event.sparkSession
    days = [first_day + timedelta(days=k) for k in range((last_day - first_day).days + 1)]
    kept = {(r.sub_sys, r.load_day) for r in archived_counts(spark, archive_root, family, first_day, last_day).collect()}
    due = {(s, d) for s in FAMILY_SUBSYSTEMS[family] for d in days} - kept
    wanted = F.lit(False)
    for sub in FAMILY_SUBSYSTEMS[family]:
        wanted = wanted | ((F.col("sub_sys") == sub) & F.col("load_day").isin([d for s, d in due if s == sub]))
    event, state = event.where(wanted), state.where(wanted)
    staged = run_keys_of(event, state) if due else set()
    if staged:
        archive_load(event, state, archive_root, family, rng=rng, run_keys=staged)
    return {(s, d): KEPT if (s, d) in kept else LOADED if (s, d) in staged else MISSING for s in FAMILY_SUBSYSTEMS[family] for d in days}

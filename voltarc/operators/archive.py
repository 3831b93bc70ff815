"""Archive row shaping: the archive timestamp, range admission and routing keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import ntz_literal, to_epoch_seconds, to_time_normal
from ..profiles import ARCHIVE_END, ARCHIVE_START


def with_time_normal(df: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``time_normal``, the wall clock of ``time`` in ``tz``, right after ``time``."""
    cols = [c for c in df.columns if c != "time_normal"]
    out = []
    for c in cols:
        out.append(F.col(c))
        if c == "time":
            out.append(to_time_normal("time", tz).alias("time_normal"))
    return df.select(*out)


def in_archive_range(start: datetime = ARCHIVE_START, end: datetime = ARCHIVE_END, column: str = "time_normal") -> Column:
    """True inside ``[start, end)``; NULL timestamps are outside."""
    ts = F.col(column)
    return ts.isNotNull() & (ts >= ntz_literal(start)) & (ts < ntz_literal(end))


def time_in_archive_range(start: datetime = ARCHIVE_START, end: datetime = ARCHIVE_END) -> Column:
    """The range test on Unix ``time`` directly, so Parquet scans can skip row groups."""
    epoch = datetime(1970, 1, 1)
    lo = int((start - epoch).total_seconds())
    hi = int((end - epoch).total_seconds())
    t = F.col("time")
    return t.isNotNull() & (t >= F.lit(lo)) & (t < F.lit(hi))


def archive_range_check(df: DataFrame, start: datetime = ARCHIVE_START, end: datetime = ARCHIVE_END) -> DataFrame:
    """Rows whose UTC ``time_normal`` lies inside the archive range."""
    return with_time_normal(df).where(in_archive_range(start, end))


def archive_range_rejects(df: DataFrame, start: datetime = ARCHIVE_START, end: datetime = ARCHIVE_END) -> DataFrame:
    """Rows the archive range refuses: NULL time, before the start, at or after the end."""
    return with_time_normal(df).where(~in_archive_range(start, end))


def archive_range_strict(df: DataFrame, start: datetime = ARCHIVE_START, end: datetime = ARCHIVE_END) -> DataFrame:
    """All rows with ``time_normal``; the query fails on the first row outside the range.

    This is the behaviour of an archive without a default partition, for
    loads that must not set anything aside.
    """
    shaped = with_time_normal(df)
    bad = ~in_archive_range(start, end)
    failing = F.raise_error(F.concat(F.lit("reading outside the archive range: time="),
                                     F.coalesce(F.col("time").cast("string"), F.lit("NULL"))))
    return shaped.withColumn("time_normal", F.when(bad, failing.cast("timestamp_ntz")).otherwise(F.col("time_normal")))


def routing_keys(df: DataFrame) -> DataFrame:
    """Day tag and yearly archive of the run, and the row's own archive month."""
    tn = to_time_normal("time")
    return df.select(
        "time", "sub_sys", "load_day",
        F.date_format("load_day", "yyyy_MM_dd").alias("day_tag"),
        F.year("load_day").alias("archive_year"),
        F.year(tn).alias("year"),
        F.month(tn).alias("month"),
    )


def with_partition_keys(df: DataFrame) -> DataFrame:
    """Add the archive's ``year`` and ``month`` partition columns from ``time_normal``."""
    return df.withColumn("year", F.year("time_normal")).withColumn("month", F.month("time_normal"))


def epoch_seconds_of(df: DataFrame) -> DataFrame:
    return df.select("time", "time_normal", to_epoch_seconds("time_normal").alias("epoch_seconds"), "sub_sys", "load_day")

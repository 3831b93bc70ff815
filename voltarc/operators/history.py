"""Histories of signals: last values, value changes, excursions, energy and daily figures.

A signal is a (sub_sys, num_sign). Its readings are cut into time slices, so that
a signal with very many readings is spread over tasks; what a slice needs from
its neighbours is one row for each slice. A reading counts by its Unix second
``time``: repeated rows and the order of arrival change nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import comparable_code
from ..functions.time import SECONDS_PER_DAY, to_time_normal, utc_day
from ..profiles import DEFAULT_BAND
from ..schemas import ANALOG_READING_COLUMNS
from .merge import dealt_by

SIGNAL = ["sub_sys", "num_sign"]
HOUR = 3600


def _is_number(column: str = "data", finite: bool = False) -> Column:
    value = F.col(column)
    ok = value.isNotNull() & ~F.isnan(value)
    return ok & (F.abs(value) != float("inf")) if finite else ok


def hourly_snapshot(readings: DataFrame, first_hour: datetime, last_hour: datetime) -> DataFrame:
    """Last value and its age of every signal at each full hour of a range, both ends included.

    A signal appears from its first reading on and keeps its value until the next one. Of several values in
    one second the largest counts. Readings are first reduced to one for each signal and hour, before any shuffle.
    """
    first, last = (int((hour - datetime(1970, 1, 1)).total_seconds()) for hour in (first_hour, last_hour))
    time = F.col("time").cast("bigint")
    usable = readings.where(F.col("num_sign").isNotNull() & _is_number() & (F.col("time") <= last))
    shown = F.greatest(F.lit(first).cast("bigint"), time + F.pmod(-time, F.lit(HOUR)))
    latest = usable.groupBy(*SIGNAL, shown.alias("hour")).agg(F.max(F.struct("time", "data")).alias("r"))
    until = F.coalesce(F.lead("hour").over(Window.partitionBy(*SIGNAL).orderBy("hour")), F.lit(last + HOUR).cast("bigint"))
    spans = latest.withColumn("last", until - HOUR)
    hours = spans.select(*SIGNAL, "r", F.explode(F.sequence("hour", "last", F.lit(HOUR).cast("bigint"))).alias("hour"))
    return hours.select(*SIGNAL, to_time_normal("hour").alias("hour"), F.col("r.data").alias("data"), (F.col("hour") - F.col("r.time")).alias("age_seconds"))


def _sliced(readings: DataFrame, value: Column, slice_seconds: int) -> DataFrame:
    """One ``value`` for each signal and second, with its ``slice``; all seconds of a slice are in one task."""
    cut = dealt_by(readings.withColumn("slice", F.floor(F.col("time") / slice_seconds)), *SIGNAL, "slice")
    return cut.groupBy(*SIGNAL, "slice", "time").agg(value)


def _beside(rows: DataFrame, column: str, name: str, before: bool) -> DataFrame:
    """Adds ``name``: ``column``, never null, of the signal's row before (or after), also where that lies in another slice."""
    inside, slices = Window.partitionBy(*SIGNAL, "slice").orderBy("time"), Window.partitionBy(*SIGNAL).orderBy("slice")
    step, edge = (F.lag, F.max_by) if before else (F.lead, F.min_by)
    edges = rows.groupBy(*SIGNAL, "slice").agg(edge(column, "time").alias("_edge"))
    edges = edges.select(*SIGNAL, "slice", step("_edge").over(slices).alias("_edge"))
    return rows.withColumn(name, step(column).over(inside)).join(edges, [*SIGNAL, "slice"]).withColumn(name, F.coalesce(name, "_edge")).drop("_edge")


def change_log(readings: DataFrame, slice_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Every change of a signal's value: ``time previous_data data held_seconds`` (until the next change, null for the last)."""
    usable = readings.where(F.col("num_sign").isNotNull() & F.col("data").isNotNull() & F.col("time").isNotNull())
    values = _beside(_sliced(usable, F.max("data").alias("data"), slice_seconds), "data", "previous_data", True)
    changes = _beside(values.where(F.col("data") != F.col("previous_data")), "time", "_next", False)
    return changes.select(*SIGNAL, "time", "previous_data", "data", (F.col("_next") - F.col("time")).cast("bigint").alias("held_seconds"))


def with_bands(readings: DataFrame, catalog: DataFrame, bands: DataFrame) -> DataFrame:
    """Readings of cataloged signals with the ``low`` and ``high`` that their unit allows; other readings are dropped."""
    units = catalog.groupBy(F.col("signal_indx").alias("num_sign")).agg(F.first("dimension").alias("dimension"))
    low, high = DEFAULT_BAND
    known = units.join(bands, "dimension", "left").select("num_sign", F.coalesce("low", F.lit(low)).alias("low"), F.coalesce("high", F.lit(high)).alias("high"))
    return readings.join(known, "num_sign")


def excursions(readings: DataFrame, slice_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Longest runs of seconds in which a signal lay outside its band (``low`` to ``high``), with the value farthest out.

    ``end_time`` is the signal's next second inside the band, null if there is none. On a tie the larger value is the worst.
    """
    value = F.col("data").cast("double")
    far = F.greatest(F.col("low") - value, value - F.col("high"))
    usable = readings.where(F.col("time").isNotNull() & F.col("num_sign").isNotNull() & _is_number())
    seconds = _sliced(usable, F.max(F.struct(far.alias("far"), "data")).alias("worst"), slice_seconds)
    seconds = seconds.withColumn("_inside", F.when(F.col("worst.far") <= 0, F.col("time")))
    # An excursion lies between two inside seconds. Where a slice does not hold them, the slices around it do.
    edges = seconds.groupBy(*SIGNAL, "slice").agg(F.max("_inside").alias("_last"), F.min("_inside").alias("_first"))
    # Frames that end at the current row are computed in one go, so what lies ahead is looked up in descending order.
    all_slices, inside = Window.partitionBy(*SIGNAL), Window.partitionBy(*SIGNAL, "slice")
    others, until_here = (Window.unboundedPreceding, -1), (Window.unboundedPreceding, 0)
    edges = edges.select(*SIGNAL, "slice", F.max("_last").over(all_slices.orderBy("slice").rowsBetween(*others)).alias("_earlier"),
                         F.min("_first").over(all_slices.orderBy(F.desc("slice")).rowsBetween(*others)).alias("_later"))
    before = F.last("_inside", True).over(inside.orderBy("time").rowsBetween(*until_here))
    after = F.last("_inside", True).over(inside.orderBy(F.desc("time")).rowsBetween(*until_here))
    outside = seconds.withColumns({"_before": before, "_after": after}).where(F.col("_inside").isNull()).join(edges, [*SIGNAL, "slice"])
    runs = outside.groupBy(*SIGNAL, F.coalesce("_before", "_earlier").alias("_begin"), F.coalesce("_after", "_later").alias("end_time")).agg(
        F.min("time").alias("start_time"), F.count("*").alias("outside_seconds"), F.max("worst").alias("worst"))
    return runs.select(*SIGNAL, "start_time", "end_time", "outside_seconds", F.col("worst.data").alias("worst_data"))


def energy_by_hour(readings: DataFrame, slice_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Seconds covered and energy of power readings for each signal and clock hour.

    A value holds until the signal's next reading, the last one for no time. Of several values in one second the largest counts.
    """
    usable = readings.where(F.col("time").isNotNull() & F.col("num_sign").isNotNull() & _is_number(finite=True))
    held = _beside(_sliced(usable, F.max("data").alias("data"), slice_seconds), "time", "_until", False).where(F.col("_until").isNotNull())
    start, until = F.col("time").cast("bigint"), F.col("_until").cast("bigint")
    hour = F.explode(F.sequence(start - F.pmod(start, F.lit(HOUR)), until - 1, F.lit(HOUR).cast("bigint")))
    parts = held.select(*SIGNAL, "data", start.alias("a"), until.alias("b"), hour.alias("hour"))
    seconds = F.least("b", F.col("hour") + HOUR) - F.greatest("a", "hour")
    by_hour = parts.withColumn("seconds", seconds).groupBy(*SIGNAL, "hour").agg(
        F.sum("seconds").cast("bigint").alias("covered_seconds"), F.sum(F.col("data").cast("double") * F.col("seconds")).alias("_sum"))
    return by_hour.select(*SIGNAL, to_time_normal("hour").alias("hour"), "covered_seconds", (F.col("_sum") / 3600).alias("energy_mwh"))


#: Values are summed apart for each so many powers of two, as whole numbers.
_BIN_POWERS = 4


def daily_figures(archived: DataFrame) -> DataFrame:
    """Number, smallest, largest and mean of each signal's readings per UTC day of ``time``; equal rows are one reading.

    Sums of floating-point numbers depend on their order. Here values of similar size are added as whole numbers,
    which is exact, and the few sums of a group are then added in a fixed order, so any partitioning gives the same mean.
    """
    usable = archived.where(F.col("num_sign").isNotNull() & _is_number(finite=True) & F.col("time").isNotNull())
    rows = usable.withColumn("kks_id_signal", comparable_code("kks_id_signal")).select(*ANALOG_READING_COLUMNS, "sub_sys").distinct()
    value = F.col("data").cast("double")
    power = F.when(value == 0, 0).otherwise(F.floor(F.log2(F.abs(value)) / _BIN_POWERS)).cast("int")
    unit = F.pow(F.lit(2.0), F.col("bin") * _BIN_POWERS - 26)  # a float has 24 binary digits
    group = [*SIGNAL, "day"]
    binned = rows.select(*SIGNAL, utc_day("time").alias("day"), "data", power.alias("bin")).groupBy(*group, "bin").agg(
        F.count("*").alias("n"), F.min("data").alias("low"), F.max("data").alias("high"), F.sum((F.col("data").cast("double") / unit).cast("decimal(20,0)")).alias("whole"))
    sums = F.sort_array(F.collect_list(F.struct("bin", (F.col("whole").cast("double") * unit).alias("sum"))))
    merged = binned.groupBy(*group).agg(F.sum("n").cast("bigint").alias("readings"), F.min("low").alias("min_data"), F.max("high").alias("max_data"), sums.alias("sums"))
    total = F.aggregate("sums", F.lit(0.0), lambda total, x: total + x["sum"])
    return merged.select(*group, "readings", "min_data", "max_data", (total / F.col("readings")).alias("mean_data"))

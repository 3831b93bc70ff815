"""Checks of loads against the catalog and against the archive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import code_fits, comparable_code
from ..schemas import ANALOG_READING_COLUMNS
from .archive import time_in_archive_range, with_time_normal
from .catalog import select_profile_signals
from .merge import beside_equals

KEYS = ["sub_sys", "load_day"]


def selection_audit(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per load: selected signals that reported and that stayed silent, and readings of signals not selected or not in the catalog.

    ``readings`` has ``sub_sys load_day num_sign``. They are counted per signal first, so that hot signals never meet the catalog as single rows.
    """
    selected = select_profile_signals(catalog).select("sub_sys", F.col("signal_indx").alias("num_sign")).distinct()
    known = catalog.select(F.col("signal_indx").alias("num_sign")).distinct().withColumn("known", F.lit(True))
    counts = readings.groupBy(*KEYS, F.col("num_sign").cast("bigint").alias("num_sign")).agg(F.count("*").alias("n"))
    judged = counts.join(known, "num_sign", "left").join(selected.withColumn("selected", F.lit(True)), ["sub_sys", "num_sign"], "left")
    rows_if = lambda cond: F.sum(F.when(cond, F.col("n")).otherwise(0)).cast("bigint")
    loads = judged.groupBy(*KEYS).agg(
        F.count("selected").alias("reporting_signals"),
        rows_if(F.col("known").isNotNull() & F.col("selected").isNull()).alias("unselected_rows"),
        rows_if(F.col("known").isNull()).alias("unknown_rows"))
    of_subsystem = selected.groupBy("sub_sys").agg(F.count("*").alias("selected_signals"))
    all_ = F.coalesce("selected_signals", F.lit(0).cast("bigint"))
    return loads.join(of_subsystem, "sub_sys", "left").select(
        *KEYS, all_.alias("selected_signals"), "reporting_signals", (all_ - F.col("reporting_signals")).alias("silent_signals"), "unselected_rows", "unknown_rows")


def reconcile(event: DataFrame, state: DataFrame, archived: DataFrame) -> DataFrame:
    """Per staged analog load: rows the archive should hold, rows it holds, and the difference both ways; repeated rows count once.

    Every row carries a bit for where it comes from. One aggregate brings equal rows together and shows in which places they are.
    """
    columns = [*ANALOG_READING_COLUMNS, "time_normal", *KEYS]
    expected, present, staged = 1, 2, 4
    due = F.when(code_fits("kks_id_signal") & time_in_archive_range(), F.lit(expected | staged)).otherwise(F.lit(staged))
    parts = [with_time_normal(df).select(*columns, due.alias("bits")) for df in (event, state)]
    rows = reduce(DataFrame.unionByName, [*parts, archived.select(*columns, F.lit(present).alias("bits"))])
    same = beside_equals(rows.withColumn("kks_id_signal", comparable_code("kks_id_signal")), columns).groupBy(*columns).agg(F.bit_or("bits").alias("bits"))
    has = lambda bit: F.col("bits").bitwiseAND(bit) != 0
    count = lambda cond, name: F.count_if(cond).alias(name)
    return same.groupBy(*KEYS).agg(
        count(has(expected), "expected_rows"), count(has(present), "archived_rows"), count(has(expected) & ~has(present), "missing_rows"),
        count(has(present) & ~has(expected), "extra_rows"), count(has(staged), "_staged")).where("_staged > 0").drop("_staged")

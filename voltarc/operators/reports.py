"""Load and data-quality reports over staged and archived tables.

All reports are grouped aggregates with map-side partial aggregation, so a hot
signal or load day adds rows to a partial count rather than to one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import code_fits
from ..functions.time import hour_page, to_epoch_seconds, utc_day
from .archive import time_in_archive_range

KEYS = ["sub_sys", "load_day"]


def load_counts(readings: DataFrame) -> DataFrame:
    """Rows (repeats counted) and distinct non-NULL signals per subsystem and load day."""
    return readings.groupBy(*KEYS).agg(
        F.count("*").cast("bigint").alias("row_count"),
        F.countDistinct("num_sign").cast("bigint").alias("signal_count"),
    )


def approx_signals(*readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL signals per subsystem and load day over all inputs."""
    union = None
    for r in readings:
        part = r.select(*KEYS, "num_sign")
        union = part if union is None else union.unionByName(part)
    return union.groupBy(*KEYS).agg(F.approx_count_distinct("num_sign", rsd).cast("double").alias("approx_signals"))


def late_rows(readings: DataFrame, source: str) -> DataFrame:
    """Rows loaded after the UTC day they were measured, per reading day."""
    day = utc_day("time")
    return (
        readings.where(F.col("time").isNotNull())
        .select(*KEYS, day.alias("reading_day"))
        .where(F.col("reading_day") < F.col("load_day"))
        .groupBy(*KEYS, "reading_day")
        .agg(F.count("*").cast("bigint").alias("row_count"))
        .select(
            F.lit(source).alias("source"), *KEYS, "reading_day", "row_count",
            F.datediff("load_day", "reading_day").cast("int").alias("lag_days"),
        )
    )


def staging_validation(readings: DataFrame, source: str) -> DataFrame:
    """Per subsystem and load day, rows failing each staging and archive check."""

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    t = F.col("time")
    return readings.groupBy(*KEYS).agg(
        F.count("*").cast("bigint").alias("rows"),
        count_if(t.isNull()).alias("null_time"),
        count_if(F.col("data").isNull()).alias("null_data"),
        count_if(F.isnan("data")).alias("nan_data"),
        count_if(~code_fits("kks_id_signal")).alias("long_code"),
        count_if(t.isNotNull() & ~time_in_archive_range()).alias("out_of_range"),
    ).select(F.lit(source).alias("source"), "*")


def page_mismatch(state: DataFrame, source: str, hourly: bool) -> DataFrame:
    """State rows whose ``time_page`` is not the page of their ``time``."""
    expected = hour_page("time") if hourly else F.col("time")
    bad = ~F.coalesce(F.col("time_page") == expected, F.lit(False))
    return (
        state.where(bad)
        .groupBy(*KEYS)
        .agg(F.count("*").cast("bigint").alias("row_count"))
        .select(F.lit(source).alias("source"), *KEYS, "row_count")
    )


def page_offset_consistency(state: DataFrame) -> DataFrame:
    """Hourly pages whose readings do not share a single offset within the hour."""
    on_page = state.where(F.col("time_page") == hour_page("time"))
    return (
        on_page.groupBy(*KEYS, "time_page")
        .agg(
            F.countDistinct(F.col("time") - F.col("time_page")).cast("bigint").alias("offsets"),
            F.countDistinct("num_sign").cast("bigint").alias("signals"),
        )
        .where(F.col("offsets") > 1)
    )


def doubled_loads(archive: DataFrame) -> DataFrame:
    """Per archived (sub_sys, load_day): rows, distinct rows and the repeats between them."""
    per_row = archive.groupBy(*archive.columns).agg(F.count("*").alias("_n"))
    return (
        per_row.groupBy(*KEYS)
        .agg(F.sum("_n").cast("bigint").alias("row_count"), F.count("*").cast("bigint").alias("distinct_rows"))
        .withColumn("repeated_rows", F.col("row_count") - F.col("distinct_rows"))
    )


def zone_offsets(archive: DataFrame) -> DataFrame:
    """Per load day, how far stored ``time_normal`` sits from the UTC reading of ``time``."""
    offset = (to_epoch_seconds("time_normal") - F.col("time")).cast("bigint")
    return archive.groupBy(*KEYS, offset.alias("offset_seconds")).agg(F.count("*").cast("bigint").alias("row_count"))


def signal_completeness(readings, steps: dict[int, int]) -> DataFrame:
    """Per analog signal and load day: how much of its subsystem's time grid the readings cover.

    ``steps`` maps sub_sys to its grid step. ``grid_points`` counts distinct
    on-grid instants inside the load day's own UTC day; ``readings`` counts all
    rows of the signal and day (off-grid, late and repeated rows included).
    The distinct count is a two-level aggregate, so a hot signal's rows are
    pre-aggregated per instant before any shuffle.
    """
    from ..functions.time import day_start_seconds

    step = None
    for sub, s in steps.items():
        step = F.when(F.col("sub_sys") == sub, F.lit(s)) if step is None else step.when(F.col("sub_sys") == sub, F.lit(s))
    start = day_start_seconds("load_day")
    t = F.col("time")
    on_grid = (F.pmod(t, F.col("_step")) == 0) & (t >= start) & (t < start + F.lit(86400))
    rows = (
        readings.where(F.col("sub_sys").isin(list(steps)) & F.col("num_sign").isNotNull())
        .select("sub_sys", "load_day", "num_sign", "time", step.alias("_step"))
    )
    return (
        rows.groupBy("sub_sys", "load_day", "num_sign", "_step")
        .agg(F.count("*").cast("bigint").alias("readings"),
             F.countDistinct(F.when(on_grid, t)).cast("bigint").alias("grid_points"))
        .select("sub_sys", "load_day", "num_sign", "readings", "grid_points",
                (F.lit(86400) / F.col("_step")).cast("bigint").alias("expected_points"),
                (F.col("grid_points") / (F.lit(86400) / F.col("_step"))).cast("double").alias("completeness"))
    )

"""Time grids and seeded stand-in values.

A grid is every instant of a day at a fixed step, crossed with a set of
signals. Instead of a Cartesian join, each signal row generates its own
instants with ``explode(sequence(...))``: a generator inside whole-stage
codegen, with the signals spread over enough partitions that no task builds
more than a bounded share of the grid.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.seeded import seeded_in_band, seeded_offset
from ..functions.time import SECONDS_PER_DAY, day_start_seconds
from ..session import ensure_checkpoint_dir

# Grid rows one task should generate at most.
ROWS_PER_TASK = 4_000_000


def day_seconds(day: date) -> int:
    return (day - date(1970, 1, 1)).days * SECONDS_PER_DAY


def spread_for(df: DataFrame, rows_per_key: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Round-robin ``df`` over enough partitions for a generator of ``rows_per_key`` rows each.

    At least one partition per available core (so small grids still use the
    whole cluster), at most one per key row (a row's output is not split).
    """
    n = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    parts = max(1, min(n, max(math.ceil(n * rows_per_key / rows_per_task), cores)))
    return df.repartition(parts)


def time_spine(spark: SparkSession, first_day: date, last_day: date, step: int) -> DataFrame:
    """Instants from midnight UTC of ``first_day`` to the last one before the midnight after ``last_day``."""
    start = day_seconds(first_day)
    end = day_seconds(last_day) + SECONDS_PER_DAY
    return spark.range(start, end, step).select(F.col("id").cast("int").alias("time"))


def day_instants(days: DataFrame, steps: list[int]) -> DataFrame:
    """Instants of each distinct ``load_day`` at each step: columns ``step``, ``time``.

    Work is split into one generator row per (day, step, hour) so large
    ranges of days spread over many tasks.
    """
    d = days.select("load_day").where(F.col("load_day").isNotNull()).distinct()
    hours = d.withColumn("step", F.explode(F.array(*[F.lit(int(s)) for s in steps]))).withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(23)))
    )
    into_day = F.col("hour") * F.lit(3600)
    base = day_start_seconds("load_day") + into_day
    # First instant of the day's grid (counted from midnight) inside this hour, then every step to the hour's end.
    first = base + F.pmod(-into_day, F.col("step"))
    last = base + F.lit(3599)
    gen = hours.repartition(max(1, len(steps) * 24), "load_day", "step", "hour").where(first <= last)
    return gen.select("step", F.explode(F.sequence(first, last, F.col("step").cast("bigint"))).alias("_t")).select(
        "step", F.col("_t").cast("int").alias("time")
    )


def signal_time_grid(signals: DataFrame, day: date, step: int) -> DataFrame:
    """Every (instant, signal) of one day at ``step`` seconds: the full product, as a generator."""
    start = day_seconds(day)
    points = SECONDS_PER_DAY // step
    spread = spread_for(signals, points)
    instants = F.explode(F.sequence(F.lit(start), F.lit(start + (points - 1) * step), F.lit(step)))
    return spread.select("*", instants.alias("_t")).withColumn("time", F.col("_t").cast("int")).drop("_t")


def dense_ordinal(df: DataFrame, order_col: str, name: str = "ordinal") -> DataFrame:
    """Zero-based position of each row in ``order_col`` order, computed without a single-task window.

    Rows are range-partitioned and sorted, checkpointed so partition ids stay
    fixed, then each row's position is its partition's offset (a prefix sum
    over one count per partition) plus its rank inside the partition.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = max(1, spark.sparkContext.defaultParallelism)
    ranged = (
        df.repartitionByRange(parts, order_col)
        .sortWithinPartitions(order_col)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = ranged.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.select(
        "_pid", "_first",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    # One offset row per partition: bounded by the partition count.
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_mid") - F.col("_first"))
        .drop("_pid", "_mid", "_first", "_offset")
    )


def stride_sample(signals: DataFrame, day: date, stride: int = 5) -> DataFrame:
    """Every ``stride``-th row of the time-major one-second grid of ``signals``.

    Position of (tick i, signal j) is ``p = i * n + j`` with signals ordered by
    number. Rather than building the n * 86,400 grid and filtering, each signal
    generates exactly the ticks with ``p % stride == 0``. With ``g`` the greatest
    common divisor of ``n`` and the stride, these are none unless ``g`` divides
    ``j``, else every ``stride / g``-th tick from a first one.
    """
    if stride < 1:
        raise ValueError("the stride must be at least 1")
    n = signals.count()
    if n == 0:
        return signals.sparkSession.createDataFrame([], "time_page int, time int, num_sign int, kks_id_signal string")
    ordered = dense_ordinal(signals, "signal_indx", "j")
    start = day_seconds(day)
    shared = math.gcd(n, stride)
    tick_step = stride // shared
    inverse = pow(n // shared, -1, tick_step)
    first_tick = F.pmod(-F.pmod(F.expr(f"j div {shared}"), F.lit(tick_step)) * F.lit(inverse), F.lit(tick_step))
    kept = ordered.where(F.col("j") % shared == 0).withColumn("_i0", first_tick).where(F.col("_i0") < SECONDS_PER_DAY)
    kept = spread_for(kept, max(1, SECONDS_PER_DAY // tick_step))
    ticks = F.explode(F.sequence(F.col("_i0"), F.lit(SECONDS_PER_DAY - 1), F.lit(tick_step)))
    return kept.select(ticks.alias("_i"), "signal_indx", "kks_id_signal").select(
        (F.lit(start) + F.col("_i")).cast("int").alias("time_page"),
        (F.lit(start) + F.col("_i")).cast("int").alias("time"),
        F.col("signal_indx").cast("int").alias("num_sign"),
        "kks_id_signal",
    )


def hourly_pages(keys: DataFrame) -> DataFrame:
    """The 24 hour starts of each distinct (sub_sys, load_day) as ``time_page``."""
    k = keys.select("sub_sys", "load_day").distinct()
    hours = k.select("sub_sys", "load_day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h"))
    return hours.select(
        "sub_sys", "load_day", (day_start_seconds("load_day") + F.col("_h") * F.lit(3600)).cast("int").alias("time_page")
    )


def jitter_pages(pages: DataFrame, seed: int, width: int = 3600) -> DataFrame:
    """Give each (sub_sys, time_page) one seeded offset in ``[0, width)``: ``time = time_page + offset``."""
    return pages.withColumn(
        "time", (F.col("time_page") + seeded_offset(seed, width, "sub_sys", "time_page")).cast("int")
    )


def fill_in_band(grid: DataFrame, seed: int, decimals: int = 4) -> DataFrame:
    """Seeded ``data`` inside each row's ``[low, high]`` band, keyed by time and signal number."""
    return grid.withColumn("data", seeded_in_band("low", "high", seed, "time", "num_sign", decimals=decimals))

"""Grid jobs: time spines, signal grids, the prototype's row stride and seeded stand-in days.

Stand-in days replace the source system when it cannot deliver readings:
they cross the selected signals with a profile's time grid and fill values
from a seeded hash, so the same seed gives the same rows on any cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import code_fits, padded_code
from ..functions.seeded import seeded_in_band
from ..operators import catalog as cat
from ..operators import grid
from ..profiles import DEFAULT_SEED, FIRST_RUN_DAY, PROFILES
from ..session import new_run_folder
from ..tables import read_table

SPINE_STEPS = [1, 5, 150, 3600]

# Midnight UTC of the first scheduled day, in Unix seconds.
_DAY0 = grid.day_seconds(FIRST_RUN_DAY)

_SIGNALS_10 = f"""
sig AS (SELECT DISTINCT signal_indx, kks_id_signal, dimension FROM signal_catalog
        WHERE sub_sys = 10 AND kks_id_param IS NOT NULL AND kks_id_signal ILIKE '%EN6%')
"""


def _h(seed: int, *keys: str) -> str:
    parts = ", ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    return f"CAST('0x' || substr(md5(concat_ws(':', '{seed}', {parts})), 1, 15) AS BIGINT)"


TIME_SPINE_SQL = f"""
WITH d AS (SELECT DISTINCT load_day FROM analog_event WHERE load_day IS NOT NULL),
s(step) AS (VALUES (1), (5), (150), (3600)),
g AS (SELECT s.step, date_diff('day', DATE '1970-01-01', d.load_day) * 86400 AS day0 FROM d, s),
t AS (SELECT step, unnest(range(day0, day0 + 86400, step)) AS tm FROM g)
SELECT CAST(step AS INTEGER) AS step, CAST(tm AS INTEGER) AS "time" FROM t
"""

SIGNAL_TIME_GRID_SQL = f"""
WITH {_SIGNALS_10}
SELECT CAST(t.i AS INTEGER) AS "time", CAST(sig.signal_indx AS INTEGER) AS num_sign, sig.kks_id_signal, sig.dimension
FROM sig, range({_DAY0}, {_DAY0 + 86400}, 5) t(i)
"""

STRIDE_SAMPLE_SQL = f"""
WITH {_SIGNALS_10},
o AS (SELECT signal_indx, kks_id_signal, row_number() OVER (ORDER BY signal_indx) - 1 AS j, count(*) OVER () AS n FROM sig)
SELECT CAST({_DAY0} + t.i AS INTEGER) AS time_page, CAST({_DAY0} + t.i AS INTEGER) AS "time",
       CAST(o.signal_indx AS INTEGER) AS num_sign, o.kks_id_signal
FROM o, range(0, 86400) t(i) WHERE (t.i * o.n + o.j) % 5 = 0
"""

JITTER_TIME_SQL = f"""
WITH k AS (SELECT DISTINCT sub_sys, load_day FROM discrete_state WHERE sub_sys IN (16, 85)),
p AS (SELECT sub_sys, CAST(date_diff('day', DATE '1970-01-01', load_day) * 86400 + h * 3600 AS INTEGER) AS time_page
      FROM k, range(0, 24) r(h))
SELECT sub_sys, time_page, CAST(time_page + {_h(DEFAULT_SEED, 'sub_sys', 'time_page')} % 3600 AS INTEGER) AS "time"
FROM p
"""


def _band_value(seed: int) -> str:
    lo = "CAST(round(low * 10000) AS BIGINT)"
    hi = "CAST(round(high * 10000) AS BIGINT)"
    return f"CAST(({lo} + {_h(seed, 'time', 'num_sign')} % ({hi} - {lo} + 1)) / 10000.0 AS FLOAT)"


FILL_IN_BAND_SQL = f"""
WITH {_SIGNALS_10},
g AS (SELECT CAST(t.i AS INTEGER) AS "time", CAST(sig.signal_indx AS INTEGER) AS num_sign, sig.dimension,
             coalesce(b.low, 10.0) AS low, coalesce(b.high, 20.0) AS high
      FROM sig LEFT JOIN unit_bands b ON sig.dimension = b.dimension, range({_DAY0}, {_DAY0 + 86400}, 5) t(i))
SELECT "time", num_sign, dimension, {_band_value(DEFAULT_SEED)} AS data FROM g
"""

SYNTHETIC_ANALOG_DAY_SQL = f"""
WITH p(sub_sys, pattern, step, mcs, bstate) AS (VALUES (10, '%EN6%', 5, 476000, 1), (80, '%%', 150, 325000, 2)),
sig AS (SELECT DISTINCT c.signal_indx, c.kks_id_signal, c.dimension, c.sub_sys, p.step, p.mcs, p.bstate
        FROM signal_catalog c JOIN p ON c.sub_sys = p.sub_sys
        WHERE c.kks_id_param IS NOT NULL AND c.kks_id_signal ILIKE p.pattern
          AND length(rtrim(c.kks_id_signal, ' ')) <= 25),
g AS (SELECT CAST(t.i AS INTEGER) AS "time", sig.*, coalesce(b.low, 10.0) AS low, coalesce(b.high, 20.0) AS high,
             CAST(sig.signal_indx AS INTEGER) AS num_sign
      FROM sig LEFT JOIN unit_bands b ON sig.dimension = b.dimension,
           LATERAL (SELECT unnest(range({_DAY0}, {_DAY0 + 86400}, sig.step)) AS i) t)
SELECT "time", CAST(mcs AS INTEGER) AS mcs, num_sign, {_band_value(DEFAULT_SEED)} AS data,
       CAST(0 AS SMALLINT) AS bzone, CAST(1 AS SMALLINT) AS isevnt, CAST(bstate AS SMALLINT) AS bstate,
       CAST(0 AS SMALLINT) AS bsrc, rpad(rtrim(kks_id_signal, ' '), 25, ' ') AS kks_id_signal,
       CAST(sub_sys AS INTEGER) AS sub_sys
FROM g
"""

SYNTHETIC_DISCRETE_DAY_SQL = f"""
WITH p(sub_sys, pattern, mcs, data, pr, bsrc) AS (VALUES (16, '%EN6%', 476000, 2, 2, 0), (85, '%%', 0, 1, 0, 2)),
sig AS (SELECT DISTINCT c.signal_indx, c.kks_id_signal, c.sub_sys, p.mcs, p.data, p.pr, p.bsrc
        FROM signal_catalog c JOIN p ON c.sub_sys = p.sub_sys
        WHERE c.kks_id_param IS NOT NULL AND c.kks_id_signal ILIKE p.pattern
          AND length(rtrim(c.kks_id_signal, ' ')) <= 25),
pg AS (SELECT s.sub_sys, CAST({_DAY0} + r.h * 3600 AS INTEGER) AS time_page
       FROM (VALUES (16), (85)) s(sub_sys), range(0, 24) r(h)),
j AS (SELECT sub_sys, time_page, CAST(time_page + {_h(DEFAULT_SEED, 'sub_sys', 'time_page')} % 3600 AS INTEGER) AS "time" FROM pg)
SELECT j.time_page, j."time", CAST(sig.mcs AS INTEGER) AS Mcs, CAST(sig.signal_indx AS INTEGER) AS num_sign,
       CAST(sig.data AS SMALLINT) AS data, CAST(sig.pr AS SMALLINT) AS Pr, CAST(1 AS SMALLINT) AS bstate,
       CAST(sig.bsrc AS SMALLINT) AS bsrc, rpad(rtrim(sig.kks_id_signal, ' '), 25, ' ') AS kks_id_signal,
       CAST(sig.sub_sys AS INTEGER) AS sub_sys
FROM sig JOIN j ON sig.sub_sys = j.sub_sys
"""


def _signals(spark: SparkSession, folder: str, sub_sys: int) -> DataFrame:
    catalog = read_table(spark, folder, "signal_catalog")
    return cat.distinct_signals(cat.select_profile_signals(catalog, [sub_sys]))


def time_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Instants of every staged analog load day at 1 s, 5 s, 150 s and 1 h."""
    days = read_table(spark, folder, "analog_event").select("load_day")
    return grid.day_instants(days, SPINE_STEPS)


def signal_time_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Selected subsystem-10 signals crossed with the 5-second grid of the first run day."""
    signals = _signals(spark, folder, 10).select("signal_indx", "kks_id_signal", "dimension")
    g = grid.signal_time_grid(signals, FIRST_RUN_DAY, PROFILES[10].step_seconds)
    return g.select("time", F.col("signal_indx").cast("int").alias("num_sign"), "kks_id_signal", "dimension")


def stride_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every fifth row of the time-major one-second grid of the selected subsystem-10 signals."""
    signals = _signals(spark, folder, 10).select("signal_indx", "kks_id_signal")
    return grid.stride_sample(signals, FIRST_RUN_DAY)


def jitter_time(spark: SparkSession, folder: str) -> DataFrame:
    """One seeded offset per discrete (sub_sys, hourly page) of every staged day."""
    keys = read_table(spark, folder, "discrete_state").where(F.col("sub_sys").isin(16, 85))
    pages = grid.hourly_pages(keys)
    return grid.jitter_pages(pages, DEFAULT_SEED).select("sub_sys", "time_page", "time")


def fill_in_band(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded values inside each signal's unit band over the subsystem-10 grid."""
    signals = _signals(spark, folder, 10).select("signal_indx", "dimension")
    banded = cat.unit_band_lookup(signals, read_table(spark, folder, "unit_bands"))
    g = grid.signal_time_grid(banded, FIRST_RUN_DAY, PROFILES[10].step_seconds)
    g = g.withColumn("num_sign", F.col("signal_indx").cast("int"))
    return grid.fill_in_band(g, DEFAULT_SEED).select("time", "num_sign", "dimension", "data")


def _by_subsystem(values: dict[int, object]):
    """A column picking each row's value by its ``sub_sys``."""
    expr = None
    for sub, value in values.items():
        expr = F.when(F.col("sub_sys") == sub, F.lit(value)) if expr is None else expr.when(F.col("sub_sys") == sub, F.lit(value))
    return expr


def _with_storable_codes(signals: DataFrame, job: str) -> DataFrame:
    """The signals whose codes fit the staged tables; the others are written to a quarantine of this run."""
    signals.where(~code_fits("kks_id_signal")).write.parquet(f"{new_run_folder(signals.sparkSession, job)}/quarantined_signals")
    return signals.where(code_fits("kks_id_signal"))


def synthetic_analog_day(spark: SparkSession, folder: str) -> DataFrame:
    """A stand-in day of readings for subsystems 10 and 80 with the profiles' constants.

    Both subsystems come from one catalog pass and one band lookup; each
    signal row generates its own subsystem's grid (5 s or 150 s).
    """
    subs = (10, 80)
    catalog = read_table(spark, folder, "signal_catalog")
    signals = _with_storable_codes(cat.distinct_signals(cat.select_profile_signals(catalog, subs)), "synthetic_analog_day")
    banded = cat.unit_band_lookup(signals.select("signal_indx", "kks_id_signal", "dimension", "sub_sys"),
                                  read_table(spark, folder, "unit_bands"))
    step = _by_subsystem({s: PROFILES[s].step_seconds for s in subs})
    start = grid.day_seconds(FIRST_RUN_DAY)
    spread = grid.spread_for(banded, max(PROFILES[s].points_per_day for s in subs))
    instants = F.explode(F.sequence(F.lit(start), F.lit(start + 86400) - step, step))
    g = spread.select("*", instants.alias("_t")).select(
        "*", F.col("_t").cast("int").alias("time"), F.col("signal_indx").cast("int").alias("num_sign")
    )

    def constant(name: str, dtype: str):
        return _by_subsystem({s: PROFILES[s].constants[name] for s in subs}).cast(dtype).alias(name)

    return g.select(
        "time",
        constant("mcs", "int"),
        "num_sign",
        seeded_in_band("low", "high", DEFAULT_SEED, "time", "num_sign").alias("data"),
        constant("bzone", "smallint"),
        constant("isevnt", "smallint"),
        constant("bstate", "smallint"),
        constant("bsrc", "smallint"),
        padded_code("kks_id_signal").alias("kks_id_signal"),
        F.col("sub_sys").cast("int").alias("sub_sys"),
    )


def synthetic_discrete_day(spark: SparkSession, folder: str) -> DataFrame:
    """A stand-in day of discrete readings for 16 and 85 on jittered hourly pages."""
    out = None
    for sub in (16, 85):
        c = PROFILES[sub].constants
        signals = _with_storable_codes(_signals(spark, folder, sub), "synthetic_discrete_day")
        pages = grid.jitter_pages(
            grid.hourly_pages(spark.createDataFrame([(sub, FIRST_RUN_DAY)], "sub_sys int, load_day date")),
            DEFAULT_SEED,
        )
        # 24 pages per subsystem: a fixed, proven-small side to broadcast.
        rows = signals.select("signal_indx", "kks_id_signal", "sub_sys").join(F.broadcast(pages), "sub_sys")
        day = rows.select(
            "time_page", "time",
            F.lit(c["Mcs"]).cast("int").alias("Mcs"),
            F.col("signal_indx").cast("int").alias("num_sign"),
            F.lit(c["data"]).cast("smallint").alias("data"),
            F.lit(c["Pr"]).cast("smallint").alias("Pr"),
            F.lit(c["bstate"]).cast("smallint").alias("bstate"),
            F.lit(c["bsrc"]).cast("smallint").alias("bsrc"),
            padded_code("kks_id_signal").alias("kks_id_signal"),
            F.col("sub_sys").cast("int").alias("sub_sys"),
        )
        out = day if out is None else out.unionByName(day)
    return out

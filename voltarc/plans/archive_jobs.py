"""Archive jobs over a folder of tables: merges, timestamps, range checks and archive loads.

Jobs that write use a fresh folder under the session's shared work root
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import archive as arc
from ..operators.merge import merge_comparable
from ..profiles import ANALOG, DISCRETE
from ..schemas import ANALOG_READING_COLUMNS, DISCRETE_READING_COLUMNS
from ..session import new_run_folder
from ..sources.layout import ARCHIVE_PARTITIONS, archive_table
from ..sources.store import write_partitioned
from ..tables import read_table
from . import archive as jobs
from .archive import read_archive, read_archive_with_partitions

SAMPLE_DAY = date(2025, 10, 27)
BACKFILL_FIRST = date(2025, 10, 26)
BACKFILL_LAST = date(2025, 11, 8)

_A = '"time", mcs, num_sign, data, bzone, isevnt, bstate, bsrc'
_D = '"time", Mcs, num_sign, data, Pr, bstate, bsrc'
_MERGE_CODE = ("CASE WHEN length(rtrim(kks_id_signal, ' ')) < 25 THEN rpad(rtrim(kks_id_signal, ' '), 25, ' ') "
               "ELSE rtrim(kks_id_signal, ' ') END")
_PAD = "rpad(rtrim(kks_id_signal, ' '), 25, ' ')"
_FITS = "(kks_id_signal IS NULL OR length(rtrim(kks_id_signal, ' ')) <= 25)"
_TN = 'make_timestamp(CAST("time" AS BIGINT) * 1000000)'
# Archive range in Unix seconds: 2025-10-01 00:00:00 inclusive to 2025-12-31 23:59:59 exclusive.
_IN = '("time" >= 1759276800 AND "time" < 1767225599)'
_ARCHIVE_COLS = f'"time", {_TN} AS time_normal, mcs, num_sign, data, bzone, isevnt, bstate, bsrc, kks_id_signal, sub_sys, load_day'
_DISCRETE_FIT = """("time" IS NULL OR "time" BETWEEN -2147483648 AND 2147483647)
  AND (Mcs IS NULL OR Mcs BETWEEN -2147483648 AND 2147483647)
  AND (num_sign IS NULL OR num_sign BETWEEN -2147483648 AND 2147483647)
  AND (data IS NULL OR data BETWEEN -32768 AND 32767) AND (Pr IS NULL OR Pr BETWEEN -32768 AND 32767)
  AND (bstate IS NULL OR bstate BETWEEN -32768 AND 32767) AND (bsrc IS NULL OR bsrc BETWEEN -32768 AND 32767)"""
_NARROW = """CAST("time" AS INTEGER) AS "time", CAST(Mcs AS INTEGER) AS Mcs, CAST(num_sign AS INTEGER) AS num_sign,
  CAST(data AS SMALLINT) AS data, CAST(Pr AS SMALLINT) AS Pr, CAST(bstate AS SMALLINT) AS bstate,
  CAST(bsrc AS SMALLINT) AS bsrc"""

MERGED_ANALOG_SQL = f"""
SELECT {_A}, {_MERGE_CODE} AS kks_id_signal, sub_sys, load_day FROM analog_event
UNION
SELECT {_A}, {_MERGE_CODE} AS kks_id_signal, sub_sys, load_day FROM analog_state
"""

MERGED_DISCRETE_SQL = f"""
SELECT {_D}, {_MERGE_CODE} AS kks_id_signal, sub_sys, load_day FROM discrete_event
UNION
SELECT {_D}, {_MERGE_CODE} AS kks_id_signal, sub_sys, load_day FROM discrete_state
"""

_READINGS_WITH_TN = f"SELECT {_ARCHIVE_COLS} FROM analog_event"
WITH_TIME_NORMAL_SQL = _READINGS_WITH_TN
WITH_TIME_NORMAL_MOSCOW_SQL = _READINGS_WITH_TN.replace(f"{_TN} AS time_normal", f"{_TN} + INTERVAL 3 HOUR AS time_normal")
IN_ARCHIVE_RANGE_SQL = f"{_READINGS_WITH_TN} WHERE {_IN}"
OUT_OF_ARCHIVE_RANGE_SQL = f'{_READINGS_WITH_TN} WHERE "time" IS NULL OR NOT {_IN}'

EPOCH_SECONDS_SQL = """
SELECT "time", time_normal, CAST(floor(epoch_us(time_normal) / 1000000) AS BIGINT) AS epoch_seconds, sub_sys, load_day
FROM analog_archive
"""

ROUTING_KEYS_SQL = f"""
SELECT "time", sub_sys, load_day, strftime(load_day, '%Y_%m_%d') AS day_tag, CAST(year(load_day) AS INTEGER) AS archive_year,
       CAST(year({_TN}) AS INTEGER) AS year, CAST(month({_TN}) AS INTEGER) AS month
FROM analog_event
"""

_ANALOG_MERGED = f"""merged AS (
  SELECT {_A}, {_PAD} AS kks_id_signal, sub_sys, load_day FROM analog_event WHERE sub_sys IN (10, 80) AND {_FITS}
  UNION
  SELECT {_A}, {_PAD} AS kks_id_signal, sub_sys, load_day FROM analog_state WHERE sub_sys IN (10, 80) AND {_FITS})"""

ARCHIVED_ANALOG_SQL = f"WITH {_ANALOG_MERGED} SELECT {_ARCHIVE_COLS} FROM merged WHERE {_IN}"

ARCHIVED_DISCRETE_SQL = f"""
WITH merged AS (
  SELECT {_NARROW}, {_PAD} AS kks_id_signal, sub_sys, load_day FROM discrete_event
  WHERE sub_sys IN (16, 85) AND {_FITS} AND {_DISCRETE_FIT}
  UNION
  SELECT {_NARROW}, {_PAD} AS kks_id_signal, sub_sys, load_day FROM discrete_state
  WHERE sub_sys IN (16, 85) AND {_FITS} AND {_DISCRETE_FIT})
SELECT "time", {_TN} AS time_normal, Mcs, num_sign, data, Pr, bstate, bsrc, kks_id_signal, sub_sys, load_day
FROM merged WHERE {_IN}
"""

ARCHIVE_LAYOUT_SQL = f"""
WITH {_ANALOG_MERGED}, a AS (SELECT {_ARCHIVE_COLS} FROM merged WHERE {_IN})
SELECT sub_sys, CAST(year(time_normal) AS INTEGER) AS year, CAST(month(time_normal) AS INTEGER) AS month, load_day,
       CAST(count(*) AS BIGINT) AS row_count
FROM a GROUP BY ALL
"""

ARCHIVE_AFTER_APPEND_SQL = f"""
WITH new AS (
  SELECT DISTINCT {_A}, {_PAD} AS kks_id_signal, sub_sys, load_day FROM analog_state
  WHERE sub_sys = 80 AND load_day = DATE '2025-10-27' AND {_FITS})
SELECT * FROM analog_archive
UNION ALL
SELECT {_ARCHIVE_COLS} FROM new WHERE {_IN}
"""

ARCHIVE_AFTER_RERUN_SQL = f"""
WITH {_ANALOG_MERGED},
staged AS (SELECT DISTINCT sub_sys, load_day FROM analog_event WHERE sub_sys IN (10, 80)
           UNION SELECT DISTINCT sub_sys, load_day FROM analog_state WHERE sub_sys IN (10, 80))
SELECT a.* FROM analog_archive a
WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE s.sub_sys = a.sub_sys AND s.load_day = a.load_day)
UNION ALL
SELECT {_ARCHIVE_COLS} FROM merged WHERE {_IN}
"""

DEDUPED_ARCHIVE_SQL = "SELECT DISTINCT * FROM analog_archive"

BACKFILL_REPORT_SQL = f"""
WITH ev AS (
  SELECT 'a' AS fam, {_A.replace('mcs', 'mcs AS m')}, NULL::BIGINT AS pr, kks_id_signal, sub_sys, load_day,
         {_FITS} AS ok FROM analog_event WHERE sub_sys IN (10, 80)
  UNION ALL
  SELECT 'a', {_A.replace('mcs', 'mcs AS m')}, NULL::BIGINT, kks_id_signal, sub_sys, load_day, {_FITS} FROM analog_state WHERE sub_sys IN (10, 80)
  UNION ALL
  SELECT 'd', "time", Mcs, num_sign, data, NULL, NULL, bstate, bsrc, Pr, kks_id_signal, sub_sys, load_day,
         {_FITS} AND {_DISCRETE_FIT} FROM discrete_event WHERE sub_sys IN (16, 85)
  UNION ALL
  SELECT 'd', "time", Mcs, num_sign, data, NULL, NULL, bstate, bsrc, Pr, kks_id_signal, sub_sys, load_day,
         {_FITS} AND {_DISCRETE_FIT} FROM discrete_state WHERE sub_sys IN (16, 85)),
r AS (SELECT * FROM ev WHERE load_day BETWEEN DATE '2025-10-26' AND DATE '2025-11-08'),
m AS (SELECT DISTINCT fam, "time", m, num_sign, data, bzone, isevnt, bstate, bsrc, pr,
             CAST(data AS DOUBLE) AS dv, {_PAD} AS code, sub_sys, load_day FROM r WHERE ok),
k AS (SELECT DISTINCT sub_sys, load_day FROM r)
SELECT k.sub_sys, k.load_day,
  CAST((SELECT count(*) FROM m WHERE m.sub_sys = k.sub_sys AND m.load_day = k.load_day AND {_IN.replace('"time"', 'm."time"')}) AS BIGINT) AS archived_rows,
  CAST((SELECT count(*) FROM m WHERE m.sub_sys = k.sub_sys AND m.load_day = k.load_day AND NOT coalesce({_IN.replace('"time"', 'm."time"')}, false)) AS BIGINT) AS out_of_range_rows,
  CAST((SELECT count(*) FROM r WHERE r.sub_sys = k.sub_sys AND r.load_day = k.load_day AND NOT r.ok) AS BIGINT) AS quarantined_rows
FROM k
"""


def merge_event_state_analog(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct union of analog event and state rows per subsystem and load day."""
    return merge_comparable(read_table(spark, folder, "analog_event"), read_table(spark, folder, "analog_state"),
                            ANALOG_READING_COLUMNS)


def merge_event_state_discrete(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct union of discrete event and state rows, numbers as stored."""
    return merge_comparable(read_table(spark, folder, "discrete_event"), read_table(spark, folder, "discrete_state"),
                            DISCRETE_READING_COLUMNS)


def with_time_normal(spark: SparkSession, folder: str) -> DataFrame:
    """Analog readings with their UTC archive timestamp."""
    return arc.with_time_normal(read_table(spark, folder, "analog_event"))


def with_time_normal_moscow(spark: SparkSession, folder: str) -> DataFrame:
    """Analog readings with their Europe/Moscow wall-clock archive timestamp."""
    return arc.with_time_normal(read_table(spark, folder, "analog_event"), tz="Europe/Moscow")


def to_epoch_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Archived timestamps turned back into Unix seconds, read as UTC."""
    return arc.epoch_seconds_of(read_table(spark, folder, "analog_archive"))


def routing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Day tag, yearly archive and archive month of every analog reading."""
    return arc.routing_keys(read_table(spark, folder, "analog_event"))


def archive_range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Analog readings the archive's partition range admits."""
    return arc.archive_range_check(read_table(spark, folder, "analog_event"))


def archive_range_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Analog readings the archive's partition range refuses."""
    return arc.archive_range_rejects(read_table(spark, folder, "analog_event"))


def _analog_inputs(spark: SparkSession, folder: str):
    subs = F.col("sub_sys").isin(10, 80)
    return read_table(spark, folder, "analog_event").where(subs), read_table(spark, folder, "analog_state").where(subs)


def _discrete_inputs(spark: SparkSession, folder: str):
    subs = F.col("sub_sys").isin(16, 85)
    return read_table(spark, folder, "discrete_event").where(subs), read_table(spark, folder, "discrete_state").where(subs)


def archive_analog_day(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every staged analog load day; returns the archive read back."""
    root = new_run_folder(spark, "archive_analog_day")
    event, state = _analog_inputs(spark, folder)
    jobs.archive_load(event, state, root, ANALOG)
    return read_archive(spark, root, ANALOG)


def archive_discrete_day(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every staged discrete load day (narrowed); returns the archive read back."""
    root = new_run_folder(spark, "archive_discrete_day")
    event, state = _discrete_inputs(spark, folder)
    jobs.archive_load(event, state, root, DISCRETE)
    return read_archive(spark, root, DISCRETE)


def seed_archive(existing: DataFrame, root: str, family: str = ANALOG, layout: str = "rebalance") -> None:
    """Lay existing archive rows out in the archive's partitions, unchanged, repeats kept."""
    write_partitioned(arc.with_partition_keys(existing), archive_table(root, family), ARCHIVE_PARTITIONS, "append", layout=layout)


def archive_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append one merged day (80, 2025-10-27) to the existing archive in explicit append mode."""
    root = new_run_folder(spark, "archive_append")
    seed_archive(read_table(spark, folder, "analog_archive"), root)
    state = read_table(spark, folder, "analog_state").where(
        (F.col("sub_sys") == 80) & (F.col("load_day") == F.lit(SAMPLE_DAY))
    )
    jobs.archive_load(state.limit(0), state, root, ANALOG, mode="append")
    return read_archive(spark, root, ANALOG)


def archive_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all analog load days in files of separate time ranges, then list the partitions with their row counts."""
    root = new_run_folder(spark, "archive_layout")
    event, state = _analog_inputs(spark, folder)
    jobs.archive_load(event, state, root, ANALOG, layout="range")
    return (
        read_archive_with_partitions(spark, root, ANALOG)
        .groupBy("sub_sys", "year", "month", "load_day")
        .agg(F.count("*").cast("bigint").alias("row_count"))
    )


def archive_rerun_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged analog days into the existing archive; every staged day replaces its earlier load.

    The load replaces per (sub_sys, load_day), so running it again gives the
    same archive (checked by the tests rather than repeated here).
    """
    root = new_run_folder(spark, "archive_rerun_replace")
    seed_archive(read_table(spark, folder, "analog_archive"), root)
    event, state = _analog_inputs(spark, folder)
    jobs.archive_load(event, state, root, ANALOG)
    return read_archive(spark, root, ANALOG)


def dedupe_archive(spark: SparkSession, root: str, family: str = ANALOG,
                   first_day: date | None = None, last_day: date | None = None) -> set[tuple]:
    """Rewrite the archive's load days that hold repeated rows, each distinct row once.

    Only load days in ``[first_day, last_day]`` are examined (partition
    pruning on ``load_day``), and only dirty (sub_sys, load_day) loads are
    rewritten. Their distinct rows are checkpointed to the shared folder first,
    which cuts the lineage to the files about to be replaced, then written
    back with per-load replacement.
    """
    from ..operators.reports import doubled_loads
    from ..session import ensure_checkpoint_dir

    jobs.finish_stopped_rewrites(spark, root, family)
    rows = read_archive(spark, root, family)
    if first_day is not None:
        rows = rows.where(F.col("load_day") >= F.lit(first_day))
    if last_day is not None:
        rows = rows.where(F.col("load_day") <= F.lit(last_day))
    dirty = doubled_loads(rows).where(F.col("repeated_rows") > 0).select("sub_sys", "load_day")
    keys = {(r.sub_sys, r.load_day) for r in dirty.collect()}
    if not keys:
        return set()
    ensure_checkpoint_dir(spark)
    days = sorted({d for _, d in keys})
    subs = sorted({s for s, _ in keys})
    picked = rows.where(F.col("load_day").isin(days) & F.col("sub_sys").isin(subs))
    # One row per dirty load, already held by the driver: a bounded side.
    clean = picked.join(F.broadcast(spark.createDataFrame(sorted(keys), "sub_sys int, load_day date")),
                        ["sub_sys", "load_day"]).select(*rows.columns).distinct().checkpoint()
    write_partitioned(arc.with_partition_keys(clean), archive_table(root, family), ARCHIVE_PARTITIONS, "replace",
                      replaced_keys=keys)
    return keys


def archive_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Lay the existing archive out, rewrite its doubled loads without repeats, read it back."""
    root = new_run_folder(spark, "archive_dedupe")
    seed_archive(read_table(spark, folder, "analog_archive"), root)
    dedupe_archive(spark, root, ANALOG)
    return read_archive(spark, root, ANALOG)


def backfill_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive 2025-10-26..2025-11-08 for both families in one pass each; report rows per day."""
    root = new_run_folder(spark, "backfill_archive")
    inputs = {ANALOG: _analog_inputs(spark, folder), DISCRETE: _discrete_inputs(spark, folder)}
    loaded = jobs.backfill(spark, inputs, root, BACKFILL_FIRST, BACKFILL_LAST, run_name="backfill")
    reports = [jobs.load_report(spark, root, fam, keys) for fam, keys in loaded.items() if keys]
    if not reports:
        return jobs.load_report(spark, root, ANALOG, ())
    return reports[0].unionByName(reports[1]) if len(reports) == 2 else reports[0]


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all four subsystems for one load day, then archive both families; rows staged and archived."""
    from .daily import run_day

    root = new_run_folder(spark, "daily_run")
    return run_day(spark, read_table(spark, folder, "analog_event"), read_table(spark, folder, "discrete_event"),
                   root, SAMPLE_DAY)



DAILY_RUN_SQL = f"""
WITH a AS (SELECT {_A}, {_PAD} AS kks_id_signal, sub_sys FROM analog_event
           WHERE load_day = DATE '2025-10-27' AND sub_sys IN (10, 80) AND {_FITS}),
d AS (SELECT {_NARROW}, {_PAD} AS kks_id_signal, sub_sys FROM discrete_event
      WHERE load_day = DATE '2025-10-27' AND sub_sys IN (16, 85) AND {_FITS} AND {_DISCRETE_FIT}),
staged AS (SELECT sub_sys, count(*) AS n FROM a GROUP BY sub_sys UNION ALL SELECT sub_sys, count(*) FROM d GROUP BY sub_sys),
archived AS (SELECT sub_sys, count(*) AS n FROM (SELECT DISTINCT * FROM a) t WHERE {_IN} GROUP BY sub_sys
             UNION ALL SELECT sub_sys, count(*) FROM (SELECT DISTINCT * FROM d) t WHERE {_IN} GROUP BY sub_sys)
SELECT CAST(s.sub_sys AS INTEGER) AS sub_sys, DATE '2025-10-27' AS load_day,
       CAST(coalesce(st.n, 0) AS BIGINT) AS staged_rows, CAST(coalesce(ar.n, 0) AS BIGINT) AS archived_rows
FROM (VALUES (10), (16), (80), (85)) s(sub_sys)
LEFT JOIN staged st ON st.sub_sys = s.sub_sys LEFT JOIN archived ar ON ar.sub_sys = s.sub_sys
"""

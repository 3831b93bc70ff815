"""Scheduled loads over a folder of tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..profiles import ANALOG, DISCRETE, FAMILY_SUBSYSTEMS
from ..session import new_run_folder
from ..tables import read_table
from . import schedule
from .archive_jobs import seed_archive

SCHEDULE_FIRST, SCHEDULE_LAST = date(2025, 10, 26), date(2025, 11, 15)

_FITS = "length(rtrim(kks_id_signal, ' ')) <= 25 IS NOT FALSE"
_INT, _SMALL = "BETWEEN -2147483648 AND 2147483647 IS NOT FALSE", "BETWEEN -32768 AND 32767 IS NOT FALSE"
_ANALOG = f"""SELECT "time", mcs AS m, num_sign, data::DOUBLE AS data, bzone, isevnt, NULL::BIGINT AS pr, bstate, bsrc, rtrim(kks_id_signal, ' ') AS code,
  sub_sys, load_day, {_FITS} AS ok"""
_DISCRETE = f"""SELECT "time", Mcs, num_sign, data, NULL, NULL, Pr, bstate, bsrc, rtrim(kks_id_signal, ' '), sub_sys, load_day,
  {_FITS} AND ("time" {_INT}) AND (Mcs {_INT}) AND (num_sign {_INT}) AND (data {_SMALL}) AND (Pr {_SMALL}) AND (bstate {_SMALL}) AND (bsrc {_SMALL})"""

ROWS_BY_YEAR_SQL = f"""
WITH staged AS ({_ANALOG} FROM analog_event WHERE sub_sys IN (10, 80) UNION ALL {_ANALOG} FROM analog_state WHERE sub_sys IN (10, 80)
  UNION ALL {_DISCRETE} FROM discrete_event WHERE sub_sys IN (16, 85) UNION ALL {_DISCRETE} FROM discrete_state WHERE sub_sys IN (16, 85)),
merged AS (SELECT DISTINCT * FROM staged WHERE ok),
judged AS (SELECT sub_sys, year(load_day) AS y, coalesce(CASE WHEN year(load_day) = 2025 THEN "time" >= 1759276800 AND "time" < 1767225599
  ELSE year(make_timestamp("time"::BIGINT * 1000000)) = year(load_day) END, FALSE) AS inside FROM merged)
SELECT k.sub_sys, k.y::INTEGER AS archive_year, count(*) FILTER (inside) AS archived_rows, count(*) FILTER (NOT inside) AS rejected_rows
FROM (SELECT DISTINCT sub_sys, year(load_day) AS y FROM staged) k LEFT JOIN judged j ON j.sub_sys = k.sub_sys AND j.y = k.y
GROUP BY ALL
"""

CAUGHT_UP_SQL = f"""
WITH days AS (SELECT s AS sub_sys, d::DATE AS load_day FROM (VALUES (10), (80)) v(s), generate_series(DATE '2025-10-26', DATE '2025-11-15', INTERVAL 1 DAY) g(d)),
staged AS ({_ANALOG} FROM analog_event UNION ALL {_ANALOG} FROM analog_state),
merged AS (SELECT sub_sys, load_day, count(*) AS n FROM (SELECT DISTINCT * FROM staged WHERE ok AND "time" >= 1759276800 AND "time" < 1767225599) GROUP BY ALL),
archived AS (SELECT sub_sys, load_day, count(*) AS n FROM analog_archive GROUP BY ALL),
arrived AS (SELECT DISTINCT sub_sys, load_day FROM staged)
SELECT d.sub_sys, d.load_day, CASE WHEN a.n IS NOT NULL THEN 'kept' WHEN r.load_day IS NOT NULL THEN 'loaded' ELSE 'missing' END AS status,
       coalesce(a.n, m.n, 0) AS archived_rows
FROM days d LEFT JOIN archived a USING (sub_sys, load_day) LEFT JOIN arrived r USING (sub_sys, load_day) LEFT JOIN merged m USING (sub_sys, load_day)
"""


def _staged(spark: SparkSession, folder: str, family: str) -> tuple[DataFrame, DataFrame]:
    of_family = F.col("sub_sys").isin(*FAMILY_SUBSYSTEMS[family])
    return tuple(read_table(spark, folder, f"{family}_{kind}").where(of_family) for kind in ("event", "state"))


def archive_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every staged day of all subsystems into the archive of its year; reports archived and rejected rows."""
    root = new_run_folder(spark, "archive_by_year")
    found = {}
    for family in (ANALOG, DISCRETE):
        found |= schedule.archive_by_year(*_staged(spark, folder, family), root, family)
    return spark.createDataFrame([(*k, *n) for k, n in sorted(found.items())], "sub_sys int, archive_year int, archived_rows bigint, rejected_rows bigint")


def archive_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Load the scheduled analog days that the existing archive lacks; reports every scheduled day with its archived rows."""
    root = new_run_folder(spark, "archive_catch_up")
    seed_archive(read_table(spark, folder, "analog_archive"), root)
    done = schedule.catch_up(*_staged(spark, folder, ANALOG), root, ANALOG, SCHEDULE_FIRST, SCHEDULE_LAST)
    days = spark.createDataFrame([(*k, status) for k, status in sorted(done.items())], "sub_sys int, load_day date, status string")
    counts = schedule.archived_counts(spark, root, ANALOG, SCHEDULE_FIRST, SCHEDULE_LAST)
    return days.join(counts, ["sub_sys", "load_day"], "left").fillna(0, ["archived_rows"])

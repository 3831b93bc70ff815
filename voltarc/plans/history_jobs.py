"""Histories of signals over a folder of tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history
from ..tables import read_table

SNAPSHOT_FIRST, SNAPSHOT_LAST = datetime(2025, 10, 20), datetime(2025, 11, 1)
#: Unit of active power, in Cyrillic as the catalog has it.
MEGAWATT = "МВт"

HOURLY_SNAPSHOT_SQL = """
WITH r AS (SELECT sub_sys, num_sign, "time", max(data) AS data FROM analog_archive
           WHERE num_sign IS NOT NULL AND data IS NOT NULL AND (isfinite(data) OR isinf(data)) GROUP BY ALL),
g AS (SELECT s.sub_sys, s.num_sign, h.t FROM (SELECT DISTINCT sub_sys, num_sign FROM r) s,
      (SELECT range AS t FROM range(epoch(TIMESTAMP '2025-10-20')::BIGINT, epoch(TIMESTAMP '2025-11-01')::BIGINT + 1, 3600)) h)
SELECT g.sub_sys, g.num_sign, make_timestamp(g.t * 1000000) AS hour, r.data, g.t - r."time" AS age_seconds
FROM g ASOF JOIN r ON g.sub_sys = r.sub_sys AND g.num_sign = r.num_sign AND g.t >= r."time"
"""

CHANGE_LOG_SQL = """
WITH r AS (SELECT sub_sys, num_sign, "time", max(data) AS data FROM (
             SELECT sub_sys, num_sign, "time", data FROM discrete_event UNION ALL SELECT sub_sys, num_sign, "time", data FROM discrete_state)
           WHERE sub_sys IN (16, 85) AND num_sign IS NOT NULL AND data IS NOT NULL GROUP BY ALL),
p AS (SELECT *, lag(data) OVER (PARTITION BY sub_sys, num_sign ORDER BY "time") AS previous_data FROM r)
SELECT sub_sys, num_sign, "time", previous_data, data,
       lead("time") OVER (PARTITION BY sub_sys, num_sign ORDER BY "time") - "time" AS held_seconds
FROM p WHERE previous_data IS NOT NULL AND data != previous_data
"""

EXCURSIONS_SQL = """
WITH unit AS (SELECT signal_indx AS num_sign, any_value(dimension) AS dimension FROM signal_catalog GROUP BY signal_indx),
band AS (SELECT num_sign, coalesce(low, 10.0) AS low, coalesce(high, 20.0) AS high FROM unit LEFT JOIN unit_bands USING (dimension)),
r AS (SELECT a.sub_sys, a.num_sign, a."time", a.data, greatest(low - a.data::DOUBLE, a.data::DOUBLE - high) AS far
      FROM (SELECT sub_sys, num_sign, "time", data FROM analog_event UNION ALL SELECT sub_sys, num_sign, "time", data FROM analog_state) a
      JOIN band USING (num_sign) WHERE a."time" IS NOT NULL AND a.data IS NOT NULL AND (isfinite(a.data) OR isinf(a.data))),
s AS (SELECT sub_sys, num_sign, "time", max({'far': far, 'data': data}) AS worst FROM r GROUP BY ALL),
n AS (SELECT *, sum(CASE WHEN worst.far > 0 THEN 0 ELSE 1 END) OVER (PARTITION BY sub_sys, num_sign ORDER BY "time") AS run,
             min(CASE WHEN worst.far > 0 THEN NULL ELSE "time" END) OVER (PARTITION BY sub_sys, num_sign ORDER BY "time"
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_inside FROM s)
SELECT sub_sys, num_sign, min("time") AS start_time, any_value(next_inside) AS end_time, count(*) AS outside_seconds, max(worst).data AS worst_data
FROM n WHERE worst.far > 0 GROUP BY sub_sys, num_sign, run
"""

HOURLY_ENERGY_SQL = """
WITH r AS (SELECT sub_sys, num_sign, "time"::BIGINT AS t, max(data) AS data FROM analog_archive
           WHERE num_sign IN (SELECT signal_indx FROM signal_catalog WHERE dimension = 'МВт') AND data IS NOT NULL AND isfinite(data) GROUP BY ALL),
h AS (SELECT *, lead(t) OVER (PARTITION BY sub_sys, num_sign ORDER BY t) AS until FROM r),
p AS (SELECT *, unnest(range(t - t % 3600, until, 3600)) AS hour FROM h WHERE until IS NOT NULL)
SELECT sub_sys, num_sign, make_timestamp(hour * 1000000) AS hour, sum(least(until, hour + 3600) - greatest(t, hour))::BIGINT AS covered_seconds,
       sum(data::DOUBLE * (least(until, hour + 3600) - greatest(t, hour))) / 3600 AS energy_mwh
FROM p GROUP BY sub_sys, num_sign, p.hour
"""

SIGNAL_DAYS_SQL = """
WITH r AS (SELECT DISTINCT "time", mcs, num_sign, data, bzone, isevnt, bstate, bsrc, rtrim(kks_id_signal, ' ') AS code, sub_sys FROM analog_archive
           WHERE num_sign IS NOT NULL AND data IS NOT NULL AND isfinite(data))
SELECT sub_sys, num_sign, make_timestamp("time"::BIGINT * 1000000)::DATE AS day, count(*) AS readings, min(data) AS min_data, max(data) AS max_data,
       fsum(data::DOUBLE) / count(*) AS mean_data
FROM r GROUP BY ALL
"""


def _both(spark: SparkSession, folder: str, family: str) -> DataFrame:
    """Event and state rows of one family: signal, time and value only."""
    columns = ["sub_sys", "num_sign", "time", "data"]
    return read_table(spark, folder, f"{family}_event").select(*columns).unionByName(read_table(spark, folder, f"{family}_state").select(*columns))


def hourly_signal_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The archived state of the plant at every full hour of 2025-10-20 to 2025-11-01."""
    return history.hourly_snapshot(read_table(spark, folder, "analog_archive"), SNAPSHOT_FIRST, SNAPSHOT_LAST)


def discrete_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a discrete signal's value and how long the new value held."""
    return history.change_log(_both(spark, folder, "discrete").where(F.col("sub_sys").isin(16, 85)))


def band_excursions(spark: SparkSession, folder: str) -> DataFrame:
    """Every period in which an analog signal lay outside the band of its unit."""
    banded = history.with_bands(_both(spark, folder, "analog"), read_table(spark, folder, "signal_catalog"), read_table(spark, folder, "unit_bands"))
    return history.excursions(banded)


def hourly_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Energy of every active-power signal in each hour that its archived readings cover."""
    power = read_table(spark, folder, "signal_catalog").where(F.col("dimension") == MEGAWATT).select(F.col("signal_indx").alias("num_sign"))
    return history.energy_by_hour(read_table(spark, folder, "analog_archive").join(power, "num_sign", "left_semi"))


def archive_signal_days(spark: SparkSession, folder: str) -> DataFrame:
    """Number, range and mean of every analog signal's archived readings per day."""
    return history.daily_figures(read_table(spark, folder, "analog_archive"))

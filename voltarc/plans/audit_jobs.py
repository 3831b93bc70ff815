"""Audits of loads over a folder of tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit
from ..profiles import FAMILY_SUBSYSTEMS
from ..tables import read_table

SELECTION_AUDIT_SQL = """
WITH r AS (SELECT sub_sys, load_day, num_sign FROM analog_event WHERE sub_sys IN (10, 80) UNION ALL SELECT sub_sys, load_day, num_sign FROM analog_state WHERE sub_sys IN (10, 80)
  UNION ALL SELECT sub_sys, load_day, num_sign FROM discrete_event WHERE sub_sys IN (16, 85) UNION ALL SELECT sub_sys, load_day, num_sign FROM discrete_state WHERE sub_sys IN (16, 85)),
s AS (SELECT DISTINCT sub_sys, signal_indx AS num_sign FROM signal_catalog
      WHERE kks_id_param IS NOT NULL AND kks_id_signal ILIKE CASE WHEN sub_sys IN (10, 16) THEN '%EN6%' WHEN sub_sys IN (80, 85) THEN '%%' END),
j AS (SELECT r.*, s.num_sign IS NOT NULL AS selected, coalesce(r.num_sign IN (SELECT signal_indx FROM signal_catalog), FALSE) AS known FROM r LEFT JOIN s USING (sub_sys, num_sign)),
g AS (SELECT sub_sys, load_day, count(DISTINCT num_sign) FILTER (selected) AS reporting, count(*) FILTER (known AND NOT selected) AS unselected, count(*) FILTER (NOT known) AS unknown
      FROM j GROUP BY ALL)
SELECT sub_sys, load_day, coalesce(n, 0) AS selected_signals, reporting AS reporting_signals, coalesce(n, 0) - reporting AS silent_signals,
       unselected AS unselected_rows, unknown AS unknown_rows
FROM g LEFT JOIN (SELECT sub_sys, count(*) AS n FROM s GROUP BY sub_sys) USING (sub_sys)
"""

RECONCILED_SQL = """
WITH staged AS (SELECT "time", mcs, num_sign, data, bzone, isevnt, bstate, bsrc, kks_id_signal, sub_sys, load_day FROM analog_event
  UNION SELECT "time", mcs, num_sign, data, bzone, isevnt, bstate, bsrc, kks_id_signal, sub_sys, load_day FROM analog_state),
e AS (SELECT DISTINCT "time", make_timestamp("time"::BIGINT * 1000000) AS time_normal, mcs, num_sign, data, bzone, isevnt, bstate, bsrc, rtrim(kks_id_signal, ' ') AS code, sub_sys, load_day
      FROM staged WHERE (kks_id_signal IS NULL OR length(rtrim(kks_id_signal, ' ')) <= 25) AND "time" >= 1759276800 AND "time" < 1767225599),
a AS (SELECT DISTINCT "time", time_normal, mcs, num_sign, data, bzone, isevnt, bstate, bsrc, rtrim(kks_id_signal, ' ') AS code, sub_sys, load_day FROM analog_archive),
n AS (SELECT sub_sys, load_day, 1 AS e, 0 AS a, 0 AS m, 0 AS x FROM e UNION ALL SELECT sub_sys, load_day, 0, 1, 0, 0 FROM a
  UNION ALL SELECT sub_sys, load_day, 0, 0, 1, 0 FROM (FROM e EXCEPT FROM a) UNION ALL SELECT sub_sys, load_day, 0, 0, 0, 1 FROM (FROM a EXCEPT FROM e)
  UNION ALL SELECT sub_sys, load_day, 0, 0, 0, 0 FROM staged)
SELECT sub_sys, load_day, sum(e)::BIGINT AS expected_rows, sum(a)::BIGINT AS archived_rows, sum(m)::BIGINT AS missing_rows, sum(x)::BIGINT AS extra_rows
FROM n SEMI JOIN staged USING (sub_sys, load_day) GROUP BY ALL
"""


def load_selection_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Which selected signals reported on each load day, which stayed silent, and how many rows belong to none of them."""
    parts = []
    for family, subsystems in FAMILY_SUBSYSTEMS.items():
        for kind in ("event", "state"):
            rows = read_table(spark, folder, f"{family}_{kind}").where(F.col("sub_sys").isin(*subsystems))
            parts.append(rows.select("sub_sys", "load_day", F.col("num_sign").cast("bigint").alias("num_sign")))
    return audit.selection_audit(reduce(DataFrame.unionByName, parts), read_table(spark, folder, "signal_catalog"))


def archive_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """What the existing archive holds of each staged analog day, and what it lacks."""
    return audit.reconcile(*(read_table(spark, folder, t) for t in ("analog_event", "analog_state", "analog_archive")))

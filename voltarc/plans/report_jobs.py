"""Load and data-quality reports over a folder of staged and archived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.narrowing import DISCRETE_TARGETS, first_failing_column
from ..operators import reports
from ..operators.merge import merge_duplicate_counts as duplicate_counts
from ..schemas import ANALOG_READING_COLUMNS
from ..tables import read_table

LOAD_COUNTS_SQL = """
SELECT sub_sys, load_day, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT num_sign) AS BIGINT) AS signal_count
FROM analog_event GROUP BY sub_sys, load_day
"""
DISCRETE_LOAD_COUNTS_SQL = LOAD_COUNTS_SQL.replace("analog_event", "discrete_event")

LATE_ROWS_SQL = """
WITH r AS (
  SELECT 'analog' AS source, sub_sys, load_day, CAST(make_timestamp(CAST("time" AS BIGINT) * 1000000) AS DATE) AS reading_day
  FROM analog_event WHERE "time" IS NOT NULL
  UNION ALL
  SELECT 'discrete', sub_sys, load_day, CAST(make_timestamp(CAST("time" AS BIGINT) * 1000000) AS DATE)
  FROM discrete_event WHERE "time" IS NOT NULL)
SELECT source, sub_sys, load_day, reading_day, CAST(count(*) AS BIGINT) AS row_count,
       CAST(date_diff('day', reading_day, load_day) AS INTEGER) AS lag_days
FROM r WHERE reading_day < load_day
GROUP BY source, sub_sys, load_day, reading_day
"""

# Archive range in Unix seconds: 2025-10-01 00:00:00 inclusive to 2025-12-31 23:59:59 exclusive.
_RANGE = '"time" >= 1759276800 AND "time" < 1767225599'

STAGING_VALIDATION_SQL = f"""
WITH r AS (
  SELECT 'event' AS source, "time", data, kks_id_signal, sub_sys, load_day FROM analog_event
  UNION ALL
  SELECT 'state', "time", data, kks_id_signal, sub_sys, load_day FROM analog_state)
SELECT source, sub_sys, load_day, CAST(count(*) AS BIGINT) AS "rows",
  CAST(sum(CASE WHEN "time" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_time,
  CAST(sum(CASE WHEN data IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_data,
  CAST(sum(CASE WHEN isnan(data) THEN 1 ELSE 0 END) AS BIGINT) AS nan_data,
  CAST(sum(CASE WHEN length(rtrim(kks_id_signal, ' ')) > 25 THEN 1 ELSE 0 END) AS BIGINT) AS long_code,
  CAST(sum(CASE WHEN "time" IS NOT NULL AND NOT ({_RANGE}) THEN 1 ELSE 0 END) AS BIGINT) AS out_of_range
FROM r GROUP BY source, sub_sys, load_day
"""

STATE_PAGE_MISMATCH_SQL = """
SELECT 'analog' AS source, sub_sys, load_day, CAST(count(*) AS BIGINT) AS row_count
FROM analog_state WHERE time_page IS DISTINCT FROM "time" GROUP BY sub_sys, load_day
UNION ALL
SELECT 'discrete', sub_sys, load_day, CAST(count(*) AS BIGINT)
FROM discrete_state WHERE time_page IS DISTINCT FROM ("time" - ("time" % 3600)) GROUP BY sub_sys, load_day
"""

PAGE_OFFSET_CONSISTENCY_SQL = """
SELECT sub_sys, load_day, time_page, CAST(count(DISTINCT "time" - time_page) AS BIGINT) AS offsets,
       CAST(count(DISTINCT num_sign) AS BIGINT) AS signals
FROM discrete_state WHERE time_page = "time" - ("time" % 3600)
GROUP BY sub_sys, load_day, time_page HAVING count(DISTINCT "time" - time_page) > 1
"""

DOUBLED_LOADS_SQL = """
WITH d AS (SELECT sub_sys, load_day, count(*) AS n FROM analog_archive
           GROUP BY "time", time_normal, mcs, num_sign, data, bzone, isevnt, bstate, bsrc, kks_id_signal, sub_sys, load_day)
SELECT sub_sys, load_day, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM d GROUP BY sub_sys, load_day
"""

ZONE_OFFSETS_SQL = """
SELECT sub_sys, load_day, CAST(floor(epoch_us(time_normal) / 1000000) - "time" AS BIGINT) AS offset_seconds,
       CAST(count(*) AS BIGINT) AS row_count
FROM analog_archive GROUP BY ALL
"""

_MERGE_CODE = "CASE WHEN length(rtrim(kks_id_signal, ' ')) < 25 THEN rpad(rtrim(kks_id_signal, ' '), 25, ' ') ELSE rtrim(kks_id_signal, ' ') END"
_ANALOG_COLS = '"time", mcs, num_sign, data, bzone, isevnt, bstate, bsrc'

MERGE_DUPLICATE_COUNTS_SQL = f"""
WITH e AS (SELECT sub_sys, load_day, count(*) AS n FROM analog_event GROUP BY ALL),
s AS (SELECT sub_sys, load_day, count(*) AS n FROM analog_state GROUP BY ALL),
m AS (SELECT sub_sys, load_day, count(*) AS n FROM (
        SELECT {_ANALOG_COLS}, {_MERGE_CODE} AS code, sub_sys, load_day FROM analog_event
        UNION
        SELECT {_ANALOG_COLS}, {_MERGE_CODE} AS code, sub_sys, load_day FROM analog_state) u GROUP BY ALL)
SELECT m.sub_sys, m.load_day, CAST(coalesce(e.n, 0) AS BIGINT) AS event_rows, CAST(coalesce(s.n, 0) AS BIGINT) AS state_rows,
       CAST(m.n AS BIGINT) AS merged_rows, CAST(coalesce(e.n, 0) + coalesce(s.n, 0) - m.n AS BIGINT) AS removed_rows
FROM m LEFT JOIN e ON m.sub_sys = e.sub_sys AND m.load_day = e.load_day
       LEFT JOIN s ON m.sub_sys = s.sub_sys AND m.load_day = s.load_day
"""

_FAILS = """CASE
  WHEN time_page NOT BETWEEN -2147483648 AND 2147483647 THEN 'time_page'
  WHEN "time" NOT BETWEEN -2147483648 AND 2147483647 THEN 'time'
  WHEN Mcs NOT BETWEEN -2147483648 AND 2147483647 THEN 'Mcs'
  WHEN num_sign NOT BETWEEN -2147483648 AND 2147483647 THEN 'num_sign'
  WHEN data NOT BETWEEN -32768 AND 32767 THEN 'data'
  WHEN Pr NOT BETWEEN -32768 AND 32767 THEN 'Pr'
  WHEN bstate NOT BETWEEN -32768 AND 32767 THEN 'bstate'
  WHEN bsrc NOT BETWEEN -32768 AND 32767 THEN 'bsrc'
  WHEN length(rtrim(kks_id_signal, ' ')) > 25 THEN 'kks_id_signal' END"""

OVERFLOW_ROWS_SQL = f"""
WITH r AS (
  SELECT 'event' AS source, CAST(NULL AS BIGINT) AS time_page, "time", Mcs, num_sign, data, Pr, bstate, bsrc, kks_id_signal, sub_sys, load_day
  FROM discrete_event
  UNION ALL
  SELECT 'state', time_page, "time", Mcs, num_sign, data, Pr, bstate, bsrc, kks_id_signal, sub_sys, load_day FROM discrete_state)
SELECT * FROM (SELECT *, {_FAILS} AS bad_column FROM r) t WHERE bad_column IS NOT NULL
"""


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct signals per analog subsystem and load day."""
    return reports.load_counts(read_table(spark, folder, "analog_event"))


def discrete_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct signals per discrete subsystem and load day."""
    return reports.load_counts(read_table(spark, folder, "discrete_event"))


def approx_signals_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reporting signals per analog subsystem and load day (HyperLogLog++)."""
    return reports.approx_signals(read_table(spark, folder, "analog_event"), read_table(spark, folder, "analog_state"))


def late_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Readings loaded on a later day than they were measured, per source and lag."""
    return reports.late_rows(read_table(spark, folder, "analog_event"), "analog").unionByName(
        reports.late_rows(read_table(spark, folder, "discrete_event"), "discrete")
    )


def staging_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of rows failing each staging and archive check, per analog table and day."""
    return reports.staging_validation(read_table(spark, folder, "analog_event"), "event").unionByName(
        reports.staging_validation(read_table(spark, folder, "analog_state"), "state")
    )


def state_page_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """State rows whose page does not match their reading time, per source and day."""
    return reports.page_mismatch(read_table(spark, folder, "analog_state"), "analog", hourly=False).unionByName(
        reports.page_mismatch(read_table(spark, folder, "discrete_state"), "discrete", hourly=True)
    )


def page_offset_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Discrete pages whose readings do not share one offset within the hour."""
    return reports.page_offset_consistency(read_table(spark, folder, "discrete_state"))


def archive_doubled_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows and repeats per archived load day."""
    return reports.doubled_loads(read_table(spark, folder, "analog_archive"))


def time_normal_zone_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Offsets of stored archive timestamps from the UTC reading of their time."""
    return reports.zone_offsets(read_table(spark, folder, "analog_archive"))


def merge_duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the de-duplicating merge removes per analog subsystem and load day."""
    return duplicate_counts(
        read_table(spark, folder, "analog_event"), read_table(spark, folder, "analog_state"), ANALOG_READING_COLUMNS
    )


def discrete_overflow_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Discrete rows that cannot be narrowed, with the first column that fails."""
    event = read_table(spark, folder, "discrete_event")
    state = read_table(spark, folder, "discrete_state")
    cols = ["time_page", "time", "Mcs", "num_sign", "data", "Pr", "bstate", "bsrc", "kks_id_signal", "sub_sys", "load_day"]
    union = event.select(F.lit("event").alias("source"), F.lit(None).cast("bigint").alias("time_page"), *cols[1:]).unionByName(
        state.select(F.lit("state").alias("source"), *cols)
    )
    return union.withColumn("bad_column", first_failing_column(DISCRETE_TARGETS)).where(F.col("bad_column").isNotNull())


SIGNAL_COMPLETENESS_SQL = """
WITH r AS (
  SELECT sub_sys, load_day, num_sign, "time", CASE sub_sys WHEN 10 THEN 5 ELSE 150 END AS step,
         date_diff('day', DATE '1970-01-01', load_day) * 86400 AS day0
  FROM analog_event WHERE sub_sys IN (10, 80) AND num_sign IS NOT NULL)
SELECT sub_sys, load_day, num_sign, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(DISTINCT CASE WHEN "time" % step = 0 AND "time" >= day0 AND "time" < day0 + 86400 THEN "time" END) AS BIGINT) AS grid_points,
       CAST(86400 // step AS BIGINT) AS expected_points,
       CAST(count(DISTINCT CASE WHEN "time" % step = 0 AND "time" >= day0 AND "time" < day0 + 86400 THEN "time" END) AS DOUBLE)
         / (86400 // step) AS completeness
FROM r GROUP BY sub_sys, load_day, num_sign, step
"""


def signal_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each analog signal's daily time grid covered by its readings of that load day."""
    from ..profiles import ANALOG_SUBSYSTEMS, PROFILES

    steps = {s: PROFILES[s].step_seconds for s in ANALOG_SUBSYSTEMS}
    return reports.signal_completeness(read_table(spark, folder, "analog_event"), steps)

"""Staging jobs over a folder of tables: shape conversions and staged-table writes.

Jobs that write take their output location from the session's shared work
folder (``spark.checkpoint.dir``) and return what they wrote, read back under
the declared schema.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import fixed_width_code as fixed_width
from ..operators import grid
from ..operators import staging as stg
from ..profiles import ANALOG, DISCRETE
from ..schemas import (
    ANALOG_EVENT,
    ANALOG_READING,
    ANALOG_STATE,
    DISCRETE_EVENT,
    DISCRETE_STATE,
    columns_of,
)
from ..session import new_run_folder
from ..sources import jdbc
from ..sources.layout import EVENT, STATE, staged_leaf
from ..sources.staged import create_if_absent as store_if_absent
from ..sources.staged import empty_typed_table as declare_empty
from ..sources.staged import stage_replace as replace_stage
from ..sources.staged import staged_day_scan as scan_day
from ..sources.staged import run_keys_of, staged_scan, write_quarantine, write_stage
from ..tables import read_table, table_path
from . import staging as jobs

SAMPLE_DAY = date(2025, 10, 27)
SAMPLE_NEXT_DAY = date(2025, 10, 28)

_A = '"time", mcs, num_sign, data, bzone, isevnt, bstate, bsrc, kks_id_signal'
_PAD = "CASE WHEN kks_id_signal IS NULL THEN NULL ELSE rpad(rtrim(kks_id_signal, ' '), 25, ' ') END"
_FITS = "(kks_id_signal IS NULL OR length(rtrim(kks_id_signal, ' ')) <= 25)"

WITH_PROFILE_COLUMNS_SQL = """
SELECT "time", CAST(CASE sub_sys WHEN 10 THEN 476000 ELSE 325000 END AS INTEGER) AS mcs, num_sign, data,
       CAST(0 AS SMALLINT) AS bzone, CAST(1 AS SMALLINT) AS isevnt,
       CAST(CASE sub_sys WHEN 10 THEN 1 ELSE 2 END AS SMALLINT) AS bstate, CAST(0 AS SMALLINT) AS bsrc,
       kks_id_signal, sub_sys
FROM analog_event WHERE sub_sys IN (10, 80)
"""

STATE_AS_EVENTS_SQL = f"SELECT {_A}, sub_sys, load_day FROM analog_state"

EVENTS_ON_PAGE_SQL = f"""
SELECT "time" AS time_page, {_A}, sub_sys, load_day FROM analog_event WHERE "time" IS NOT NULL AND "time" % 5 = 0
"""

DISTINCT_TIME_PAGES_SQL = """
SELECT DISTINCT sub_sys, load_day, "time" AS time_page FROM analog_event WHERE "time" IS NOT NULL AND "time" % 5 = 0
"""

PAGE_INDEX_COPY_SQL = """
SELECT DISTINCT CAST(80 AS INTEGER) AS sub_sys, load_day, time_page FROM analog_state WHERE sub_sys = 10
"""

HOURLY_PAGE_INDEX_SQL = """
WITH k AS (SELECT DISTINCT sub_sys, load_day FROM discrete_event WHERE sub_sys IN (16, 85))
SELECT sub_sys, load_day, CAST(date_diff('day', DATE '1970-01-01', load_day) * 86400 + h * 3600 AS INTEGER) AS time_page
FROM k, range(0, 24) r(h)
"""

NARROWED_DISCRETE_STATE_SQL = f"""
SELECT CAST(time_page AS INTEGER) AS time_page, CAST("time" AS INTEGER) AS "time", CAST(Mcs AS INTEGER) AS Mcs,
       CAST(num_sign AS INTEGER) AS num_sign, CAST(data AS SMALLINT) AS data, CAST(Pr AS SMALLINT) AS Pr,
       CAST(bstate AS SMALLINT) AS bstate, CAST(bsrc AS SMALLINT) AS bsrc, {_PAD} AS kks_id_signal, sub_sys, load_day
FROM discrete_state
"""

STAGED_DAY_SQL = f"SELECT {_A}, sub_sys, load_day FROM analog_event WHERE sub_sys = 10 AND load_day = DATE '2025-10-27'"

EXTERNAL_TABLE_SQL = f"SELECT {_A} FROM analog_state"

STAGED_ANALOG_EVENTS_SQL = f"""
SELECT "time", mcs, num_sign, data, bzone, isevnt, bstate, bsrc, {_PAD} AS kks_id_signal, sub_sys, load_day
FROM analog_event WHERE sub_sys = 10 AND {_FITS}
"""

STAGED_ANALOG_SNAPSHOTS_SQL = f"""
SELECT "time" AS time_page, "time", mcs, num_sign, data, bzone, isevnt, bstate, bsrc, {_PAD} AS kks_id_signal, sub_sys, load_day
FROM analog_event WHERE sub_sys = 80 AND {_FITS}
"""

_DISCRETE_FIT = """("time" - ("time" % 3600)) BETWEEN -2147483648 AND 2147483647
  AND ("time" IS NULL OR "time" BETWEEN -2147483648 AND 2147483647)
  AND (Mcs IS NULL OR Mcs BETWEEN -2147483648 AND 2147483647)
  AND (num_sign IS NULL OR num_sign BETWEEN -2147483648 AND 2147483647)
  AND (data IS NULL OR data BETWEEN -32768 AND 32767) AND (Pr IS NULL OR Pr BETWEEN -32768 AND 32767)
  AND (bstate IS NULL OR bstate BETWEEN -32768 AND 32767) AND (bsrc IS NULL OR bsrc BETWEEN -32768 AND 32767)"""

STAGED_DISCRETE_SQL = f"""
SELECT CAST("time" - ("time" % 3600) AS INTEGER) AS time_page, CAST("time" AS INTEGER) AS "time", CAST(Mcs AS INTEGER) AS Mcs,
       CAST(num_sign AS INTEGER) AS num_sign, CAST(data AS SMALLINT) AS data, CAST(Pr AS SMALLINT) AS Pr,
       CAST(bstate AS SMALLINT) AS bstate, CAST(bsrc AS SMALLINT) AS bsrc, {_PAD} AS kks_id_signal, sub_sys, load_day
FROM discrete_event WHERE sub_sys IN (16, 85) AND {_FITS} AND {_DISCRETE_FIT}
"""

STAGE_REPLACE_SQL = f"""
SELECT CAST("time" AS INTEGER) AS "time", CAST(Mcs AS INTEGER) AS Mcs, CAST(num_sign AS INTEGER) AS num_sign,
       CAST(data AS SMALLINT) AS data, CAST(Pr AS SMALLINT) AS Pr, CAST(bstate AS SMALLINT) AS bstate,
       CAST(bsrc AS SMALLINT) AS bsrc, {_PAD} AS kks_id_signal, sub_sys, load_day
FROM discrete_event WHERE sub_sys = 16 AND load_day = DATE '2025-10-27' AND {_FITS} AND {_DISCRETE_FIT}
"""

CREATE_IF_ABSENT_SQL = f"""
SELECT "time" AS time_page, {_A}, sub_sys, load_day FROM analog_event
WHERE sub_sys = 10 AND load_day = DATE '2025-10-27' AND "time" % 5 = 0
"""

EMPTY_EVENT_TABLE_SQL = f"SELECT {_A} FROM analog_event WHERE false"

FIXED_WIDTH_CODES_SQL = f"""
SELECT "time", mcs, num_sign, data, bzone, isevnt, bstate, bsrc,
       CASE WHEN {_FITS} THEN {_PAD} ELSE error('signal code longer than 25 characters') END AS kks_id_signal,
       sub_sys, load_day
FROM analog_event
"""


def with_profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Analog readings with their subsystem's constant payload columns."""
    return stg.with_profile_columns(read_table(spark, folder, "analog_event"))


def state_to_event(spark: SparkSession, folder: str) -> DataFrame:
    """Analog state rows in the event shape."""
    return stg.state_to_event(read_table(spark, folder, "analog_state"))


def event_to_state(spark: SparkSession, folder: str) -> DataFrame:
    """Analog state rows derived from events on the 5-second page boundary."""
    return stg.event_to_state(read_table(spark, folder, "analog_event"))


def distinct_time_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Page index of every analog subsystem and load day."""
    return stg.distinct_time_pages(read_table(spark, folder, "analog_event"))


def page_index_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Subsystem 10's page index of each load day, given to subsystem 80."""
    return stg.page_index_copy(read_table(spark, folder, "analog_state"))


def hourly_page_index(spark: SparkSession, folder: str) -> DataFrame:
    """The 24 hourly pages of every discrete load day."""
    keys = read_table(spark, folder, "discrete_event").where(F.col("sub_sys").isin(16, 85))
    return grid.hourly_pages(keys)


def narrow_types_discrete(spark: SparkSession, folder: str) -> DataFrame:
    """Discrete state rows narrowed to INT / SMALLINT with padded codes; fails on any misfit."""
    return stg.narrow_discrete(read_table(spark, folder, "discrete_state"))


def fixed_width_code(spark: SparkSession, folder: str) -> DataFrame:
    """Analog readings with 25-character codes; fails on a code that does not fit."""
    df = read_table(spark, folder, "analog_event")
    return df.withColumn("kks_id_signal", fixed_width("kks_id_signal"))


def staged_day_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the analog events per day, then read back one staged day (10, 2025-10-27)."""
    root = new_run_folder(spark, "staged_day_scan")
    events = read_table(spark, folder, "analog_event")
    write_stage(events, root, ANALOG, EVENT, run_keys_of(events))
    return scan_day(spark, root, ANALOG, EVENT, ANALOG_EVENT, 10, SAMPLE_DAY)


def external_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The nine declared reading columns of the staged state table, typed as the archive reads them."""
    return jdbc.file_table_scan(spark, table_path(folder, "analog_state"), ANALOG_READING)


def stage_analog_events(spark: SparkSession, folder: str) -> DataFrame:
    """Event-first staging of subsystem 10 for every load day; returns the staged events."""
    root = new_run_folder(spark, "stage_analog_events")
    jobs.stage_analog_events(read_table(spark, folder, "analog_event"), root)
    return staged_scan(spark, root, ANALOG, EVENT, ANALOG_EVENT).where(F.col("sub_sys") == 10)


def stage_analog_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot staging of subsystem 80 for every load day; returns the staged state rows."""
    root = new_run_folder(spark, "stage_analog_snapshots")
    pages = read_table(spark, folder, "analog_state").where(F.col("sub_sys") == 10).select("load_day", "time_page")
    jobs.stage_analog_snapshots(read_table(spark, folder, "analog_event"), pages, root)
    return staged_scan(spark, root, ANALOG, STATE, ANALOG_STATE).where(F.col("sub_sys") == 80)


def stage_discrete(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly, narrowed staging of subsystems 16 and 85; returns the staged state rows."""
    root = new_run_folder(spark, "stage_discrete")
    jobs.stage_discrete(read_table(spark, folder, "discrete_event"), root)
    return staged_scan(spark, root, DISCRETE, STATE, DISCRETE_STATE)


def stage_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Write one discrete staging day twice; the table holds one copy of the rows."""
    root = new_run_folder(spark, "stage_replace")
    day = read_table(spark, folder, "discrete_event").where((F.col("sub_sys") == 16) & (F.col("load_day") == F.lit(SAMPLE_DAY)))
    good, bad = stg.split_discrete(day)
    keys = {(16, SAMPLE_DAY)}
    for _ in range(2):
        replace_stage(good, root, DISCRETE, EVENT, keys)
        write_quarantine(bad, root, DISCRETE, EVENT, keys)
    return scan_day(spark, root, DISCRETE, EVENT, DISCRETE_EVENT, 16, SAMPLE_DAY)


def create_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Store one day's state rows, then try again with the next day: the second call is a no-op."""
    target = new_run_folder(spark, "create_if_absent") + "/state_10"
    events = read_table(spark, folder, "analog_event").where(F.col("sub_sys") == 10)
    for day in (SAMPLE_DAY, SAMPLE_NEXT_DAY):
        store_if_absent(stg.event_to_state(events.where(F.col("load_day") == F.lit(day))), target)
    return spark.read.schema(ANALOG_STATE).parquet(target)


def empty_typed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Declare subsystem 80's staged event table for one day, twice; read it back empty and typed."""
    schema = read_table(spark, folder, "analog_event").select(*columns_of(ANALOG_READING)).schema
    root = new_run_folder(spark, "empty_typed_table")
    target = staged_leaf(root, ANALOG, EVENT, 80, SAMPLE_DAY)
    for _ in range(2):
        declare_empty(spark, schema, target)
    return spark.read.schema(ANALOG_READING).parquet(target)



def staging_atomic_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every subsystem-10 load day's event, state and page tables together, twice.

    Returns, per published day, the committed version and the rows a reader
    sees in each of the three tables through it.
    """
    from ..schemas import PAGE_INDEX
    from . import publish

    root = new_run_folder(spark, "staging_atomic_commit")
    events = read_table(spark, folder, "analog_event").where(F.col("sub_sys") == 10)
    keys = run_keys_of(events)
    good, bad = stg.split_by_code(events)
    write_quarantine(bad, root, ANALOG, EVENT, keys)
    tables = {
        EVENT: good,
        STATE: stg.event_to_state(good),
        "pages": stg.distinct_time_pages(good).select("time_page", "sub_sys", "load_day"),
    }
    for _ in range(2):
        publish.publish(tables, root, keys)

    versions = publish.current_versions(spark, root)

    def rows_of(kind, schema, name):
        return publish.read_published(spark, root, kind, schema, versions).groupBy("sub_sys", "load_day").agg(
            F.count("*").cast("bigint").alias(name)
        )

    out = versions
    for kind, schema, name in ((EVENT, ANALOG_EVENT, "event_rows"), (STATE, ANALOG_STATE, "state_rows"),
                               ("pages", PAGE_INDEX, "page_rows")):
        out = out.join(rows_of(kind, schema, name), ["sub_sys", "load_day"], "left")
    return out.select("sub_sys", "load_day", "version",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("event_rows", "state_rows", "page_rows")])

"""Upkeep jobs over a folder of tables: each lays out an archive, mends it in place and reads it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.archive import with_time_normal
from ..profiles import ANALOG
from ..session import new_run_folder
from ..tables import read_table
from .archive import read_archive
from .archive_jobs import seed_archive
from .upkeep import compact_month, repair_times

#: Least number of tasks that append each part of the archive; every one leaves a file in each leaf that it has rows of.
APPENDING_TASKS = 6
#: Most rows that one of them sorts, about 200 MB in memory.
APPENDED_ROWS = 1_000_000

COMPACTED_ARCHIVE_SQL = """
SELECT * FROM analog_archive
UNION ALL
SELECT "time", make_timestamp(CAST("time" AS BIGINT) * 1000000) AS time_normal, mcs, num_sign, data, bzone, isevnt, bstate, bsrc,
       kks_id_signal, sub_sys, load_day
FROM analog_event WHERE "time" IS NOT NULL
"""

REPAIRED_ARCHIVE_SQL = """
SELECT "time", make_timestamp(CAST("time" AS BIGINT) * 1000000) AS time_normal, mcs, num_sign, data, bzone, isevnt, bstate, bsrc,
       kks_id_signal, sub_sys, load_day
FROM analog_archive
"""


def archive_month_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the small files that appended loads left in October 2025; returns the whole archive, no row changed."""
    root = new_run_folder(spark, "archive_month_compaction")
    loads = (read_table(spark, folder, "analog_archive"), with_time_normal(read_table(spark, folder, "analog_event").where(F.col("time").isNotNull())))
    for rows in loads:
        tasks = max(APPENDING_TASKS, -(-rows.count() // APPENDED_ROWS))
        seed_archive(rows.repartition(tasks, "num_sign", "time"), root, layout="as_is")
    compact_month(spark, root, ANALOG, 2025, 10)
    return read_archive(spark, root, ANALOG)


def archive_time_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Correct the archived timestamps of loads written in another time zone; returns the whole archive."""
    root = new_run_folder(spark, "archive_time_repair")
    seed_archive(read_table(spark, folder, "analog_archive"), root)
    repair_times(spark, root)
    return read_archive(spark, root, ANALOG)

"""CSV loads of analog readings: all-or-nothing per file, or line by line with a quarantine.

The jobs take the lines of the files as (file_name, line_no, line); files on
disk are turned into that shape by ``sources.csv_files.read_csv_lines``.
Good rows are appended to the typed event table, bad lines or files are
written to a quarantine with their reason, and the good rows are returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import ANALOG_READING, CSV_LINES
from ..session import new_run_folder, read_once
from ..sources import csv_files
from ..sources.store import zstd_writer
from ..tables import read_table
from pyspark.sql.types import LongType, StringType, StructField, StructType

LOADED_SCHEMA = StructType(
    [StructField("file_name", StringType(), True), StructField("line_no", LongType(), True)] + list(ANALOG_READING.fields)
)


def load_lines(lines: DataFrame, root: str, whole_files: bool) -> DataFrame:
    """Append the good rows to ``<root>/event`` and the bad ones to ``<root>/quarantine``; return the table."""
    split = csv_files.split_good_bad_files if whole_files else csv_files.split_good_bad
    with read_once(csv_files.parse_lines(lines)) as parsed:
        good, bad = split(parsed)
        zstd_writer(good).mode("append").parquet(f"{root}/event")
        zstd_writer(bad).mode("append").parquet(f"{root}/quarantine")
    return lines.sparkSession.read.schema(LOADED_SCHEMA).parquet(f"{root}/event")


def csv_bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each CSV file whole or not at all; returns the loaded rows."""
    lines = read_table(spark, folder, "analog_csv_lines").select(*[f.name for f in CSV_LINES.fields])
    return load_lines(lines, new_run_folder(spark, "csv_bulk_load"), whole_files=True)


def csv_load_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load CSV lines one by one, quarantining bad ones with a reason; returns the loaded rows."""
    lines = read_table(spark, folder, "analog_csv_lines").select(*[f.name for f in CSV_LINES.fields])
    return load_lines(lines, new_run_folder(spark, "csv_load_quarantine"), whole_files=False)


def load_csv_files(spark: SparkSession, path: str, root: str, whole_files: bool = True) -> DataFrame:
    """Load the headerless CSV files under ``path`` into ``<root>/event`` (bad ones to the quarantine)."""
    return load_lines(csv_files.read_csv_lines(spark, path), root, whole_files)

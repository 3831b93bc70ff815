"""Streaming jobs over a folder of tables.

The readings are first staged per load day, as the staging jobs write them;
the streams then pick the staged files up in several micro-batches, are
stopped, and restarted from their checkpoints before the result is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..profiles import ANALOG
from ..schemas import ANALOG_EVENT
from ..session import new_run_folder
from ..sources.layout import EVENT, STATE, staging_kind
from ..sources.staged import run_keys_of, write_stage
from ..plans.archive import read_archive
from ..tables import read_table
from .archive_stream import start_archive_stream
from .counts_stream import running_counts, start_counts_stream

FILES_PER_BATCH = 32


def _stage_as_loaded(spark: SparkSession, folder: str, root: str, with_state: bool = True) -> None:
    event = read_table(spark, folder, "analog_event")
    write_stage(event, root, ANALOG, EVENT, run_keys_of(event))
    if with_state:
        state = read_table(spark, folder, "analog_state")
        write_stage(state, root, ANALOG, STATE, run_keys_of(state))


def stream_archive_analog(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the staged analog files as a stream, restarted once; returns the archive."""
    root = new_run_folder(spark, "stream_archive_analog")
    _stage_as_loaded(spark, folder, root)
    for _ in range(2):
        q = start_archive_stream(spark, root, f"{root}/archive", f"{root}/_checkpoint",
                                 max_files_per_trigger=FILES_PER_BATCH)
        q.awaitTermination()
    return read_archive(spark, f"{root}/archive", ANALOG)


def stream_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running row and signal counts over the staged analog event files, restarted once."""
    root = new_run_folder(spark, "stream_load_counts")
    _stage_as_loaded(spark, folder, root, with_state=False)
    source = staging_kind(root, ANALOG, EVENT)
    for _ in range(2):
        readings = spark.readStream.schema(ANALOG_EVENT).option("maxFilesPerTrigger", str(FILES_PER_BATCH)).parquet(source)
        q = start_counts_stream(spark, readings, f"{root}/counts", f"{root}/_checkpoint")
        q.awaitTermination()
    return running_counts(spark, f"{root}/counts")

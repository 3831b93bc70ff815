"""Running row and signal counts per subsystem and load day over a readings stream.

Each micro-batch is pre-aggregated to one row per (sub_sys, load_day,
num_sign) and written under its own ``batch_id``; a replayed batch overwrites
its own folder, so restarts never double a count. The running result sums the
partial rows, and no group is ever closed, so late rows update their day.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.store import zstd_writer

PARTIALS_SCHEMA = "sub_sys int, load_day date, num_sign int, n bigint, batch_id bigint"


def start_counts_stream(
    spark: SparkSession, readings: DataFrame, out_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start counting the streaming ``readings``; partial counts go to ``<out_root>/partials``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("sub_sys", "load_day", "num_sign").agg(F.count("*").alias("n"))
        zstd_writer(partial).mode("overwrite").parquet(f"{out_root}/partials/batch_id={batch_id}")

    writer = readings.select("sub_sys", "load_day", "num_sign").writeStream.foreachBatch(write_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def running_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Current totals: rows (repeats counted) and distinct non-NULL signals per subsystem and load day."""
    try:
        parts = spark.read.schema(PARTIALS_SCHEMA).parquet(f"{out_root}/partials")
    except AnalysisException:
        parts = spark.createDataFrame([], PARTIALS_SCHEMA)
    return parts.groupBy("sub_sys", "load_day").agg(
        F.sum("n").cast("bigint").alias("row_count"), F.countDistinct("num_sign").cast("bigint").alias("signal_count")
    )

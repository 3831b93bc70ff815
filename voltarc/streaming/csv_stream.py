"""Continuous CSV load: arriving reading files split into good rows and a quarantine.

Files are read whole as they arrive and split into numbered lines; each
micro-batch writes its good rows and its quarantined lines under its own
``batch_id``, overwritten on replay, and the checkpoint records which files
were taken, so every line is handled exactly once across restarts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import read_once
from ..sources.csv_files import parse_lines, split_good_bad
from ..sources.store import zstd_writer


def file_lines(files: DataFrame) -> DataFrame:
    """(file_name, line_no, line) from rows of whole files (``value``, optional ``file_name``)."""
    name = F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1)
    if "file_name" in files.columns:
        name = F.coalesce(F.col("file_name"), name)
    pieces = files.select(name.alias("file_name"), F.split("value", "\n", -1).alias("_pieces"))
    exploded = pieces.select("file_name", F.size("_pieces").alias("_n"), F.posexplode("_pieces").alias("pos", "line"))
    trailing = (F.col("pos") == F.col("_n") - 1) & (F.col("line") == "")
    return exploded.where(~trailing).select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def start_csv_stream(
    spark: SparkSession, source_dir: str, out_root: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True, names_from_folders: bool = False,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start loading CSV files arriving under ``source_dir``.

    Each micro-batch has a fixed cost, so many small files are better bounded by
    ``max_bytes_per_trigger`` than by their number; Spark takes one of the two.

    A line's ``file_name`` is the file's own name, or, with
    ``names_from_folders``, the value of the ``file_name=`` folder holding it.
    """
    reader = spark.readStream.schema("value string, file_name string" if names_from_folders else "value string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    lines = file_lines(reader.text(source_dir, wholetext=True))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with read_once(parse_lines(batch)) as parsed:
            good, bad = split_good_bad(parsed)
            zstd_writer(good).mode("overwrite").parquet(f"{out_root}/good/batch_id={batch_id}")
            zstd_writer(bad).mode("overwrite").parquet(f"{out_root}/quarantine/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def loaded_rows(spark: SparkSession, out_root: str, schema) -> DataFrame:
    """Good rows loaded so far (without the batch column)."""
    try:
        df = spark.read.schema(schema).parquet(f"{out_root}/good")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return df.select(*[f.name for f in schema.fields])

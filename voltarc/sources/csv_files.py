"""Headerless CSV files of analog readings: lines, parsing, loads and quarantine.

Large files are cut into blocks that different tasks read. A line's number is
its place within its block plus the lines of the file's earlier blocks, so it
is exact however the cluster splits the input.
Parsing uses only built-in expressions (see ``functions.csv_fields``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.csv_fields import (
    ANALOG_CSV_FIELDS,
    field_values,
    typed,
    value_ok,
    without_line_end,
)
from ..session import new_run_folder, small_side


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) of every line of the CSV files under ``path``."""
    block = ["_file", "_block"]
    lines = spark.read.text(path, lineSep="\n").select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file_name"), F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_id"))
    counts = lines.groupBy(*block).agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    earlier = F.sum("_n").over(Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    starts = f"{new_run_folder(spark, 'csv_blocks')}/starts"
    counts.select(*block, (F.coalesce(earlier, F.lit(0)) - F.col("_first") + 1).alias("_start")).write.parquet(starts)
    # Read back, the one row for each block has a known size: Spark broadcasts it if it is small, and then no line moves.
    return lines.join(spark.read.parquet(starts), block).select("file_name", (F.col("_id") + F.col("_start")).alias("line_no"), "line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with its nine typed values and ``reason`` (NULL for a good line).

    Fields are split and unquoted once, into one array, so each line's text
    is scanned a fixed number of times and the plan stays small enough for
    whole-stage code generation.
    """
    fields = lines.withColumn("_clean", without_line_end(F.col("line"))).withColumn(
        "_f", field_values(F.col("_clean"))
    )
    texts = {name: F.get(F.col("_f"), i) for i, (name, _) in enumerate(ANALOG_CSV_FIELDS)}
    reason = (
        F.when(F.col("_clean") == "", F.lit("empty line"))
        .when(F.col("_f").isNull(), F.lit("malformed quoting"))
        .when(F.size("_f") != len(ANALOG_CSV_FIELDS),
              F.concat(F.lit(f"expected {len(ANALOG_CSV_FIELDS)} fields, found "), F.size("_f").cast("string")))
    )
    for name, target in ANALOG_CSV_FIELDS:
        msg = f"{name} too long" if target == "code" else f"{name} is not {target}"
        reason = reason.when(~value_ok(texts[name], target), F.lit(msg))
    values = [typed(texts[n], t).alias(n) for n, t in ANALOG_CSV_FIELDS]
    # A one-element generator keeps later filters on ``reason`` above the parse,
    # so each line is parsed once however many outputs read the result.
    parsed = F.inline(F.array(F.struct(*values, reason.alias("reason"))))
    return fields.select("file_name", "line_no", "line", parsed)


VALUE_COLUMNS = ["file_name", "line_no"] + [n for n, _ in ANALOG_CSV_FIELDS]


def split_good_bad(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    good = parsed.where(F.col("reason").isNull()).select(*VALUE_COLUMNS)
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return good, bad


def csv_quarantine_load(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good lines as typed rows, bad lines with a reason): each line judged on its own."""
    return split_good_bad(parse_lines(lines))


def csv_bulk_load(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of files without a bad line, bad files with their first bad line): all or nothing per file."""
    return split_good_bad_files(parse_lines(lines))


def split_good_bad_files(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The outputs of ``csv_bulk_load`` from parsed lines.

    The set of bad files is aggregated with a map-side partial step and
    joined back by file name; it is broadcast only when its count is small.
    """
    bad_lines = parsed.where(F.col("reason").isNotNull())
    first_bad = bad_lines.groupBy("file_name").agg(
        F.min(F.struct("line_no", "reason")).alias("_first"), F.count("*").cast("bigint").alias("bad_lines")
    ).select("file_name", F.col("_first.line_no").alias("first_bad_line"), F.col("_first.reason").alias("reason"), "bad_lines")
    good = parsed.where(F.col("reason").isNull()).join(small_side(first_bad.select("file_name")), "file_name", "left_anti")
    return good.select(*VALUE_COLUMNS), first_bad

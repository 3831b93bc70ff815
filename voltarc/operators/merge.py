"""The de-duplicating merge of event and state rows.

A load day's archive rows are the distinct union of its event rows and its
state rows without ``time_page``, compared on every reading column together
with ``sub_sys`` and ``load_day``. Rows are dealt by their columns first (see
``beside_equals``), so one hot signal or day spreads over all tasks.
NULLs compare equal, and so do NaNs (and 0.0 with -0.0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ..functions.codes import comparable_code
from ..session import tasks_for

KEYS = ["sub_sys", "load_day"]


def dealt_by(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows dealt by ``columns`` over all shuffle partitions, and over more for a large input (see ``tasks_for``).

    With a stated number Spark does not pack partitions by their compressed size, of which telemetry takes many times in memory.
    """
    return rows.repartition(tasks_for(rows), *columns)


def beside_equals(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Rows dealt so that those equal in ``columns`` are in one task.

    An aggregate by these columns then needs no other shuffle. Without this step it would first gather the distinct
    rows of a whole input split in memory, and few rows of one split are equal. Floating-point columns are left out:
    Spark normalizes them when it groups, and would shuffle again.
    """
    return dealt_by(rows, *[c for c in columns if not isinstance(rows.schema[c].dataType, (FloatType, DoubleType))])


def merge_event_state(event: DataFrame, state: DataFrame, reading_columns: list[str]) -> DataFrame:
    """Distinct union of ``event`` and ``state`` (``time_page`` dropped) per subsystem and load day."""
    cols = reading_columns + [k for k in KEYS if k in event.columns]
    return beside_equals(event.select(*cols).unionByName(state.select(*cols)), cols).distinct()


def merge_comparable(event: DataFrame, state: DataFrame, reading_columns: list[str]) -> DataFrame:
    """The merge with codes compared ignoring trailing blanks (padded to the width when shorter)."""
    fix = {"kks_id_signal": comparable_code("kks_id_signal")}
    return merge_event_state(event.withColumns(fix), state.withColumns(fix), reading_columns)


def merge_duplicate_counts(event: DataFrame, state: DataFrame, reading_columns: list[str]) -> DataFrame:
    """Per (sub_sys, load_day): event rows, state rows, merged rows and rows the merge removes.

    One aggregate over the tagged union gives each distinct row with its
    count from each side; a second, small aggregate sums per group.
    """
    fix = {"kks_id_signal": comparable_code("kks_id_signal")}
    cols = reading_columns + KEYS
    tagged = (
        event.withColumns(fix).select(*cols, F.lit(1).alias("_e"), F.lit(0).alias("_s"))
        .unionByName(state.withColumns(fix).select(*cols, F.lit(0).alias("_e"), F.lit(1).alias("_s")))
    )
    per_row = beside_equals(tagged, cols).groupBy(*cols).agg(F.sum("_e").alias("_e"), F.sum("_s").alias("_s"))
    return (
        per_row.groupBy(*KEYS)
        .agg(
            F.sum("_e").cast("bigint").alias("event_rows"),
            F.sum("_s").cast("bigint").alias("state_rows"),
            F.count("*").cast("bigint").alias("merged_rows"),
        )
        .withColumn("removed_rows", F.col("event_rows") + F.col("state_rows") - F.col("merged_rows"))
    )

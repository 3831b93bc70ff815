"""Reading and writing the staged tables of a load day."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .layout import STAGE_PARTITIONS, staged_leaf, staging_kind, quarantine_kind
from .store import write_partitioned, zstd_writer


def staged_scan(
    spark: SparkSession,
    root: str,
    family: str,
    kind: str,
    schema: StructType,
    keys: Iterable[tuple[int, date]] | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Staged rows of one family and kind under a declared schema.

    With ``keys``, exactly those (sub_sys, load_day) directories are read and a
    missing one is an error; otherwise the whole kind is read, pruned to the
    optional ``[first_day, last_day]`` range of load days.
    """
    base = staging_kind(root, family, kind)
    reader = spark.read.schema(schema).option("basePath", base)
    if keys is not None:
        paths = [staged_leaf(root, family, kind, s, d) for s, d in sorted(set(keys))]
        if not paths:
            return spark.createDataFrame([], schema)
        df = reader.parquet(*paths)
    else:
        df = reader.parquet(base)
        if first_day is not None:
            df = df.where(F.col("load_day") >= F.lit(first_day))
        if last_day is not None:
            df = df.where(F.col("load_day") <= F.lit(last_day))
    return df.select(*[f.name for f in schema.fields])


def staged_day_scan(
    spark: SparkSession, root: str, family: str, kind: str, schema: StructType, sub_sys: int, day: date
) -> DataFrame:
    """One subsystem's staged rows of one kind for one load day; a missing day raises."""
    return staged_scan(spark, root, family, kind, schema, keys=[(sub_sys, day)])


def write_stage(
    df: DataFrame,
    root: str,
    family: str,
    kind: str,
    run_keys: Iterable[tuple[int, date]],
    mode: str = "replace",
) -> set[tuple]:
    """Write staged rows; each run key ends up holding exactly its rows, empty if none."""
    keys = set(run_keys)
    cluster = "time_page" if "time_page" in df.columns else "time"
    return write_partitioned(
        df, staging_kind(root, family, kind), STAGE_PARTITIONS, mode,
        replaced_keys=keys, required_keys=keys if mode == "replace" else (), cluster_by=cluster,
    )


def write_quarantine(df: DataFrame, root: str, family: str, kind: str, run_keys: Iterable[tuple[int, date]]) -> None:
    """Rows set aside by a staging run, replaced per run key like the staged tables."""
    keys = set(run_keys)
    write_partitioned(df, quarantine_kind(root, family, kind), STAGE_PARTITIONS, "replace", replaced_keys=keys)


def empty_typed_table(spark: SparkSession, schema: StructType, target: str) -> None:
    """Declare a table with ``schema`` and no rows; an existing table is left as it is."""
    zstd_writer(spark.createDataFrame([], schema)).mode("ignore").parquet(target)


def create_if_absent(df: DataFrame, target: str) -> None:
    """Store ``df`` at ``target`` unless a table is already there (a no-op then)."""
    zstd_writer(df).mode("ignore").parquet(target)


def stage_replace(df: DataFrame, root: str, family: str, kind: str, run_keys: Iterable[tuple[int, date]]) -> set[tuple]:
    """Replace the staged table of every given (sub_sys, load_day); one without rows in ``df`` ends up empty."""
    return write_stage(df, root, family, kind, run_keys)


def run_keys_of(*dfs: DataFrame) -> set[tuple[int, date]]:
    """Distinct (sub_sys, load_day) of the inputs: bounded by subsystems x days."""
    union = None
    for df in dfs:
        k = df.select(*STAGE_PARTITIONS)
        union = k if union is None else union.unionByName(k)
    return {(r.sub_sys, r.load_day) for r in union.distinct().collect()}

